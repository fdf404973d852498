"""Publish output directories through the Hadoop file systems that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
STAGING_DIR = "_staging"
READY_DIR = "_ready"
SUPERSEDED_DIR = "_superseded"


class Folder:
    """A directory on any Hadoop file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, so it resolves identically on every node."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the output directory. Raise ``FileExistsError`` if it exists and is not empty."""
        if self.names():
            raise FileExistsError(f"{self.path} is not empty.")
        self._files.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        if not self.has(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )

    def size_bytes(self, name: str) -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def rename(self, name: str, new_name: str) -> None:
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a staging path to write to, and rename it to ``name`` if the block succeeds.

        Readers never see a partial write. An existing directory with that name is archived under ``_superseded``
        as an audit trail of previously published output.
        """
        staging_dir = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_dir}"
        self.publish(staging_dir, name)

    def publish(self, staging_dir: str, name: str) -> None:
        """Commit a fully written staging directory by renaming it to ``name``."""
        self.finish_replacing()
        if self.has(name):
            self.rename(staging_dir, f"{READY_DIR}/{name}")
            self.finish_replacing()
        else:
            self.rename(staging_dir, name)

    def finish_replacing(self) -> None:
        """Complete any pending directory replacements.

        A replacement takes two renames. The new directory is held under ``_ready``, so a crash in between loses no data.
        """
        for name in self.names(READY_DIR):
            if self.has(name):
                self.rename(name, f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}/{name}")
            self.rename(f"{READY_DIR}/{name}", name)
