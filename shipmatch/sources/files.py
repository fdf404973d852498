"""PyArrow-based file access for executor tasks, where Spark's Hadoop file systems are unavailable."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs

from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BUFFER_BYTES = 1 << 16
HIDDEN_PREFIXES = ("_", ".")


class Files:
    """File operations under a root URI on local disk, HDFS, S3, GCS or Azure. Names are relative to the root."""

    def __init__(self, uri: str):
        self.system, self._root = fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))

    def path(self, name: str) -> str:
        return f"{self._root.rstrip('/')}/{name}"

    def top_level(self) -> Iterator[fs.FileInfo]:
        """List the top-level files. Local directories are scanned lazily; Arrow lists other stores in one call."""
        if isinstance(self.system, fs.LocalFileSystem):
            entries = (
                self.system.get_file_info(entry.path)
                for entry in os.scandir(self._root)
            )
        else:
            entries = self.system.get_file_info(fs.FileSelector(self._root))
        return (entry for entry in entries if entry.is_file)

    def names(self) -> Iterator[str]:
        """List the names of non-hidden top-level files and directories, using the same strategy as ``top_level``."""
        if isinstance(self.system, fs.LocalFileSystem):
            names = (entry.name for entry in os.scandir(self._root))
        else:
            names = (
                entry.base_name
                for entry in self.system.get_file_info(fs.FileSelector(self._root))
            )
        return (name for name in names if not name.startswith(HIDDEN_PREFIXES))

    def below(self, subdir: str = "") -> Iterator[str]:
        """Recursively list relative file paths, one directory at a time, skipping hidden files and directories."""
        for entry in self.system.get_file_info(fs.FileSelector(self.path(subdir))):
            if not entry.base_name.startswith(HIDDEN_PREFIXES):
                name = posixpath.join(subdir, entry.base_name)
                yield from [name] if entry.is_file else self.below(name)

    def find(self, name: str) -> fs.FileInfo | None:
        entry = self.system.get_file_info(self.path(name))
        return entry if entry.is_file else None

    def read(self, name: str) -> bytes:
        with self.system.open_input_stream(self.path(name), compression=None) as stream:
            return stream.read()

    def open(self, name: str) -> NativeFile:
        """Open a file for random-access reads."""
        return self.system.open_input_file(self.path(name))

    @contextmanager
    def writing(self, name: str) -> Iterator[NativeFile]:
        """Write to a hidden temporary file and rename it on success, so readers never see a partial file."""
        temp_name = f".{uuid.uuid4().hex}.partial"
        self.system.create_dir(self._root)
        with self.system.open_output_stream(
            self.path(temp_name), buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        self.move(temp_name, self, name)

    def write(self, name: str, content: bytes) -> None:
        with self.writing(name) as stream:
            stream.write(content)

    def move(self, name: str, target: "Files", new_name: str) -> None:
        """Move a file to a directory on the same file system."""
        self.system.create_dir(posixpath.dirname(target.path(new_name)))
        self.system.move(self.path(name), target.path(new_name))
