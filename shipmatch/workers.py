"""Helpers for running code on executors and running Spark actions concurrently."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Call this on the driver, since parsing requires a Spark session."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently in the caller's job group. Wait for all of them before raising any error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
