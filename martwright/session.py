"""Spark session helpers and the shared directory for job output."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A build runs many short queries, so cache their generated code and disable per-column Python call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_dir_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session on the configured cluster, or in local mode with `local_cores` cores."""
    config = dict(SESSION_SETTINGS)
    if local_cores is not None:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            # On local disk, listing partition directories on the driver is faster than launching a Spark job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
            "spark.ui.showConsoleProgress": "false",
        }
    return (
        SparkSession.builder.appName("martwright")
        .config(map=config | dict(settings or {}))
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    On a cluster it must be set in `spark.checkpoint.dir`. Only local mode falls back
    to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    with _shared_dir_lock:
        return _create_local_temp_dir()


def get_run_dir(spark: SparkSession, name: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/martwright/{name}"


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return get_run_dir(spark, uuid.uuid4().hex)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Results are returned in input order. If an action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def evaluate_constant(spark: SparkSession, expression: Column) -> Any:
    """Evaluate an expression that has no column references, without running a Spark job."""
    return (
        create_small_dataframe(spark, [(0,)], "only int").select(expression).first()[0]
    )


@cache
def _create_local_temp_dir() -> str:
    return f"file://{tempfile.mkdtemp(prefix='martwright-')}"
