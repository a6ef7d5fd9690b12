"""SparkSession configuration for the jobs, and session-level helpers."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Use RocksDB because streaming state may hold every alert seen, which would not fit on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    **STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum file split size, and parsing 1 MB of CSV justifies its own task.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each application runs one job, whose batches should share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8

T = TypeVar("T")
R = TypeVar("R")

_defaults_lock = threading.RLock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, sizing and `spark.checkpoint.dir` come from the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    with _defaults_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one independent Spark action per item concurrently to improve cluster utilization.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    items = list(items)
    if len(items) == 1:
        return [action(items[0])]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to `repartition` prevents AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return a multiple of the core count that limits partitions to about `rows_per_task` rows."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / rows_per_task / cores))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, so the planner has its exact size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_observed_metrics(observation: Observation) -> dict:
    """Return a completed action's metrics, or `{}` if Spark pruned the observed node as empty."""
    return observation.get if observation._jo.getRow().length() else {}
