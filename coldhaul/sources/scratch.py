"""Scratch space for intermediate results, kept on shared storage to survive executor loss.

Each application creates its own subfolder, which is deleted when the application exits.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from coldhaul.sources import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each checkpoint directory used to this application's scratch folder inside it.
_scratch_roots: dict[str, str] = {}


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if checkpoint_dir not in _scratch_roots:
        _scratch_roots[checkpoint_dir] = folders.create_temp_folder(
            spark, checkpoint_dir, "coldhaul"
        )
    return f"{_scratch_roots[checkpoint_dir]}/{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics. Filters on the
    `partition_by` columns then benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)
    materialized = spark.read.schema(df.schema).parquet(path)
    return materialized.select(*df.columns) if partition_by else materialized


def checkpointed(df: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Spark's cleaner can reclaim it, which suits continuous jobs."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="coldhaul-"))
    return context.getCheckpointDir()
