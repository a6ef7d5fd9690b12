"""Streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from coldhaul.schemas import ENVELOPES_DDL
from coldhaul.session import get_shuffle_partitions
from coldhaul.sources import folders

# Micro-batch size cap when no file limit is given. It bounds the work lost if a query stops.
MAX_BATCH_BYTES = 16 << 30


def read_parquet_stream(
    spark: SparkSession, path: str, ddl: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream, oldest files first."""
    if folders.is_file(spark, path):
        # Spark requires a literal path to be a directory, but a glob may match a single file.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return _create_stream_reader(spark, max_files_per_batch).schema(ddl).parquet(path)


def read_envelope_stream(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Stream broker envelopes. Set `num_partitions` to parallelise a batch of a few small files."""
    envelopes = read_parquet_stream(spark, path, ENVELOPES_DDL, max_files_per_batch)
    return envelopes.repartition(num_partitions) if num_partitions else envelopes


def replay_as_stream(df: DataFrame, time_col: str, folder: str) -> DataFrame:
    """Replay a table as a stream in `time_col` order, from a range-partitioned copy in a new folder."""
    spark = df.sparkSession
    df.repartitionByRange(get_shuffle_partitions(spark), time_col).write.parquet(folder)
    # The file source reads the oldest files first, so set modification times in partition order.
    for index, name in enumerate(
        sorted(folders.entry_names(spark, folder), key=_parse_task_number)
    ):
        folders.set_modification_time(spark, f"{folder}/{name}", index + 1)
    return read_parquet_stream(spark, folder, df.schema.toDDL())


def read_document_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream small text files as one row each, with the path in `file` and contents in `document`."""
    files = _create_stream_reader(spark, max_files_per_batch).text(
        folder, wholetext=True
    )
    return files.select(
        col("_metadata.file_path").alias("file"), files.value.alias("document")
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Read a Kafka topic from the earliest offset. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": "earliest",
    }
    return spark.readStream.format("kafka").options(subscribe=topic, **options).load()


def _create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    if max_files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _parse_task_number(file: str) -> int:
    return int(file.split("-")[1]) if file.startswith("part-") else -1
