"""Capacity planning for the message broker based on historical traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    inline,
    lit,
    md5,
    octet_length,
    shiftright,
    substring,
)

from coldhaul.functions.clock import MINUTE, time_slot_index
from coldhaul.functions.values import null_to_zero


def shard_load(
    envelopes: DataFrame, shard_counts: Sequence[int] = (1, 2, 4, 8, 16)
) -> DataFrame:
    """Simulate each shard's record count and peak per-minute throughput for each shard count.

    Shards evenly split the partition key's MD5 hash range. A vehicle always maps to a single
    shard, so the peaks show when adding shards stops helping with a hot key from one tracker.
    """
    per_minute = (
        envelopes.select("recibido", inline("records.kinesis"))
        .filter("partition_key IS NOT NULL")
        .groupBy(
            "partition_key", time_slot_index(col("recibido"), MINUTE).alias("minute")
        )
        .agg(
            count("*").alias("records"),
            null_to_zero(F.sum(octet_length("data"))).alias("bytes"),
        )
    )
    hash_prefix = conv(substring(md5("partition_key"), 1, 8), 16, 10).cast("bigint")
    shard = shiftright(hash_prefix * col("shards"), 32).cast("int").alias("shard")
    return (
        per_minute.withColumn("shards", explode(lit(list(shard_counts))))
        .groupBy("shards", shard, "minute")
        .agg(F.sum("records").alias("records"), F.sum("bytes").alias("bytes"))
        .groupBy("shards", "shard")
        .agg(
            F.sum("records").alias("records"),
            F.max("records").alias("peak_records"),
            F.max("bytes").alias("peak_bytes"),
        )
    )
