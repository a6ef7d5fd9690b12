"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from coldhaul.functions.clock import to_date
from coldhaul.functions.readings import has_valid_temperature
from coldhaul.operators.cleaning import drop_nulls, union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a normalized rank error of about 0.015%.
KLL_SIZE = 8192
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# With this many counters, the frequent-items sketch error is under 0.05% of the row count. A
# 0.375% threshold therefore includes every value with at least 0.5% of rows and none under 0.25%.
MAX_ITEMS_TRACKED = 4096
HEAVY_HITTER_MIN_SHARE = 0.00375

# Map-side sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of buyer IDs per `day`."""
    return (
        drop_nulls(orders, ["id_cliente", "fecha"])
        .groupBy(to_date(col("fecha")).alias("day"))
        .agg(hll_sketch_agg("id_cliente", HLL_LG_CONFIG_K).alias("sketch"))
    )


def active_buyers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct buyers per day and over a trailing window of `days` from daily sketches."""
    window_end = explode(sequence("day", date_add("day", days - 1)))
    daily_estimate = when(col("day") == col("until"), hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("until", window_end)
        .groupBy("until")
        .agg(
            F.max(daily_estimate).alias("customers_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"customers_{days}d"),
        )
        .filter("customers_day IS NOT NULL")
        .withColumnRenamed("until", "day")
    )


def temperature_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate quantiles of valid temperatures per vehicle and fleet-wide (null `vehiculo`)."""
    partial_sketches = (
        telemetry.filter(isnotnull("vehiculo") & has_valid_temperature())
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .withColumn("vehiculo", explode(array("vehiculo", lit(None))))
        .groupBy("vehiculo", "group")
        .agg(kll_sketch_agg_double("temperatura", KLL_SIZE).alias("sketch"))
    )
    merged_sketches = partial_sketches.groupBy("vehiculo").agg(
        kll_merge_agg_double("sketch", KLL_SIZE).alias("sketch")
    )
    quantiles = [
        kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
        for name, q in QUANTILES.items()
    ]
    return merged_sketches.select(
        "vehiculo", kll_sketch_get_n_double("sketch").alias("readings"), *quantiles
    )


def heavy_hitters(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Find values that account for roughly 0.5% or more of each named single-column source."""
    values = union_all(
        df.toDF("value").filter("value != ''").withColumn("source", lit(name))
        for name, df in sources.items()
    )
    partial_sketches = (
        values.withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("source", "group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {MAX_ITEMS_TRACKED})").alias(
                "summary"
            ),
            count("*").alias("total"),
        )
    )
    merged_sketches = partial_sketches.groupBy("source").agg(
        expr(f"approx_top_k_combine(summary, {MAX_ITEMS_TRACKED})").alias("summary"),
        F.sum("total").alias("total"),
    )
    frequent_items = inline(
        expr(f"approx_top_k_estimate(summary, {MAX_ITEMS_TRACKED})")
    )
    return merged_sketches.select(
        "source", frequent_items.alias("key_value", "estimate"), "total"
    ).filter(col("estimate") >= HEAVY_HITTER_MIN_SHARE * col("total"))
