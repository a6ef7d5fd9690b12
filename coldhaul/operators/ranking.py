"""Exact ranking and order statistics for groups of any size.

A standard window function processes an entire group in one task. These operators split groups into
partitions, process them in parallel and combine the results using one summary per partition.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from coldhaul.functions.values import null_to_zero
from coldhaul.operators.cleaning import drop_nulls
from coldhaul.operators.joins import lookup_join
from coldhaul.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add a per-group inclusive cumulative sum `running_<m>` and `total_<m>` for each measure.

    Rows are range-partitioned by (keys, order_by), so partitions stay balanced under key skew.
    Measures must not be null. With no keys, the whole DataFrame is treated as one group.
    """
    # Range boundaries are sampled, so materialize to give both consumers the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partitioned_df.groupBy(*partition_keys).agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    offsets = offsets.select(
        *partition_keys,
        *(F.sum(m).over(preceding_window).alias(f"_before_{m}") for m in measures),
        *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
    )

    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = partitioned_df.withColumns(
        {f"running_{m}": F.sum(m).over(running_window) for m in measures}
    )
    running_cols = {
        f"running_{m}": col(f"running_{m}") + null_to_zero(col(f"_before_{m}"))
        for m in measures
    }
    temp_cols = ["_slice", *(f"_before_{m}" for m in measures)]
    return (
        lookup_join(partial_sums, offsets, partition_keys, nulls_match=True)
        .withColumns(running_cols)
        .drop(*temp_cols)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group. Tied rows get consecutive numbers.

    Partitions are sorted and materialized with each row's position. The row number is that
    position plus an offset per group and partition, which avoids a window over the full dataset.
    """
    # Break ties by input partition ID so that many identical rows can span multiple partitions.
    partitioned_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    partition_keys = [*keys, "_slice"]
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    # Materialize the offsets so the planner knows their size and can broadcast them if small.
    offsets = materialize(
        partitioned_df.groupBy(*partition_keys)
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*partition_keys, (cumulative_count - col("_last")).alias("_shift"))
    )
    joined_df = lookup_join(partitioned_df, offsets, partition_keys, nulls_match=True)
    return joined_df.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    quantiles: Mapping[str, Fraction],
    count_as: str | None = None,
) -> DataFrame:
    """Compute each quantile q per group as the value at ascending rank ceil(q * n) of n values.

    Nulls are ignored, and all-null groups are omitted. `count_as` adds n as a column.
    """
    value_counts = drop_nulls(df, [column]).groupBy(*keys, column).count()
    cumulative_counts = running_totals(value_counts, keys, [column], ["count"])
    agg_exprs = [F.sum("count").alias(count_as)] if count_as else []
    for name, q in quantiles.items():
        reaches_quantile = (
            col("running_count") * q.denominator >= col("total_count") * q.numerator
        )
        agg_exprs.append(F.min(when(reaches_quantile, col(column))).alias(name))
    return cumulative_counts.groupBy(*keys).agg(*agg_exprs)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    lag_cols: Sequence[str],
) -> DataFrame:
    """Add a `previous` struct with `lag_cols` from the group's preceding row, even across buckets.

    `bucket` must be non-decreasing in `order_by`, with a bounded number of rows per value. Only
    the first and last row of each bucket go through the group-wide window.
    """
    lag_struct = struct(*lag_cols)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": lag(lag_struct).over(bucket_window),
            "_followed": lead(lit(True)).over(bucket_window),
        }
    )
    is_interior = col("previous").isNotNull() & col("_followed")
    boundary_window = Window.partitionBy(*keys, when(is_interior, bucket)).orderBy(
        *order_by
    )
    previous = coalesce("previous", lag(lag_struct).over(boundary_window))
    return lagged_df.withColumn("previous", previous).drop("_followed")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    Spark applies the limit map-side before the shuffle, so hot keys stay small.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")
