"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    daily: DataFrame, keys: Sequence[str], day_col: str, through: date | None = None
) -> DataFrame:
    """Zero-fill the missing days from each key's first day to its last, or to `through` if given.

    `daily` must have one row per key and day, so the date range bounds each window partition.
    """
    next_day = lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    is_observed = col("_day") == col(day_col)
    measures = [name for name in daily.columns if name not in (*keys, day_col)]
    return (
        daily.withColumn(
            "_through", coalesce(date_sub(next_day, 1), lit(through), day_col)
        )
        .withColumn("_day", explode(sequence(day_col, "_through")))
        .select(
            *keys,
            col("_day").alias(day_col),
            *(
                when(is_observed, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
