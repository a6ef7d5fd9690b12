"""Forecasting daily orders per product category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, dayofweek, lit, try_divide, when

from coldhaul.functions.clock import to_date
from coldhaul.functions.values import null_to_zero
from coldhaul.operators.calendar_days import fill_missing_days
from coldhaul.operators.cleaning import drop_nulls
from coldhaul.operators.star import with_product_attribute

# Decay half-lives in days: the level adapts quickly, the weekly seasonality slowly.
LEVEL_HALF_LIFE, PATTERN_HALF_LIFE = 21, 180


def forecast_demand(
    orders: DataFrame, products: DataFrame, cutoff: date, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual daily orders per category for the `horizon` days from `cutoff`.

    The forecast is the category's recent level times its day-of-week seasonality, both
    exponentially weighted means over the days before the cutoff.
    """
    day, actual = col("day"), col("actual")
    last_day = cutoff + timedelta(days=horizon - 1)
    categorised = with_product_attribute(orders, products, "categoria")
    daily = (
        drop_nulls(categorised, ["categoria", "fecha"])
        .groupBy("categoria", to_date(col("fecha")).alias("day"))
        .agg(count("*").alias("actual"))
        .filter(day <= last_day)
    )

    # Aggregation leaves one row per category and day, which bounds the window partition size.
    by_category = Window.partitionBy("categoria")
    by_weekday = Window.partitionBy("categoria", dayofweek(day))
    age = when(day < cutoff, datediff(lit(cutoff), day))
    fast_decay = F.pow(0.5, age / LEVEL_HALF_LIFE)
    slow_decay = F.pow(0.5, age / PATTERN_HALF_LIFE)
    baseline = try_divide(
        F.sum(slow_decay * actual).over(by_category),
        F.sum(slow_decay).over(by_category),
    )
    # Add-one smoothing keeps a weekday with little history close to the average.
    seasonality = (null_to_zero(F.sum(slow_decay * actual).over(by_weekday)) + 1) / (
        null_to_zero(F.sum(slow_decay).over(by_weekday) * baseline) + 1
    )
    level = try_divide(
        F.sum(fast_decay * actual).over(by_category),
        F.sum(fast_decay * col("pattern")).over(by_category),
    )
    return (
        fill_missing_days(daily, ["categoria"], "day", through=last_day)
        .withColumn("pattern", seasonality)
        .withColumns({"level": level, "first_day": F.min(day).over(by_category)})
        .filter((day >= cutoff) & (col("first_day") < cutoff))
        .withColumn("forecast", null_to_zero(col("level") * col("pattern")))
        .select("categoria", day, actual, "forecast")
    )
