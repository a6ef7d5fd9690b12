"""Revenue reports. `star` is the output of `build_order_star`, and `orders` are cleaned orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_get,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from coldhaul.functions.clock import to_date, start_of_month
from coldhaul.functions.values import null_to_zero, to_cents
from coldhaul.operators.calendar_days import fill_missing_days
from coldhaul.operators.cleaning import drop_nulls
from coldhaul.operators.ranking import top_n_per_group
from coldhaul.operators.star import with_calendar_columns
from coldhaul.schemas import CALENDAR_COLUMNS
from coldhaul.session import get_shuffle_partitions

SEGMENT_ATTRIBUTES = ("zona", "tipo_cliente", "categoria", "tipo_entrega", "estado")
GRAINS = {
    "year": ("anio",),
    "month": ("anio", "mes"),
    "day": ("anio", "mes", "dia"),
    "hour": ("hora",),
    "weekday": ("dia_semana",),
}


def revenue_by(star: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Aggregate order count and revenue by the given star schema attributes."""
    return star.groupBy(*group_cols).agg(
        count("*").alias("orders"), F.sum("monto").alias("revenue")
    )


def segment_cube(
    star: DataFrame, attributes: Sequence[str] = SEGMENT_ATTRIBUTES
) -> DataFrame:
    """Compute orders, revenue and exact distinct customers for every subset of the attributes.

    `rollup_mask` has a bit set for each rolled-up attribute, with the first as the highest bit.
    `cube` with a distinct count would shuffle each customer once per grouping set. Pre-aggregating
    and repartitioning by customer lets the grouping sets be expanded without a shuffle.
    """
    sum_exprs = [F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    mask = col("rollup_mask")
    masked_attributes = [
        when(bit_get(mask, lit(len(attributes) - position)) == 0, col(name)).alias(name)
        for position, name in enumerate(attributes, 1)
    ]
    return (
        revenue_by(star, ["id_cliente", *attributes])
        .repartition(get_shuffle_partitions(star.sparkSession), "id_cliente")
        .withColumn(
            "rollup_mask", expr(f"explode(sequence(0, {2 ** len(attributes) - 1}))")
        )
        .groupBy("id_cliente", mask, *masked_attributes)
        .agg(*sum_exprs)
        .groupBy(mask, *attributes)
        .agg(*sum_exprs, count("id_cliente").alias("customers"))
    )


def time_series(orders: DataFrame) -> DataFrame:
    """Roll up orders, revenue and mean amount to every time grain from one hourly aggregation."""
    hourly = (
        with_calendar_columns(drop_nulls(orders, ["fecha"]))
        .groupBy(*CALENDAR_COLUMNS)
        .agg(
            count("*").alias("orders"),
            F.sum("monto").alias("revenue"),
            count("monto").alias("amounts"),
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(name in grain_cols), col(name)).alias(name)
                for name in CALENDAR_COLUMNS
            ),
        )
        for grain, grain_cols in GRAINS.items()
    ]
    return (
        hourly.select(inline(array(*periods)), "orders", "revenue", "amounts")
        .groupBy("grain", *CALENDAR_COLUMNS)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            try_divide(F.sum("revenue"), F.sum("amounts")).alias("mean_amount"),
        )
    )


def daily_trend(star: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, its 7-day average and month-to-date total."""
    daily = revenue_by(star, ["categoria", to_date(col("fecha")).alias("day")])
    category_window = Window.partitionBy("categoria").orderBy("day")
    month_window = Window.partitionBy("categoria", start_of_month(col("day"))).orderBy(
        "day"
    )
    return (
        fill_missing_days(daily, ["categoria"], "day")
        .withColumn("revenue", null_to_zero(col("revenue")))
        .withColumns(
            {
                "mean_7d": avg("revenue").over(category_window.rowsBetween(-6, 0)),
                "month_to_date": F.sum("revenue").over(month_window),
                "week_before": lag("revenue", 7).over(category_window),
            }
        )
    )


def best_sellers(star: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue for each customer zone and month."""
    priced_orders = drop_nulls(star, ["monto"]).withColumn(
        "monto", to_cents(col("monto"))
    )
    sales = revenue_by(
        priced_orders,
        ["zona", start_of_month(col("fecha")).alias("month"), "id_producto"],
    )
    top_products = top_n_per_group(
        sales, ["zona", "month"], [desc("revenue"), "id_producto"], top_n, "place"
    )
    return top_products.select(
        "zona", "month", "place", "id_producto", "orders", col("revenue").cast("double")
    )
