"""Reports for auditing individual orders."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    struct,
)

from coldhaul.functions.values import deterministic_uniform, to_cents
from coldhaul.operators.cleaning import drop_nulls
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import exact_quantiles, with_previous_row
from coldhaul.sources.scratch import materialize

MIN_ORDERS_FOR_QUARTILES = 20
OUTLIER_IQR_MULTIPLIER = 3

# Row numbers are unique, so each block holds at most 2^16 rows for a given order and load.
_BLOCK_BITS = 16


def status_transitions(order_loads: DataFrame) -> DataFrame:
    """Compute the count and duration of each order status transition across the daily loads."""
    key_cols = ["id_pedido"]
    sort_cols = ["carga", "id_fila"]
    block = struct("carga", shiftright("id_fila", _BLOCK_BITS)).alias("block")
    status_history = order_loads.filter("id_pedido != '' AND estado != ''")
    status_history = status_history.select(*key_cols, *sort_cols, "estado", block)
    status_changes = (
        with_previous_row(status_history, key_cols, sort_cols, col("block"), ["estado"])
        .filter("previous.estado IS DISTINCT FROM estado")
        .drop("previous")
    )
    days = datediff("carga", "previous.carga")
    return (
        with_previous_row(
            status_changes, key_cols, sort_cols, col("block"), ["estado", "carga"]
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            col("previous.estado").alias("from_estado"),
            col("estado").alias("to_estado"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("id_pedido").alias("orders"),
            avg(days).alias("mean_days"),
            F.max(days).alias("max_days"),
        )
    )


def amount_outliers(orders: DataFrame) -> DataFrame:
    """Find orders whose amount exceeds Q3 + 3 * IQR for their product."""
    output_cols = ["id_pedido", "id_producto", "fecha", "monto"]
    valid_orders = materialize(
        drop_nulls(orders, ["id_producto", "monto"]).select(*output_cols)
    ).withColumn("amount", to_cents(col("monto")))
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    thresholds = (
        exact_quantiles(
            valid_orders, ["id_producto"], "amount", quartiles, count_as="orders"
        )
        .filter(col("orders") >= MIN_ORDERS_FOR_QUARTILES)
        .withColumn(
            "upper_limit", col("q3") + OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
        )
    )
    return (
        lookup_join(valid_orders, thresholds, ["id_producto"])
        .filter("amount > upper_limit")
        .select(
            *output_cols,
            *(col(name).cast("double") for name in (*quartiles, "upper_limit"))
        )
    )


def audit_sample(
    orders: DataFrame, fraction: float = 0.05, min_per_stratum: int = 30, seed: int = 0
) -> DataFrame:
    """Sample orders stratified by status, oversampling rare ones to about `min_per_stratum` rows.

    Sampling uses a hash of each order's values, so the result doesn't depend on row order,
    partitioning or retries. `weight` is the number of orders that each sampled row represents.
    """
    strata = orders.groupBy("estado").agg(count("*").alias("stratum_size"))
    sampling_rate = least(
        lit(1.0), greatest(lit(fraction), min_per_stratum / col("stratum_size"))
    )
    # The hash ignores nulls, so include null indicators to capture their positions.
    uniform_hash = deterministic_uniform(
        lit(seed), *orders.columns, *map(isnull, orders.columns)
    )
    return (
        lookup_join(orders, strata, ["estado"], nulls_match=True)
        .filter(uniform_hash < sampling_rate)
        .withColumn("weight", 1 / sampling_rate)
    )
