"""Cold chain reports that check deliveries against vehicle telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from coldhaul.functions.clock import HOUR, MINUTE, seconds_between
from coldhaul.functions.readings import is_critical, valid_temperature
from coldhaul.functions.values import null_to_zero
from coldhaul.operators.blocks import Measures
from coldhaul.operators.fleet import (
    COMPLETED_DELIVERY_KEY,
    VEHICLE_KEY,
    get_completed_deliveries,
    get_vehicle_positions,
)
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.star import with_product_attribute
from coldhaul.operators.timeline import asof_join, trailing_aggregate

EXPOSURE_WINDOW = 2 * HOUR
MAX_FRESH_POSITION_AGE = 10 * MINUTE


def classify_exposure(deliveries: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Classify completed deliveries as clean, exposed or unmonitored over the prior two hours."""
    measures = {
        "readings": (F.sum, lit(1)),
        "alerts": (F.sum, is_critical().cast("int")),
        "min_temp": (F.min, valid_temperature()),
        "max_temp": (F.max, valid_temperature()),
    }
    verdict = (
        when(col("readings") == 0, "unmonitored")
        .when(col("alerts") > 0, "exposed")
        .otherwise("clean")
    )
    window_stats = _aggregate_exposure_window(
        deliveries, telemetry, measures, distinct=True
    )
    return window_stats.fillna(0, ["readings", "alerts"]).withColumn("verdict", verdict)


def last_positions(deliveries: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return the last known vehicle position and its age as of each completed delivery."""
    with_position = asof_join(
        get_completed_deliveries(deliveries),
        get_vehicle_positions(telemetry),
        VEHICLE_KEY,
        "hora_real",
        "timestamp",
        "fix",
    )
    age = seconds_between(col("fix.timestamp"), col("hora_real"))
    return with_position.select(
        *COMPLETED_DELIVERY_KEY,
        col("fix.timestamp").alias("fix_time"),
        "fix.latitud",
        "fix.longitud",
        age.alias("age_seconds"),
        (age <= MAX_FRESH_POSITION_AGE).eqNullSafe(True).alias("fresh"),
    )


def exposed_revenue(
    orders: DataFrame, products: DataFrame, deliveries: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Aggregate monitored and exposed orders and their revenue by category.

    An order is exposed if it was delivered within two hours after an alert.
    """
    is_exposed = col("exposed")
    monitored_orders = (
        _aggregate_exposure_window(
            deliveries, telemetry, {"exposed": (F.max, is_critical())}
        )
        .filter(is_exposed.isNotNull())
        .groupBy("id_pedido")
        .agg(F.max(is_exposed).alias("exposed"))
    )
    return (
        with_product_attribute(
            lookup_join(orders, monitored_orders, ["id_pedido"]), products, "categoria"
        )
        .groupBy("categoria")
        .agg(
            count("*").alias("monitored"),
            count_if(is_exposed).alias("exposed"),
            null_to_zero(F.sum("monto")).alias("monitored_revenue"),
            null_to_zero(F.sum(when(is_exposed, col("monto")))).alias(
                "exposed_revenue"
            ),
            count_distinct(when(is_exposed, col("id_cliente"))).alias(
                "exposed_customers"
            ),
        )
    )


def _aggregate_exposure_window(
    deliveries: DataFrame,
    readings: DataFrame,
    measures: Measures,
    distinct: bool = False,
) -> DataFrame:
    completed = get_completed_deliveries(deliveries)
    delivery_time = col("hora_real")
    reading_time = col("timestamp")
    return trailing_aggregate(
        completed,
        readings,
        VEHICLE_KEY,
        delivery_time,
        reading_time,
        EXPOSURE_WINDOW,
        measures,
        distinct,
    )
