"""Base facts for fleet reports, deduplicated from the raw feeds to one row per fact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct

from coldhaul.functions.clock import HOUR, MINUTE, seconds_between
from coldhaul.functions.readings import (
    has_valid_position,
    is_critical,
    haversine_metres,
    valid_temperature,
)
from coldhaul.operators.cleaning import distinct_values, drop_nulls
from coldhaul.operators.timeline import with_previous

VEHICLE_KEY = ("vehiculo",)
INSTANT_KEY = ("vehiculo", "timestamp")
COMPLETED_DELIVERY_KEY = ("id_pedido", "vehiculo", "hora_real")

# Maximum gap between consecutive readings of the same trip or excursion.
MAX_GAP = 15 * MINUTE
# Legs faster than JUMP_KMH are positioning errors; legs slower than IDLE_KMH count as idle.
JUMP_KMH, IDLE_KMH = 150, 2


def aggregate_by_instant(telemetry: DataFrame) -> DataFrame:
    """Aggregate by vehicle and timestamp: any `critical` reading and max valid `temperatura`."""
    return (
        drop_nulls(telemetry, INSTANT_KEY)
        .groupBy(*INSTANT_KEY)
        .agg(
            bool_or(is_critical()).alias("critical"),
            F.max(valid_temperature()).alias("temperatura"),
        )
    )


def get_vehicle_positions(telemetry: DataFrame) -> DataFrame:
    """Return one valid position per vehicle and timestamp: lowest latitude, then longitude."""
    # This is a sort-based aggregation, which is faster with the nearly unique timestamp first.
    return (
        drop_nulls(telemetry, INSTANT_KEY)
        .filter(has_valid_position())
        .groupBy("timestamp", "vehiculo")
        .agg(F.min(struct("latitud", "longitud")).alias("position"))
        .select(*INSTANT_KEY, "position.*")
    )


def compute_trip_legs(telemetry: DataFrame) -> DataFrame:
    """Return positions with `km`, `seconds` and `kmh` measured from the previous position.

    All three are null after a gap longer than `MAX_GAP`.
    """
    coords = ["latitud", "longitud"]
    metres = haversine_metres(
        *(col("previous")[name] for name in coords), *map(col, coords)
    )
    return (
        with_previous(
            get_vehicle_positions(telemetry), VEHICLE_KEY, "timestamp", MAX_GAP, coords
        )
        .withColumns({"km": metres / 1000, "seconds": seconds_since_previous()})
        .withColumn("kmh", col("km") / (col("seconds") / HOUR))
    )


def seconds_since_previous() -> Column:
    return seconds_between(col("previous.timestamp"), col("timestamp"))


def get_completed_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the distinct completed deliveries with a non-null order and vehicle."""
    return distinct_values(deliveries, COMPLETED_DELIVERY_KEY)


def delay_minutes() -> Column:
    """Return the minutes from scheduled to actual delivery time, negative if early."""
    return seconds_between(col("hora_programada"), col("hora_real")) / MINUTE


def is_late() -> Column:
    return col("hora_real") > col("hora_programada")
