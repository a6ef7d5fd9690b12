"""Telemetry archive reports. `telemetry` is the raw feed, including duplicates and invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    ln,
    sequence,
    when,
)

from coldhaul.functions import clock
from coldhaul.functions.clock import MINUTE, to_date, seconds_between
from coldhaul.functions.readings import (
    has_valid_position,
    has_valid_temperature,
    is_critical,
    grid_cell_columns,
    valid_temperature,
)
from coldhaul.operators import fleet
from coldhaul.operators.cleaning import dedup_rows, drop_nulls
from coldhaul.operators.fleet import (
    IDLE_KMH,
    INSTANT_KEY,
    JUMP_KMH,
    MAX_GAP,
    VEHICLE_KEY,
)
from coldhaul.operators.nearest import find_nearest_neighbor
from coldhaul.operators.timeline import summarize_runs, with_next, with_previous
from coldhaul.schemas import CRITICAL, NORMAL

HEATMAP_CELLS_PER_DEGREE = 100
MAX_SAMPLE_WEIGHT = 10 * MINUTE
GRID_STEP = 5 * MINUTE
MAX_BRIDGED_GAP = 30 * MINUTE
STUCK_READINGS_THRESHOLD = 12
RELIEF_METRES, RELIEF_LOOKBACK = 2000, 5 * MINUTE

# Mean kinetic temperature uses the standard activation energy over the gas constant, in kelvin.
ACTIVATION_TEMPERATURE_KELVIN = 10_000
ZERO_CELSIUS_IN_KELVIN = 273.15


def heatmap(telemetry: DataFrame) -> DataFrame:
    """Count readings, alerts and alerting vehicles for each week and grid cell with an alert."""
    valid_readings = dedup_rows(
        telemetry.filter(isnotnull("timestamp") & has_valid_position())
    )
    return (
        valid_readings.withColumns(grid_cell_columns(HEATMAP_CELLS_PER_DEGREE))
        .groupBy(clock.week_of(col("timestamp")).alias("week"), "cell_lat", "cell_lon")
        .agg(
            count("*").alias("readings"),
            count_if(is_critical()).alias("alerts"),
            (count_if(is_critical()) / count("*")).alias("alert_rate"),
            count_distinct(when(is_critical(), col("vehiculo"))).alias("vehicles"),
            F.max(when(is_critical(), valid_temperature())).alias("max_temp"),
        )
        .filter("alerts > 0")
    )


def excursions(telemetry: DataFrame) -> DataFrame:
    """Summarize each run of consecutive critical readings with its peak and recovery time."""
    critical = col("critical")
    timestamp = col("timestamp")
    was_critical = col("previous.critical").eqNullSafe(True)
    timeline = with_previous(
        fleet.aggregate_by_instant(telemetry),
        VEHICLE_KEY,
        "timestamp",
        MAX_GAP,
        ["critical"],
    )
    # Keep the first normal reading after a run as its last row, to provide the recovery time.
    aggregations = {
        "ended": (F.max, when(critical, timestamp)),
        "instants": (F.sum, critical.cast("int")),
        "peak_temp": (F.max, when(critical, col("temperatura"))),
        "recovered": (F.max, when(~critical, timestamp)),
    }
    excursion_rows = timeline.filter(critical | was_critical)
    return summarize_runs(
        excursion_rows, VEHICLE_KEY, "timestamp", ~was_critical, aggregations
    )


def trips(telemetry: DataFrame) -> DataFrame:
    """Sessionize vehicle positions into trips, with distance driven and idle time."""
    speed = col("kmh")
    aggregations = {
        "ended": (F.max, col("timestamp")),
        "points": (F.sum, lit(1)),
        "jumps": (F.sum, when(speed > JUMP_KMH, 1).otherwise(0)),
        "distance_km": (F.sum, when(speed <= JUMP_KMH, col("km")).otherwise(0)),
        "idle_minutes": (
            F.sum,
            when(speed < IDLE_KMH, col("seconds") / MINUTE).otherwise(0),
        ),
    }
    after_long_gap = isnull("previous")
    return summarize_runs(
        fleet.compute_trip_legs(telemetry),
        VEHICLE_KEY,
        "timestamp",
        after_long_gap,
        aggregations,
    )


def daily_temperature(telemetry: DataFrame) -> DataFrame:
    """Compute the time-weighted mean and mean kinetic temperature per vehicle and day.

    Each sample is weighted by the time until the next one, capped at ten minutes.
    """
    temperature = col("temperatura")
    weight = col("weight")
    seconds_to_next = seconds_between(col("timestamp"), col("next.timestamp"))
    reaction_rate = exp(
        -ACTIVATION_TEMPERATURE_KELVIN / (temperature + ZERO_CELSIUS_IN_KELVIN)
    )
    mean_rate = F.sum(reaction_rate * weight) / F.sum(weight)
    return (
        with_next(
            _temperature_samples(telemetry), VEHICLE_KEY, "timestamp", MAX_SAMPLE_WEIGHT
        )
        .withColumn("weight", coalesce(seconds_to_next, lit(MAX_SAMPLE_WEIGHT)))
        .groupBy("vehiculo", to_date(col("timestamp")).alias("day"))
        .agg(
            count("*").alias("samples"),
            F.sum(weight).alias("covered_seconds"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            (F.sum(temperature * weight) / F.sum(weight)).alias("mean_temp"),
            (
                ACTIVATION_TEMPERATURE_KELVIN / -ln(mean_rate) - ZERO_CELSIUS_IN_KELVIN
            ).alias("kinetic_temp"),
        )
    )


def resample(telemetry: DataFrame) -> DataFrame:
    """Resample temperatures to a 5-minute grid, interpolating across gaps of up to 30 minutes."""
    timestamp = col("timestamp")
    previous = col("previous")
    # Each sample generates the grid times in the interval (previous timestamp, own timestamp].
    first_slot = (
        clock.time_slot_index(
            coalesce(previous.timestamp, clock.previous_microsecond(timestamp)),
            GRID_STEP,
        )
        + 1
    )
    last_slot = clock.time_slot_index(timestamp, GRID_STEP)
    gridded = (
        with_previous(
            _temperature_samples(telemetry),
            VEHICLE_KEY,
            "timestamp",
            MAX_BRIDGED_GAP,
            ["temperatura"],
        )
        .withColumn(
            "slot",
            explode(when(first_slot <= last_slot, sequence(first_slot, last_slot))),
        )
        .withColumn("grid_time", clock.slot_start(col("slot"), GRID_STEP))
    )
    is_exact_match = col("grid_time") == timestamp
    gap = fleet.seconds_since_previous()
    fraction = seconds_between(previous.timestamp, col("grid_time")) / gap
    interpolated = (
        previous.temperatura + (col("temperatura") - previous.temperatura) * fraction
    )
    return gridded.select(
        "vehiculo",
        "grid_time",
        when(is_exact_match, col("temperatura"))
        .otherwise(interpolated)
        .alias("temperatura"),
        when(is_exact_match, 0.0).otherwise(gap).alias("gap_seconds"),
    )


def tracker_health(telemetry: DataFrame) -> DataFrame:
    """Report duplicates, conflicts, invalid readings and stuck sensors per vehicle and day."""
    validity_checks = {
        "bad_positions": has_valid_position(),
        "bad_temperatures": has_valid_temperature(),
        "bad_labels": col("evento").isin(NORMAL, CRITICAL),
    }
    per_instant = (
        telemetry.groupBy(*telemetry.columns)
        .count()
        .groupBy(*INSTANT_KEY)
        .agg(
            count("*").alias("readings"),
            F.sum(col("count") - 1).alias("repeats"),
            *(
                (count("*") - count_if(is_valid)).alias(name)
                for name, is_valid in validity_checks.items()
            ),
            F.min(valid_temperature()).alias("coldest"),
            F.max(valid_temperature()).alias("warmest"),
        )
    )
    valid_temp_count = F.sum("readings") - F.sum("bad_temperatures")
    return per_instant.groupBy("vehiculo", to_date(col("timestamp")).alias("day")).agg(
        F.sum("readings").alias("readings"),
        F.sum("repeats").alias("repeats"),
        count_if(isnotnull("timestamp") & (col("readings") > 1)).alias("conflicts"),
        *(F.sum(name).alias(name) for name in validity_checks),
        (
            (valid_temp_count >= STUCK_READINGS_THRESHOLD)
            & (F.min("coldest") == F.max("warmest"))
        ).alias("stuck"),
    )


def relief_vehicles(telemetry: DataFrame) -> DataFrame:
    """For each alert, find the nearest other vehicle in range that reported OK shortly before."""
    columns = ("id", "time", "lat", "lon")
    alerts = fleet.get_vehicle_positions(telemetry.filter(is_critical())).toDF(*columns)
    normal_readings = telemetry.filter((col("evento") == NORMAL) & has_valid_position())
    candidates = (
        drop_nulls(normal_readings, INSTANT_KEY)
        .select(*INSTANT_KEY, "latitud", "longitud")
        .toDF(*columns)
    )
    nearest = find_nearest_neighbor(alerts, candidates, RELIEF_METRES, RELIEF_LOOKBACK)
    return nearest.toDF(*INSTANT_KEY, "relief_vehicle", "distance_m")


def _temperature_samples(telemetry: DataFrame) -> DataFrame:
    return fleet.aggregate_by_instant(telemetry.filter(has_valid_temperature())).drop(
        "critical"
    )
