"""Anomaly detection on each vehicle's daily cooling and driving behaviour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    stddev,
    struct,
    when,
)

from coldhaul.functions.clock import to_date
from coldhaul.functions.readings import (
    has_valid_position,
    has_valid_temperature,
    is_critical,
    valid_temperature,
)
from coldhaul.functions.values import null_to_zero
from coldhaul.operators.cleaning import dedup_rows, drop_nulls
from coldhaul.operators.fleet import IDLE_KMH, INSTANT_KEY, JUMP_KMH, compute_trip_legs
from coldhaul.operators.ranking import with_row_number
from coldhaul.sources.scratch import materialize

# Daily features, each with a minimum spread (in its own unit) to allow for natural variation.
FEATURE_MIN_SPREADS = {
    "temperature_level": 0.5,
    "temperature_swing": 0.2,
    "flat_share": 0.05,
    "critical_share": 0.1,
    "fault_share": 0.05,
    "jump_share": 0.05,
    "idle_share": 0.1,
    "driving_speed": 3.0,
}
# A day with this many readings has its score halved, since small samples are noisier.
HALF_WEIGHT_READINGS = 6
# Probe resolution is 0.1 degrees, so smaller variation is indistinguishable from zero.
_SWING_FLOOR = 0.02
# The interquartile range of a normal distribution, in standard deviations.
_IQR_DEVIATIONS = 1.349


def rank_vehicle_days(telemetry: DataFrame) -> DataFrame:
    """Return each vehicle day's features, anomaly `score`, `main_cause` and 1-based rank `place`.

    Features are scaled by their fleet-wide median and interquartile range, so outliers don't skew
    the baseline. The score is the Euclidean norm of these z-scores, weighted by reading count.
    """
    daily = materialize(_daily_features(telemetry))
    feature_quartiles = daily.select(
        *(percentile_approx(c, [0.25, 0.5, 0.75]) for c in FEATURE_MIN_SPREADS)
    ).first()
    z_scores = {
        feature: _robust_z_score(col(feature), quartiles, min_spread)
        for (feature, min_spread), quartiles in zip(
            FEATURE_MIN_SPREADS.items(), feature_quartiles
        )
    }
    confidence = col("readings") / (col("readings") + HALF_WEIGHT_READINGS)
    causes = [struct(z, lit(feature).alias("trait")) for feature, z in z_scores.items()]
    scored = daily.withColumns(
        {
            "score": confidence * sqrt(sum(z * z for z in z_scores.values())),
            "main_cause": greatest(*causes)["trait"],
        }
    )
    return with_row_number(scored, [], [desc("score"), "vehiculo", "day"], "place")


def _daily_features(telemetry: DataFrame) -> DataFrame:
    day = to_date(col("timestamp")).alias("day")
    is_valid = has_valid_temperature() & has_valid_position()
    readings = dedup_rows(drop_nulls(telemetry, INSTANT_KEY))
    # Fraction of a day's readings that repeat its most frequent temperature. Noise levels vary too
    # much between vehicles to detect a stuck probe from the standard deviation alone.
    flatline_stats = (
        readings.filter(has_valid_temperature())
        .groupBy("vehiculo", day, "temperatura")
        .count()
        .groupBy("vehiculo", "day")
        .agg(((F.max("count") - 1) / F.sum("count")).alias("flat_share"))
    )
    cooling_stats = (
        readings.groupBy("vehiculo", day)
        .agg(
            count("*").alias("readings"),
            avg(valid_temperature()).alias("mean_temp"),
            ln(stddev(valid_temperature()) + _SWING_FLOOR).alias("temperature_swing"),
            _fraction_where(is_critical()).alias("critical_share"),
            (1 - count_if(is_valid) / count("*")).alias("fault_share"),
        )
        .join(flatline_stats, ["vehiculo", "day"], "left")
    )
    speed = col("kmh")
    driving_stats = (
        compute_trip_legs(telemetry)
        .groupBy("vehiculo", day)
        .agg(
            _fraction_where(speed > JUMP_KMH).alias("jump_share"),
            _fraction_where(speed < IDLE_KMH).alias("idle_share"),
            avg(when(speed.between(IDLE_KMH, JUMP_KMH), speed)).alias("driving_speed"),
        )
    )
    # Chilled and frozen vehicles have different set points, so use a per-vehicle baseline.
    baseline_temp = F.median("mean_temp").over(Window.partitionBy("vehiculo"))
    return cooling_stats.join(driving_stats, ["vehiculo", "day"], "left").withColumn(
        "temperature_level", col("mean_temp") - baseline_temp
    )


def _fraction_where(condition: Column) -> Column:
    return avg(condition.cast("int"))


def _robust_z_score(
    value: Column, quartiles: list[float] | None, min_spread: float
) -> Column:
    """Return the absolute z-score based on the median and IQR, or 0 for a null value."""
    q1, median, q3 = quartiles or (0, 0, 0)
    return null_to_zero(
        F.abs(value - median) / max((q3 - q1) / _IQR_DEVIATIONS, min_spread)
    )
