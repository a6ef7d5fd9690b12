"""Per-tracker temperature threshold estimation and excursion risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    trim,
    upper,
    when,
)

from coldhaul.functions.clock import MINUTE, start_of_day, seconds_interval
from coldhaul.functions.readings import (
    has_valid_temperature,
    is_critical,
    valid_temperature,
)
from coldhaul.functions.values import null_to_zero
from coldhaul.models.logistic import fit_logistic_regression
from coldhaul.operators.cleaning import dedup_rows
from coldhaul.operators.fleet import INSTANT_KEY, VEHICLE_KEY, aggregate_by_instant
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import running_totals
from coldhaul.operators.timeline import with_surroundings
from coldhaul.schemas import CRITICAL, NORMAL
from coldhaul.sources.scratch import materialize

WARNING_HORIZON = 15 * MINUTE

# Knots, in degrees, for the piecewise linear headroom and warming/cooling features.
HEADROOM_KNOTS = (1, 2, 3, 4, 6)
WARMING_KNOTS = (0.5, 1, 2, 4)


def fit_thresholds(telemetry: DataFrame) -> DataFrame:
    """Estimate the temperature above which each vehicle's tracker reports a critical event.

    Every observed temperature is a candidate. Its errors are the critical readings at or below it
    plus the normal ones above it. Running totals compute these for all candidates in one pass.
    """
    is_labelled = isnotnull("vehiculo") & col("evento").isin(NORMAL, CRITICAL)
    histogram = (
        dedup_rows(telemetry.filter(is_labelled & has_valid_temperature()))
        .groupBy("vehiculo", "temperatura")
        .agg(
            count_if(is_critical()).alias("critical"),
            count_if(~is_critical()).alias("normal"),
        )
    )
    errors = col("running_critical") + col("total_normal") - col("running_normal")
    has_both_labels = (F.sum("critical") > 0) & (F.sum("normal") > 0)
    best_split = when(
        has_both_labels, F.min(struct(errors.alias("errors"), "temperatura"))
    )
    return (
        running_totals(histogram, VEHICLE_KEY, ["temperatura"], ["critical", "normal"])
        .groupBy("vehiculo")
        .agg(
            F.sum(col("critical") + col("normal")).alias("readings"),
            F.sum("critical").alias("critical"),
            best_split["temperatura"].alias("threshold"),
            best_split["errors"].alias("errors"),
        )
    )


def find_unreported_excursions(telemetry: DataFrame) -> DataFrame:
    """Return the readings that should have raised an alert but didn't, with the `cause`.

    Alerts fire only on an exact label match. One counts as missed if the label is misspelt, or if
    a non-critical reading exceeds the tracker's fitted threshold.
    """
    thresholds = materialize(fit_thresholds(telemetry).select("vehiculo", "threshold"))
    cause = when(upper(trim("evento")) == CRITICAL, "misspelt_label").when(
        valid_temperature() > col("threshold"), "over_limit"
    )
    non_critical = lookup_join(
        telemetry.filter(~is_critical()), thresholds, VEHICLE_KEY, "left"
    )
    return dedup_rows(
        non_critical.withColumn("cause", cause).filter("cause IS NOT NULL")
    )


def predict_excursion_risk(telemetry: DataFrame, cutoff: date) -> DataFrame:
    """Predict the risk of turning critical within 15 minutes for normal instants from `cutoff` on.

    Features are the headroom to the vehicle's fitted threshold, the temperature change since the
    last reading, any recent alert, and the tracker's reading count and alert rate. Thresholds,
    rates and weights are fitted only on readings before the cutoff.
    """
    time = col("timestamp")
    warming = col("warming")
    before_cutoff = time < start_of_day(cutoff)
    thresholds = materialize(fit_thresholds(telemetry.filter(before_cutoff)))
    labelled = materialize(
        lookup_join(_normal_instants(telemetry), thresholds, VEHICLE_KEY, "left")
    )
    features = [
        isnull("threshold"),
        null_to_zero(floor(log2("readings"))),
        null_to_zero(col("critical") / col("readings")),
        col("was_critical"),
        *_piecewise_linear_basis(col("threshold") - col("temperatura"), HEADROOM_KNOTS),
        *_piecewise_linear_basis(warming, WARMING_KNOTS),
        *_piecewise_linear_basis(-warming, WARMING_KNOTS),
    ]
    train_df = labelled.filter(
        time + seconds_interval(WARNING_HORIZON) < start_of_day(cutoff)
    )
    probability = fit_logistic_regression(train_df, "turns_critical", features)
    return labelled.filter(~before_cutoff).select(
        *INSTANT_KEY, "turns_critical", probability.alias("probability")
    )


def _normal_instants(telemetry: DataFrame) -> DataFrame:
    """Return non-critical instants that have a temperature, with lookback features and a label."""
    time = col("timestamp")
    temperature = col("temperatura")
    alarm_time = when(col("critical"), time)
    sample = when(temperature.isNotNull(), struct(time, temperature))
    lookback = {"last_alarm": (F.max, alarm_time), "last_sample": (F.max, sample)}
    lookahead = {"next_alarm": (F.min, alarm_time)}
    timeline = with_surroundings(
        aggregate_by_instant(telemetry),
        VEHICLE_KEY,
        "timestamp",
        WARNING_HORIZON,
        lookback,
        lookahead,
    )
    since = time - seconds_interval(WARNING_HORIZON)
    until = time + seconds_interval(WARNING_HORIZON)
    previous = col("last_sample")
    return timeline.filter("NOT critical AND temperatura IS NOT NULL").select(
        *INSTANT_KEY,
        temperature,
        when(previous.timestamp >= since, temperature - previous.temperatura).alias(
            "warming"
        ),
        (col("last_alarm") >= since).eqNullSafe(True).alias("was_critical"),
        (col("next_alarm") <= until).eqNullSafe(True).alias("turns_critical"),
    )


def _piecewise_linear_basis(degrees: Column, knots: tuple[float, ...]) -> list[Column]:
    """Split a value into one feature per knot interval, so a linear model fits a slope for each."""
    return [
        least(greatest(null_to_zero(degrees) - low, lit(0)), lit(high - low))
        for low, high in zip((0, *knots), knots)
    ]
