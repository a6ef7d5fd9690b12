"""Late delivery risk and order lead time prediction."""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    explode,
    hour,
    lit,
    ln,
    struct,
    xxhash64,
)

from coldhaul.functions.clock import start_of_day
from coldhaul.functions.values import null_to_zero
from coldhaul.models.logistic import fit_logistic_regression
from coldhaul.operators.cleaning import dedup_rows, drop_nulls
from coldhaul.operators.fleet import is_late
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import exact_quantiles
from coldhaul.reports.deliveries import order_lead_times
from coldhaul.sources.scratch import materialize

# Pseudo-count of deliveries used to smooth each late rate towards the overall rate.
PRIOR_DELIVERIES = 10
# Groups with fewer orders than this fall back to the median of a coarser group.
MIN_ORDERS_FOR_MEDIAN = 10


def predict_late_risk(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of lateness for each completed delivery scheduled from `cutoff` on.

    Zone, hour, weekday, driver and vehicle are target-encoded with their late rates before the
    cutoff, then combined by logistic regression. The rates come from a lookup table, so the model
    has five coefficients regardless of fleet size. Unseen values get the overall rate.
    """
    categoricals = {
        "zone": col("zona"),
        "hour": hour("hora_programada"),
        "weekday": dayofweek("hora_programada"),
        "driver": col("conductor"),
        "vehicle": col("vehiculo"),
    }
    level_keys = {
        name: xxhash64(lit(name), value) for name, value in categoricals.items()
    }
    completed = dedup_rows(drop_nulls(deliveries, ["hora_programada", "hora_real"]))
    labelled = materialize(completed.withColumn("late", is_late()).drop("hora_real"))
    is_train = col("hora_programada") < start_of_day(cutoff)

    count_aggs = [count("*").alias("seen"), count_if("late").alias("late")]
    overall_counts = labelled.filter(is_train).agg(*count_aggs).first()
    level_counts = materialize(
        labelled.filter(is_train)
        .select(explode(array(*level_keys.values())).alias("level"), "late")
        .groupBy("level")
        .agg(struct(*count_aggs).alias("record"))
    )
    enriched = labelled
    for name, key in level_keys.items():
        enriched = lookup_join(
            enriched.withColumn("level", key), level_counts, ["level"], "left"
        )
        enriched = enriched.withColumnRenamed("record", name)

    prior = (overall_counts.late + 1) / (overall_counts.seen + 2)
    features = [_log_odds(col(name), prior, is_train) for name in categoricals]
    probability = fit_logistic_regression(enriched.filter(is_train), "late", features)
    return enriched.filter(~is_train).select(
        *labelled.columns, probability.alias("probability")
    )


def predict_delivery_hours(
    orders: DataFrame, products: DataFrame, deliveries: DataFrame, cutoff: date
) -> DataFrame:
    """Return predicted and actual hours to delivery for each delivered order from `cutoff` on.

    The prediction is the median (which minimises absolute error) of earlier orders with the same
    delivery service and hour of day. It falls back to the service median, then the global median.
    """
    lead_times = materialize(
        order_lead_times(orders, products, deliveries).filter("hours IS NOT NULL")
    )
    is_train = col("fecha") < start_of_day(cutoff)
    grouping_sets = [["tipo_entrega", hour("fecha")], ["tipo_entrega"], []]
    group_keys = [xxhash64(lit(len(columns)), *columns) for columns in grouping_sets]

    history = lead_times.filter(is_train).select(
        explode(array(*group_keys)).alias("group"), F.round("hours", 1).alias("hours")
    )
    medians = materialize(
        exact_quantiles(
            history, ["group"], "hours", {"median": Fraction(1, 2)}, count_as="orders"
        )
        .filter(
            (col("orders") >= MIN_ORDERS_FOR_MEDIAN) | (col("group") == group_keys[-1])
        )
        .drop("orders")
    )
    scored = lead_times.filter(~is_train).withColumn(
        "predicted", lit(None).cast("double")
    )
    for group_key in group_keys:
        scored = lookup_join(
            scored.withColumn("group", group_key), medians, ["group"], "left"
        )
        scored = scored.withColumn("predicted", coalesce("predicted", "median")).drop(
            "median"
        )
    return scored.select(
        "id_pedido",
        "fecha",
        col("hours").alias("actual_hours"),
        null_to_zero(col("predicted")).alias("predicted_hours"),
    )


def _log_odds(counts: Column, prior: float, is_train: Column) -> Column:
    """Return smoothed log-odds of lateness, leave-one-out on training rows to avoid leakage."""
    total = null_to_zero(counts["seen"]) - is_train.cast("int")
    late = null_to_zero(counts["late"]) - (is_train & col("late")).cast("int")
    return ln(
        (late + PRIOR_DELIVERIES * prior)
        / (total - late + PRIOR_DELIVERIES * (1 - prior))
    )
