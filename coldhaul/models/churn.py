"""Buyer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from coldhaul.functions.clock import to_date
from coldhaul.models.logistic import fit_logistic_regression
from coldhaul.operators.cleaning import distinct_values
from coldhaul.sources.scratch import materialize


def predict_churn_risk(orders: DataFrame, cutoff: date, horizon: int = 90) -> DataFrame:
    """Return each existing buyer's churn probability and actual outcome.

    Churn means no order in the `horizon` days from `cutoff`. The model is trained on recency,
    frequency and tenure as of one horizon earlier, so its labels are known by the cutoff.
    """
    order_days = distinct_values(
        orders.withColumn("day", to_date(col("fecha"))), ["id_cliente", "day"]
    )
    train_cutoff = cutoff - timedelta(days=horizon)
    age = datediff("as_of", "day")
    past_age = when(age > 0, age)
    buyers = materialize(
        order_days.withColumn("as_of", explode(lit([train_cutoff, cutoff])))
        .groupBy("id_cliente", "as_of")
        .agg(
            F.min(past_age).alias("recency"),
            F.max(past_age).alias("tenure"),
            count(past_age).alias("days"),
            count_if(past_age <= horizon).alias("recent_days"),
            (count_if(age.between(1 - horizon, 0)) == 0).alias("churned"),
        )
        .filter("days > 0")
    )
    # Orders expected since the last one, given the buyer's historical order rate.
    missed_orders = (
        col("recency") * col("days") / (col("tenure") - col("recency") + horizon)
    )
    features = [
        *map(log1p, ("recency", "tenure", "days", "recent_days")),
        log1p(missed_orders),
    ]
    probability = fit_logistic_regression(
        buyers.filter(col("as_of") == train_cutoff), "churned", features
    )
    return buyers.filter(col("as_of") == cutoff).select(
        "id_cliente", "churned", probability.alias("probability")
    )
