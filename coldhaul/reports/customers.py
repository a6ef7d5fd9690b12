"""Customer reports: RFM scores, cohort retention and duplicate detection."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, months_between

from coldhaul.functions.clock import to_date, start_of_month
from coldhaul.functions.names import plain_name
from coldhaul.functions.values import null_to_zero, to_cents
from coldhaul.operators.cleaning import with_column_evaluated_once, drop_nulls
from coldhaul.operators.graph import connected_components
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import exact_quantiles
from coldhaul.operators.typos import find_one_edit_links
from coldhaul.sources.scratch import materialize

NUM_SCORE_BUCKETS = 5


def buyer_profiles(orders: DataFrame, amount: Column) -> DataFrame:
    """Compute `orders`, `spend` and `recency_days` per buyer, as of the latest order overall."""
    buyers = materialize(
        drop_nulls(orders, ["id_cliente", "fecha"])
        .groupBy("id_cliente")
        .agg(
            to_date(F.max("fecha")).alias("last_day"),
            count("*").alias("orders"),
            F.sum(amount).alias("spend"),
        )
    )
    recency = datediff(buyers.select(F.max("last_day")).scalar(), "last_day")
    return buyers.select("id_cliente", recency.alias("recency_days"), "orders", "spend")


def rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 by recency, frequency and monetary value (RFM) quintile.

    A buyer outranks at least k/5 of all buyers if and only if their metric exceeds the k-th
    quintile, so twelve exact quantiles replace three global rankings.
    """
    buyers = buyer_profiles(orders, null_to_zero(to_cents(col("monto"))))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("orders"),
        "m_score": col("spend"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = {
        f"q{k}": Fraction(k, NUM_SCORE_BUCKETS) for k in range(1, NUM_SCORE_BUCKETS)
    }
    quintile_rows = exact_quantiles(unpivoted, ["score"], "merit", quintiles).collect()
    cutoffs = {score: values for score, *values in quintile_rows}
    return buyers.withColumns(
        {
            score: sum(
                (
                    (metric > lit(cutoff)).cast("int")
                    for cutoff in cutoffs.get(score, ())
                ),
                lit(1),
            )
            for score, metric in metrics.items()
        }
    ).withColumn("spend", col("spend").cast("double"))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts of buyers grouped by first order month."""
    monthly_revenue = (
        drop_nulls(orders, ["id_cliente", "fecha"])
        .groupBy("id_cliente", start_of_month(col("fecha")).alias("month"))
        .agg(F.sum("monto").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("id_cliente")))
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohort_size = F.max("active").over(Window.partitionBy("cohort"))
    return (
        monthly_revenue.groupBy("cohort", months_since)
        .agg(
            count("*").alias("active"), null_to_zero(F.sum("revenue")).alias("revenue")
        )
        .select(
            "cohort",
            "months_since",
            "active",
            cohort_size.alias("cohort_size"),
            (col("active") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Transitively group same-zone customer IDs whose normalized names are within edit distance 1.

    Each ID links to the smallest ID with the same name, which represents that name in fuzzy
    matching. Each exact duplicate therefore adds only one edge.
    """
    candidates = drop_nulls(customers, ["id_cliente"]).withColumnRenamed(
        "zona", "block"
    )
    candidates = with_column_evaluated_once(
        candidates, "text", plain_name(col("nombre"))
    )
    distinct_names = materialize(
        candidates.filter("block IS NOT NULL AND text != ''")
        .groupBy("block", "text")
        .agg(F.min("id_cliente").alias("id"))
    )
    # An ID without a usable name gets a self-loop, so it forms its own group.
    exact_match_edges = lookup_join(
        candidates, distinct_names, ["block", "text"], "left"
    ).selectExpr("id_cliente AS a", "coalesce(id, id_cliente) AS b")
    members = connected_components(
        find_one_edit_links(distinct_names).unionByName(exact_match_edges)
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("master_id"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        col("node").alias("id_cliente"), "master_id", "group_size"
    )
