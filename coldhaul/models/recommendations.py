"""Product recommendations based on the orders of similar buyers.

Buyers and products are grouped into communities by label propagation for bipartite modularity
(Barber and Clark, "Detecting network communities by propagating labels under constraints",
2009). Every step is a join or aggregation over the purchases, which avoids pairwise comparison
of buyers or of a buyer's products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, least, lit, sequence

from coldhaul.functions.clock import start_of_day
from coldhaul.operators.cleaning import distinct_values, union_all
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import (
    first_row_per_group,
    with_row_number,
    top_n_per_group,
)
from coldhaul.session import get_shuffle_partitions, estimate_num_partitions
from coldhaul.sources.scratch import materialize

REFINEMENT_ITERATIONS = 3
# Pseudo-count of average buyers used to smooth each group's scores towards overall popularity.
PRIOR_BUYERS = 10

_BUYER, _PRODUCT = "id_cliente", "id_producto"
_RANK_STRIDE = 10_000
_CANDIDATES_PER_TASK = 500_000


def recommend(orders: DataFrame, cutoff: date, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products each existing buyer had not ordered before `cutoff`.

    A product's score is its number of buyers in the buyer's group, plus a small popularity prior.
    Overall popularity is also the fallback when the group has too few candidates.
    """
    buyer_products = distinct_values(
        orders.filter(col("fecha") < start_of_day(cutoff)), [_BUYER, _PRODUCT]
    )
    purchases = buyer_products
    for node_col in (_BUYER, _PRODUCT):
        degrees = buyer_products.groupBy(node_col).agg(
            count("*").alias(f"{node_col}_degree")
        )
        purchases = lookup_join(purchases, _prevent_broadcast(degrees), [node_col])
    purchases = materialize(purchases)

    buyers = _cluster_buyers(purchases)
    rankings = _rank_products(purchases, buyers)
    # A buyer with n products only needs the first n + top_n of the group and overall rankings.
    buyer_ranks = _explode_ranks(buyers, col("degree") + top_n).withColumn(
        "group", explode(array("group", lit(None)))
    )
    num_candidates = buyers.agg(2 * F.sum(col("degree") + top_n)).first()[0] or 0
    candidates = (
        lookup_join(
            buyer_ranks,
            _prevent_broadcast(rankings),
            ["group", "rank"],
            nulls_match=True,
        )
        .repartition(
            estimate_num_partitions(
                orders.sparkSession, num_candidates, _CANDIDATES_PER_TASK
            ),
            _BUYER,
            _PRODUCT,
        )
        .groupBy(_BUYER, _PRODUCT)
        .agg(F.max("score").alias("score"))
        .join(_prevent_broadcast(purchases), [_BUYER, _PRODUCT], "left_anti")
    )
    top_ranked = top_n_per_group(
        candidates, [_BUYER], [desc("score"), _PRODUCT], top_n, "place"
    )
    return top_ranked.select(_BUYER, "place", _PRODUCT)


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    The planner estimates size from compressed files and ignores the rows that `explode` adds, so
    it would otherwise collect tens of millions of rows in one process.
    """
    return df.hint("merge")


def _explode_ranks(buyers: DataFrame, max_rank: Column) -> DataFrame:
    """Emit one row per buyer and `rank` from 1 to `max_rank`, splitting big ranges across tasks."""
    first_rank = col("first_rank")
    return (
        buyers.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANK_STRIDE)))
        )
        .repartition(get_shuffle_partitions(buyers.sparkSession), _BUYER, "first_rank")
        .withColumn(
            "rank",
            explode(
                sequence(first_rank, least(first_rank + _RANK_STRIDE - 1, max_rank))
            ),
        )
    )


def _cluster_buyers(purchases: DataFrame) -> DataFrame:
    """Return each buyer's `group` and `degree`. Every product starts in its own group."""
    num_edges = purchases.count()

    def propagate_labels(
        source_nodes: DataFrame, source_col: str, target_col: str
    ) -> DataFrame:
        labelled_edges = lookup_join(
            purchases, _prevent_broadcast(source_nodes), [source_col]
        )
        group_sizes = source_nodes.groupBy("group").agg(F.sum("degree").alias("size"))
        return _choose_groups(labelled_edges, group_sizes, target_col, num_edges)

    initial_edges = purchases.withColumn("group", col(_PRODUCT))
    group_sizes = initial_edges.groupBy("group").agg(count("*").alias("size"))
    buyers = _choose_groups(initial_edges, group_sizes, _BUYER, num_edges)
    for _ in range(REFINEMENT_ITERATIONS):
        buyers = propagate_labels(
            propagate_labels(buyers, _BUYER, _PRODUCT), _PRODUCT, _BUYER
        )
    return buyers


def _choose_groups(
    edges: DataFrame, group_sizes: DataFrame, node_col: str, num_edges: int
) -> DataFrame:
    """Assign each node to the group with the best modularity gain (actual minus expected edges)."""
    votes = edges.groupBy(
        node_col, col(f"{node_col}_degree").alias("degree"), "group"
    ).count()
    candidates = lookup_join(votes, _prevent_broadcast(group_sizes), ["group"])
    modularity_gain = col("count") - col("degree") * (col("size") / num_edges)
    assignments = first_row_per_group(
        candidates, [node_col], [modularity_gain.desc(), "group"]
    )
    return materialize(assignments.select(node_col, "degree", "group"))


def _rank_products(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Rank products by `score` within each group. A null group holds the overall ranking."""
    popularity = PRIOR_BUYERS * F.max(f"{_PRODUCT}_degree") / buyers.count()
    group_scores = (
        lookup_join(purchases, _prevent_broadcast(buyers), [_BUYER])
        .groupBy("group", _PRODUCT)
        .agg((count("*") + popularity).alias("score"))
    )
    overall_scores = purchases.groupBy(_PRODUCT).agg(popularity.alias("score"))
    scores = union_all([group_scores, overall_scores])
    return with_row_number(scores, ["group"], [desc("score"), _PRODUCT], "rank")
