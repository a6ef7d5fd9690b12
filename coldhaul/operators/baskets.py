"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from coldhaul.operators.joins import lookup_join
from coldhaul.sources.scratch import materialize

# Approximate number of items on each side of a tile in the basket self-join.
TILE_ITEMS = 256


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets, from distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their co-occurrence count `baskets`, and the per-item counts
    `baskets_a` and `baskets_b`. Basket size is not capped. Instead, prefix filtering limits pair
    generation by excluding each item from its own largest basket. A pair that shares two baskets
    is still found in the smaller one, while an oversized basket only pairs items that also appear
    in a larger one. One lookup per pair adds the excluded basket back to the count.
    """
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = materialize(lookup_join(basket_items, basket_sizes, ["basket"]))
    item_stats = materialize(
        with_sizes.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .filter("baskets > 1")
    )
    prefixes = lookup_join(with_sizes.filter("size > 1"), item_stats, ["item"]).filter(
        "basket != largest.basket"
    )

    pairs = (
        _pairs_by_tile(prefixes)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("met"))
    )
    for side in "ab":
        side_stats = item_stats.toDF(
            *(f"{column}_{side}" for column in item_stats.columns)
        )
        pairs = lookup_join(pairs, side_stats, [f"item_{side}"])

    # Of the two excluded baskets, only the smaller can contain both items.
    excluded_key = {
        "basket": least("largest_a", "largest_b")["basket"],
        "item": expr("if(largest_a <= largest_b, item_b, item_a)"),
    }
    memberships = with_sizes.filter("size > 1").select(
        "basket", "item", lit(1).alias("restored")
    )
    return (
        lookup_join(
            pairs.withColumns(excluded_key), memberships, ["basket", "item"], "left"
        )
        .withColumn("baskets", col("met") + coalesce("restored", lit(0)))
        .filter("baskets > 1")
        .select("item_a", "item_b", "baskets", "baskets_a", "baskets_b")
    )


def _pairs_by_tile(prefixes: DataFrame) -> DataFrame:
    """Self-join items within each basket, tiling large baskets across tasks to avoid skew."""
    num_tiles = ceil(col("size") / TILE_ITEMS)
    item_tile = pmod(xxhash64("item"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    item = col("item")
    left = prefixes.select(
        "basket", item.alias("item_a"), item_tile.alias("row"), all_tiles.alias("col")
    )
    right = prefixes.select(
        "basket", item.alias("item_b"), all_tiles.alias("row"), item_tile.alias("col")
    )
    return left.join(right, ["basket", "row", "col"]).filter("item_a < item_b")
