"""Product reports built from cleaned orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
)

from coldhaul.functions.clock import to_date
from coldhaul.functions.values import to_cents
from coldhaul.operators.baskets import find_frequent_pairs
from coldhaul.operators.cleaning import distinct_values
from coldhaul.operators.history import (
    Snapshots,
    dedup_snapshots_by_key,
    with_as_of_snapshot,
)
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import running_totals
from coldhaul.sources.scratch import materialize

# Exclusive upper bounds, per class, on the cumulative revenue share of higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def abc_classes(orders: DataFrame) -> DataFrame:
    """Rank products by revenue, counting only positive amounts, and assign ABC classes."""
    amount = to_cents(col("monto"))
    product_revenue = (
        orders.filter(isnotnull("id_producto") & (amount > 0))
        .groupBy("id_producto")
        .agg(F.sum(amount).alias("revenue"), lit(1).alias("products"))
    )
    ranked = running_totals(
        product_revenue, [], [desc("revenue"), "id_producto"], ["revenue", "products"]
    )
    preceding_revenue = col("running_revenue") - col("revenue")
    total_revenue = col("total_revenue")
    abc_class = (
        when(preceding_revenue * 100 < total_revenue * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "id_producto",
        col("revenue").cast("double"),
        col("running_products").alias("place"),
        (col("running_revenue").cast("double") / total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def copurchase_pairs(orders: DataFrame) -> DataFrame:
    """Find product pairs ordered together at least twice, with their support and lift.

    A basket is the set of products ordered by one customer at the same timestamp.
    """
    purchases = distinct_values(orders, ["id_cliente", "fecha", "id_producto"])
    basket_items = materialize(
        purchases.selectExpr(
            "struct(id_cliente, fecha) AS basket", "id_producto AS item"
        )
    )
    total_baskets = basket_items.select(
        count_distinct("basket").cast("double")
    ).scalar()
    lift = col("baskets") * total_baskets / col("baskets_a") / col("baskets_b")
    return (
        find_frequent_pairs(basket_items)
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("lift", lift)
    )


def with_list_price(orders: DataFrame, catalogue: Snapshots) -> DataFrame:
    """Enrich each order with the catalogue price and category as of its order date."""
    prices = dedup_snapshots_by_key(
        catalogue, "id_producto", ["precio", "categoria"]
    ).rows
    orders_with_snapshot = with_as_of_snapshot(
        orders, to_date(col("fecha")), catalogue.dates
    )
    price_multiple = when(col("precio") > 0, try_divide("monto", "precio"))
    return lookup_join(
        orders_with_snapshot, prices, ["carga", "id_producto"], "left"
    ).select(
        "id_pedido",
        "id_producto",
        "fecha",
        "monto",
        "carga",
        "categoria",
        "precio",
        price_multiple.alias("price_multiple"),
    )
