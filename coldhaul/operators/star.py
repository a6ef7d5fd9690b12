"""Star schema: an order fact table with customer, product and time dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    dayofmonth,
    dayofweek,
    hour,
    lit,
    month,
    year,
)

from coldhaul.operators.cleaning import dedup_rows, distinct_values, drop_nulls
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import first_row_per_group
from coldhaul.schemas import (
    CALENDAR_COLUMNS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_TIME,
    FACT_ORDERS,
)


def with_calendar_columns(df: DataFrame, column: str = DIM_TIME.key) -> DataFrame:
    """Add year, month, day of month, hour and weekday (1 is Sunday, 7 is Saturday)."""
    extractors = (year, month, dayofmonth, hour, dayofweek)
    return df.withColumns(
        {name: extract(column) for name, extract in zip(CALENDAR_COLUMNS, extractors)}
    )


def build_dimension(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null key and deduplicate on all columns."""
    return dedup_rows(drop_nulls(df, [key]))


def dim_customer(customers: DataFrame) -> DataFrame:
    return build_dimension(customers, DIM_CUSTOMER.key)


def dim_product(products: DataFrame) -> DataFrame:
    return build_dimension(products, DIM_PRODUCT.key)


def dim_time(orders: DataFrame, column: str = DIM_TIME.key) -> DataFrame:
    """Build a sparse time dimension, one row per observed timestamp. It grows with the fact table."""
    return with_calendar_columns(distinct_values(orders, [column]), column)


def fact_orders(orders: DataFrame) -> DataFrame:
    """Select the fact columns for all orders, including those with no matching dimension row."""
    return orders.select(*FACT_ORDERS.columns)


def star_join(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join the fact table to `dimensions`, a mapping of join key to dimension table.

    Duplicate dimension keys fan out the fact rows; use `dq_unique_key` to detect them.
    """
    for join_key, dim_df in dimensions.items():
        fact = lookup_join(fact, dim_df, [join_key], how)
    return fact


def with_product_attribute(
    orders: DataFrame, products: DataFrame, attribute: str
) -> DataFrame:
    """Add a product attribute to orders, using its minimum per product to avoid join fan-out."""
    lookup_df = products.groupBy(DIM_PRODUCT.key).agg(F.min(attribute).alias(attribute))
    return lookup_join(orders, lookup_df, [DIM_PRODUCT.key], "left")


def build_order_star(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return orders with a timestamp and a matching customer and product, with dimension attributes.

    Calendar attributes are derived from the order timestamp. This is equivalent to joining the
    time dimension, but avoids a shuffle against a table nearly as large as the fact table.
    """
    dimensions = {
        DIM_CUSTOMER.key: dim_customer(customers),
        DIM_PRODUCT.key: dim_product(products),
    }
    return with_calendar_columns(
        star_join(drop_nulls(fact_orders(orders), [DIM_TIME.key]), dimensions)
    )


def build_conformed_star(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add dimension attributes without dropping or duplicating orders, so totals match Silver.

    Dimensions are deduplicated by key, keeping the first row when sorted by their columns, nulls
    last. `known_customer` and `known_product` flag whether the order matched each dimension.
    """
    dimensions = {}
    for spec, dim_df, flag_col in (
        (DIM_CUSTOMER, customers, "known_customer"),
        (DIM_PRODUCT, products, "known_product"),
    ):
        order_by = [asc_nulls_last(name) for name in spec.columns if name != spec.key]
        dimensions[spec.key] = first_row_per_group(
            dim_df, [spec.key], order_by
        ).withColumn(flag_col, lit(True))
    joined_df = star_join(fact_orders(orders), dimensions, "left")
    return with_calendar_columns(joined_df).fillna(
        False, ["known_customer", "known_product"]
    )
