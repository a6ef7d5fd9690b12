"""Gold layer: the star schema stored as plain Parquet that any warehouse or dashboard can load."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coldhaul.operators import star
from coldhaul.plans.silver import read_silver
from coldhaul.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_TIME,
    DIMENSIONS,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    SALES_TABLES,
    TableSpec,
)
from coldhaul.session import map_concurrently
from coldhaul.sources.lake import table_path

log = logging.getLogger(__name__)

ORDER_DETAIL = "detalle_pedidos"

# Maps each Gold table to its Silver source table and transformation.
_STAR_MODEL = {
    DIM_CUSTOMER: (CUSTOMERS, star.dim_customer),
    DIM_PRODUCT: (PRODUCTS, star.dim_product),
    DIM_TIME: (ORDERS, star.dim_time),
    FACT_ORDERS: (ORDERS, star.fact_orders),
}


def gold_write(df: DataFrame, gold: str, table: str) -> DataFrame:
    """Overwrite a Gold table and read it back. Gold can always be rebuilt from Silver."""
    path = table_path(gold, table)
    df.write.parquet(path, mode="overwrite")
    log.info("%s: Gold overwritten", table)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_gold(spark: SparkSession, gold: str, spec: TableSpec) -> DataFrame:
    """Read a Gold table using its declared schema."""
    return spark.read.schema(spec.ddl).parquet(table_path(gold, spec.name))


def build_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    sources: Sequence[TableSpec] = SALES_TABLES,
) -> None:
    """Rebuild the Gold tables derived from the given Silver tables (all four by default)."""
    silver_dfs = map_concurrently(
        spark, lambda spec: read_silver(spark, silver, spec.name), sources
    )
    write_star(dict(zip(sources, silver_dfs)), gold)


def write_star(cleaned_dfs: Mapping[TableSpec, DataFrame], gold: str) -> None:
    """Overwrite the Gold tables derived from the given cleaned sales tables."""
    tables = {
        target.name: transform(cleaned_dfs[source])
        for target, (source, transform) in _STAR_MODEL.items()
        if source in cleaned_dfs
    }
    spark = next(iter(cleaned_dfs.values())).sparkSession
    map_concurrently(spark, lambda name: gold_write(tables[name], gold, name), tables)


def read_gold_star(spark: SparkSession, gold: str, how: str = "left") -> DataFrame:
    """Read the Gold order fact table joined to its dimensions."""
    dimensions = {spec.key: read_gold(spark, gold, spec) for spec in DIMENSIONS}
    return star.star_join(read_gold(spark, gold, FACT_ORDERS), dimensions, how)
