"""The daily logistics refresh: delivery and telemetry CSV files to Bronze, Silver and Gold."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldhaul.operators.fulfilment import dim_vehicle, fact_deliveries
from coldhaul.operators.joins import lookup_join
from coldhaul.plans.bronze import land_bronze
from coldhaul.plans.gold import gold_write
from coldhaul.plans.silver import promote_to_silver, read_silver
from coldhaul.schemas import LOGISTICS_TABLES
from coldhaul.session import map_concurrently
from coldhaul.sources.lake import Lake, table_path

FACT_DELIVERIES = "fact_entregas"
DIM_VEHICLE = "dim_vehiculo"
FULFILMENT_DDL = (
    "id_pedido string, attempts bigint, promised timestamp_ntz, hora_real timestamp_ntz, "
    "zona string, conductor string, vehiculo string, readings bigint, alerts bigint, "
    "last_seen timestamp_ntz"
)


def refresh_logistics(
    spark: SparkSession,
    sources: Mapping[str, str],
    lake: Lake,
    load_date: date | None = None,
) -> None:
    """Land the sources (table name to CSV path), and rebuild Silver and the two Gold tables.

    Unparseable timestamps and measures become null. An empty table or a malformed line raises
    `QualityGateError` before Gold is modified. The job is safe to rerun after an interruption.
    """
    land_bronze(spark, sources, lake.bronze)
    promote_to_silver(
        spark,
        lake.bronze,
        lake.silver,
        LOGISTICS_TABLES,
        load_date,
        lake.quarantine,
        lake.catalog,
    )
    deliveries, telemetry = (
        read_silver(spark, lake.silver, spec.name) for spec in LOGISTICS_TABLES
    )
    tables = {
        FACT_DELIVERIES: fact_deliveries(deliveries),
        DIM_VEHICLE: dim_vehicle(deliveries, telemetry),
    }
    map_concurrently(
        spark, lambda name: gold_write(tables[name], lake.gold, name), tables
    )


def read_fulfilment_star(spark: SparkSession, gold: str) -> DataFrame:
    """Read the delivery fact table joined to the vehicle that closed each order."""
    fact = spark.read.parquet(table_path(gold, FACT_DELIVERIES))
    vehicles = spark.read.parquet(table_path(gold, DIM_VEHICLE))
    return lookup_join(fact, vehicles, ["vehiculo"], "left")
