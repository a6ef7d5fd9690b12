"""Pipelines from CSV extracts through Bronze, Silver and Gold to the warehouse."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldhaul.operators.cleaning import union_all
from coldhaul.operators.quality import QualityGateError
from coldhaul.plans import bronze, gold, logistics, refresh, silver, warehouse
from coldhaul.queries.dataset import ORDER_LOADS, Dataset
from coldhaul.reports import warehouse as warehouse_reports
from coldhaul.schemas import (
    CUSTOMERS,
    DIM_TIME,
    GOLD_TABLES,
    LOGISTICS_TABLES,
    ORDERS,
    PRODUCTS,
    SALES_TABLES,
    TableSpec,
)
from coldhaul.session import create_local_df, map_concurrently
from coldhaul.sources import folders
from coldhaul.sources.csv_files import write_csv
from coldhaul.sources.lake import Lake, table_path
from coldhaul.sources.scratch import scratch_folder
from coldhaul.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_SALES_FIELDS = tuple(dict.fromkeys(ORDERS.fields + CUSTOMERS.fields + PRODUCTS.fields))
_SILVER_UNION_SPEC = TableSpec("silver", _SALES_FIELDS)
_STAR_SPEC = TableSpec("star", _SALES_FIELDS + DIM_TIME.fields[1:])


def sales_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from CSV and return the Gold star, or no rows if a quality gate fails."""
    lake = _create_scratch_lake(spark)
    try:
        refresh.refresh_sales(spark, _export_sources(spark, data_dir), lake)
    except QualityGateError as error:
        log.error("refresh stopped: %s", error)
        return create_local_df(spark, [], _STAR_SPEC.ddl)
    return gold.read_gold_star(spark, lake.gold)


def sales_refresh_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh sales, quarantining invalid rows, and count Silver and quarantined rows by reason."""
    lake = replace(
        _create_scratch_lake(spark),
        catalog=None,
        quarantine=scratch_folder(spark, "quarantine"),
    )
    try:
        refresh.refresh_sales(spark, _export_sources(spark, data_dir), lake)
    except QualityGateError as error:
        log.error("refresh stopped: %s", error)
    return silver.promotion_report(spark, lake.silver, lake.quarantine)


def sales_refresh_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill orders from the daily files and return each run's status and Gold metrics."""
    landing_dir = scratch_folder(spark, "order-files")
    loads_df = Dataset(spark, data_dir).raw(ORDER_LOADS)
    write_csv(loads_df.select("carga", *ORDERS.columns), landing_dir, "carga")
    lake = _create_scratch_lake(spark)
    runs = refresh.backfill_orders(
        spark,
        folders.list_daily_folders(spark, landing_dir),
        Lake(lake.bronze, lake.silver, lake.gold),
    )
    return create_local_df(
        spark,
        [(run.run_date, run.landed, run.passed, *run.gold) for run in runs],
        "run_date date, landed boolean, passed boolean, gold_carga date, "
        "fact_rows bigint, time_rows bigint, revenue double",
    )


def logistics_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh logistics from CSV and return each order's final delivery attempt and vehicle."""
    lake = replace(_create_scratch_lake(spark), catalog=None)
    try:
        logistics.refresh_logistics(
            spark, _export_sources(spark, data_dir, LOGISTICS_TABLES), lake
        )
    except QualityGateError as error:
        log.error("refresh stopped: %s", error)
        return create_local_df(spark, [], logistics.FULFILMENT_DDL)
    return logistics.read_fulfilment_star(spark, lake.gold)


def bronze_land_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the three CSV extracts unchanged and return a manifest of the stored columns."""
    lake = _create_scratch_lake(spark)
    sources = _export_sources(spark, data_dir)
    landed = bronze.land_bronze(spark, sources, lake.bronze)
    return bronze.build_bronze_manifest(
        spark, lake.bronze, [name for name in landed if landed[name]]
    )


def bronze_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the three Bronze tables and return the stored catalog."""
    lake = _create_scratch_lake(spark)
    bronze.catalog_bronze(
        spark, lake.bronze, lake.catalog, _export_bronze(spark, data_dir, lake)
    )
    return VersionedTable(spark, lake.catalog).read()


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and clean the Bronze tables and return all Silver rows, tagged by table."""
    lake = _create_scratch_lake(spark)
    table_names = _export_bronze(spark, data_dir, lake)
    try:
        silver.promote_to_silver(spark, lake.bronze, lake.silver)
    except QualityGateError as error:
        log.error("promotion stopped: %s", error)
    tables = {
        name: silver.silver_table(spark, lake.silver, name) for name in table_names
    }
    silver_dfs = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    return _union_tables(spark, silver_dfs, _SILVER_UNION_SPEC)


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension and fact tables from Silver and return all Gold rows, tagged by table."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(spark)

    def write_silver_table(spec: TableSpec) -> None:
        silver.silver_table(spark, lake.silver, spec.name).replace(
            {"extract": data.clean(spec)}
        )

    map_concurrently(spark, write_silver_table, SALES_TABLES)
    gold.build_gold(spark, lake.silver, lake.gold)
    gold_dfs = {
        spec.name: gold.read_gold(spark, lake.gold, spec) for spec in GOLD_TABLES
    }
    return _union_tables(spark, gold_dfs, _STAR_SPEC)


def warehouse_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the warehouse and return its column manifest, or no rows if a value is too long."""
    return _report_on_warehouse(spark, data_dir, warehouse_reports.manifest)


def warehouse_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and report violations of its unenforced primary and foreign keys."""
    return _report_on_warehouse(spark, data_dir, warehouse_reports.key_audit)


def warehouse_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and run the dashboard query for demand by segment, service and weekday."""
    return _report_on_warehouse(spark, data_dir, warehouse_reports.weekly_demand)


def star_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the denormalized dashboard extract of orders with all dimension attributes."""
    star_df = Dataset(spark, data_dir).star()
    return gold.gold_write(star_df, _create_scratch_lake(spark).gold, gold.ORDER_DETAIL)


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake.under(scratch_folder(spark, "lake"))


def _export_sources(
    spark: SparkSession, data_dir: str, specs: Sequence[TableSpec] = SALES_TABLES
) -> dict[str, str]:
    landing_dir = scratch_folder(spark, "extracts")
    sources = {spec.name: f"{landing_dir}/{spec.name}" for spec in specs}
    Dataset(spark, data_dir).export_csv(sources)
    return sources


def _export_bronze(spark: SparkSession, data_dir: str, lake: Lake) -> list[str]:
    paths = {spec.name: table_path(lake.bronze, spec.name) for spec in SALES_TABLES}
    Dataset(spark, data_dir).export_csv(paths)
    return list(paths)


def _report_on_warehouse(
    spark: SparkSession, data_dir: str, report: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Build Gold, load it into a new database and run `report`; return no rows on gate failure."""
    data = Dataset(spark, data_dir)
    lake = _create_scratch_lake(spark)
    gold.write_star({spec: data.clean(spec) for spec in SALES_TABLES}, lake.gold)
    database = f"sales_{uuid.uuid4().hex}"
    location = scratch_folder(spark, "warehouse")
    try:
        warehouse.reload_warehouse(spark, lake.gold, database, location)
    except QualityGateError as error:
        log.error("load failed: %s", error)
        warehouse.recreate_warehouse_tables(spark, database, location)
        return report(spark, database).limit(0)
    return report(spark, database)


def _union_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], layout: TableSpec
) -> DataFrame:
    """Union tables, recording each table's name in `tabla` and null-filling missing columns."""
    empty_df = create_local_df(spark, [], f"tabla string, {layout.ddl}")
    tagged_dfs = [df.withColumn("tabla", lit(name)) for name, df in tables.items()]
    return union_all([empty_df, *tagged_dfs])
