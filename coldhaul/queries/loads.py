"""Queries over recurring batch loads: branch uploads, catalogue extracts and daily order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldhaul.operators.cleaning import union_all
from coldhaul.operators.history import accepted_snapshots, diff_snapshots
from coldhaul.plans import branch_refresh, order_loads, silver, uploads
from coldhaul.plans.product_history import update_product_history
from coldhaul.queries.dataset import (
    ORDER_LOADS,
    PRODUCT_LOADS,
    UPLOADS,
    Dataset,
    scratch_table,
)
from coldhaul.reports.uploads import file_audit, schema_changes
from coldhaul.schemas import ORDERS, PRODUCTS, SALES_TABLES
from coldhaul.session import create_local_df
from coldhaul.sources.scratch import scratch_folder
from coldhaul.sources.versioned import VersionedTable


def bronze_schema_discover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and catalog the schemas of the uploaded files, by table and load."""
    uploads_df = Dataset(spark, data_dir).wide(UPLOADS)
    return uploads.discover_upload_schemas(uploads_df, scratch_table(spark, "catalog"))


def bronze_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns, dropped columns and type changes for each uploaded load."""
    return schema_changes(bronze_schema_discover(spark, data_dir))


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each uploaded file for missing or extra columns, malformed lines and parse failures."""
    return file_audit(Dataset(spark, data_dir).raw(UPLOADS), SALES_TABLES)


def bronze_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse order uploads with varying schemas into one typed table, flagging malformed lines."""
    return uploads.parse_uploads(Dataset(spark, data_dir).wide(UPLOADS), ORDERS)


def silver_schema_evolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite Silver with each uploaded load and report the columns of each version."""
    uploads_df = Dataset(spark, data_dir).wide(UPLOADS)
    tables = uploads.evolve_upload_schemas(uploads_df, scratch_folder(spark, "silver"))
    return uploads.evolution_report(spark, tables)


def branch_uploads_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, validate and cast the uploads, and report each load's status and stored columns."""
    bronze_path = scratch_folder(spark, "bronze")
    silver_path = scratch_folder(spark, "silver")
    branch_refresh.refresh_uploads(
        Dataset(spark, data_dir).wide(UPLOADS), bronze_path, silver_path
    )
    return branch_refresh.build_refresh_report(spark, silver_path)


def silver_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each valid catalogue extract and return a snapshot as of every extract date."""
    table = scratch_table(spark, PRODUCTS.name)
    snapshots = [create_local_df(spark, [], f"as_of date, version int, {PRODUCTS.ddl}")]
    for load_date in silver.commit_loads(
        Dataset(spark, data_dir).raw(PRODUCT_LOADS), table, PRODUCTS
    ):
        if version := silver.version_as_of(table, load_date):
            metadata_exprs = [
                f"DATE '{load_date}' AS as_of",
                f"{version.number} AS version",
            ]
            snapshots.append(
                table.read(version.number).selectExpr(*metadata_exprs, "*")
            )
    return union_all(snapshots)


def silver_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added or removed between consecutive valid catalogue extracts."""
    extracts_df = Dataset(spark, data_dir).raw(PRODUCT_LOADS)
    return diff_snapshots(accepted_snapshots(extracts_df, PRODUCTS), PRODUCTS.key)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension from all catalogue extracts."""
    history = scratch_table(spark, "product-history")
    update_product_history(Dataset(spark, data_dir).raw(PRODUCT_LOADS), history)
    return history.read()


def orders_merge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily order files into the full extract and return the merged orders."""
    return _merge_loads(Dataset(spark, data_dir)).read()


def gold_incremental_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily totals incrementally and return the restatements from each order file."""
    totals = scratch_table(spark, "daily-totals")
    _merge_loads(Dataset(spark, data_dir), totals)
    revenue_columns = {
        name: col(name).cast("double") for name in ("revenue", "revenue_change")
    }
    return order_loads.get_restatements(totals).withColumns(revenue_columns)


def _merge_loads(data: Dataset, totals: VersionedTable | None = None) -> VersionedTable:
    orders, quarantine = (
        scratch_table(data.spark, name) for name in ("orders", "quarantine")
    )
    order_loads.seed_orders(data.clean(ORDERS), orders)
    order_loads.merge_order_loads(data.raw(ORDER_LOADS), orders, quarantine, totals)
    return orders
