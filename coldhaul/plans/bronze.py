"""Land raw extracts in Bronze, profile them and infer their schemas."""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldhaul.operators.cleaning import union_all
from coldhaul.operators.profiling import summarize_columns, infer_schema
from coldhaul.session import map_concurrently
from coldhaul.sources import folders
from coldhaul.sources.csv_files import (
    MALFORMED_COLUMN,
    CsvText,
    csv_columns,
    consume_csv_records,
    read_csv_records,
    write_csv_records,
)
from coldhaul.sources.lake import upsert_catalog_schemas, table_path
from coldhaul.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def land_bronze(
    spark: SparkSession, sources: Mapping[str, str], bronze: str
) -> dict[str, bool]:
    """Overwrite each Bronze table with its source CSV, leaving the header and records unchanged.

    Ragged rows and irregular headers are preserved. Data is fully staged before being moved into
    place, so a failed load leaves the previous copy intact. Replaced copies go to `_replaced`.
    Missing sources are logged and skipped. Returns whether each table was landed.
    """
    if not bronze:
        raise ValueError("a Bronze location is required")
    for table, source in sources.items():
        if folders.paths_overlap(spark, source, table_path(bronze, table)):
            raise ValueError(
                f"landing {table} in {bronze} would overwrite its source {source}"
            )

    def replace_table(table: str, csv_text: CsvText) -> None:
        table_dir = table_path(bronze, table)
        backup_dir = _backup_path(bronze, table)
        staging_dir = f"{table_path(f'{bronze}/_landing', table)}/{uuid.uuid4().hex}"
        write_csv_records(csv_text, staging_dir)
        if folders.exists(spark, table_dir):
            backup_version = (
                max(map(int, folders.entry_names(spark, backup_dir)), default=0) + 1
            )
            folders.move(spark, table_dir, f"{backup_dir}/{backup_version:08d}")
        folders.move(spark, staging_dir, table_dir)

    def land_table(table: str) -> bool:
        source = sources[table]
        if not consume_csv_records(
            spark, source, lambda csv_text: replace_table(table, csv_text)
        ):
            log.warning("%s: no source at %s, skipped", table, source)
            return False
        log.info("%s: landed from %s", table, source)
        return True

    return dict(zip(sources, map_concurrently(spark, land_table, sources)))


def read_bronze(
    spark: SparkSession, bronze: str, table: str, mark_malformed: bool = False
) -> DataFrame | None:
    """Read all files of a Bronze table as string columns, or return None if it was never landed.

    Declared types are applied downstream. Malformed records are parsed on a best-effort basis;
    with `mark_malformed`, their raw text is included in `MALFORMED_COLUMN`.
    """
    table_dir = table_path(bronze, table)
    backup_dir = _backup_path(bronze, table)
    if not folders.exists(spark, table_dir) and (
        backups := folders.entry_names(spark, backup_dir)
    ):
        # A load was interrupted between its two moves, so fall back to the latest backup.
        table_dir = f"{backup_dir}/{backups[-1]}"
    csv_text = read_csv_records(spark, table_dir)
    if csv_text is None:
        return None
    return (
        csv_columns(csv_text)
        if mark_malformed
        else csv_columns(csv_text).drop(MALFORMED_COLUMN)
    )


def build_bronze_manifest(
    spark: SparkSession, bronze: str, tables: Sequence[str]
) -> DataFrame:
    """Profile Bronze data by table and column for reconciliation against the sources."""

    def profile_table(table: str) -> DataFrame:
        summary = summarize_columns(read_bronze(spark, bronze, table))
        return summary.select(lit(table).alias("tabla"), "*")

    return union_all(map_concurrently(spark, profile_table, tables))


def catalog_bronze(
    spark: SparkSession, bronze: str, catalog: str, tables: Sequence[str]
) -> None:
    """Upsert the inferred schema of each landed table into the catalog."""
    bronze_dfs = map_concurrently(
        spark, lambda table: read_bronze(spark, bronze, table), tables
    )
    inferred_schemas = [
        infer_schema(df).withColumn("tabla", lit(table))
        for table, df in zip(tables, bronze_dfs)
        if df is not None
    ]
    if inferred_schemas:
        upsert_catalog_schemas(
            VersionedTable(spark, catalog), union_all(inferred_schemas)
        )


def _backup_path(bronze: str, table: str) -> str:
    return table_path(f"{bronze}/_replaced", table)
