"""Load the Gold star schema into typed warehouse tables that analysts query by name."""

import logging
import re
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from coldhaul.operators.quality import QualityGateError, dq_max_length
from coldhaul.plans.gold import read_gold
from coldhaul.schemas import DIMENSIONS, FACT_ORDERS, GOLD_TABLES, TableSpec
from coldhaul.session import map_concurrently
from coldhaul.sources import folders

log = logging.getLogger(__name__)

# Table properties that record the primary key and each foreign key's parent table.
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


def reload_warehouse(
    spark: SparkSession, gold_path: str, database: str, location: str | None = None
) -> None:
    """Drop, recreate and load the four warehouse tables in `database`.

    Gold is validated first, so an overlong value raises `QualityGateError` before any table is
    dropped. The check also catches excess trailing spaces, which an insert would silently truncate.
    `location` sets the storage path if the database doesn't exist yet.
    """
    _check_lengths(spark, gold_path)
    recreate_warehouse_tables(spark, database, location)
    load_warehouse(spark, gold_path, database)
    log.info("%s: all tables reloaded from %s", database, gold_path)


def recreate_warehouse_tables(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Drop the fact table, then the dimension tables, and recreate them all.

    Spark's Parquet tables have no constraints, so keys are recorded as table properties. Without
    a metastore, table definitions are lost when the application ends. Any leftover directories are
    reused as table locations and overwritten by the next load.
    """
    if not re.fullmatch(r"\w+(\.\w+)?", database, re.ASCII):
        raise ValueError(f"{database!r} is no valid database name")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(location)}")
    for spec in (FACT_ORDERS, *DIMENSIONS):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{spec.name}")
    database_dir = unquote(spark.catalog.getDatabase(database).locationUri or "")
    for spec in GOLD_TABLES:
        columns_ddl = ", ".join(
            f"{field.name} {field.sql_type}" for field in spec.fields
        )
        key_properties = {PRIMARY_KEY: spec.key}
        key_properties |= {
            f"{FOREIGN_KEY}.{key.column}": key.parent for key in spec.foreign_keys
        }
        properties_ddl = ", ".join(
            f"'{name}' = '{value}'" for name, value in key_properties.items()
        )
        table_dir = f"{database_dir}/{spec.name}"
        existing_dir = (
            table_dir if database_dir and folders.exists(spark, table_dir) else None
        )
        spark.sql(
            f"CREATE TABLE {database}.{spec.name} ({columns_ddl}) "
            f"USING parquet {_location_clause(existing_dir)} TBLPROPERTIES ({properties_ddl})"
        )


def load_warehouse(spark: SparkSession, gold_path: str, database: str) -> None:
    """Bulk-load the dimensions before the fact table to avoid exposing orphaned fact rows."""

    def load_table(spec: TableSpec) -> None:
        read_gold(spark, gold_path, spec).write.insertInto(
            f"{database}.{spec.name}", overwrite=True
        )

    map_concurrently(spark, load_table, DIMENSIONS)
    load_table(FACT_ORDERS)


def export_warehouse(
    spark: SparkSession, gold_path: str, url: str, options: Mapping[str, str]
) -> None:
    """Recreate and load the four tables in an external database, dimensions first.

    `url` and `options` are passed to Spark's JDBC writer; `numPartitions` limits concurrent
    connections. As in `reload_warehouse`, Gold is validated before anything is dropped.
    """
    _check_lengths(spark, gold_path)
    for spec in GOLD_TABLES:
        column_types = ", ".join(
            f"{f.name} {f.sql_type}" for f in spec.fields if f.max_length
        )
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        read_gold(spark, gold_path, spec).write.jdbc(
            url, spec.name, "overwrite", {**options, **type_options}
        )
        log.info("%s: exported", spec.name)


def _check_lengths(spark: SparkSession, gold_path: str) -> None:
    def check_table(spec: TableSpec) -> None:
        rule = dq_max_length(spec)
        if (
            violation_count := read_gold(spark, gold_path, spec)
            .filter(rule.broken)
            .count()
        ):
            raise QualityGateError(spec.name, rule.name, violation_count)

    map_concurrently(spark, check_table, GOLD_TABLES)


def _location_clause(path: str | None) -> str:
    if not path:
        return ""
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
