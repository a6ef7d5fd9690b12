"""Ingest branch uploads with varying schemas into Bronze, then validate and promote them to Silver.

Header names are normalized to lowercase. Columns added by a branch are inferred as the narrowest
type that fits their values, and that type is fixed for later loads.
"""

import logging
import uuid
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    transform,
)
from pyspark.sql.types import StructType

from coldhaul.functions.values import quoted_column, parse_as
from coldhaul.operators.cleaning import clean_rows, union_all
from coldhaul.operators.profiling import (
    INFERRED_TYPE_MAP,
    summarize_columns,
    infer_schema_expr,
)
from coldhaul.operators.quality import (
    EMPTY,
    MISSING_COLUMN,
    TYPE_CONFLICT,
    gate_rules,
    find_missing_columns,
)
from coldhaul.operators.uploads import (
    get_cell_by_name,
    parse_data_lines,
    header_columns,
)
from coldhaul.plans.silver import read_silver_as_of, silver_table, silver_write
from coldhaul.schemas import SALES_TABLES, TEXT, TableSpec
from coldhaul.session import create_local_df, map_concurrently
from coldhaul.sources.lake import table_path
from coldhaul.sources.scratch import materialize
from coldhaul.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PASSED, BAD_AMOUNT = "passed", "bad_amount"
REPORT_DDL = (
    "tabla string, carga date, column_name string, outcome string, data_type string, "
    "row_count bigint, filled bigint, distinct_values bigint"
)


class _SilverTarget(NamedTuple):
    """A Silver table and its audit log, which records the `outcome` of each load (`carga`)."""

    table: VersionedTable
    outcomes: VersionedTable


def refresh_uploads(uploads: DataFrame, bronze: str, silver: str) -> None:
    """Land new files unchanged, then validate each table's new loads in order and write valid ones.

    Malformed lines are skipped and can be audited with `malformed_lines`. A failed load is logged
    and leaves the table unchanged, without blocking later loads or other tables. Each load's
    outcome is recorded once, so the job is safe to rerun after an interruption.
    """
    spark = uploads.sparkSession
    bronze_table = bronze_uploads_table(spark, bronze)
    new_files = (
        uploads.join(bronze_table.read(), "id_archivo", "left_anti")
        if bronze_table.exists()
        else uploads
    )
    bronze_table.append({uuid.uuid4().hex: new_files})
    map_concurrently(
        spark,
        lambda spec: _refresh_table(
            bronze_table.read().filter(col("tabla") == spec.name), spec, silver
        ),
        SALES_TABLES,
    )


def bronze_uploads_table(spark: SparkSession, bronze: str) -> VersionedTable:
    """Return the Bronze table that stores the full content of every uploaded file."""
    return VersionedTable(spark, table_path(bronze, "archivos"))


def malformed_lines(spark: SparkSession, bronze: str) -> DataFrame:
    """Return each Bronze `line` with invalid quoting or the wrong cell count, with file metadata."""
    lines = parse_data_lines(bronze_uploads_table(spark, bronze).read())
    return lines.filter("cells IS NULL").drop("header", "cells")


def build_refresh_report(spark: SparkSession, silver: str) -> DataFrame:
    """Report each load's outcome, with every Silver column's type and completeness as of that load."""
    type_names = {dtype: name for name, dtype in INFERRED_TYPE_MAP.items()}

    def profile_loads(spec: TableSpec) -> list[DataFrame]:
        table, outcomes = _get_target(spark, silver, spec)
        reports = []
        for load_date, outcome in (
            outcomes.read().collect() if outcomes.exists() else []
        ):
            snapshot_df = read_silver_as_of(table, load_date)
            types = lit([type_names[dtype] for _, dtype in snapshot_df.dtypes])
            metadata_cols = {
                "tabla": lit(spec.name),
                "carga": lit(load_date),
                "outcome": lit(outcome),
            }
            metadata_cols["data_type"] = get(types, col("position") - 1)
            reports.append(summarize_columns(snapshot_df).withColumns(metadata_cols))
        return reports

    empty_report = create_local_df(spark, [], REPORT_DDL)
    reports = sum(map_concurrently(spark, profile_loads, SALES_TABLES), [])
    return union_all([empty_report, *reports]).select(*empty_report.columns)


def _get_target(spark: SparkSession, silver: str, spec: TableSpec) -> _SilverTarget:
    table_names = spec.name, f"{spec.name}_outcomes"
    return _SilverTarget(*(silver_table(spark, silver, name) for name in table_names))


def _refresh_table(files: DataFrame, spec: TableSpec, silver: str) -> None:
    spark = files.sparkSession
    table, outcomes = _get_target(spark, silver, spec)
    if not table.exists():
        silver_write(table, {date.min: create_local_df(spark, [], spec.ddl)})
    load_dates = sorted(
        load_date for (load_date,) in files.select("carga").distinct().collect()
    )
    pending_dates = [
        load_date
        for load_date in load_dates
        if load_date.isoformat() not in outcomes.labels()
    ]
    pending_files = files.filter(col("carga").isin(pending_dates))
    lowercase_header = transform("header", lambda name: lower(name)).alias("header")
    headers, lines = map_concurrently(
        spark,
        lambda df: materialize(df, "carga"),
        [
            header_columns(pending_files)
            .select("carga", lower("column_name").alias("name"))
            .distinct(),
            parse_data_lines(pending_files)
            .filter("cells IS NOT NULL")
            .select("carga", lowercase_header, "cells"),
        ],
    )

    for load_date in pending_dates:
        column_names = sorted(
            row.name for row in headers.filter(col("carga") == load_date).collect()
        )
        cells = [
            get_cell_by_name(lit(c)).alias(c)
            for c in dict.fromkeys(spec.columns + column_names)
        ]
        raw_df = lines.filter(col("carga") == load_date).select(*cells)
        outcome, inferred_types = _validate_load(
            raw_df, column_names, spec, table.read().schema
        )
        if outcome != PASSED:
            log.error("%s: the load of %s fails rule %s", spec.name, load_date, outcome)
        elif load_date.isoformat() not in table.labels():
            typed_df = raw_df.withColumns(
                {
                    c: parse_as(quoted_column(c), inferred_types[c])
                    for c in inferred_types
                }
            )
            silver_write(table, {load_date: clean_rows(typed_df, spec)})
        outcome_df = create_local_df(
            spark, [(load_date, outcome)], "carga date, outcome string"
        )
        outcomes.append({load_date.isoformat(): outcome_df})


def _validate_load(
    raw_df: DataFrame, headers: list[str], spec: TableSpec, existing_schema: StructType
) -> tuple[str, dict[str, str]]:
    """Validate a load in one pass, returning its outcome and the types of its undeclared columns."""
    rules = gate_rules(spec)
    extra_cols = raw_df.columns[len(spec.columns) :]
    row_count, violation_counts, inferred_schema, non_null_counts = raw_df.agg(
        count("*"),
        array(*(count_if(rule.broken) for rule in rules)),
        infer_schema_expr(extra_cols),
        array(*(count(quoted_column(name)) for name in extra_cols)),
    ).first()
    existing_types = {
        field.name: field.dataType.simpleString() for field in existing_schema
    }
    inferred_types = {
        name: (
            INFERRED_TYPE_MAP[column.data_type]
            if non_null_count
            else existing_types.get(name, TEXT)
        )
        for name, column, non_null_count in zip(
            extra_cols, inferred_schema, non_null_counts
        )
    }
    key_rule = rules[0]
    null_key_count = violation_counts[0]
    bad_amount_count = sum(violation_counts[1:])
    failures = {
        EMPTY: not row_count,
        MISSING_COLUMN: find_missing_columns(headers, spec),
        key_rule.name: null_key_count,
        BAD_AMOUNT: bad_amount_count,
        TYPE_CONFLICT: any(
            existing_types.get(name, dtype) != dtype
            for name, dtype in inferred_types.items()
        ),
    }
    return (
        next((rule for rule, failed in failures.items() if failed), PASSED),
        inferred_types,
    )
