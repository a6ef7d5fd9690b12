"""Silver layer: validated, typed and deduplicated tables with full version history."""

import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    to_json,
    when,
)

from coldhaul.functions.values import quoted_column, parse_as
from coldhaul.operators.cleaning import (
    clean_rows,
    evolve_schema,
    union_all,
    with_declared_columns,
)
from coldhaul.operators.profiling import (
    INFERRED_TYPE_MAP,
    infer_schema_expr,
    infer_schema,
)
from coldhaul.operators.quality import (
    EMPTY,
    MISSING_COLUMN,
    QualityGateError,
    Rule,
    dq_gate,
    dq_quarantine,
    dq_stored_types,
    gate_rules,
    validate_loads,
    find_missing_columns,
    quarantine_rules,
)
from coldhaul.plans.bronze import read_bronze
from coldhaul.schemas import SALES_TABLES, TableSpec
from coldhaul.session import create_local_df, map_concurrently, get_observed_metrics
from coldhaul.sources.csv_files import MALFORMED_COLUMN
from coldhaul.sources.lake import CATALOG_DDL, upsert_catalog_schemas, table_path
from coldhaul.sources.scratch import materialize
from coldhaul.sources.versioned import REPLACE, Version, VersionedTable

log = logging.getLogger(__name__)


class _StagedSilverVersion(NamedTuple):
    """An uncommitted Silver version, with any gate error and the inferred Bronze columns."""

    table: VersionedTable
    staged: list[Version]
    error: QualityGateError | None
    columns: list[tuple]


def silver_table(
    spark: SparkSession, silver_path: str, table_name: str
) -> VersionedTable:
    return VersionedTable(spark, table_path(silver_path, table_name))


def read_silver(spark: SparkSession, silver_path: str, table_name: str) -> DataFrame:
    """Read the current version of a Silver table."""
    return silver_table(spark, silver_path, table_name).read()


def silver_write(
    table: VersionedTable, loads: Mapping[date, DataFrame]
) -> list[Version]:
    """Commit each load in order as a full overwrite, with additive schema evolution."""
    return table.replace(_evolve_load_schemas(table, loads))


def version_as_of(table: VersionedTable, as_of: date) -> Version | None:
    """Return the last version of the latest load on or before `as_of`, if any."""
    candidates = [
        version for version in table.versions() if version.label <= as_of.isoformat()
    ]
    return max(
        candidates, key=lambda version: (version.label, version.number), default=None
    )


def read_silver_as_of(table: VersionedTable, as_of: date) -> DataFrame:
    """Read the table as of a date. To read by version number, use `table.read(version)`."""
    version = version_as_of(table, as_of)
    if version is None:
        raise LookupError(f"{table.path} has no version on or before {as_of}")
    return table.read(version.number)


def promote_to_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    specs: Sequence[TableSpec] = SALES_TABLES,
    load_date: date | None = None,
    quarantine_path: str | None = None,
    catalog_path: str | None = None,
) -> None:
    """Validate, cast and deduplicate each Bronze table, and overwrite its Silver table.

    Bronze is parsed once: quality metrics, and catalog types if `catalog_path` is set, are
    collected during the Silver write, and the version is committed only if the quality gate passes.
    Only a column that is neither declared nor already stored needs an extra pass to infer its type.
    Later values must conform to that type.

    The first table to fail its gate raises `QualityGateError`, and only the tables listed before
    it are committed. Versions are labeled with `load_date`, which defaults to today in UTC.

    If `quarantine_path` is set, invalid rows are written there with their failure reasons, as a
    version with the same date, and a table fails the row checks only if no valid rows remain.
    """
    version_date = load_date or datetime.now(timezone.utc).date()
    candidates = map_concurrently(
        spark,
        lambda spec: _stage_silver_version(
            spark,
            spec,
            version_date,
            bronze_path,
            silver_path,
            quarantine_path,
            bool(catalog_path),
        ),
        specs,
    )
    if catalog_rows := [
        column for candidate in candidates for column in candidate.columns
    ]:
        catalog_df = create_local_df(spark, catalog_rows, CATALOG_DDL).coalesce(1)
        upsert_catalog_schemas(VersionedTable(spark, catalog_path), catalog_df)
    for spec, candidate in zip(specs, candidates):
        if candidate.error:
            raise candidate.error
        candidate.table.mark(candidate.staged)
        log.info("%s: Silver replaced with the load of %s", spec.name, version_date)


def promotion_report(
    spark: SparkSession,
    silver_path: str,
    quarantine_path: str,
    specs: Sequence[TableSpec] = SALES_TABLES,
) -> DataFrame:
    """Count current Silver and quarantined rows by table and `reasons` (null for Silver)."""
    dfs = [create_local_df(spark, [], "tabla string, reasons string")]
    for layer_path, reasons in (
        (silver_path, lit(None)),
        (quarantine_path, col("reasons")),
    ):
        for spec in specs:
            if (table := silver_table(spark, layer_path, spec.name)).exists():
                df = table.read().select(lit(spec.name), reasons)
                dfs.append(df.toDF("tabla", "reasons"))
    return union_all(dfs).groupBy("tabla", "reasons").agg(count("*").alias("row_count"))


def commit_loads(
    loads_df: DataFrame, table: VersionedTable, spec: TableSpec
) -> dict[date, bool]:
    """Commit each valid full extract (`carga`) as a Silver version, oldest first.

    Already committed loads are skipped. Returns whether each load passed the quality gate.
    """
    failed_rule_by_date = validate_loads(loads_df, gate_rules(spec))
    for day, rule in failed_rule_by_date.items():
        if rule:
            log.warning(
                "%s: the load of %s fails rule %s, skipped", spec.name, day, rule
            )
    committed_labels = table.labels()
    pending_dates = [
        day
        for day, rule in failed_rule_by_date.items()
        if not rule and day.isoformat() not in committed_labels
    ]
    cleaned_df = materialize(
        clean_rows(loads_df.filter(col("carga").isin(pending_dates)), spec), "carga"
    )
    silver_write(
        table,
        {
            day: cleaned_df.filter(cleaned_df.carga == day).drop("carga")
            for day in pending_dates
        },
    )
    return {day: rule is None for day, rule in failed_rule_by_date.items()}


def _stage_silver_version(
    spark: SparkSession,
    spec: TableSpec,
    load_date: date,
    bronze_path: str,
    silver_path: str,
    quarantine_path: str | None,
    discover_schema: bool,
) -> _StagedSilverVersion:
    table = silver_table(spark, silver_path, spec.name)
    raw_df = read_bronze(spark, bronze_path, spec.name, mark_malformed=True)
    if raw_df is None:
        return _StagedSilverVersion(
            table, [], QualityGateError(spec.name, EMPTY, 0), []
        )
    if missing_columns := find_missing_columns(raw_df.columns, spec):
        log.error("%s: the header lacks %s", spec.name, ", ".join(missing_columns))
        return _StagedSilverVersion(
            table, [], QualityGateError(spec.name, MISSING_COLUMN, raw_df.count()), []
        )

    malformed_rule = Rule(MALFORMED_COLUMN, isnotnull(MALFORMED_COLUMN))
    rules = [
        malformed_rule,
        *(quarantine_rules(spec) if quarantine_path else gate_rules(spec)),
    ]
    column_names = raw_df.drop(MALFORMED_COLUMN).columns
    extra_types = _resolve_column_types(
        raw_df,
        [name for name in column_names if name.lower() not in spec.columns],
        table,
    )
    rules.append(dq_stored_types(extra_types))
    is_valid = coalesce(*(when(rule.broken, False) for rule in rules), lit(True))
    metrics = [count("*").alias("rows"), count_if(is_valid).alias("sound")]
    if discover_schema:
        metrics.append(to_json(infer_schema_expr(column_names)).alias("columns"))

    raw_df = with_declared_columns(raw_df, spec)
    observation = Observation()
    observed_df = raw_df.observe(observation, *metrics)
    if quarantine_path:
        (raw_df, invalid_df), observed_df = dq_quarantine(
            raw_df, rules
        ), observed_df.filter(is_valid)
        silver_write(
            silver_table(spark, quarantine_path, spec.name), {load_date: invalid_df}
        )
    typed_df = observed_df.withColumns(
        {name: parse_as(quoted_column(name), extra_types[name]) for name in extra_types}
    )
    staged = table.stage(
        REPLACE,
        _evolve_load_schemas(
            table, {load_date: clean_rows(typed_df.drop(MALFORMED_COLUMN), spec)}
        ),
    )

    stats = get_observed_metrics(observation)
    catalog_rows = [
        (spec.name, *column.values())
        for column in json.loads(stats.get("columns", "[]"))
    ]
    if not stats.get("sound") or (
        stats["sound"] < stats["rows"] and not quarantine_path
    ):
        # Rescan only if the metrics suggest a failure, to get the rule and an exact row count.
        try:
            dq_gate(raw_df, spec.name, rules)
        except QualityGateError as error:
            return _StagedSilverVersion(table, staged, error, catalog_rows)
    return _StagedSilverVersion(table, staged, None, catalog_rows)


def _resolve_column_types(
    raw_df: DataFrame, column_names: Sequence[str], table: VersionedTable
) -> dict[str, str]:
    """Return each column's stored type, or infer the narrowest type that fits all its values."""
    stored_dtypes = table.read().dtypes if column_names and table.exists() else []
    column_types = {name.lower(): dtype for name, dtype in stored_dtypes}
    if new_columns := [
        quoted_column(name) for name in column_names if name.lower() not in column_types
    ]:
        for column in infer_schema(
            raw_df.filter(isnull(MALFORMED_COLUMN)).select(*new_columns)
        ).collect():
            column_types[column.column_name.lower()] = INFERRED_TYPE_MAP[
                column.data_type
            ]
    return {name: column_types[name.lower()] for name in column_names}


def _evolve_load_schemas(
    table: VersionedTable, loads: Mapping[date, DataFrame]
) -> dict[str, DataFrame]:
    schema = table.read().schema if table.exists() else None
    evolved_loads = {}
    for load_date, df in loads.items():
        evolved_df = df if schema is None else evolve_schema(df, schema)
        evolved_loads[load_date.isoformat()] = evolved_df
        schema = evolved_df.schema
    return evolved_loads
