"""Type casting, deduplication and schema alignment for raw data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import StructType

from coldhaul.functions.values import (
    quoted_column,
    finite_or_null,
    parse_as,
    parse_time,
)
from coldhaul.schemas import TEXT, TIME, TableSpec


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating an expensive expression only once per row.

    The optimizer inlines a projected expression into every downstream filter that uses it. It
    can't inline through a generator, so exploding a one-element array prevents re-evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def with_declared_columns(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename columns to match the case in `spec`, and add missing declared columns as nulls."""
    raw_names = {name.lower(): name for name in raw.columns}
    raw = raw.withColumnsRenamed(
        {raw_names[n]: n for n in spec.columns if n in raw_names}
    )
    return raw.withColumns(
        {n: lit(None).cast(TEXT) for n in spec.columns if n not in raw_names}
    )


def normalise_timestamps(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given string columns, if present, as UTC timestamps; invalid values become null."""
    for name in columns:
        if name in raw.columns:
            raw = with_column_evaluated_once(raw, name, parse_time(quoted_column(name)))
    return raw


def apply_types(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast string columns to their declared types; empty or unparseable values become null."""
    raw = with_declared_columns(raw, spec)
    timestamp_cols = [field.name for field in spec.fields if field.kind == TIME]
    casts = {
        f.name: parse_as(col(f.name), f.kind) for f in spec.fields if f.kind != TIME
    }
    casts |= {
        f.name: finite_or_null(col(f.name).try_cast(f.kind))
        for f in spec.fields
        if f.measured
    }
    return normalise_timestamps(raw.withColumns(casts), timestamp_cols)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows. Rows that share a key but differ elsewhere are all kept."""
    return df.distinct()


def clean_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast and deduplicate rows. Casting comes first so that 12.5 and 12.50 compare equal."""
    return dedup_rows(apply_types(raw, spec))


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, allows predicate pushdown."""
    not_null_checks = [
        quoted_column(name).isNotNull() for name in columns or df.columns
    ]
    return df.filter(reduce(lambda left, right: left & right, not_null_checks))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the columns, excluding any that contain a null."""
    return drop_nulls(df.select(*columns), columns).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evolve_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align `df` to the stored schema, filling missing columns with nulls and appending new ones.

    Column names match case-insensitively. A type change raises `TypeError`, since it would break
    downstream readers of the table.
    """
    stored_names = {name.lower(): name for name in stored_schema.names}
    df = df.withColumnsRenamed(
        {name: stored_names.get(name.lower(), name) for name in df.columns}
    )
    incoming_types = {field.name: field.dataType for field in df.schema}
    aligned_cols = []
    for field in stored_schema:
        if field.name not in incoming_types:
            aligned_cols.append(
                lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
            )
        elif incoming_types[field.name].simpleString() == field.dataType.simpleString():
            aligned_cols.append(quoted_column(field.name))
        else:
            raise TypeError(
                f"column {field.name} is stored as {field.dataType.simpleString()} "
                f"but arrives as {incoming_types[field.name].simpleString()}"
            )
    return df.select(
        *aligned_cols,
        *(
            quoted_column(name)
            for name in incoming_types
            if name not in stored_schema.names
        ),
    )
