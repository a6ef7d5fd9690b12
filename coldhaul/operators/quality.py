"""Data quality rules for raw string columns, applied as a report, quality gate or quarantine."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    inline,
    length,
    lit,
    struct,
    trim,
    upper,
    when,
)

from coldhaul.functions.values import (
    quoted_column,
    null_to_zero,
    parse_as,
    parse_number,
)
from coldhaul.operators.cleaning import (
    dedup_rows,
    distinct_values,
    drop_nulls,
    with_declared_columns,
)
from coldhaul.operators.joins import lookup_join
from coldhaul.schemas import Field, TableSpec

EMPTY = "empty"
MISSING_COLUMN = "missing_column"
TYPE_CONFLICT = "type_conflict"


class Rule(NamedTuple):
    """A row-level rule. `broken` is true for rows that violate it."""

    name: str
    broken: Column


class QualityGateError(ValueError):
    """Raised when a table fails the quality gate and must not be written."""

    def __init__(self, table: str, rule: str, count: int):
        super().__init__(f"table {table} fails rule {rule} with {count} rows")
        self.table = table
        self.rule = rule
        self.count = count


def dq_null_key(key: str) -> Rule:
    return Rule("null_key", col(key).isNull() | (col(key) == ""))


def dq_positive(column: str) -> Rule:
    """Flag zero and negative amounts. Missing amounts are allowed."""
    return Rule("nonpositive_amount", parse_number(col(column)) <= 0)


def dq_numeric(column: str) -> Rule:
    """Flag non-empty values that are not numeric, since casting would silently null them."""
    return Rule("text_amount", (col(column) != "") & parse_number(col(column)).isNull())


def dq_max_length(spec: TableSpec) -> Rule:
    return _combine_rules(
        [Rule("too_long", _exceeds_max_length(field)) for field in spec.fields]
    )


def dq_stored_types(column_types: Mapping[str, str]) -> Rule:
    """Flag non-empty values that can't be parsed as their column's stored type."""
    violation = lit(False)
    for name, dtype in column_types.items():
        violation |= (quoted_column(name) != "") & parse_as(
            quoted_column(name), dtype
        ).isNull()
    return Rule(TYPE_CONFLICT, violation)


def gate_rules(spec: TableSpec) -> list[Rule]:
    """Return the quality gate rules for a table spec, in evaluation order."""
    rules = [dq_null_key(spec.key)] if spec.key else []
    amounts = [field.name for field in spec.fields if field.positive]
    if amounts:
        rules += [
            _combine_rules([rule(name) for name in amounts])
            for rule in (dq_positive, dq_numeric)
        ]
    return rules


def find_missing_columns(columns: Sequence[str], spec: TableSpec) -> list[str]:
    """Return the quality gate's required columns that are not in `columns`, ignoring case."""
    required = [
        field.name for field in spec.fields if field.positive or field.name == spec.key
    ]
    return [name for name in required if name not in map(str.lower, columns)]


def quarantine_rules(spec: TableSpec) -> list[Rule]:
    """Return the gate rules plus a length check for values that would fail the warehouse load."""
    return [*gate_rules(spec), dq_max_length(spec)]


def dq_count_violations(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `row_count` and each rule's violation count in a single pass."""
    violations = [count_if(rule.broken).alias(rule.name) for rule in rules]
    return df.groupBy(*group_cols).agg(F.count("*").alias("row_count"), *violations)


def dq_evaluate_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_rule` and `passed` to the result of `dq_count_violations`.

    The empty-table check takes precedence over all rules.
    """
    failed_rule = when(col("row_count") == 0, EMPTY)
    for rule in rules:
        failed_rule = failed_rule.when(col(rule.name) > 0, rule.name)
    return counts.withColumns(
        {"failed_rule": failed_rule, "passed": failed_rule.isNull()}
    )


def dq_gate(df: DataFrame, table: str, rules: Sequence[Rule]) -> None:
    """Raise `QualityGateError` for an empty table or the first violated rule.

    Duplicates can't change the outcome, so the check is a single scan without deduplication. On
    failure, only the violating rows are deduplicated, to get the count reported in the error.
    """
    failed_rule = (
        dq_evaluate_counts(dq_count_violations(df, rules), rules).first().failed_rule
    )
    if failed_rule == EMPTY:
        raise QualityGateError(table, EMPTY, 0)
    if failed_rule:
        raise QualityGateError(
            table, failed_rule, dedup_rows(df.filter(dict(rules)[failed_rule])).count()
        )


def validate_loads(loads: DataFrame, rules: Sequence[Rule]) -> dict[date, str | None]:
    """Map each `carga` to its first failed rule or None, oldest first, in a single scan."""
    results = dq_evaluate_counts(dq_count_violations(loads, rules, ["carga"]), rules)
    return dict(sorted(results.select("carga", "failed_rule").collect()))


def dq_quarantine(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split into valid and quarantined rows; the latter list their violated rules in `reasons`."""
    reasons = concat_ws(",", *(when(rule.broken, rule.name) for rule in rules))
    return df.filter(reasons == ""), df.filter(reasons != "").withColumn(
        "reasons", reasons
    )


def dq_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Report keys with multiple distinct rows, and the columns in which those rows differ."""
    attributes = [name for name in df.columns if name != key]
    differing_cols = []
    for name in attributes:
        partly_null = F.count(name).between(1, F.count("*") - 1)
        differing_cols.append(when(partly_null | (F.min(name) != F.max(name)), name))
    return (
        drop_nulls(df, [key])
        .groupBy(key, *attributes)
        .agg(F.count("*").alias("_copies"))
        .groupBy(col(key).alias("key_value"))
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count("*").alias("versions"),
            concat_ws(",", *differing_cols).alias("differing_columns"),
        )
        .filter("versions > 1")
    )


def dq_foreign_key(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Report non-empty foreign keys with no parent row, joining only each side's distinct keys."""
    child_keys = child.filter(col(key).cast("string") != "").groupBy(key).count()
    orphans = child_keys.join(distinct_values(parent, [key]), key, "left_anti")
    return orphans.toDF("key_value", "child_rows")


def dq_key_repairs(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Suggest a parent key for each orphan key reported by `dq_foreign_key`.

    `candidates` counts the parent keys that match ignoring case and surrounding spaces.
    `repaired_key` is null unless there is exactly one.
    """
    parent_keys = (
        distinct_values(parent, [key])
        .groupBy(upper(trim(key)).alias("_spelling"))
        .agg(F.count("*").alias("candidates"), F.min(key).alias("repaired_key"))
        .withColumn("repaired_key", when(col("candidates") == 1, col("repaired_key")))
    )
    orphans = dq_foreign_key(child, parent, key)
    normalized = orphans.withColumn("_spelling", upper(trim("key_value")))
    return (
        lookup_join(normalized, parent_keys, ["_spelling"], "left")
        .drop("_spelling")
        .fillna(0)
    )


def dq_contract(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count type and length violations for each column in the table spec.

    A declared column that is absent from the table fails, with all its values reported missing.
    """
    checks = []
    for field in spec.fields:
        value = col(field.name)
        wrong_type = count_if((value != "") & parse_as(value, field.kind).isNull())
        too_long = count_if(_exceeds_max_length(field))
        checks.append(
            struct(
                lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                count_if(value.isNull() | (value == "")).alias("missing"),
                wrong_type.alias("wrong_type"),
                too_long.alias("too_long"),
                null_to_zero(F.max(length(value))).alias("max_length"),
                (lit(field.name in raw.columns) & (wrong_type + too_long == 0)).alias(
                    "passed"
                ),
            )
        )
    report = with_declared_columns(raw, spec).agg(array(*checks).alias("checks"))
    return report.select(inline("checks"))


def _exceeds_max_length(field: Field) -> Column:
    return length(field.name) > field.max_length if field.max_length else lit(False)


def _combine_rules(rules: Sequence[Rule]) -> Rule:
    """Combine rules with the same name into one that is violated if any of them is."""
    violation = rules[0].broken
    for rule in rules[1:]:
        violation |= rule.broken
    return Rule(rules[0].name, violation)
