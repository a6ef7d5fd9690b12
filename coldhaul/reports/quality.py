"""Data quality reports on the raw tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hour,
    isnotnull,
    lit,
    struct,
    when,
)

from coldhaul.functions.clock import start_of_month
from coldhaul.functions.values import blank_to_null, null_to_zero
from coldhaul.operators import quality
from coldhaul.operators.calendar_days import fill_missing_days
from coldhaul.operators.cleaning import apply_types, dedup_rows, union_all
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.profiling import unpivot_to_cells
from coldhaul.schemas import CUSTOMERS, ORDERS, PRODUCTS, TableSpec

# Inclusive lower bounds of the amount buckets.
AMOUNT_BUCKETS = (0, 10, 20, 50, 100, 200, 500, 1000, 10_000)


def gate_by_load(order_loads: DataFrame) -> DataFrame:
    """Return violation counts and the quality gate result for each deduplicated daily load.

    A day without a file is treated as an empty load.
    """
    rules = quality.gate_rules(ORDERS)
    normalized_cols = [blank_to_null(col(name)).alias(name) for name in ORDERS.columns]
    counts = quality.dq_count_violations(
        dedup_rows(order_loads.select("carga", *normalized_cols)), rules, ["carga"]
    )
    gate_results = quality.dq_evaluate_counts(
        fill_missing_days(counts, [], "carga"), rules
    )
    return gate_results.withColumnsRenamed(
        {rule.name: f"{rule.name}s" for rule in rules}
    )


def duplicate_keys(raw_tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find primary keys that are still duplicated after type casting and row deduplication."""
    return _union_table_reports(
        {
            spec: quality.dq_unique_key(apply_types(df, spec), spec.key)
            for spec, df in raw_tables.items()
        }
    )


def check_declared_types(raw_tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Count the values in each column that violate its declared type or length."""
    return _union_table_reports(
        {spec: quality.dq_contract(df, spec) for spec, df in raw_tables.items()}
    )


def orphan_keys(raw_tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find values with no parent row for every declared foreign key."""
    return _check_foreign_keys(raw_tables, quality.dq_foreign_key)


def orphan_repairs(raw_tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Match each orphan key to a unique parent key, ignoring case and padding."""
    return _check_foreign_keys(raw_tables, quality.dq_key_repairs)


def load_drift(order_loads: DataFrame, baseline_orders: DataFrame) -> DataFrame:
    """Measure how each daily load's status, amount and hour distributions drift from the baseline.

    `distance` is the total variation distance: the share of the load's rows that would have to
    change bucket to match the baseline. `top_bucket` is the load's most overrepresented bucket.
    """
    baseline_shares = _bucket_shares(baseline_orders, []).selectExpr(
        "trait", "bucket", "share AS usual_share"
    )
    load_shares = _bucket_shares(order_loads, ["carga"])
    share_deficit = col("usual_share") - col("share")
    top_bucket = F.min(struct(share_deficit, "bucket", "share", "usual_share"))
    return (
        lookup_join(
            load_shares, baseline_shares, ["trait", "bucket"], "left", nulls_match=True
        )
        .fillna(0, ["usual_share"])
        .groupBy("carga", "trait")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(greatest(-share_deficit, lit(0))).alias("distance"),
            *(
                top_bucket[name].alias(f"top_{name}")
                for name in ("bucket", "share", "usual_share")
            ),
        )
    )


def reconcile_layers(
    raw_orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile monthly order counts and revenue across Bronze, Silver and the star schema.

    The star schema doesn't need to be built: each order's join fan-out is its customer's version
    count multiplied by its product's version count.
    """
    orders = apply_types(raw_orders, ORDERS).groupBy(*ORDERS.columns).count()
    for spec, dimension in ((CUSTOMERS, customers), (PRODUCTS, products)):
        version_counts = dimension.groupBy(spec.key).agg(count("*").alias(spec.name))
        orders = lookup_join(orders, version_counts, [spec.key], "left")
    fan_out = null_to_zero(
        when(isnotnull("fecha"), col(CUSTOMERS.name) * col(PRODUCTS.name))
    )
    amount = null_to_zero(col("monto"))
    return orders.groupBy(start_of_month(col("fecha")).alias("month")).agg(
        F.sum("count").alias("bronze_rows"),
        F.sum(amount * col("count")).alias("bronze_amount"),
        count("*").alias("silver_rows"),
        F.sum(amount).alias("silver_amount"),
        count_if(fan_out == 0).alias("dropped_rows"),
        F.sum(greatest(fan_out - 1, lit(0))).alias("extra_rows"),
        F.sum(fan_out).alias("star_rows"),
        F.sum(amount * fan_out).alias("star_amount"),
    )


def _union_table_reports(reports: Mapping[TableSpec, DataFrame]) -> DataFrame:
    return union_all(
        report.select(lit(spec.name).alias("tabla"), "*")
        for spec, report in reports.items()
    )


def _check_foreign_keys(
    raw_tables: Mapping[TableSpec, DataFrame],
    check: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    tables_by_name = {spec.name: df for spec, df in raw_tables.items()}
    return union_all(
        check(child, tables_by_name[key.parent], key.column).select(
            lit(f"{spec.name}.{key.column}").alias("relation"), "*"
        )
        for spec, child in raw_tables.items()
        for key in spec.foreign_keys
    )


def _bucket_shares(raw_orders: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each bucket's share of rows per group and feature, with null as its own bucket."""
    amount = col("monto")
    lower_bounds = [when(amount >= bound, bound) for bound in AMOUNT_BUCKETS]
    features = {
        "status": col("estado"),
        "amount": greatest(*lower_bounds),
        "hour": hour("fecha"),
    }
    counts = (
        unpivot_to_cells(
            apply_types(raw_orders, ORDERS).withColumns(features),
            list(features),
            keep=group_cols,
        )
        .groupBy(
            *group_cols, col("column_name").alias("trait"), col("value").alias("bucket")
        )
        .count()
    )
    totals = counts.groupBy(*group_cols, "trait").agg(F.sum("count").alias("total"))
    share = col("count") / col("total")
    return lookup_join(
        counts, totals, [*group_cols, "trait"], nulls_match=True
    ).withColumn("share", share)
