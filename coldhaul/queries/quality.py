"""Data quality checks on the raw tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldhaul.functions.values import blank_to_null
from coldhaul.operators.cleaning import union_all
from coldhaul.operators.profiling import profile_loads
from coldhaul.plans.order_loads import quarantine_orders
from coldhaul.queries.dataset import ORDER_LOADS, Dataset, scratch_table
from coldhaul.reports import quality
from coldhaul.schemas import (
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    PRODUCTS,
    SALES_TABLES,
    TELEMETRY,
)

_RELATED_TABLES = (*SALES_TABLES, DELIVERIES, TELEMETRY)


def dq_gate_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which quality gate rule, if any, would reject each daily order load."""
    return quality.gate_by_load(Dataset(spark, data_dir).raw(ORDER_LOADS))


def dq_quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily order rows as accepted or quarantined and return their outcomes and reasons."""
    tables = {
        outcome: scratch_table(spark, outcome)
        for outcome in ("accepted", "quarantined")
    }
    quarantine_orders(Dataset(spark, data_dir).raw(ORDER_LOADS), *tables.values())
    outcomes = union_all(
        t.read().withColumn("outcome", lit(name)) for name, t in tables.items()
    )
    normalized_cols = [
        blank_to_null(col(name)).alias(name) for name in ("id_pedido", "monto")
    ]
    return outcomes.select("id_fila", "carga", "outcome", "reasons", *normalized_cols)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys with conflicting rows and list the columns that differ."""
    return quality.duplicate_keys(Dataset(spark, data_dir).raw_tables(SALES_TABLES))


def dq_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw sales values that violate their declared type or length, per column."""
    specs = [*SALES_TABLES, replace(ORDERS, name=ORDER_LOADS)]
    return quality.check_declared_types(Dataset(spark, data_dir).raw_tables(specs))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row in the sales and logistics tables."""
    return quality.orphan_keys(Dataset(spark, data_dir).raw_tables(_RELATED_TABLES))


def dq_orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan keys to parent keys, ignoring case and padding."""
    return quality.orphan_repairs(Dataset(spark, data_dir).raw_tables(_RELATED_TABLES))


def dq_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each daily order load's status, amount and hour drift against the full extract."""
    dataset = Dataset(spark, data_dir)
    return quality.load_drift(dataset.raw(ORDER_LOADS), dataset.raw(ORDERS.name))


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each daily order load to help detect drift."""
    return profile_loads(
        Dataset(spark, data_dir).raw(ORDER_LOADS), "carga", ORDERS.columns
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly order counts and revenue across Bronze, Silver and the star schema."""
    dataset = Dataset(spark, data_dir)
    dimensions = dataset.clean(CUSTOMERS), dataset.clean(PRODUCTS)
    return quality.reconcile_layers(dataset.raw(ORDERS.name), *dimensions)
