"""Incrementally maintained order totals from the order change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.streaming import StreamingQuery

from coldhaul.functions.values import blank_to_null, null_to_zero, parse_number
from coldhaul.operators.cleaning import union_all
from coldhaul.operators.quality import dq_quarantine, gate_rules
from coldhaul.operators.ranking import first_row_per_group
from coldhaul.schemas import ORDERS
from coldhaul.sources.versioned import VersionedTable
from coldhaul.streaming.runner import StreamRun, cached, for_each_batch

# Amounts are added and retracted indefinitely, so use decimals to avoid floating-point drift.
_AMOUNT_TYPE = "decimal(38,12)"


def maintain_status_totals(
    changes_df: DataFrame,
    totals_table: VersionedTable,
    state_table: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain the order count and amount per status, counting each order under its latest status.

    `state_table` holds each order's latest row by `carga` and `id_fila`, regardless of arrival
    order. Each micro-batch adds the latest rows to the totals and retracts the rows they
    supersede. Rows that fail the data quality gate are ignored.
    """
    valid_df, _ = dq_quarantine(changes_df, gate_rules(ORDERS))
    orders_df = valid_df.select(
        ORDERS.key,
        struct("carga", "id_fila").alias("revision"),
        blank_to_null(col("estado")).alias("estado"),
        null_to_zero(parse_number(col("monto"), _AMOUNT_TYPE)).alias("amount"),
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # State is committed last, so a retried batch reads the same state as its first attempt.
        if label in state_table.labels():
            return
        previous_df = batch_df.limit(0)
        if state_table.exists():
            keys_df = batch_df.select(ORDERS.key).distinct()
            previous_df = state_table.read().join(keys_df, ORDERS.key, "left_semi")
        latest_df = first_row_per_group(
            batch_df.unionByName(previous_df), [ORDERS.key], [desc("revision")]
        )
        with cached(previous_df), cached(latest_df):
            contributions = [
                latest_df.selectExpr("estado", "1L AS orders", "amount"),
                previous_df.selectExpr("estado", "-1L AS orders", "-amount AS amount"),
            ]
            if totals_table.exists():
                contributions.append(totals_table.read())
            totals_df = (
                union_all(contributions)
                .groupBy("estado")
                .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
            )
            if label not in totals_table.labels():
                totals_table.replace({label: totals_df.filter("orders > 0")})
            state_table.upsert({label: latest_df}, [ORDERS.key])

    return for_each_batch(orders_df, run, process_batch)
