"""Daily order load jobs: quarantine invalid rows, upsert orders and update totals incrementally."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit

from coldhaul.functions.clock import to_date
from coldhaul.functions.values import null_to_zero, to_cents
from coldhaul.operators.cleaning import apply_types, union_all
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.quality import dq_quarantine, gate_rules, quarantine_rules
from coldhaul.operators.ranking import first_row_per_group
from coldhaul.schemas import ORDERS
from coldhaul.session import map_concurrently
from coldhaul.sources.scratch import materialize
from coldhaul.sources.versioned import UPSERT, VersionedTable

log = logging.getLogger(__name__)

TOTALS_KEY = ("day", "estado")
_MONEY_TYPE = "decimal(30,2)"
_INITIAL_LOAD = "extract"


def quarantine_orders(
    loads: DataFrame, accepted: VersionedTable, quarantine: VersionedTable
) -> None:
    """Route valid rows to `accepted` and invalid rows to `quarantine` instead of failing the load.

    Both tables are overwritten with the results for `loads`, so reruns are idempotent.
    """
    valid_df, invalid_df = dq_quarantine(loads, quarantine_rules(ORDERS))
    outputs = {accepted: valid_df, quarantine: invalid_df}
    map_concurrently(
        loads.sparkSession,
        lambda table: table.replace({"split": outputs[table]}),
        outputs,
    )


def seed_orders(extract: DataFrame, orders: VersionedTable) -> None:
    """Seed the orders table from a cleaned full extract if the table does not exist."""
    if not orders.exists():
        orders.replace(
            {_INITIAL_LOAD: extract.withColumn("carga", lit(None).cast("date"))}
        )


def merge_order_loads(
    loads: DataFrame,
    orders: VersionedTable,
    quarantine: VersionedTable,
    totals: VersionedTable | None = None,
) -> list[date]:
    """Upsert each pending daily load (`carga`) into `orders` and return the applied load dates.

    A load's last row for an order replaces all existing rows for that order, unless a later load
    already wrote it. Rows that fail the quality gate go to `quarantine`. If `totals` is given, its
    order counts and revenue per day and status are updated with each load's deltas.

    All pending loads are prepared together, with one scan of the orders table, then committed
    sequentially. Orders are committed last, so they act as the checkpoint after an interruption.
    """
    applied_dates = [
        date.fromisoformat(v.label) for v in orders.versions() if v.kind == UPSERT
    ]
    pending_df = loads.filter(~col("carga").isin(applied_dates))
    load_dates = sorted(
        row.carga for row in pending_df.select("carga").distinct().collect()
    )
    if totals is not None and not totals.exists():
        totals.replace({_INITIAL_LOAD: _initial_totals(orders.read())})
    if not load_dates:
        return []

    valid_df, invalid_df = dq_quarantine(pending_df, gate_rules(ORDERS))
    deduped_df = first_row_per_group(valid_df, ["carga", ORDERS.key], [desc("id_fila")])
    changes = apply_types(deduped_df, ORDERS).select(*ORDERS.columns, "carga")
    if applied_dates and load_dates[0] < max(applied_dates):
        changes = _drop_superseded_changes(changes, orders.read())
    changes = materialize(changes, "carga")

    def write_quarantine() -> None:
        quarantine.append(_split_by_load(materialize(invalid_df, "carga"), load_dates))

    def restate_totals() -> None:
        if totals is not None:
            _update_totals(totals, orders.read(), changes, load_dates)

    map_concurrently(
        loads.sparkSession, lambda task: task(), [write_quarantine, restate_totals]
    )
    orders.upsert(_split_by_load(changes, load_dates), [ORDERS.key])
    log.info(
        "orders: applied %d loads, the newest of %s", len(load_dates), load_dates[-1]
    )
    return load_dates


def get_restatements(totals: VersionedTable) -> DataFrame:
    """Return the totals changed by each load, with their new values and deltas."""
    versions = [version for version in totals.versions() if version.kind == UPSERT]
    return totals.read_written(versions) if versions else totals.read().limit(0)


def _split_by_load(df: DataFrame, load_dates: Sequence[date]) -> dict[str, DataFrame]:
    return {
        load_date.isoformat(): df.filter(f"carga = DATE '{load_date}'")
        for load_date in load_dates
    }


def _drop_superseded_changes(
    changes: DataFrame, existing_orders: DataFrame
) -> DataFrame:
    """Drop late-arriving changes to orders that a later load has already written."""
    last_writes = existing_orders.filter("carga IS NOT NULL").selectExpr(
        ORDERS.key, "carga AS _written"
    )
    joined_df = changes.join(last_writes, ORDERS.key, "left")
    return joined_df.filter("_written IS NULL OR _written < carga").drop("_written")


def _order_deltas(orders: DataFrame, load_date: Column, sign: int) -> DataFrame:
    """Return the count and revenue deltas of adding (+1) or retracting (-1) orders on `load_date`."""
    return orders.select(
        load_date.alias("carga"),
        to_date(col("fecha")).alias("day"),
        "estado",
        lit(sign).alias("orders_change"),
        null_to_zero(to_cents(col("monto") * sign)).alias("revenue_change"),
    )


def _net_changes(deltas: DataFrame) -> DataFrame:
    net_deltas = deltas.groupBy("carga", *TOTALS_KEY).agg(
        F.sum("orders_change").alias("orders_change"),
        F.sum("revenue_change").cast(_MONEY_TYPE).alias("revenue_change"),
    )
    return net_deltas.filter("orders_change != 0 OR revenue_change != 0")


def _select_totals(
    net_deltas: DataFrame, order_count: Column, revenue: Column
) -> DataFrame:
    total_cols = [
        order_count.alias("orders"),
        revenue.cast(_MONEY_TYPE).alias("revenue"),
    ]
    return net_deltas.select(
        "carga", *TOTALS_KEY, *total_cols, "orders_change", "revenue_change"
    )


def _initial_totals(existing_orders: DataFrame) -> DataFrame:
    net_deltas = _net_changes(_order_deltas(existing_orders, lit(None).cast("date"), 1))
    return _select_totals(net_deltas, col("orders_change"), col("revenue_change"))


def _update_totals(
    totals: VersionedTable,
    existing_orders: DataFrame,
    changes: DataFrame,
    load_dates: Sequence[date],
) -> None:
    """Commit updated totals for each load, adding its rows and retracting the rows they replace."""
    # An interrupted run may have committed a load's totals but not its orders.
    committed_labels = totals.labels()
    load_dates = [
        load_date
        for load_date in load_dates
        if load_date.isoformat() not in committed_labels
    ]

    # Both windows are bounded: each load has at most one change per order and one net delta per total.
    next_change = lead("carga").over(Window.partitionBy(ORDERS.key).orderBy("carga"))
    first_change = changes.groupBy(ORDERS.key).agg(F.min("carga").alias("_until"))
    superseded_df = union_all(
        [
            lookup_join(existing_orders, first_change, [ORDERS.key]),
            changes.withColumn("_until", next_change),
        ]
    )
    additions = _order_deltas(changes, col("carga"), 1)
    retractions = _order_deltas(superseded_df, col("_until"), -1)
    net_deltas = _net_changes(
        additions.unionByName(retractions).filter(col("carga").isin(load_dates))
    )

    existing_totals = totals.read().select(*TOTALS_KEY, "orders", "revenue")
    running_window = Window.partitionBy(*TOTALS_KEY).orderBy("carga")
    updated_totals = _select_totals(
        lookup_join(net_deltas, existing_totals, TOTALS_KEY, "left", nulls_match=True),
        null_to_zero(col("orders")) + F.sum("orders_change").over(running_window),
        null_to_zero(col("revenue")) + F.sum("revenue_change").over(running_window),
    )
    totals.upsert(
        _split_by_load(materialize(updated_totals, "carga"), load_dates), TOTALS_KEY
    )
