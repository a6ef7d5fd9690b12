"""Tests for incremental loads: partial runs, reruns, out-of-order arrival and crash recovery."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from coldhaul.plans import order_loads, silver, uploads
from coldhaul.plans.product_history import update_product_history
from coldhaul.queries import plain_sql
from coldhaul.queries.dataset import ORDER_LOADS, PRODUCT_LOADS, Dataset
from coldhaul.schemas import ORDERS, PRODUCTS, UPLOADS_DDL
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import SimulatedCrash, CrashingTable

STATEMENTS = plain_sql.load_statements()


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["awkward"])


def test_merge_resumes_after_crashes_and_is_idempotent(data, table):
    loads_df = data.raw(ORDER_LOADS)
    orders = CrashingTable(table("orders"), 2)
    totals = CrashingTable(table("totals"), 2)
    order_loads.seed_orders(data.clean(ORDERS), orders)

    def merge(batch_df):
        return order_loads.merge_order_loads(
            batch_df, orders, table("quarantine"), totals
        )

    for crashing_table in (totals, orders):
        with pytest.raises(SimulatedCrash, match=crashing_table.path):
            merge(loads_df.filter("carga < '2025-03-10'"))
    assert merge(loads_df) == [date(2025, 3, 10), date(2025, 3, 11)]
    assert merge(loads_df) == []

    assert_matches_sql(orders.read(), data.folder, STATEMENTS["orders_merge_loads"])
    revenue_casts = {
        name: col(name).cast("double") for name in ("revenue", "revenue_change")
    }
    restatements_df = order_loads.get_restatements(totals).withColumns(revenue_casts)
    assert_matches_sql(
        restatements_df, data.folder, STATEMENTS["gold_incremental_totals"]
    )
    quarantine_sql = "SELECT id_fila FROM load_rows WHERE null_key OR nonpositive_amount OR text_amount"
    quarantined_df = table("quarantine").read().select("id_fila")
    assert_matches_sql(
        quarantined_df, data.folder, plain_sql.expand_statement(quarantine_sql)
    )


def test_late_arriving_load_does_not_overwrite_newer_data(data, table):
    loads_df = data.raw(ORDER_LOADS)
    orders = table("orders")
    totals = table("totals")
    order_loads.seed_orders(data.clean(ORDERS), orders)
    for batch_df in (loads_df.filter("carga != '2025-03-08'"), loads_df):
        order_loads.merge_order_loads(batch_df, orders, table("quarantine"), totals)
    assert_matches_sql(orders.read(), data.folder, STATEMENTS["orders_merge_loads"])
    assert_same_rows(
        totals.read().filter("orders > 0").select("day", "estado", "orders"),
        orders.read().groupBy(col("fecha").cast("date"), "estado").count(),
    )


def test_quarantine_is_idempotent(data, table):
    loads_df = data.raw(ORDER_LOADS)
    for _ in range(2):
        order_loads.quarantine_orders(loads_df, table("accepted"), table("quarantine"))
    stored_df = (
        table("accepted").read().unionByName(table("quarantine").read().drop("reasons"))
    )
    assert_same_rows(stored_df, loads_df)


def test_incremental_product_history_matches_full_recompute(data, table):
    extracts_df = data.raw(PRODUCT_LOADS)
    for cutoff in ("2024-12-01", "2025-02-01", "2025-03-01", "2025-04-01"):
        assert update_product_history(
            extracts_df.filter(col("carga") <= cutoff), table("history")
        )
    assert update_product_history(extracts_df, table("history")) == []
    assert_matches_sql(
        table("history").read(), data.folder, STATEMENTS["product_history"]
    )


def test_failed_and_repeated_loads_do_not_create_versions(data, table):
    for _ in range(2):
        passed_by_load = silver.commit_loads(
            data.raw(PRODUCT_LOADS), table("catalogo"), PRODUCTS
        )
    assert list(passed_by_load.values()) == [True, True, False, True, True]
    assert [version.number for version in table("catalogo").versions()] == [0, 1, 2, 3]


UPLOADS = [
    (1, date(2026, 2, 1), "pedidos", "id,monto\nO1,5"),
    (2, date(2026, 2, 1), "clientes", "id\nC1"),
    (3, date(2026, 2, 8), "pedidos", "nota,id\n1.5,O2"),
]


def test_catalog_keeps_only_latest_schema_per_table(frame, table):
    for files in (UPLOADS[:2], UPLOADS[::2]):
        uploads.discover_upload_schemas(frame(UPLOADS_DDL, files), table("catalog"))
    assert_same_rows(
        table("catalog").read(),
        [
            ("clientes", 1, "id", "string"),
            ("pedidos", 1, "nota", "double"),
            ("pedidos", 2, "id", "string"),
        ],
    )


def test_schema_evolution_adds_new_columns_across_runs(frame, tmp_path):
    for files in (UPLOADS[:1], UPLOADS[2:], UPLOADS[::2]):
        orders = uploads.evolve_upload_schemas(
            frame(UPLOADS_DDL, files), str(tmp_path)
        )["pedidos"]
    assert len(orders.versions()) == 2
    assert orders.read().first().asDict() == {"id": "O2", "monto": None, "nota": "1.5"}
