"""Tests for sequential validation and type casting of uploads. Invalid files are synthetic."""

from datetime import date, datetime

import pytest

from coldhaul.plans import branch_refresh, silver, uploads
from coldhaul.queries.loads import branch_uploads_refresh
from coldhaul.schemas import UPLOADS_DDL
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.stops import SimulatedCrash

LOADS = [
    ("empty", ["id_pedido,monto\n"]),
    (
        "passed",
        [
            "ID_Pedido,Monto,N,a.b\nO1,2,07,\nO1,2.0,7,\nragged",
            "id_pedido,At\nO2,2026-01-01",
        ],
    ),
    ("missing_column", ["id_pedido\nO3"]),
    ("null_key", ["id_pedido,monto\n,-1"]),
    ("bad_amount", ["id_pedido,monto,n\nO4,free,x"]),
    ("type_conflict", ["id_pedido,monto,n\nO5,1,1.5"]),
    ("passed", ["id_pedido,monto,n,kg\nO6,1,,1.5"]),
]
FILES = [
    (10 * day + file_index, date(2026, 2, day), "pedidos", content)
    for day, (_, contents) in enumerate(LOADS, 1)
    for file_index, content in enumerate(contents)
]


def test_each_rule_rejects_invalid_load_and_retry_is_idempotent(
    spark, frame, tmp_path, monkeypatch
):
    def write_then_crash(table, loads):
        silver.silver_write(table, loads)
        if date(2026, 2, 2) in loads:
            raise SimulatedCrash

    layer_paths = str(tmp_path / "bronze"), str(tmp_path / "silver")
    monkeypatch.setattr(branch_refresh, "silver_write", write_then_crash)
    with pytest.raises(SimulatedCrash):
        branch_refresh.refresh_uploads(frame(UPLOADS_DDL, FILES), *layer_paths)
    branch_refresh.refresh_uploads(frame(UPLOADS_DDL, FILES), *layer_paths)

    assert_same_rows(
        branch_refresh.bronze_uploads_table(spark, layer_paths[0]).read(), FILES
    )
    malformed_df = branch_refresh.malformed_lines(spark, layer_paths[0])
    assert [row.line for row in malformed_df.collect()] == ["ragged"]
    table = silver.silver_table(spark, layer_paths[1], "pedidos")
    assert len(table.versions()) == 3
    assert_same_rows(
        table.read(1).select("id_pedido", "monto", "n", "at"),
        [("O1", 2.0, 7, None), ("O2", None, None, datetime(2026, 1, 1))],
    )
    report = branch_refresh.build_refresh_report(spark, layer_paths[1]).toPandas()
    amount_stats = report[report.column_name == "monto"].sort_values("carga")
    assert list(amount_stats.outcome) == [outcome for outcome, _ in LOADS]
    assert list(amount_stats.row_count) == [0, 2, 2, 2, 2, 2, 1]
    latest_stats = report[report.carga == date(2026, 2, 7)].set_index("column_name")
    latest_stats = latest_stats.loc[["n", "at", "a.b", "kg"]]
    assert list(latest_stats.data_type) == ["bigint", "timestamp", "string", "double"]
    assert list(latest_stats.filled) == [0, 0, 0, 1]


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
def test_report_includes_every_sales_table_load(spark, datasets, data):
    report = branch_uploads_refresh(spark, datasets[data]).collect()
    loads = fetch_sql_rows(
        datasets[data], "SELECT DISTINCT tabla, carga FROM archivos WHERE tabla > 'a'"
    )
    assert {row[:2] for row in report} == set(loads)
    assert len({row[:3] for row in report}) == len(report)


def test_schema_evolution_reads_only_pending_load_headers(frame, tmp_path, monkeypatch):
    uploads.evolve_upload_schemas(frame(UPLOADS_DDL, FILES[:3]), str(tmp_path))
    files_read = []
    original_layouts = uploads._layouts
    monkeypatch.setattr(
        uploads,
        "_layouts",
        lambda df: files_read.extend(df.collect()) or original_layouts(df),
    )
    tables = uploads.evolve_upload_schemas(frame(UPLOADS_DDL, FILES[:4]), str(tmp_path))
    assert [file.id_archivo for file in files_read] == [30]
    assert len(tables["pedidos"].versions()) == 3
