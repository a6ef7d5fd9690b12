"""Tests for the sales pipeline from CSV files to the warehouse, including its state after failures."""

import csv
import itertools
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from coldhaul.operators.quality import QualityGateError
from coldhaul.plans import bronze, gold, refresh, silver, warehouse
from coldhaul.schemas import (
    CUSTOMERS,
    DIM_TIME,
    FACT_ORDERS,
    ORDERS,
    PRODUCTS,
    SALES_TABLES,
)
from coldhaul.sources import folders
from coldhaul.sources.lake import Lake
from coldhaul.sources.versioned import VersionedTable
from tests.comparison import assert_same_rows
from tests.stops import SimulatedCrash
from tests.tables import write_extracts, write_lines

SUNDAY_NIGHT = datetime(2026, 1, 4, 23, 30)
STAR_ROWS = [
    ("O1", "007", "P1", SUNDAY_NIGHT, 12.5, "CREADO")
    + ('Café "Sol", S.A.', " Norte", "Hotel", "Frío", 5.0, "Hoy", 2026, 1, 4, 23, 1),
    ("O2", "C9", "P1", None, None, None)
    + (None, None, None, "Frío", 5.0, "Hoy", *[None] * 5),
]


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


def test_landing_accepts_any_schema_and_overwrites_previous_load(spark, tmp_path, lake):
    for rows in (["1,Ana", "2,Luz"], ["03, Eva "]):
        source = write_lines(tmp_path / "clientes.csv", "id,nombre", *rows)
        assert bronze.land_bronze(spark, {"clientes": source}, lake.bronze) == {
            "clientes": True
        }
    assert list(Path(lake.bronze, "sales", "clientes").glob("*.csv"))
    assert_same_rows(
        bronze.read_bronze(spark, lake.bronze, "clientes"), [("03", " Eva ")]
    )


@pytest.mark.parametrize("header", ["id,n,", "id,n,N", '"id,",a.b,`c`'])
def test_landing_preserves_irregular_headers_and_malformed_rows(
    spark, tmp_path, lake, header
):
    lines = [header, '1," a",', "2,short", "3,too,many,cells"]
    bronze.land_bronze(
        spark, {"t": write_lines(tmp_path / "t.csv", *lines)}, lake.bronze
    )
    (bronze_file,) = Path(lake.bronze, "sales", "t").glob("*.csv")
    assert bronze_file.read_text().splitlines() == lines
    manifest = (
        bronze.build_bronze_manifest(spark, lake.bronze, ["t"])
        .orderBy("position")
        .collect()
    )
    assert [column.column_name for column in manifest] == next(csv.reader([header]))
    assert [(column.row_count, column.filled) for column in manifest] == [
        (3, 3),
        (3, 3),
        (3, 1),
    ]


@pytest.mark.parametrize("fatal_move", [1, 2, 3])
def test_crash_during_landing_preserves_previous_load(
    spark, tmp_path, lake, monkeypatch, fatal_move
):
    def land_row(row: str) -> None:
        bronze.land_bronze(
            spark, {"t": write_lines(tmp_path / "t.csv", "id", row)}, lake.bronze
        )

    def move_or_crash(
        *args, original_move=folders.move, call_counter=itertools.count(1)
    ):
        if next(call_counter) == fatal_move:
            raise SimulatedCrash
        original_move(*args)

    land_row("old")
    monkeypatch.setattr(folders, "move", move_or_crash)
    with pytest.raises(SimulatedCrash):
        land_row("new")
    assert bronze.read_bronze(spark, lake.bronze, "t").collect() == [("old",)]
    land_row("new")
    assert bronze.read_bronze(spark, lake.bronze, "t").collect() == [("new",)]


def test_headers_are_matched_case_insensitively(spark, lake):
    write_lines(
        Path(lake.bronze, "sales", "pedidos", "1.csv"), "ID_Pedido,Monto", "O1,12.5"
    )
    silver.promote_to_silver(spark, lake.bronze, lake.silver, [ORDERS])
    silver_df = silver.read_silver(spark, lake.silver, "pedidos")
    assert sorted(silver_df.columns) == sorted(ORDERS.columns)
    assert silver_df.select("id_pedido", "monto").collect() == [("O1", 12.5)]


@pytest.mark.parametrize(
    ("lines", "rule"),
    [
        (["id_pedido,Monto", "O1,12.5", "O2,-3"], "nonpositive_amount"),
        (["id_pedido,estado", "O1,CREADO"], "missing_column"),
        (["id_pedido,monto", "O1,12.5", "O2,12,50"], "malformed_line"),
    ],
)
def test_invalid_amounts_never_reach_gold(spark, tmp_path, lake, lines, rule):
    sources = write_extracts(tmp_path)
    write_lines(Path(sources["pedidos"]), *lines)
    with pytest.raises(
        QualityGateError, match=f"pedidos fails rule {rule} with 1 rows"
    ):
        refresh.refresh_sales(spark, sources, lake)
    assert not Path(lake.gold).exists()


def test_gate_catalog_and_silver_share_one_bronze_scan(
    spark, tmp_path, lake, monkeypatch
):
    parsed_count = spark.sparkContext.accumulator(0)
    count_udf = udf(
        lambda _: parsed_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def parse_and_count(raw_csv, original_csv_columns=bronze.csv_columns):
        return original_csv_columns(
            raw_csv._replace(records=raw_csv.records.filter(count_udf("record")))
        )

    monkeypatch.setattr(bronze, "csv_columns", parse_and_count)
    refresh.refresh_sales(spark, write_extracts(tmp_path), lake)
    assert parsed_count.value == 5


def test_landing_reports_missing_source_and_continues(spark, tmp_path, lake, caplog):
    sources = write_extracts(tmp_path) | {"catalogo": str(tmp_path / "absent.csv")}
    landing_status = bronze.land_bronze(spark, sources, lake.bronze)
    assert landing_status == {"clientes": True, "catalogo": False, "pedidos": True}
    assert "catalogo: no source" in caplog.text


def test_landing_requires_destination_separate_from_source(spark, lake):
    with pytest.raises(ValueError, match="Bronze location is required"):
        bronze.land_bronze(spark, {}, "")
    with pytest.raises(ValueError, match="overwrite its source"):
        bronze.land_bronze(
            spark, {"pedidos": f"{lake.bronze}/sales/pedidos/a.csv"}, lake.bronze
        )


def test_retry_after_crash_builds_star_schema_and_catalog(
    spark, tmp_path, lake, monkeypatch
):
    def crash_on_fact_write(df, folder, table, original_write=gold.gold_write):
        if table == FACT_ORDERS.name:
            raise SimulatedCrash
        return original_write(df, folder, table)

    sources = write_extracts(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(gold, "gold_write", crash_on_fact_write)
        refresh.refresh_sales(spark, sources, lake)
    refresh.refresh_sales(spark, sources, lake)

    assert_same_rows(gold.read_gold_star(spark, lake.gold), STAR_ROWS)
    assert_same_rows(gold.read_gold_star(spark, lake.gold, "inner"), STAR_ROWS[:1])
    assert gold.read_gold(spark, lake.gold, DIM_TIME).count() == 1
    catalog = VersionedTable(spark, lake.catalog).read().collect()
    assert len(catalog) == 14
    assert ("pedidos", 5, "monto", "double") in catalog


def test_gate_failure_leaves_gold_and_failing_silver_table_unchanged(
    spark, tmp_path, lake
):
    refresh.refresh_sales(spark, write_extracts(tmp_path), lake)
    gold_files = set(Path(lake.gold).rglob("*"))
    with pytest.raises(
        QualityGateError, match="pedidos fails rule nonpositive_amount with 1 rows"
    ):
        refresh.refresh_sales(
            spark, write_extracts(tmp_path, "O3,007,P1,,0,CREADO"), lake
        )
    assert set(Path(lake.gold).rglob("*")) == gold_files
    tables = [
        silver.silver_table(spark, lake.silver, name)
        for name in ("catalogo", "pedidos")
    ]
    assert [len(table.versions()) for table in tables] == [2, 1]


def test_silver_promotion_stops_at_first_failing_table(spark, tmp_path, lake):
    sources = write_extracts(tmp_path)
    write_lines(Path(sources["catalogo"]), ",".join(PRODUCTS.columns))
    bronze.land_bronze(spark, sources, lake.bronze)
    with pytest.raises(QualityGateError, match="catalogo fails rule empty"):
        silver.promote_to_silver(spark, lake.bronze, lake.silver)
    table_exists = [
        silver.silver_table(spark, lake.silver, name).exists() for name in sources
    ]
    assert table_exists == [True, False, False]


def test_silver_preserves_existing_columns_and_supports_time_travel(spark, lake):
    csv_path = Path(lake.bronze, "sales", "clientes", "clientes.csv")
    for day, extra_column, row in ((1, "fax", "C1,11"), (10, "email", "C2,x")):
        write_lines(csv_path, f"id_cliente,{extra_column}", row)
        silver.promote_to_silver(
            spark, lake.bronze, lake.silver, [CUSTOMERS], date(2026, 1, day)
        )
    table = silver.silver_table(spark, lake.silver, "clientes")
    assert_same_rows(
        table.read().select("id_cliente", "fax", "email"), [("C2", None, "x")]
    )
    assert silver.read_silver_as_of(table, date(2026, 1, 9)).first().fax == 11
    with pytest.raises(LookupError):
        silver.read_silver_as_of(table, date(2025, 12, 31))


def test_new_column_type_is_inferred_and_enforced_on_later_loads(spark, lake):
    def load_customers(*lines: str) -> None:
        write_lines(Path(lake.bronze, "sales", "clientes", "clientes.csv"), *lines)
        silver.promote_to_silver(spark, lake.bronze, lake.silver, [CUSTOMERS])

    load_customers("id_cliente,cupo.usd,alta,nota", "C1,1.5,2026-01-04 23:30:00,x")
    load_customers("id_cliente,Cupo.USD,alta,nota", "C1,2,2026-01-04 23:30:00,007")
    with pytest.raises(
        QualityGateError, match="clientes fails rule type_conflict with 1 rows"
    ):
        load_customers("id_cliente,cupo.usd", "C1,mucho")
    silver_df = silver.read_silver(spark, lake.silver, "clientes")
    assert silver_df.select("`cupo.usd`", "alta", "nota").collect() == [
        (2.0, SUNDAY_NIGHT, "007")
    ]


def test_warehouse_reload_is_idempotent_and_preserves_data_on_length_violation(
    spark, frame, lake
):
    def build_gold(order_id: str) -> None:
        rows_by_table = {
            CUSTOMERS: [("C1", "Sol", None, None)],
            PRODUCTS: [("P1", None, 5.0, None)],
            ORDERS: [(order_id, "C9", None, SUNDAY_NIGHT, 1.0, None)],
        }
        gold.write_star(
            {spec: frame(spec.ddl, rows_by_table[spec]) for spec in rows_by_table},
            lake.gold,
        )

    database = f"sales_{uuid.uuid4().hex}"
    build_gold("ñ" * 10)
    for _ in range(2):
        warehouse.reload_warehouse(spark, lake.gold, database)
    build_gold("O123456789 ")
    with pytest.raises(QualityGateError, match="fact_pedidos fails rule too_long"):
        warehouse.reload_warehouse(spark, lake.gold, database)

    assert_same_rows(
        spark.sql(f"SELECT id_pedido FROM {database}.fact_pedidos"), [("ñ" * 10,)]
    )
    table_properties = dict(
        spark.sql(f"SHOW TBLPROPERTIES {database}.fact_pedidos").collect()
    )
    assert table_properties["primary_key"] == "id_pedido"
    assert table_properties["foreign_key.fecha"] == "dim_tiempo"


def test_warehouse_reload_overwrites_tables_missing_from_catalog(
    spark, frame, lake, tmp_path
):
    gold.write_star({spec: frame(spec.ddl, []) for spec in SALES_TABLES}, lake.gold)
    for customer_id in ("C1", "C2"):
        gold.write_star(
            {CUSTOMERS: frame(CUSTOMERS.ddl, [(customer_id, *[None] * 3)])}, lake.gold
        )
        database = f"sales_{uuid.uuid4().hex}"
        warehouse.reload_warehouse(
            spark, lake.gold, database, str(tmp_path / "team's tables")
        )
    assert_same_rows(
        spark.sql(f"SELECT id_cliente FROM {database}.dim_cliente"), [("C2",)]
    )


def test_jdbc_export_writes_tables_in_order_with_column_types(
    spark, frame, lake, monkeypatch
):
    options_by_table = {}

    def record_jdbc_call(writer, url, table, mode, options):
        options_by_table[table] = options

    monkeypatch.setattr(DataFrameWriter, "jdbc", record_jdbc_call)
    gold.write_star({spec: frame(spec.ddl, []) for spec in SALES_TABLES}, lake.gold)
    warehouse.export_warehouse(
        spark, lake.gold, "jdbc:example:sales", {"numPartitions": "4"}
    )
    assert list(options_by_table) == [
        "dim_cliente",
        "dim_producto",
        "dim_tiempo",
        "fact_pedidos",
    ]
    assert options_by_table["dim_tiempo"] == {"numPartitions": "4"}
    assert (
        "nombre varchar(100)"
        in options_by_table["dim_cliente"]["createTableColumnTypes"]
    )


def test_warehouse_rejects_sql_injection_in_database_name(spark):
    with pytest.raises(ValueError, match="no valid database name"):
        warehouse.recreate_warehouse_tables(spark, "sales LOCATION '/'")
