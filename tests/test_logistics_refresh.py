"""Tests that logistics sources are ingested in a single scan with their content preserved."""

from pathlib import Path

import pytest

from coldhaul.plans.bronze import land_bronze, read_bronze
from coldhaul.plans.logistics import read_fulfilment_star, refresh_logistics
from coldhaul.schemas import DELIVERIES, TELEMETRY
from coldhaul.sources.lake import Lake
from tests.comparison import assert_same_rows
from tests.tables import write_lines

# All CSV lines in this module, including the malformed ones, are synthetic test data.


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "lake"))


def test_bronze_ingestion_scans_source_once(spark, tmp_path, lake, bytes_read):
    lines = (f'V{i},"OK, checked"' for i in range(50_000))
    source = write_lines(tmp_path / "sensores.csv", "vehiculo,evento", *lines)
    land_bronze(spark, {"sensores": source}, lake.bronze)
    assert 1 <= bytes_read() / Path(source).stat().st_size < 1.5
    assert read_bronze(spark, lake.bronze, "sensores").count() == 50_000


@pytest.mark.parametrize(
    ("name", "cell"),
    [("note", "a\r\n\nb"), ("note", "\uffff\nb"), ("two\nlines", "plain")],
)
def test_bronze_ingestion_preserves_single_multiline_field(
    spark, tmp_path, lake, configure, name, cell
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    rows = [*((str(i), "plain") for i in range(300)), ("300", cell)]
    lines = (f'{key},"{text}"' for key, text in [("id", name), *rows])
    land_bronze(
        spark, {"entregas": write_lines(tmp_path / "e.csv", *lines)}, lake.bronze
    )
    bronze_df = read_bronze(spark, lake.bronze, "entregas")
    assert bronze_df.columns == ["id", name]
    assert_same_rows(bronze_df, rows)


@pytest.mark.parametrize(
    ("record", "complaint"),
    [("b,2", "FAILED_READ_FILE"), ('"b\nc",2', "different headers")],
)
def test_bronze_ingestion_rejects_mismatched_headers(
    spark, tmp_path, lake, record, complaint
):
    write_lines(tmp_path / "in" / "1.csv", "id,note", "1,a")
    write_lines(tmp_path / "in" / "2.csv", "note,id", record)
    with pytest.raises(Exception, match=complaint):
        land_bronze(spark, {"entregas": str(tmp_path / "in")}, lake.bronze)
    assert read_bronze(spark, lake.bronze, "entregas") is None


@pytest.mark.parametrize("zone", ["Sur, 2", "Sur\n2"])
def test_gold_refresh_handles_nulls_duplicates_and_blank_lines(
    spark, tmp_path, lake, zone
):
    records = {
        DELIVERIES: [f'O1,,,"{zone}",5" D,V1', "", "O2,,,,,", ",,,,,V2"],
        TELEMETRY: ["V1,,,,NaN,TEMP_CRITICA", " ", "V1,,,,,", ",,,,,"],
    }
    sources = {
        spec.name: write_lines(
            tmp_path / f"{spec.name}.csv", ",".join(spec.columns), *lines * 2
        )
        for spec, lines in records.items()
    }
    refresh_logistics(spark, sources, lake)
    assert_same_rows(
        read_fulfilment_star(spark, lake.gold),
        [("O1", 1, None, None, zone, '5" D', "V1", 2, 1, None), ("O2", 1, *[None] * 8)],
    )
