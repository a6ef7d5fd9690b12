"""Tests that CSV parsing is independent of how Spark splits the input files."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from coldhaul.sources import csv_files
from coldhaul.sources.csv_files import read_csv, read_csv_as_text, write_csv
from tests.comparison import assert_same_rows
from tests.tables import write_lines


def test_round_trip_preserves_values(spark, frame, tmp_path):
    values = [
        " padded ",
        "007",
        'a,"b"',
        "Ñandú",
        "x\r\ny",
        "z\n",
        "\\",
        "#1",
        '""',
        "null",
        None,
    ]
    for ddl, rows in (
        ("a string", zip(values)),
        ("a string, b string", zip(values, values[::-1])),
    ):
        rows = list(rows)
        write_csv(frame(ddl, rows), str(tmp_path))
        assert_same_rows(read_csv_as_text(spark, str(tmp_path)), rows)


def test_infers_schema_from_all_files_when_not_provided(spark, tmp_path):
    write_lines(tmp_path / "1.csv", "id,monto", "a,1")
    write_lines(tmp_path / "2.csv", "id,monto", "b,2.5")
    assert_same_rows(read_csv(spark, str(tmp_path)), [("a", 1.0), ("b", 2.5)])


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (("monto,id", "2,b"), "FAILED_READ_FILE"),
        (("monto,id", '2,"b', 'c"'), "different headers"),
        (("id,monto", "b,2,surplus"), "malformed CSV record .* b,2,surplus"),
    ],
)
def test_rejects_reordered_headers_and_malformed_records(
    spark, tmp_path, lines, complaint
):
    write_lines(tmp_path / "1.csv", "id,monto", "a,1")
    write_lines(tmp_path / "2.csv", *lines)
    with pytest.raises(Exception, match=complaint):
        read_csv_as_text(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("split_bytes", [61, 1 << 27])
@pytest.mark.parametrize("line_breaks", [False, True])
def test_matches_python_csv_reader_for_any_split_size(
    spark, tmp_path, configure, split_bytes, line_breaks
):
    values = ["", " x ", '5" pipe', '"a, b"', '""""', '"\\"', "#ñ", '","']
    if line_breaks:
        values += [
            '"Cafe\nSol, SA"',
            '"\r"',
            '"\n\n,""\r\n"',
            '"' + "long\n" * 30 + '"',
        ]
    rng, expected = random.Random(1), []
    for name in ("1.csv", "2.csv"):
        lines = ["a,b", *(",".join(rng.choices(values, k=2)) for _ in range(40)), "a,b"]
        text = "".join(
            line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines
        )
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
        _, *rows = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [[value or None for value in row] for row in rows]
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    assert_same_rows(read_csv_as_text(spark, str(tmp_path)).select("a", "b"), expected)


def test_multiline_check_runs_only_if_copy_may_contain_line_breaks(
    spark, tmp_path, monkeypatch
):
    copy_dir = tmp_path / "copy"
    source = write_lines(tmp_path / "plain.csv", "a", '"x, y"')
    csv_files.write_csv_records(
        csv_files.read_csv_records(spark, source), str(copy_dir)
    )
    calls = []
    original_check = csv_files.ends_in_quotes
    monkeypatch.setattr(
        csv_files,
        "ends_in_quotes",
        lambda line: calls.append(line) or original_check(line),
    )
    assert_same_rows(read_csv_as_text(spark, str(copy_dir)), [("x, y",)])
    assert not calls

    write_lines(copy_dir / "added.csv", "a", '"two', 'lines"')
    csv_files.write_csv_records(
        csv_files.read_csv_records(spark, str(copy_dir)), str(tmp_path / "again")
    )
    assert_same_rows(
        read_csv_as_text(spark, str(tmp_path / "again")), [("x, y",), ("two\nlines",)]
    )


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    df = read_csv_as_text(
        spark, write_lines(tmp_path / "big.csv", "n", *map(str, range(2000)))
    )
    assert df.select(spark_partition_id()).distinct().count() > 4
    assert df.count() == 2000
