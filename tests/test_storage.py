"""Tests for versioned tables, streaming sources and the shared scratch directory."""

from pathlib import Path

import pytest
from coldhaul.sources import folders, scratch, versioned
from coldhaul.sources.lake import table_path
from tests.comparison import assert_same_rows

KEY_VALUE_SCHEMA = "k string, v int"


def test_writer_lists_commit_log_once_and_detects_external_commits(
    frame, table, tmp_path, monkeypatch
):
    (tmp_path / "t" / "_commits").mkdir(parents=True)
    for version_number in range(10_000):
        (
            tmp_path
            / "t"
            / "_commits"
            / f"{version_number:08d}.append.old-{version_number}.0"
        ).touch()
    writer = table("t")
    list_calls = []
    original_entry_names = folders.entry_names
    monkeypatch.setattr(
        folders,
        "entry_names",
        lambda *args: list_calls.append(args) or original_entry_names(*args),
    )
    for label in ("old-7", "a", "b", "a"):
        writer.append({label: frame(KEY_VALUE_SCHEMA, [])})
    assert (len(writer.versions()), len(list_calls)) == (10_002, 1)

    table("t").append({"other": frame(KEY_VALUE_SCHEMA, [])})
    assert [
        version.number for version in writer.append({"c": frame(KEY_VALUE_SCHEMA, [])})
    ] == [10_003]


def test_earlier_versions_stay_readable(frame, table):
    table("t").replace(
        {
            "one": frame(KEY_VALUE_SCHEMA, [("a", 1)]),
            "two": frame(KEY_VALUE_SCHEMA, [("b", 2)]),
        }
    )
    table("t").append({"three": frame(KEY_VALUE_SCHEMA, [("c", 3)])})
    assert_same_rows(table("t").read(), [("b", 2), ("c", 3)])
    assert_same_rows(table("t").read(0), [("a", 1)])
    with pytest.raises(LookupError):
        table("t").read(3)


def test_failed_write_preserves_previous_version(spark, frame, table):
    table("t").replace({"good": frame(KEY_VALUE_SCHEMA, [("a", 1)])})
    failing_df = spark.range(8).selectExpr(
        "'b' AS k", "if(id < 7, 1, raise_error('lost')) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table("t").replace({"bad": failing_df})
    assert_same_rows(table("t").read(), [("a", 1)])
    assert [
        v.number for v in table("t").replace({"next": frame(KEY_VALUE_SCHEMA, [])})
    ] == [1]


def test_append_with_same_label_is_idempotent(frame, table):
    for _ in range(2):
        table("t").append({"batch": frame(KEY_VALUE_SCHEMA, [("a", 1)])})
    assert table("t").read().count() == 1


def test_upserts_replace_and_delete_by_key_across_compaction(frame, table, monkeypatch):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 3)
    ddl = f"{KEY_VALUE_SCHEMA}, {versioned.DELETED} boolean"
    table("t").replace(
        {"start": frame(KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1), (None, 1)])}
    )
    steps = [
        ([("a", 3, False)], [("a", 3), ("b", 1), (None, 1)]),
        ([("a", 4, False), (None, 4, False), ("b", 0, True)], [("a", 4), (None, 4)]),
        ([("b", 5, False), ("a", 0, True)], [("b", 5), (None, 4)]),
        ([("c", 6, False)], [("b", 5), ("c", 6), (None, 4)]),
    ]
    for batch_id, (changes, expected) in enumerate(steps):
        table("t").upsert({str(batch_id): frame(ddl, changes)}, ["k"])
        assert_same_rows(table("t").read(), expected)
    assert "compaction" in table("t").labels()


@pytest.mark.parametrize(
    ("layer", "name"), [("", "pedidos"), ("/lake", ".."), ("/lake", "a/b")]
)
def test_table_path_rejects_empty_layer_and_unsafe_names(layer, name):
    with pytest.raises(ValueError):
        table_path(layer, name)


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert scratch.checkpointed(spark.range(3)).count() == 3
    assert list(checkpoint_dir.glob("*/rdd-*"))


def test_scratch_folder_requires_shared_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.coldhaul.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="every executor can reach"):
        scratch.scratch_folder(spark, "table")
