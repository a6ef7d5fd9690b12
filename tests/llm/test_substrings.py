"""Tests that substring deduplication matches a naive scan and avoids skew on frequent passages."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from coldhaul.llm import substrings, words
from coldhaul.llm.substrings import remove_repeated_substrings
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text, split_words


def reference_deduplicate_substrings(
    rows: list[tuple], window: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        doc_words, removed_indices = split_words(text), set()
        for start in range(len(doc_words) - window + 1):
            if (passage := " ".join(doc_words[start : start + window])) in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        deduplicated[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in removed_indices
        ]
    return deduplicated


@pytest.mark.parametrize("window", [1, 7, 20])
def test_matches_reference_on_random_texts(frame, monkeypatch, like_a_cluster, window):
    monkeypatch.setattr(words, "CHUNK_BYTES", 1500)
    monkeypatch.setattr(substrings, "PARCEL_BYTES", 4000)
    monkeypatch.setattr(substrings, "SCOUT_STEP", 4)
    rng = random.Random(window)
    fragments = [
        "a",
        "A",
        "é\n",
        " b\t",
        generate_text(1, 12),
        generate_text(2, 30),
        "c " * 25,
    ]
    rows = [
        (n - 5, " ".join(rng.choices(fragments, k=rng.randrange(25))))
        for n in range(80)
    ]
    rng.shuffle(rows)
    result = remove_repeated_substrings(frame(TEXT_SCHEMA, rows), window).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == reference_deduplicate_substrings(rows, window)
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )


def test_handles_edge_case_rows(frame):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\na  b c\ny"),
        (None, "a b c"),
        (3, None),
        (4, " "),
    ]
    result_df = remove_repeated_substrings(
        corpus.with_conflicting_columns(frame(TEXT_SCHEMA, rows), "n_words"), window=3
    )
    assert_same_rows(
        result_df.select("doc_id", "text", "n_words", "n_removed"),
        [(1, "a b c", 3, 0)] * 2
        + [(2, "x\ny", 5, 3), (None, "a b c", 3, 0), (3, None, 0, 0), (4, " ", 0, 0)],
    )
    corpus.assert_conflicting_columns_preserved(result_df)
    assert remove_repeated_substrings(frame(TEXT_SCHEMA, [])).collect() == []


def test_detects_duplicate_passage_at_end_of_long_text(frame):
    passage = generate_text(1, 60)
    docs_df = frame(
        TEXT_SCHEMA,
        [
            (1, f"{generate_text(2, 500_000)} {passage}"),
            (2, f"{passage} {generate_text(3, 5)}"),
        ],
    )
    assert_same_rows(
        remove_repeated_substrings(docs_df).select("doc_id", "n_removed"),
        [(1, 0), (2, 60)],
    )


def test_shared_boilerplate_does_not_skew_buckets(frame):
    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(-9999, 24)} {generate_text(n + 5000, 12)}",
        )
        for n in range(1, 5000)
    ]
    texts_df = frame("id bigint, text string", rows)
    layout = substrings._plan_bucket_layout(texts_df, 20, 4)._replace(buckets=100)
    bucket_sizes = Counter()
    partitioned = pa.Table.from_batches(
        substrings._partition_super_kmers(layout, texts_df.toArrow().to_batches())
    )
    for row in partitioned.to_pylist():
        bucket_sizes[row["bucket"]] += len(row["words"])
    assert max(bucket_sizes.values()) < 2 * bucket_sizes.total() / 100


def test_repeated_passages_matches_reference_sql(spark, datasets):
    corpus.assert_query_matches_sql(spark, datasets["medium"], "repeated_passages")
