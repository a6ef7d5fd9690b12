"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest

from coldhaul.llm import minhash
from coldhaul.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from coldhaul.llm.words import splitmix64
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text, split_words


def reference_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text.encode().lower().decode())
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    ]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_near_similarity_threshold_match_reference(
    frame, monkeypatch, like_a_cluster, width
):
    monkeypatch.setattr(minhash, "TEXTS_PER_TILE", 16)
    monkeypatch.setattr(minhash, "LINKS_PER_TASK", 60)
    rng = random.Random(width)
    texts = [split_words(generate_text(seed, 22 * width)) for seed in range(3)]
    for step in range(200):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            variant[rng.randrange(len(variant))] = f"new{step}"
        texts.append(variant)
    rows = list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))
    groups = near_duplicate_groups(frame(TEXT_SCHEMA, rows), MinHashConfig(width))
    assert_same_rows(groups, reference_duplicate_groups(rows, width))


def test_links_only_similar_pairs_within_shared_bucket(frame, monkeypatch):
    def build_constant_sketches(owners, shingles, num_texts, probes):
        return np.zeros((num_texts, len(probes)), np.uint64)

    monkeypatch.setattr(minhash, "densified_sketches", build_constant_sketches)
    monkeypatch.setattr(minhash, "TEXTS_PER_TILE", 4)
    rows = [(n, f"{generate_text(n // 2, 50)} ending{n}") for n in range(20)]
    groups = near_duplicate_groups(frame(TEXT_SCHEMA, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, [(n, n - n % 2) for n in range(20)])


def test_skips_cell_comparison_for_texts_sharing_only_boilerplate(frame, monkeypatch):
    def fail_if_called(similarity, cell):
        raise AssertionError("a cell was compared")

    monkeypatch.setattr(minhash, "_merge_cell", fail_if_called)
    rows = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 18)}") for n in range(1, 500)
    ]
    assert near_duplicate_groups(frame(TEXT_SCHEMA, rows)).filter(
        "kept"
    ).count() == len(rows)


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_sketches_estimate_jaccard_similarity(size):
    num_pairs, offset = 200, size // 3
    elements = (
        np.arange(num_pairs)[:, None, None] * 10**6
        + np.array([[0], [offset]])
        + np.arange(size)
    )
    set_indices = np.repeat(np.arange(2 * num_pairs), size)
    sketches = minhash.densified_sketches(
        set_indices,
        splitmix64(elements.ravel()),
        2 * num_pairs,
        minhash.probe_orders(128),
    )
    assert (sketches[::2] == sketches[1::2]).mean() == pytest.approx(0.5, abs=0.02)


def test_handles_edge_case_rows(frame):
    long_text = generate_text(1, 400_000)
    cases = [
        (1, "a b c d e", 4, 1),
        (2, "A b\nc d e f", 5, 1),
        (2, "A b\nc d e f", 5, 1),
        (None, "a b c d e", 4, 1),
        (3, "É", 1, 3),
        (4, "é", 1, 4),
        (5, " é ", 1, 4),
        (6, None, 0, 6),
        (7, "", 0, 7),
        (8, "", 0, 8),
    ]
    rows = [row[:2] for row in cases] + [(9, long_text), (10, f"{long_text} more")]
    groups = near_duplicate_groups(
        corpus.with_conflicting_columns(frame(TEXT_SCHEMA, rows)), MinHashConfig(2)
    )
    groups = groups.collect()
    assert_same_rows(
        [row for row in groups if row.doc_id not in (9, 10)],
        [
            (doc_id, num_shingles, group_id, doc_id == group_id)
            for doc_id, _, num_shingles, group_id in cases
        ],
    )
    assert [row.component_id for row in groups if row.doc_id in (9, 10)] == [9, 9]
    assert near_duplicate_groups(frame(TEXT_SCHEMA, [])).collect() == []


def test_deduplicates_large_group_to_one_row(frame):
    rows = [(n // 2, f"{generate_text(1, 80)} {n % 700 // 2}") for n in range(3000)] + [
        (None, None)
    ]
    deduped_df = drop_near_duplicates(
        corpus.with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    )
    assert_same_rows(deduped_df.select("doc_id"), [(0,), (None,)])
    corpus.assert_conflicting_columns_preserved(deduped_df)


def test_sample_data_matches_reference_sql(spark, datasets):
    corpus.assert_query_matches_sql(spark, datasets["medium"], "near_duplicates")
