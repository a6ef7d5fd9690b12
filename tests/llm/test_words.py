"""Tests that the array helpers match pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coldhaul.llm import frames, words
from tests.llm.corpus import split_words

some_texts = st.lists(
    st.none() | st.text("ab é\n\t\x0b\x00\xa0\x1c語", max_size=30), max_size=6
)


@settings(deadline=None)
@given(some_texts)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokens = words.split_words(pa.array(["before", *texts], pa.string())[1:])
    decoded = tokens.vocabulary.take(tokens.codes).to_pylist()
    ranges = zip(tokens.offsets, tokens.offsets[1:])
    assert [decoded[start:end] for start, end in ranges] == [
        split_words(text) for text in texts
    ]


def test_window_matching_is_exact_despite_hash_collisions(monkeypatch):
    original_window_hashes = words.window_hashes
    monkeypatch.setattr(
        words, "window_hashes", lambda *args: original_window_hashes(*args) % 5
    )
    letters = np.random.default_rng(0).choice(list("abc"), (4, 60))
    tokens = words.split_words(pa.array([" ".join(row) for row in letters]))
    doc_indices, starts = words.sliding_windows(tokens.offsets, 3)
    for group_ids in (None, doc_indices):
        keys = [
            (group_ids is None or doc_index, *tokens.codes[start : start + 3])
            for doc_index, start in zip(doc_indices, starts)
        ]
        assert words.first_matching_window(tokens, starts, 3, group_ids).tolist() == [
            *map(keys.index, keys)
        ]


def test_chunking_limits_size_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(words, "CHUNK_BYTES", 10)
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "dd"])
    assert [len(texts[chunk]) for chunk in words.chunks(texts)] == [3, 1, 1]


def test_hash_prefilter_has_no_false_negatives(spark):
    df = spark.range(5000).selectExpr("id", "xxhash64(id) AS hash")
    candidate_ids = {
        row.id
        for row in frames.prefilter_by_hash(df, df.filter("id < 100"), "hash").collect()
    }
    assert set(range(100)) <= candidate_ids and len(candidate_ids) < 110


def test_sample_texts_deduplicates_and_limits_rows_per_label(frame):
    rows = [("a", "same")] * 50 + [("b", f"text {n}") for n in range(50)]
    sample_df = frames.sample_texts(frame("label string, text string", rows), 3)
    assert sorted(row.label for row in sample_df.collect()) == ["a", "b", "b", "b"]
