"""Tests that sequence packing preserves every document's token IDs with little padding."""

import os
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coldhaul.llm import packing, queries
from coldhaul.llm.tokens import CachingEncoder, pack_token_ids
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text

fragment_strategy = st.sampled_from(
    [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "'s",
        "'",
        "It",
        "soup",
        " ",
        "\n",
        ".",
        "é",
        "É",
        "e\u0301",
    ]
    + ["\u0338", "=", "İ", "ΟΣ", "\xa0", "\x1c", "12", "ß", "語"]
)


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = queries.TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(
    text: str | None, name: str = queries.TOKENIZER_FILE
) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.none() | st.lists(fragment_strategy | st.text(max_size=3)).map("".join)
    )
)
def test_caching_encoder_matches_full_text_encoding(name, by_words, texts):
    encoder = CachingEncoder(tokenizer(name))
    assert encoder.by_words == by_words
    expected = [pack_token_ids(reference_token_ids(text, name)) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())) == expected


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 30)))
def test_histogram_packing_matches_per_chunk_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        if packs and packs[0] + length <= 32:
            packs[0] += length
        else:
            packs.append(length)
    patterns = packing.shortest_pack_first(histogram, 32)
    assert Counter(
        sum(lengths) for lengths, n in patterns for _ in range(n)
    ) == Counter(packs)
    assert (
        Counter(n for pattern, count in patterns for n in pattern * count) == histogram
    )


def test_pattern_count_is_bounded_for_large_chunk_counts():
    patterns = packing.shortest_pack_first(
        {n: 10**12 // n for n in range(1, 2049)}, 2048
    )
    assert len(patterns) <= 2 * 2048


def test_edge_case_rows_round_trip_through_packing(frame, like_a_cluster):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, generate_text(1, 20_000)),
        (4, "a " * 63),
    ]
    rows += [(5, "the same row")] * 50
    docs_df = corpus.with_conflicting_columns(frame(TEXT_SCHEMA, rows), "length")
    chunks_df = packing.tokenise_and_chunk(
        docs_df, get_tokenizer_path(), end_id=1, capacity=64
    )
    packed_df = packing.pack_chunks(
        corpus.with_conflicting_columns(chunks_df, "offset"), 64
    )
    corpus.assert_conflicting_columns_preserved(packed_df)
    assembled_df = packing.assemble_sequences(packed_df, pad_id=7, capacity=64)
    sequences = {row.sequence_id: row for row in assembled_df.collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert row.ids[4 * sum(row.lengths) :] == pack_token_ids(
            [7] * (64 - sum(row.lengths))
        )

    actual = [
        (
            c.doc_id,
            c.start,
            bytes(sequences[c.sequence_id].ids[4 * c.offset :][: 4 * c.length]),
        )
        for c in packed_df.collect()
    ]
    encoded_docs = [(doc_id, [*reference_token_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (n, i, pack_token_ids(ids[i:][:64]))
        for n, ids in encoded_docs
        for i in range(0, len(ids), 64)
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input_and_invalid_chunk_lengths(frame):
    empty_df = packing.tokenise_and_chunk(
        frame(TEXT_SCHEMA, []), get_tokenizer_path(), end_id=1
    )
    assert packing.pack_chunks(empty_df).collect() == []
    chunks_df = frame(
        "doc_id int, start int, length int", [(1, 0, None), (2, 0, 9), (3, 0, 8)]
    )
    packed_df = packing.pack_chunks(chunks_df, 8).select("doc_id", "sequence_id")
    assert_same_rows(packed_df, [(1, None), (2, None), (3, 0)])


def test_packed_sequences_are_contiguous_with_little_padding(spark, datasets):
    docs = queries.read_table(spark, datasets["medium"], "documents").collect()
    token_ids = {doc.doc_id: [*reference_token_ids(doc.text), 1] for doc in docs}
    chunks = queries.packed_sequences(spark, datasets["medium"]).collect()
    sequence_lengths = defaultdict(int)
    doc_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        chunk_tokens = token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(pack_token_ids(chunk_tokens))
        doc_lengths[chunk.doc_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.99 * 2048 * len(sequence_lengths)
