"""Vectorised word tokenisation and hashing over flat arrays, for use inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time. A longer text gets its own chunk.
CHUNK_BYTES = 2 << 20


class WordSpans(NamedTuple):
    """Words as byte ranges of `data`. Text i has words `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Within a batch, equal codes mean equal words."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return word_hashes(vocab_bytes)[self.codes]

    def joined(self, replacements: pa.Array, separator: str | bytes) -> pa.Array:
        """Look up each word's code in `replacements` and join the results per text."""
        word_lists = pa.LargeListArray.from_arrays(
            self.offsets, replacements.take(self.codes)
        )
        return pc.binary_join(word_lists, pa.scalar(separator, replacements.type))


def chunks(*texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive row slices, each with about `CHUNK_BYTES` of text in the given columns."""
    byte_ends = np.cumsum(
        sum(pc.binary_length(column).fill_null(0).to_numpy() for column in texts)
    )
    start = 0
    while start < len(byte_ends):
        byte_offset = byte_ends[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(byte_ends, byte_offset + CHUNK_BYTES, "right")),
        )
        yield slice(start, stop)
        start = stop


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their `text` column."""
    return (
        batch[row_slice] for batch in batches for row_slice in chunks(batch["text"])
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of n texts and their n + 1 boundary offsets."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def texts_from_bytes(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and boundary offsets; the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_spans(texts: pa.Array) -> WordSpans:
    data, bounds = text_bytes(texts)
    in_word = np.concatenate([[False], is_word_byte(data), [False]])
    mid_word = in_word[:-1] & in_word[1:]
    mid_word[bounds] = False
    starts = np.flatnonzero(in_word[1:] ^ mid_word)
    ends = np.flatnonzero(in_word[:-1] ^ mid_word)
    return WordSpans(data, starts, ends, np.searchsorted(starts, bounds))


def encode_words(spans: WordSpans) -> EncodedWords:
    bounds = np.append(np.column_stack([spans.starts, spans.ends]), len(spans.data))
    words_and_gaps = texts_from_bytes(spans.data, bounds)
    encoded = words_and_gaps.take(
        np.arange(0, len(words_and_gaps), 2)
    ).dictionary_encode()
    return EncodedWords(encoded.indices.to_numpy(), spans.offsets, encoded.dictionary)


def split_words(texts: pa.Array) -> EncodedWords:
    return encode_words(word_spans(texts))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def enumerate_group_members(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each member's group index and position within the group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every `width`-word window within a text."""
    text_ids, positions = enumerate_group_members(
        np.maximum(np.diff(offsets) - width + 1, 0)
    )
    return text_ids, offsets[text_ids] + positions


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64's output function, a pseudorandom bijection on 64-bit integers."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a polynomial rolling hash per window of word hashes, in time independent of width."""
    base = 0x9E3779B97F4A7C15
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(base, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverses[starts]
    )


def first_matching_window(
    words: EncodedWords,
    starts: np.ndarray,
    width: int,
    within: np.ndarray | None = None,
) -> np.ndarray:
    """For each window, return the index of the first with the same words (and `within` value).

    Candidate matches are found by sorting on a hash, then verified word by word. Hash collisions
    are retried with a different hash, so the result is exact.
    """
    first_matches = np.arange(len(starts))
    pending = first_matches.copy()
    for attempt in itertools.count(1):
        if not len(pending):
            return first_matches
        hashes = splitmix64(np.arange(len(words.vocabulary)) + (attempt << 32))[
            words.codes
        ]
        keys = window_hashes(hashes, starts[pending], width)
        if within is not None:
            keys += within[pending].astype(np.uint64)
        dups, firsts = (pending[indices] for indices in _find_duplicate_keys(keys))
        is_match = (
            np.ones(len(dups), bool)
            if within is None
            else within[dups] == within[firsts]
        )
        dup_starts = starts[dups]
        first_starts = starts[firsts]
        for offset in range(width):
            is_match &= (
                words.codes[offset:][dup_starts] == words.codes[offset:][first_starts]
            )
        first_matches[dups[is_match]] = firsts[is_match]
        pending = np.sort(dups[~is_match])


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate keys and their first occurrences, comparing low bits only."""
    # Packing the index into each key and sorting is several times faster than an argsort.
    index_bits = len(keys).bit_length()
    sorted_keys = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
    dups = np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) >> index_bits == 0) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(dups, prepend=-1) > 1, dups - 1, 0)
    )
    index_mask = (1 << index_bits) - 1
    return sorted_keys[dups] & index_mask, sorted_keys[run_starts] & index_mask
