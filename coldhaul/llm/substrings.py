"""Exact substring deduplication using super-k-mer partitioning.

The minimiser of a word window is its lowest-ranked phrase (a short n-gram). Identical windows have
the same minimiser, and adjacent windows usually do too. Each run of windows sharing a minimiser (a
super-k-mer) is shuffled as a single string to that minimiser's bucket, where sorting finds exact
duplicates (Li et al., "Memory efficient minimum substring partitioning", 2013).

Buckets stay small even on skewed data. Duplicates found on the map side are shuffled as positions
only, without their text. Frequent phrases rank last so they are not chosen as minimisers, and a
window containing only frequent phrases is bucketed by the hash of the full window.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, struct

from coldhaul.llm.frames import (
    hint_shuffle_hash,
    make_text_udf,
    to_valid_utf8,
    temp_column_name,
    join_details,
    with_struct_fields,
)
from coldhaul.llm.words import (
    WordSpans,
    EncodedWords,
    coverage_mask,
    encode_words,
    first_matching_window,
    counts_to_offsets,
    splitmix64,
    segment_sums,
    text_bytes,
    text_chunks,
    texts_from_bytes,
    window_hashes,
    sliding_windows,
    word_hashes,
    word_spans,
)
from coldhaul.session import get_shuffle_partitions
from coldhaul.sources.scratch import materialize

WINDOWS_PER_BUCKET = 250_000
# Each task buffers this many bytes of super-k-mers before compressing them per bucket.
PARCEL_BYTES = 24 << 20

# Sample one in this many phrases to size the buckets and detect frequent phrases. Sampling only
# affects bucket assignment; every window is still checked for duplicates.
SCOUT_STEP = 256
MIN_SAMPLED_OCCURRENCES = 8
# Number of hash bits used to index the fixed-size lookup table of frequent phrases.
FREQUENT_BITS = 22
MAX_FREQUENT = 1 << 19


class _BucketLayout(NamedTuple):
    window: int
    phrase: int
    buckets: int
    frequent_slots: np.ndarray


class _Windows(NamedTuple):
    """Sliding windows over a batch of passages, ordered by document and position."""

    spans: WordSpans
    words: EncodedWords
    owners: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    places: np.ndarray
    is_first: np.ndarray
    is_repeat: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 20,
    minimiser_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the table.

    "Earlier" means in a document with a smaller integer id, or at a lower position in the same
    text. Duplicates are detected on the original input. Remaining words keep their trailing
    whitespace. Adds `n_words`, `n_removed` and `removed` (end-exclusive ranges of word positions).

    Null texts stay null and, like empty texts, have zero words. Rows with a null id are excluded
    from matching and keep their text. Rows with the same id share word positions and have the same
    ranges removed, so duplicate rows do not match each other. Empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """
    repeats_df = find_repeated_ranges(
        docs, window, minimiser_words, id_column, text_column
    )
    doc_ranges_df = repeats_df.groupBy(col("id").alias("key")).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    ranges_column = temp_column_name()
    joined_df = join_details(
        docs,
        col(id_column).cast("bigint"),
        hint_shuffle_hash(doc_ranges_df),
        lambda details: {ranges_column: details["ranges"]},
    )
    remove_ranges_udf = make_text_udf(
        _remove_word_ranges,
        f"`{text_column}` string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>",
    )
    return with_struct_fields(
        joined_df, remove_ranges_udf(to_valid_utf8(text_column), ranges_column)
    ).drop(ranges_column)


def find_repeated_ranges(
    docs: DataFrame, window: int, minimiser_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Return the word ranges (`id`, `start`, `end`) of repeated windows. Ranges may overlap."""
    texts = docs.select(
        col(id_column).cast("bigint").alias("id"),
        to_valid_utf8(text_column).alias("text"),
    ).filter("id IS NOT NULL")
    layout = _plan_bucket_layout(texts, window, min(minimiser_words, window))
    blocks_df = texts.mapInArrow(
        partial(_partition_super_kmers, layout),
        "bucket long, index binary, words binary",
    )
    # Buckets are similar in size, so round-robin assignment balances better than hash partitioning.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    assigned_df = blocks_df.withColumn(
        "task", (col("bucket") % num_partitions).cast("int")
    )
    by_bucket = assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", "bucket"
    )
    return by_bucket.applyInArrow(
        lambda bucket: _find_bucket_repeats(window, bucket),
        "id bigint, start bigint, end bigint",
    )


def _plan_bucket_layout(texts: DataFrame, window: int, phrase: int) -> _BucketLayout:
    sample_df = materialize(
        texts.select("text").mapInArrow(
            partial(_sample_phrase_slots, phrase), "slot int"
        )
    )
    frequent_df = (
        sample_df.groupBy("slot")
        .count()
        .filter(col("count") >= MIN_SAMPLED_OCCURRENCES)
        .orderBy(desc("count"), "slot")
        .limit(MAX_FREQUENT)
    )
    estimated_buckets = math.ceil(sample_df.count() * SCOUT_STEP / WINDOWS_PER_BUCKET)
    num_buckets = max(estimated_buckets, 4 * get_shuffle_partitions(texts.sparkSession))
    return _BucketLayout(
        window, phrase, num_buckets, frequent_df.toArrow()["slot"].to_numpy()
    )


def _hash_slots(phrase_hashes: np.ndarray) -> np.ndarray:
    return (phrase_hashes & ((1 << FREQUENT_BITS) - 1)).astype(np.int32)


def _sample_phrase_slots(
    phrase: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hash slots of randomly sampled phrases."""
    for chunk in text_chunks(batches):
        spans = word_spans(chunk["text"])
        _, starts = sliding_windows(spans.offsets, phrase)
        rng = np.random.default_rng(len(spans.data))
        sampled_starts = rng.choice(starts, rng.binomial(len(starts), 1 / SCOUT_STEP))
        word_indices = (sampled_starts[:, None] + np.arange(phrase)).ravel()
        hashes = word_hashes(_extract_passages(spans, word_indices, word_indices))
        yield pa.record_batch(
            {
                "slot": _hash_slots(
                    window_hashes(
                        hashes, np.arange(0, len(word_indices), phrase), phrase
                    )
                )
            }
        )


def _partition_super_kmers(
    layout: _BucketLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into super-k-mers, yielding one compressed block per bucket on each flush."""
    is_frequent = np.zeros(1 << FREQUENT_BITS, bool)
    is_frequent[layout.frequent_slots] = True
    indexes, passages, buffered_bytes = [], [], 0
    for chunk in text_chunks(batches):
        index, words = _extract_super_kmers(layout, is_frequent, chunk.sort_by("id"))
        indexes.append(index)
        passages.append(words)
        buffered_bytes += index.nbytes + index[-1].sum()
        if buffered_bytes >= PARCEL_BYTES:
            yield _serialise_buckets(np.hstack(indexes), np.concatenate(passages))
            indexes, passages, buffered_bytes = [], [], 0
    if buffered_bytes:
        yield _serialise_buckets(np.hstack(indexes), np.concatenate(passages))


def _extract_super_kmers(
    layout: _BucketLayout, is_frequent: np.ndarray, chunk: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index (bucket, id, start, end, size in bytes) and text of each super-k-mer.

    Known duplicates carry no text but are still sent to their own bucket, so each bucket produces
    the same result if a task is retried with its rows in a different order.
    """
    ids = chunk["id"].to_numpy()
    windows = _mark_repeated_windows(
        chunk["text"], ids, np.zeros_like(ids), layout.window
    )
    buckets = _assign_buckets(layout, is_frequent, windows)
    run_first, run_last = _find_window_runs(
        windows, windows.is_first | windows.is_repeat, 2 * buckets + windows.is_first
    )
    needs_text = windows.is_first[run_first]
    words = np.full(len(run_first), b"", object)
    words[needs_text] = _extract_passages(
        windows.spans,
        windows.starts[run_first[needs_text]],
        windows.starts[run_last[needs_text]] + layout.window - 1,
    )
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = windows.places[run_last] + layout.window
    return (
        np.stack(
            [
                buckets[run_first],
                windows.ids[run_first],
                windows.places[run_first],
                ends,
                sizes,
            ]
        ),
        words,
    )


def _assign_buckets(
    layout: _BucketLayout, is_frequent: np.ndarray, windows: _Windows
) -> np.ndarray:
    """Assign each window to a bucket based only on its words."""
    hashes = windows.words.hashes()
    ranks = window_hashes(
        hashes, np.arange(len(hashes) - layout.phrase + 1), layout.phrase
    )
    max_rank = np.iinfo(np.uint64).max
    ranks[is_frequent[_hash_slots(ranks)]] = max_rank
    phrases_per_window = layout.window - layout.phrase + 1
    width = 1
    while width < phrases_per_window:
        step = min(width, phrases_per_window - width)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step
    keys = ranks[windows.starts]
    all_frequent = keys == max_rank
    keys[all_frequent] = window_hashes(
        hashes, windows.starts[all_frequent], layout.window
    )
    return (splitmix64(keys) % layout.buckets).astype(np.int64)


def _serialise_buckets(index: np.ndarray, passages: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(index[0], kind="stable")
    buckets, group_starts = np.unique(index[0, order], return_index=True)
    groups = np.split(order, group_starts[1:])
    return pa.record_batch(
        {
            "bucket": buckets,
            "index": [_compress(index[1:, group].tobytes()) for group in groups],
            "words": [_compress(b"".join(passages[group])) for group in groups],
        }
    )


def _find_bucket_repeats(window: int, blocks: pa.Table) -> pa.Table:
    """Return the word ranges of a bucket's duplicate windows, excluding first occurrences."""
    index = np.hstack(
        [
            np.frombuffer(_decompress(part), np.int64).reshape(4, -1)
            for part in blocks["index"]
        ]
    )
    ids, positions, _, sizes = index
    passages = texts_from_bytes(
        b"".join(map(_decompress, blocks["words"])), counts_to_offsets(sizes)
    )
    order = np.lexsort((positions, ids))
    windows = _mark_repeated_windows(
        passages.take(order), ids[order], positions[order], window
    )
    run_first, run_last = _find_window_runs(windows, windows.is_repeat, windows.owners)
    repeat_ranges = np.stack(
        [
            windows.ids[run_first],
            windows.places[run_first],
            windows.places[run_last] + window,
        ]
    )
    return pa.table(
        list(np.hstack([index[:3, sizes == 0], repeat_ranges])), ["id", "start", "end"]
    )


def _mark_repeated_windows(
    passages: pa.Array, ids: np.ndarray, positions: np.ndarray, window: int
) -> _Windows:
    """Flag repeated windows in passages sorted by document (`ids`) and start word (`positions`)."""
    spans = word_spans(passages)
    words = encode_words(spans)
    passage_indices, starts = sliding_windows(words.offsets, window)
    ids = ids[passage_indices]
    positions = (positions - words.offsets[:-1])[passage_indices] + starts
    if ((ids[1:] == ids[:-1]) & (positions[1:] < positions[:-1])).any():
        # Rows with the same id overlap, so the first window in the array may not be the earliest.
        order = np.lexsort((positions, ids))
        first_matches = np.empty_like(order)
        first_matches[order] = order[
            first_matching_window(words, starts[order], window)
        ]
    else:
        first_matches = first_matching_window(words, starts, window)
    is_first = first_matches == np.arange(len(first_matches))
    is_repeat = (ids[first_matches] != ids) | (positions[first_matches] != positions)
    return _Windows(
        spans, words, passage_indices, starts, ids, positions, is_first, is_repeat
    )


def _find_window_runs(
    windows: _Windows, mask: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of selected windows sharing a passage and key."""
    same_group = (windows.owners[1:] == windows.owners[:-1]) & (keys[1:] == keys[:-1])
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = same_group & mask[1:] & mask[:-1]
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )


def _extract_passages(
    spans: WordSpans, first_words: np.ndarray, last_words: np.ndarray
) -> np.ndarray:
    data = spans.data.tobytes()
    ranges = zip(spans.starts[first_words].tolist(), spans.ends[last_words].tolist())
    return np.fromiter(
        (data[start:end] for start, end in ranges), object, len(first_words)
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.Codec("zstd", 6).compress(
        data, asbytes=True
    )


def _decompress(packed: pa.BinaryScalar) -> pa.Buffer:
    data = packed.as_py()
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")


def _remove_word_ranges(texts: pa.Array, ranges: pa.ListArray) -> list:
    """Return the texts with `ranges` removed, total and removed word counts, and merged ranges."""
    spans, (_, bounds) = word_spans(texts), text_bytes(texts)
    offsets, text_indices = spans.offsets, pc.list_parent_indices(ranges).to_numpy()
    starts, ends = (
        np.minimum(
            offsets[text_indices] + endpoints.to_numpy(), offsets[text_indices + 1]
        )
        for endpoints in ranges.flatten().flatten()
    )
    is_removed = coverage_mask(starts, ends, len(spans.starts))

    continues_run = np.zeros(len(is_removed) + 1, bool)
    continues_run[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_run[:-1])
    ends = np.flatnonzero(is_removed & ~continues_run[1:]) + 1
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    per_text_offsets = np.searchsorted(starts, offsets)
    merged_ranges = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )

    byte_starts = spans.starts[starts]
    byte_ends = np.minimum(
        np.append(spans.starts, bounds[-1])[ends], bounds[text_indices + 1]
    )
    retained_slices = [
        spans.data[start:end]
        for start, end in zip([0, *byte_ends], [*byte_starts, bounds[-1]])
    ]
    retained_bounds = (
        bounds - counts_to_offsets(byte_ends - byte_starts)[per_text_offsets]
    )
    deduped_texts = texts_from_bytes(
        np.concatenate(retained_slices), retained_bounds
    ).cast(texts.type)
    return [
        pc.if_else(texts.is_valid(), deduped_texts, texts),
        np.diff(offsets),
        segment_sums(is_removed, offsets),
        pa.ListArray.from_arrays(per_text_offsets.astype(np.int32), merged_ranges),
    ]
