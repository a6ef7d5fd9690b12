"""Pack tokenised documents into fixed-length sequences with little padding.

Documents are split into chunks no longer than a sequence. The packing plan is computed from the
histogram of chunk lengths, whose size is independent of the corpus size (Krell et al., "Efficient
sequence packing without cross-contamination", 2021). Each chunk is then assigned a slot in that
plan by its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from coldhaul.llm.frames import (
    hint_shuffle_hash,
    to_valid_utf8,
    temp_column_name,
    join_details,
)
from coldhaul.llm.tokens import ID_BYTES, CachingEncoder, pack_token_ids
from coldhaul.llm.words import enumerate_group_members, text_chunks
from coldhaul.operators.ranking import with_row_number
from coldhaul.session import create_local_df
from coldhaul.sources.scratch import materialize

Pattern = tuple[int, ...]


def tokenise_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each text, append `end_id` and split into chunks of at most `capacity` tokens.

    Each chunk has its document's id and `doc_tokens`, its `start` and `length`, and its token `ids`
    as little-endian 32-bit integers. A null or empty text yields only `end_id`. Duplicate rows and
    rows with null ids are processed too. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select(
        col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # Broadcast so that executors don't need the file and each worker builds the vocabulary once.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_chunk_batches, broadcast_tokenizer, end_id, capacity),
        f"id {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary",
    ).withColumnRenamed("id", id_column)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    key_columns: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add each chunk's `sequence_id` (consecutive from 0) and its `offset` in that sequence.

    Chunks of equal `length` are ranked by a hash of `key_columns`, so packing is deterministic.
    Duplicate chunks get separate slots. A chunk whose length is null or outside 1 to `capacity`
    gets nulls. Empty input gives empty output. Other columns are preserved unless an output column
    has the same name.
    """
    row_id_column = temp_column_name()
    # Use zstd: half the bytes of 32-bit token ids are zero, which only entropy coding exploits.
    indexed_chunks = chunks.withColumn(row_id_column, monotonically_increasing_id())
    materialized_chunks = materialize(indexed_chunks, compression="zstd")
    lengths = materialized_chunks.filter(col("length").between(1, capacity)).select(
        col(row_id_column).alias("key"), "length", xxhash64(*key_columns).alias("draw")
    )
    histogram = dict(lengths.groupBy("length").count().collect())
    # Bounded for any corpus size: at most two patterns per length and `capacity` slots per pattern.
    slots = create_local_df(
        chunks.sparkSession,
        _iter_pattern_slots(shortest_pack_first(histogram, capacity)),
        "fits bigint, first_rank bigint, last_rank bigint, first_sequence bigint, offset bigint",
    )
    assignments = (
        with_row_number(lengths, ["length"], ["draw"], "rank")
        .join(
            broadcast(slots),
            expr("length = fits AND rank BETWEEN first_rank AND last_rank"),
        )
        .selectExpr(
            "key", "first_sequence + rank - first_rank AS sequence_id", "offset"
        )
    )
    return join_details(
        materialized_chunks,
        col(row_id_column),
        hint_shuffle_hash(assignments),
        lambda slot: {"sequence_id": slot["sequence_id"], "offset": slot["offset"]},
    ).drop(row_id_column)


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id`, with its padded `ids` and ordered chunk `lengths`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_chunks.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, capacity * ID_BYTES, lit(pack_token_ids([pad_id]))).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Pattern, int]]:
    """Return (length pattern, sequence count) pairs that cover the histogram exactly.

    Chunks are assigned longest first to the sequences with the most free space. Sequences that
    share a pattern are updated in one step, so the running time is independent of the counts.
    """
    packs: list[tuple[int, Pattern, int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if packs and packs[0][0] + length <= capacity:
                used_tokens, pattern, available = heapq.heappop(packs)
                chunks_per_pack, count = 1, min(available, remaining)
                if count < available:
                    heapq.heappush(packs, (used_tokens, pattern, available - count))
            else:
                # A new sequence remains the shortest pack until no more chunks of this length fit.
                used_tokens, pattern, chunks_per_pack = (
                    0,
                    (),
                    min(capacity // length, remaining),
                )
                count = remaining // chunks_per_pack
            heapq.heappush(
                packs,
                (
                    used_tokens + chunks_per_pack * length,
                    pattern + chunks_per_pack * (length,),
                    count,
                ),
            )
            remaining -= chunks_per_pack * count
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _iter_pattern_slots(
    patterns: Sequence[tuple[Pattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield (length, first rank, last rank, first sequence id, offset) for each pattern slot."""
    last_rank_by_length: dict[int, int] = {}
    first_sequence_id = 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            previous_rank = last_rank_by_length.get(length, 0)
            yield length, previous_rank + 1, previous_rank + count, first_sequence_id, offset
            last_rank_by_length[length], offset = previous_rank + count, offset + length
        first_sequence_id += count


def _chunk_batches(
    tokenizer: Broadcast, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(tokenizer.value)
    end_token = pack_token_ids([end_id])
    bytes_per_chunk = capacity * ID_BYTES
    for batch in text_chunks(batches):
        encoded_docs = [ids + end_token for ids in encoder.encode(batch["text"])]
        token_counts = np.array([len(ids) // ID_BYTES for ids in encoded_docs])
        doc_indices, chunk_indices = enumerate_group_members(
            -(-token_counts // capacity)
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_indices),
                "start": chunk_indices * capacity,
                "length": np.minimum(
                    token_counts[doc_indices] - chunk_indices * capacity, capacity
                ),
                "doc_tokens": token_counts[doc_indices],
                "ids": [
                    encoded_docs[i][start : start + bytes_per_chunk]
                    for i, start in zip(doc_indices, chunk_indices * bytes_per_chunk)
                ],
            }
        )
