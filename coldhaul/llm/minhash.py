"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Sketch each text using one-permutation hashing with optimal densification (Shrivastava,
   "Optimal densification for fast and accurate minwise hashing", 2017). Texts with identical word
   sequences are deduplicated into one node.
2. Split each sketch into bands; texts that match in a band share a bucket. Each bucket member is
   paired only with the centre (the smallest node), so n texts give n - 1 candidate pairs.
3. Verify the candidate pairs on their full shingle sets and compute connected components.
4. Two members may be similar even if neither is similar to the centre. In buckets that still span
   several components, the other members therefore act as centres in turn, in bounded-size tasks
   that return only the edges that merge components. Texts with too many unique shingles provably
   match nothing and are pruned, which clears the buckets caused by boilerplate alone. Only this
   step can be superlinear: it compares each remaining node outside its bucket's largest component
   with the other bucket members.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from coldhaul.functions.values import quoted_column
from coldhaul.llm.frames import (
    document_key,
    hint_shuffle_hash,
    make_text_udf,
    prefilter_by_hash,
    to_valid_utf8,
    temp_column_name,
)
from coldhaul.llm.words import (
    CHUNK_BYTES,
    EncodedWords,
    chunks,
    first_matching_window,
    splitmix64,
    split_words,
    text_chunks,
    window_hashes,
    sliding_windows,
)
from coldhaul.operators.graph import connected_components
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.ranking import first_row_per_group
from coldhaul.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000
# A tile holds about `CHUNK_BYTES` of text, capped at roughly this many texts.
TEXTS_PER_TILE = 2048


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their shingle sets (`shingle_words` consecutive words, ASCII
    lowercased) have a Jaccard similarity of at least `threshold`. The number of bands is chosen so
    that a pair exactly at the threshold shares no bucket with probability `miss_chance`. This
    false-negative rate drops quickly for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-5

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - self.threshold**self.band_rows, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_probability))

    def holds(
        self, overlap: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integers, so pairs exactly at the threshold match."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        union = sizes + other_sizes - overlap
        return (overlap > 0) & (
            overlap * threshold.denominator >= union * threshold.numerator
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` and `kept` flag.

    Groups are the connected components of the near-duplicate graph. A component's id is its
    smallest document id, and that document is kept. A text shorter than a shingle counts as one
    shingle. Null texts and texts with no words have no shingles, match nothing and are kept. Null
    ids sort last. Rows with the same id and text get the same result; if different texts share an
    id, a component keeps only one. Empty input gives empty output, and other columns are not read.
    """
    groups = _assign_duplicate_groups(docs, similarity, id_column, text_column)
    return groups.select(
        col("document.id").alias(id_column),
        "n_shingles",
        col("keeper.id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, per document kept by `near_duplicate_groups`."""
    key_column = temp_column_name()
    representatives = _assign_duplicate_groups(
        docs, similarity, id_column, text_column
    ).filter("document = keeper")
    tiebreak_columns = [
        quoted_column(name) for name in docs.columns if name != text_column
    ]
    keyed_docs = docs.withColumn(key_column, document_key(id_column, text_column))
    deduplicated_docs = first_row_per_group(
        keyed_docs, [key_column], [struct(*tiebreak_columns).cast("string")]
    )
    representative_keys = hint_shuffle_hash(
        representatives.select(col("document").alias(key_column))
    )
    return deduplicated_docs.join(representative_keys, key_column, "left_semi").drop(
        key_column
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `document` key, `n_shingles` and group representative's key (`keeper`)."""
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        to_valid_utf8(text_column).alias("text"),
    )
    sketch_udf = make_text_udf(
        partial(
            _compute_sketches,
            similarity,
            probe_orders(similarity.bands * similarity.band_rows),
        ),
        "n_shingles bigint, wording binary, buckets array<bigint>",
    )
    sketches = materialize(texts.select("document", inline(array(sketch_udf("text")))))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("wording")
        .agg(F.min("document").alias("document"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )

    labelled_nodes = _with_components(
        nodes.drop("buckets"), _cluster_near_duplicates(nodes, texts, similarity)
    )
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("document").alias("keeper")
    )
    representatives_by_digest = lookup_join(
        labelled_nodes.drop("document"), representatives, ["component"]
    )
    return lookup_join(sketches, representatives_by_digest, ["wording"], "left").select(
        "document", "n_shingles", coalesce("keeper", "document").alias("keeper")
    )


def _cluster_near_duplicates(
    nodes: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the `component` of every `node` that has a near duplicate."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    centres = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("centre"), count("*").alias("size"))
        .filter("size > 1")
    )
    members = materialize(
        lookup_join(node_buckets, hint_shuffle_hash(centres.drop("size")), ["bucket"])
    )
    candidates = materialize(
        _lookup_node_texts(nodes.join(members, "node", "left_semi"), texts)
    )
    non_centre_members = members.filter("node != centre")

    pairs = non_centre_members.selectExpr("centre AS a", "node AS b").distinct()
    for side in "ba":
        pairs = lookup_join(pairs, candidates.toDF(side, f"text_{side}"), [side])
    components = _find_components(
        pairs.mapInArrow(
            partial(_verify_candidate_pairs, similarity), "a bigint, b bigint"
        )
    )

    unresolved = materialize(
        _find_unresolved_nodes(
            _with_components(non_centre_members.drop("centre"), components), components
        )
    )
    cells = _assign_comparison_cells(
        _prune_by_similarity_bound(unresolved, candidates, similarity), candidates
    )
    merge_edges = cells.groupBy("hub", "cell").applyInArrow(
        lambda cell: _merge_cell(similarity, cell), "a bigint, b bigint"
    )
    return _find_components(
        components.select("node", "component").toDF("a", "b").unionByName(merge_edges)
    )


def _lookup_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `text` of each `node`, prefiltering to keep most other texts out of the shuffle."""
    node_keys = nodes.select("node", "document", xxhash64("document").alias("hash"))
    prefiltered_texts = prefilter_by_hash(
        texts.withColumn("hash", xxhash64("document")), node_keys, "hash"
    )
    return (
        prefiltered_texts.join(hint_shuffle_hash(node_keys), "document")
        .select("node", "text")
        .distinct()
    )


def _find_components(edges: DataFrame) -> DataFrame:
    stored_edges = materialize(edges)
    return connected_components(
        stored_edges.coalesce(stored_edges.count() // LINKS_PER_TASK + 1)
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, components, ["node"], "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each `node` in a bucket that spans several components, with its `component` and `hub`.

    A bucket's hub is its largest component, so the many buckets produced by one cluster of
    duplicates are resolved together.
    """
    members_with_sizes = lookup_join(
        members, components.groupBy("component").count(), ["component"], "left"
    )
    hubs = (
        members_with_sizes.groupBy("bucket")
        .agg(
            F.max(struct("count", "component"))["component"].alias("hub"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    return (
        lookup_join(members, hubs, ["bucket"])
        .select("hub", "component", "node")
        .distinct()
    )


def _prune_by_similarity_bound(
    unresolved: DataFrame, candidates: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep the unresolved nodes that could still match another node with the same hub.

    A shingle unique to one node counts towards the union of any pair with that node but never the
    intersection, which gives an upper bound on Jaccard similarity.
    """
    unique_counts = (
        candidates.join(unresolved, "node", "left_semi")
        .mapInArrow(
            partial(_count_shingles, similarity),
            "shingle long, uses long, node long, size long",
        )
        .groupBy("shingle")
        .agg(
            F.sum("uses").alias("uses"),
            F.max("node").alias("node"),
            F.max("size").alias("size"),
        )
        .filter("uses = 1")
        .groupBy("node", "size")
        .agg(count("*").alias("private"))
    )
    node_stats = materialize(
        lookup_join(unresolved, unique_counts, ["node"], "left").fillna(0)
    )
    min_unique_by_hub = node_stats.groupBy("hub").agg(F.min("private").alias("fewest"))
    max_overlap = col("size") - col("private")
    min_union = col("size") + col("fewest")
    could_match = max_overlap >= floor(similarity.threshold * min_union)
    return (
        lookup_join(node_stats, min_unique_by_hub, ["hub"])
        .filter(could_match)
        .select(*unresolved.columns)
    )


def _assign_comparison_cells(unresolved: DataFrame, candidates: DataFrame) -> DataFrame:
    """Assign each hub's texts to cells so that every `stray` text is compared with all the others.

    Texts outside the hub component are flagged `stray` and tiled separately from those inside it.
    A cell pairs two tiles, at least one of them `stray`: texts in the hub component are already
    connected and don't need to be compared with each other.
    """
    texts = lookup_join(unresolved, candidates, ["node"]).withColumn(
        "stray", col("component") != col("hub")
    )

    tile_fraction = greatest(
        octet_length("text") / CHUNK_BYTES, lit(1 / TEXTS_PER_TILE)
    )
    tile_counts = texts.groupBy("hub").agg(
        ceil(F.sum(when(col("stray"), tile_fraction))).alias("stray_tiles"),
        coalesce(ceil(F.sum(when(~col("stray"), tile_fraction))), lit(1)).alias(
            "hub_tiles"
        ),
    )
    tile_expr = "IF(stray, 0, stray_tiles) + pmod(xxhash64(node), IF(stray, stray_tiles, hub_tiles))"
    partner_tiles_expr = (
        "array_remove(sequence(0, stray_tiles + IF(stray, hub_tiles, 0) - 1), tile)"
    )
    return (
        lookup_join(texts, tile_counts, ["hub"])
        .withColumn("tile", expr(tile_expr))
        .withColumn("partner", explode(expr(partner_tiles_expr)))
        .selectExpr(
            "hub",
            "sort_array(array(tile, partner)) AS cell",
            "component",
            "stray",
            "text",
        )
    )


def probe_orders(n_bins: int) -> np.ndarray:
    """Return the densification probe sequences: row i lists the bins to try if bin i is empty."""
    return np.argsort(
        splitmix64(np.arange(n_bins * n_bins)).reshape(n_bins, n_bins), axis=1
    )


def densified_sketches(
    text_indices: np.ndarray, shingles: np.ndarray, texts: int, probes: np.ndarray
) -> np.ndarray:
    """Compute each text's minimum shingle hash per bin, filling empty bins from non-empty ones."""
    n_bins = len(probes)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(texts * n_bins, sentinel)
    np.minimum.at(
        min_hashes,
        text_indices * n_bins + (shingles % n_bins).astype(np.int64),
        shingles >> 1,
    )
    min_hashes = min_hashes.reshape(texts, n_bins)
    is_empty = min_hashes == sentinel
    sketches = min_hashes.copy()
    rows, columns = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    for probe in probes.T:
        if not len(rows):
            break
        probed_hashes = min_hashes[rows, probe[columns]]
        sketches[rows, columns] = probed_hashes
        rows = rows[probed_hashes == sentinel]
        columns = columns[probed_hashes == sentinel]
    return sketches


def _shingle_hashes(
    words: EncodedWords, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and hashes."""
    word_counts = np.diff(words.offsets)
    text_indices, starts = sliding_windows(words.offsets, width)
    is_first = first_matching_window(
        words, starts, width, within=text_indices
    ) == np.arange(len(starts))
    short_text_indices = np.flatnonzero((word_counts > 0) & (word_counts < width))
    text_indices = np.concatenate([text_indices[is_first], short_text_indices])
    starts = np.concatenate([starts[is_first], words.offsets[short_text_indices]])
    return text_indices, window_hashes(
        hashes, starts, np.minimum(word_counts, width)[text_indices]
    )


def _compute_sketches(
    similarity: MinHashConfig, probes: np.ndarray, texts: pa.Array
) -> list:
    """Compute each text's shingle count, word-sequence digest and LSH bucket per band."""
    words = _lower_case_words(texts)
    hashes = words.hashes()
    text_indices, shingles = _shingle_hashes(words, hashes, similarity.shingle_words)
    sketches = densified_sketches(text_indices, shingles, len(texts), probes)
    buckets = np.arange(similarity.bands, dtype=np.uint64)
    for row in np.split(sketches, similarity.band_rows, axis=1):
        buckets = splitmix64(buckets) ^ row
    list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * similarity.bands
    return [
        np.bincount(text_indices, minlength=len(texts)),
        [
            xxhash.xxh3_128_digest(word_hashes)
            for word_hashes in np.split(hashes, words.offsets[1:-1])
        ],
        pa.ListArray.from_arrays(list_offsets, buckets.view(np.int64).ravel()),
    ]


def _count_shingles(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle's document frequency per chunk, with one containing node and its size."""
    for chunk in text_chunks(batches):
        words = _lower_case_words(chunk["text"])
        text_indices, shingles = _shingle_hashes(
            words, words.hashes(), similarity.shingle_words
        )
        distinct_shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        nodes = chunk["node"].take(text_indices[first_indices])
        sizes = np.bincount(text_indices)[text_indices[first_indices]]
        yield pa.record_batch(
            {
                "shingle": distinct_shingles.view(np.int64),
                "uses": counts,
                "node": nodes,
                "size": sizes,
            }
        )


def _lower_case_words(texts: pa.Array) -> EncodedWords:
    return split_words(pc.ascii_lower(texts))


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle id) pairs. Shingle ids are collision-free.

    Texts shorter than a shingle are omitted because they can only match an identical word sequence.
    """
    words = _lower_case_words(texts)
    text_indices, starts = sliding_windows(words.offsets, width)
    pairs = np.sort(text_indices << 32 | first_matching_window(words, starts, width))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _verify_candidate_pairs(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate pairs whose exact Jaccard similarity meets the threshold."""
    for batch in batches:
        for chunk_slice in chunks(batch["text_a"], batch["text_b"]):
            pairs = batch[chunk_slice]
            texts = pa.concat_arrays([pairs["text_a"], pairs["text_b"]])
            text_indices, shingles = _shingle_sets(texts, similarity.shingle_words)
            pair_shingles = np.sort(text_indices % len(pairs) << 32 | shingles)
            overlap = np.bincount(
                pair_shingles[1:][np.diff(pair_shingles) == 0] >> 32,
                minlength=len(pairs),
            )
            sizes = np.split(np.bincount(text_indices, minlength=len(texts)), 2)
            yield pairs.select(["a", "b"]).filter(similarity.holds(overlap, *sizes))


def _merge_cell(similarity: MinHashConfig, cell: pa.Table) -> pa.Table:
    """Compare each `stray` text with the rest of the cell and return edges that merge components."""
    text_indices, shingles = _shingle_sets(
        cell["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.bincount(text_indices, minlength=len(cell))
    is_shared = np.bincount(shingles)[shingles] > 1
    shared_shingles, bit_indices = np.unique(shingles[is_shared], return_inverse=True)
    bitsets = np.zeros((len(shared_shingles) // 64 + 1, len(cell)), np.uint64)
    np.add.at(
        bitsets,
        (bit_indices >> 6, text_indices[is_shared]),
        1 << (bit_indices & 63).astype(np.uint64),
    )

    components = cell["component"].to_numpy().copy()
    edges = []
    for centre in np.flatnonzero(cell["stray"].to_numpy()):
        rows = bitsets[bitsets[:, centre] != 0]
        overlap = np.bitwise_count(rows & rows[:, [centre]]).sum(axis=0, dtype=np.int64)
        centre_component = components[centre]
        is_match = similarity.holds(overlap, sizes, sizes[centre]) & (
            components != centre_component
        )
        matched_components = np.unique(components[is_match])
        edges.extend((centre_component, other) for other in matched_components)
        components[np.isin(components, matched_components)] = centre_component
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), ["a", "b"])
