"""Exact top-k inner-product search using branch and bound on a ball tree per shard.

A query's score against any vector in a ball is at most dot(query, centre) + radius * norm(query)
(Ram and Gray, "Maximum inner-product search using cone trees", 2012). Nodes are visited in order of
this upper bound, and only for queries whose kth best score could still improve.

The query set can be as large as the table, so it is split into blocks and never broadcast. Shards
are searched in waves of increasing size. After each wave, a query's current kth best hit becomes
the pruning threshold for later shards, which return only better hits.
"""

import heapq
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from coldhaul.llm.words import enumerate_group_members
from coldhaul.operators.ranking import top_n_per_group
from coldhaul.sources.scratch import materialize

LEAF_ROWS = 256
WAVE_GROWTH = 8

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_HITS = "query_id bigint, id bigint, score bigint"


class Ball(NamedTuple):
    """A ball tree node. Leaves hold shard indices in `rows`; internal nodes have two `children`."""

    centre: np.ndarray
    radius: float
    least_id: int
    rows: np.ndarray | None
    children: tuple["Ball", ...]


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x), or null if that does not fit in a bigint."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(2**63), floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` hits as `query_id`, 1-based `rank`, candidate id and `score`.

    Both inputs have integer ids and integer vectors (see `quantise`), so scores are exact. Ties go
    to the smaller id, and a query with fewer than `k` candidates returns them all. Each task holds
    about `shard_rows` candidates and `block_rows` queries. A candidate is shuffled once per block
    and a query once per shard, so larger tasks reduce shuffle volume.

    Rows are skipped if the id, vector or any component is null, or if the squared norm overflows a
    bigint. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
    vector. The result is empty if either input is empty. Other columns are ignored.
    """
    queries, num_blocks = _partition_by_id(
        queries, id_column, vector_column, block_rows, "block"
    )
    candidates, num_shards = _partition_by_id(
        candidates, id_column, vector_column, shard_rows, "shard"
    )
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))

    top_k = queries.selectExpr(
        "id AS query_id", "id", "0L AS score", "0 AS rank"
    ).limit(0)
    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(num_shards, max(1, start_shard * WAVE_GROWTH))
        thresholds = top_k.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS kth_score", "id AS kth_id"
        )
        wave_queries = queries.join(thresholds, "id", "left").withColumn(
            "shard", explode(sequence(lit(start_shard), lit(end_shard - 1)))
        )
        wave_candidates = candidates.filter(
            col("shard").between(start_shard, end_shard - 1)
        )
        hits = (
            wave_queries.groupBy("shard", "block")
            .cogroup(
                wave_candidates.withColumn("block", block_ids).groupBy("shard", "block")
            )
            .applyInArrow(
                lambda block, shard: _search_shard(k, skip_own_id, block, shard), _HITS
            )
        )
        merged_hits = top_k.drop("rank").unionByName(hits)
        top_k = materialize(
            top_n_per_group(merged_hits, ["query_id"], [desc("score"), "id"], k, "rank")
        )
        start_shard = end_shard
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")


def _partition_by_id(
    df: DataFrame, id_column: str, vector_column: str, size: int, name: str
) -> tuple[DataFrame, int]:
    """Hash valid rows by id into buckets of about `size`; return the rows and the bucket count."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_df = materialize(
        df.select(
            col(id_column).cast("bigint").alias("id"),
            col(vector_column).cast("array<bigint>").alias("vector"),
        )
        .filter(col("id").isNotNull() & (squared_norm < float(2**63)))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    num_buckets = max(1, math.ceil(valid_df.count() / size))
    return (
        valid_df.withColumn(name, pmod(xxhash64("id"), lit(num_buckets)).cast("int")),
        num_buckets,
    )


def build_ball_tree(points: np.ndarray, ids: np.ndarray, indices: np.ndarray) -> Ball:
    """Build a ball tree by recursively halving points along the axis between two distant pivots."""
    node_points = points[indices]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    if len(indices) <= LEAF_ROWS:
        return Ball(centre, distances.max(), ids[indices].min(), indices, ())
    left_pivot = node_points[distances.argmax()]
    right_pivot = node_points[np.linalg.norm(node_points - left_pivot, axis=1).argmax()]
    halves = np.array_split(
        indices[np.lexsort((ids[indices], node_points @ (right_pivot - left_pivot)))], 2
    )
    children = tuple(build_ball_tree(points, ids, half) for half in halves)
    return Ball(centre, distances.max(), ids[indices].min(), None, children)


class TopKHits:
    """Track each query's top k hits in a shard, with the kth score and id as the threshold."""

    def __init__(self, k: int, kth_scores: np.ndarray, kth_ids: np.ndarray):
        # Initialise every slot with the kth best from earlier shards, which a new hit must outrank.
        self._earlier = kth_scores[:, None], kth_ids[:, None]
        self.scores, self.ids = (
            np.repeat(column, k, axis=1) for column in self._earlier
        )

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Update the top k from a score matrix with a row per query and a column per candidate."""
        rows, columns = np.nonzero(
            self.beaten_by(query_indices, scores, ids) & (scores > _LOWEST)
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        hit_queries = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((ids, ~scores, hit_queries))
        top_indices = order[
            np.searchsorted(hit_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and score of each top-k hit from this shard."""
        is_new = (self.scores != self._earlier[0]) | (self.ids != self._earlier[1])
        return np.nonzero(is_new)[0], self.ids[is_new], self.scores[is_new]


def _search_shard(
    k: int, skip_own_id: bool, block: pa.Table, shard: pa.Table
) -> pa.Table:
    query_ids = block["id"].to_numpy()
    candidate_ids = shard["id"].to_numpy()
    top_k = TopKHits(
        k,
        block["kth_score"].fill_null(_LOWEST).to_numpy(),
        block["kth_id"].fill_null(_HIGHEST).to_numpy(),
    )
    if len(block) and len(shard):
        vectors = _to_matrix(
            pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
        )
        excluded_ids = query_ids if skip_own_id else None
        branch_and_bound(
            vectors[: len(block)],
            excluded_ids,
            vectors[len(block) :],
            candidate_ids,
            top_k,
        )
    query_indices, hit_ids, scores = top_k.hits()
    return pa.table(
        {"query_id": query_ids[query_indices], "id": hit_ids, "score": scores}
    )


def branch_and_bound(
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    vectors: np.ndarray,
    ids: np.ndarray,
    top_k: TopKHits,
) -> int:
    """Update `top_k` from each leaf that could improve it; return the number of scores computed."""
    query_points = queries.astype(float)
    points = vectors.astype(float)
    query_norms = np.linalg.norm(query_points, axis=1)
    max_scores = query_norms * np.linalg.norm(points, axis=1).max()
    if max_scores.max() < 2**52:
        # Doubles represent these sums exactly and are much faster to multiply than integers.
        queries, vectors = query_points, points

    def make_heap_entry(node: Ball, active_queries: np.ndarray) -> tuple:
        raw_bounds = (
            query_points[active_queries] @ node.centre
            + query_norms[active_queries] * node.radius
        )
        bounds = np.floor(raw_bounds + 1e-9 * max_scores[active_queries])
        return -bounds.mean(), node.least_id, node, active_queries, bounds

    heap = [
        make_heap_entry(
            build_ball_tree(points, ids, np.arange(len(ids))), np.arange(len(queries))
        )
    ]
    num_scores = 0
    while heap:
        *_, node, active_queries, bounds = heapq.heappop(heap)
        active_queries = active_queries[
            top_k.beaten_by(active_queries, bounds[:, None], node.least_id)[:, 0]
        ]
        if not len(active_queries):
            continue
        for child in node.children:
            heapq.heappush(heap, make_heap_entry(child, active_queries))
        if node.rows is not None:
            scores = (queries[active_queries] @ vectors[node.rows].T).astype(np.int64)
            if excluded_ids is not None:
                scores[excluded_ids[active_queries, None] == ids[node.rows]] = _LOWEST
            top_k.offer(active_queries, scores, ids[node.rows])
            num_scores += scores.size
    return num_scores


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), sizes.max()), np.int64)
    matrix[enumerate_group_members(sizes)] = vectors.flatten().to_numpy()
    return matrix
