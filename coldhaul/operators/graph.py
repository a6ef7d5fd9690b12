"""Connected components and shortest paths for graphs too large for a single task.

Both algorithms alternate between a Spark shuffle and a task-local step that solves a bounded
subgraph, so a long chain converges in a few iterations instead of one per edge.
"""

import heapq
import itertools
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from coldhaul.operators.joins import lookup_join
from coldhaul.sources.scratch import materialize

# Pickle the UDFs by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# At Arrow's default batch size of 10,000 rows, a task holds one million edges at a time.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` id to every `node` of the undirected edges (`a`, `b`).

    The id is one of the component's nodes. Each iteration contracts nodes into the lowest-ranked
    node reachable within a chunk of edges, then relabels the edges. Ranks are rehashed in each
    iteration, so the graph shrinks by a constant factor on average regardless of its topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The edges of a
    high-degree node never need to be collected in a single task.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    mappings = []
    for iteration in itertools.count():
        ranked = edges.select(
            "a",
            "b",
            *(xxhash64(end, lit(iteration)).alias(f"rank_{end}") for end in "ab"),
        )
        forest = materialize(
            ranked.mapInArrow(
                _find_chunk_roots, f"node {node_type}, root {node_type}, rank bigint"
            )
        )
        mapping = materialize(
            forest.groupBy("node").agg(
                F.min(struct("rank", "root"))["root"].alias("component")
            )
        )
        mappings.append(mapping)
        contracted = _relabel(
            _relabel(forest, "node", mapping), "root", mapping
        ).filter("node != root")
        edges = materialize(
            contracted.select(
                least("node", "root").alias("a"), greatest("node", "root").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        components = materialize(_relabel(mappings.pop(), "component", components))
    return components


def shortest_paths(
    edges: DataFrame, sources: DataFrame, tile_fn: Callable[[Column], Column]
) -> DataFrame:
    """Return the minimum `cost` from any source to each reachable `node`, then the fewest `hops`.

    Edges are directed (`source`, `target`, `cost`), with bigint nodes and non-negative costs.
    `tile_fn` assigns nearby nodes to tiles of bounded size. Each iteration runs Dijkstra's
    algorithm in the tiles where a path improved, then relaxes cross-tile edges with a join.
    """
    edges = materialize(edges.withColumn("tile", tile_fn(col("source"))))
    is_intra_tile = col("tile") == tile_fn(col("target"))
    cross_tile_edges = edges.filter(~is_intra_tile).select(
        col("source").alias("node"), "target", col("cost").alias("toll")
    )
    zero = lit(0).cast("bigint")
    distances = materialize(
        sources.select(
            "node", zero.alias("cost"), zero.alias("hops"), lit(True).alias("open")
        )
    )
    while not distances.filter("open").isEmpty():
        frontier = distances.filter("open").withColumn("tile", tile_fn(col("node")))
        tile_edges = edges.filter(is_intra_tile).join(
            frontier.select("tile"), "tile", "left_semi"
        )
        reached = (
            frontier.groupBy("tile")
            .cogroup(tile_edges.groupBy("tile"))
            .applyInArrow(_dijkstra, "node bigint, cost bigint, hops bigint")
        )
        candidates = reached.join(cross_tile_edges, "node", "left").selectExpr(
            "stack(2, node, cost, hops, false, target, cost + toll, hops + 1, true) "
            "AS (node, cost, hops, open)"
        )
        # Closed rows sort first on ties, so a node is reopened only for a strictly better path.
        distances = materialize(
            distances.unionByName(candidates.filter("node IS NOT NULL"))
            .groupBy("node")
            .agg(F.min(struct("cost", "hops", "open")).alias("winner"))
            .select("node", "winner.*")
        )
    return distances.drop("open")


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component id, leaving unmapped nodes unchanged."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_label")
    )
    joined = lookup_join(df, labels, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _find_chunk_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within a chunk of edges."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        nodes = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in chunk]
        ).dictionary_encode()
        codes = nodes.indices.to_numpy()
        ranks = np.empty(len(nodes.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [batch[f"rank_{end}"] for end in "ab" for batch in chunk]
        )
        by_rank = np.argsort(ranks)
        a, b = np.split(np.argsort(by_rank)[codes], 2)
        roots = by_rank[_union_find_roots(a, b, len(ranks))]
        yield pa.record_batch(
            [
                nodes.dictionary.take(by_rank),
                nodes.dictionary.take(roots),
                pa.array(ranks[roots]),
            ],
            names=["node", "root", "rank"],
        )


def _union_find_roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Run vectorised union-find: link each root to a lower adjacent root, then compress paths."""
    parent = np.arange(num_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def _dijkstra(entries: pa.Table, roads: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra in one tile and return the minimum (cost, hops) per node."""
    adjacency = defaultdict(list)
    for source, *edge in zip(
        *roads.select(["source", "target", "cost"]).to_pydict().values()
    ):
        adjacency[source].append(edge)
    queue = sorted(zip(*entries.select(["cost", "hops", "node"]).to_pydict().values()))
    settled = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = {"node": node, "cost": cost, "hops": hops}
            for target, edge_cost in adjacency[node]:
                if target not in settled:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    schema = pa.schema([(name, pa.int64()) for name in ("node", "cost", "hops")])
    return pa.Table.from_pylist(list(settled.values()), schema)
