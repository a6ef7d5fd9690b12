"""Exact spatiotemporal nearest-neighbour search."""

import itertools
import math
import sys
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from coldhaul.functions.clock import time_slot_index
from coldhaul.functions.readings import EARTH_RADIUS_M, to_ecef
from coldhaul.operators.cleaning import union_all
from coldhaul.operators.joins import lookup_join
from coldhaul.session import estimate_num_partitions
from coldhaul.sources.scratch import materialize

# Pickle the search UDF by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A region is a spatial cube in one time slot. Its width is this multiple of the search radius.
REGION_WIDTH_FACTOR = 8
# Target rows per tile. A tile holds several regions, or part of a skewed one.
TILE_ROWS = 50_000
TILES_PER_TASK = 10
# A probe's search radius is reduced until it has at most this many candidate stays.
TARGET_CANDIDATES = 64
RADIUS_GROWTH_FACTOR = 4
PAIRS_PER_BATCH = 250_000

_CORNERS = np.array(list(itertools.product((0, 1), repeat=3)))
_HASH_FACTORS = np.array(
    [0x1E3779B97F4A7C15, 0x42B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5]
)


def find_nearest_neighbor(
    probes: DataFrame, sightings: DataFrame, max_metres: int, lookback: int
) -> DataFrame:
    """Find each probe's nearest sighting of another `id` in the `lookback` seconds up to its time.

    Both inputs need non-null `id`, `time`, `lat` and `lon`; probes must be unique by id and time.
    The result has `id`, `time`, `other` and `metres`, the last two null if nothing is in range.
    Distances are rounded to whole metres, and ties are broken by the smallest id.

    Each sighting is shuffled once, to its region's tile, and each probe is replicated to every
    region within range. A fixed grid sized to the search radius would yield more candidates per
    probe as the fleet grows, so the radius adapts to the density within each tile. This needs no
    extra shuffle.
    """
    probes = materialize(probes)
    tiled_probes, tiled_sightings = _partition_by_tile(
        _replicate_to_candidate_regions(probes, max_metres, lookback),
        _assign_region(sightings, max_metres, lookback),
    )
    schema = probes.selectExpr(
        "id", "time", "id AS other", "int(NULL) AS metres"
    ).schema
    nearest = (
        tiled_probes.groupBy("tile")
        .cogroup(_aggregate_stays(tiled_sightings).groupBy("tile"))
        .applyInArrow(partial(_search_tile, max_metres, lookback), schema)
        .groupBy("id", "time")
        .agg(F.min(struct("metres", "other")).alias("best"))
    )
    matched = probes.join(nearest, ["id", "time"], "left")
    return matched.select("id", "time", "best.other", "best.metres")


def _assign_region(sightings: DataFrame, max_metres: int, lookback: int) -> DataFrame:
    """Add `slot` and `region`, a hash of slot and cube. A collision only merges two regions."""
    coords = to_ecef(col("lat"), col("lon")).values()
    region = xxhash64("slot", *(_region_index(coord, max_metres) for coord in coords))
    with_slot = sightings.withColumn("slot", time_slot_index(col("time"), lookback))
    return with_slot.withColumn("region", region)


def _replicate_to_candidate_regions(
    probes: DataFrame, max_metres: int, lookback: int
) -> DataFrame:
    """Replicate each probe to every `slot` and `region` that could contain its match."""
    for axis, coord in to_ecef(col("lat"), col("lon")).items():
        bounds = (
            _region_index(coord + sign * _padded_radius(max_metres), max_metres)
            for sign in (-1, 1)
        )
        probes = probes.withColumn(axis, explode(sequence(*bounds)))
    slot = time_slot_index(col("time"), lookback)
    with_slot = probes.withColumn("slot", explode(array(slot - 1, slot)))
    return with_slot.withColumn("region", xxhash64("slot", *"xyz")).drop(*"xyz")


def _region_index(coord: Column, max_metres: int) -> Column:
    return floor(coord / (REGION_WIDTH_FACTOR * _padded_radius(max_metres)))


def _partition_by_tile(
    probes: DataFrame, sightings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both inputs by `tile`, so every probe-sighting pair in a region shares a tile.

    Skewed regions are salted on both sides, and each pair of salt values is hashed to a tile.
    """
    sides = {"probes": probes, "sightings": sightings}
    tagged = [df.select("region", lit(1).alias(side)) for side, df in sides.items()]
    region_counts = materialize(
        union_all(tagged)
        .groupBy("region")
        .agg(*(count(side).alias(side) for side in sides))
    )
    total_rows, max_side_rows = region_counts.selectExpr(
        "ifnull(sum(probes + sightings), 0)",
        "ifnull(max(greatest(probes, sightings)), 0)",
    ).first()
    num_tasks = estimate_num_partitions(
        probes.sparkSession, total_rows, TILE_ROWS * TILES_PER_TASK
    )

    def partition_side(side: str, other_side: str) -> DataFrame:
        df, tile_key = sides[side], col("region")
        if max_side_rows > TILE_ROWS:
            skewed_regions = region_counts.filter(greatest(*sides) > TILE_ROWS)
            num_salts = {
                name: greatest(ceil(col(name) / TILE_ROWS), lit(1)) for name in sides
            }
            df = (
                lookup_join(df, skewed_regions, ["region"], "left")
                .withColumn(
                    side, pmod(xxhash64("id", "time", "lat", "lon"), num_salts[side])
                )
                .withColumn(
                    other_side, explode(sequence(lit(0), num_salts[other_side] - 1))
                )
            )
            tile_key = xxhash64("region", *sides)
        tile = pmod(tile_key, lit(num_tasks * TILES_PER_TASK)).alias("tile")
        return df.select(tile, "slot", "id", "time", "lat", "lon").repartition(
            num_tasks, "tile"
        )

    return partition_side("probes", "sightings"), partition_side("sightings", "probes")


def _aggregate_stays(sightings: DataFrame) -> DataFrame:
    """Aggregate sightings into stays: the first and last time per tile, slot, location and id.

    A lookback window spans the end of one slot and the start of the next, so these two times
    determine whether an id was present. Where many ids share a location, such as a depot, an id
    is pruned if two smaller ids match every window that it does. At least one of them differs
    from the probe's id, so the pruned id could never be selected.
    """
    spot_key = ["tile", "slot", "lat", "lon"]
    stays = sightings.groupBy(*spot_key, "id").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )

    first, last = col("first"), col("last")
    earliest = col("_earliest")
    latest = col("_latest")
    smaller_ids = (
        Window.partitionBy(*spot_key)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    second_earliest = F.min(when(earliest.isNotNull(), greatest(first, earliest)))
    second_latest = F.max(when(latest.isNotNull(), least(last, latest)))
    is_dominated = (second_earliest.over(smaller_ids) <= first) & (
        second_latest.over(smaller_ids) >= last
    )
    return (
        stays.withColumn("_earliest", F.min(first).over(smaller_ids))
        .withColumn("_latest", F.max(last).over(smaller_ids))
        .withColumn("_outdone", is_dominated)
        .filter("_outdone IS NOT TRUE")
        .select(*stays.columns)
    )


def _search_tile(
    max_metres: int, lookback: int, probes: pa.Table, stays: pa.Table
) -> pa.Table:
    """Return each probe's nearest match within one tile, omitting unmatched probes."""
    ids = pc.unique(
        pa.chunked_array(probes["id"].chunks + stays["id"].chunks, stays["id"].type)
    )
    ids = ids.take(pc.sort_indices(ids))
    probe_cols = _as_arrays(probes, ids)
    stay_cols = _as_arrays(stays, ids)
    # Encode each match as a single integer that sorts by distance in whole metres, then by id.
    best = np.full(probes.num_rows, (max_metres + 1) * len(ids))

    def search(indices: np.ndarray, radius: int) -> None:
        """Update `best`, trying a smaller radius first in dense areas: a match there is final."""
        order, starts, counts = _find_candidate_ranges(
            probe_cols, indices, stay_cols, radius, len(ids)
        )
        is_dense = counts.sum(axis=1) > TARGET_CANDIDATES
        if radius >= RADIUS_GROWTH_FACTOR and is_dense.any():
            search(indices[is_dense], radius // RADIUS_GROWTH_FACTOR)
            counts[best[indices] // len(ids) <= radius // RADIUS_GROWTH_FACTOR] = 0
        splits = (
            np.flatnonzero(np.diff(np.cumsum(counts.sum(axis=1)) // PAIRS_PER_BATCH))
            + 1
        )
        for batch in np.split(np.arange(len(indices)), splits):
            sizes = counts[batch].ravel()
            offsets = np.repeat(starts[batch].ravel() - np.cumsum(sizes) + sizes, sizes)
            probe = np.repeat(indices[batch], counts[batch].sum(axis=1))
            stay = order[offsets + np.arange(len(offsets))]
            time = probe_cols["time"][probe]
            since = time - np.timedelta64(lookback, "s")
            in_window = (stay_cols["first"][stay] <= time) & (
                stay_cols["last"][stay] >= since
            )
            probe, stay = probe[in_window], stay[in_window]
            metres = _rounded_distance_metres(
                *probe_cols["angles"][:, probe], *stay_cols["angles"][:, stay]
            )
            np.minimum.at(best, probe, metres * len(ids) + stay_cols["id"][stay])

    search(np.arange(probes.num_rows), max_metres)
    metres, neighbor_rank = np.divmod(best, len(ids))
    columns = (
        probes["id"],
        probes["time"],
        ids.take(neighbor_rank),
        metres.astype(np.int32),
    )
    return pa.table(list(columns), ["id", "time", "other", "metres"]).filter(
        metres <= max_metres
    )


def _as_arrays(table: pa.Table, ids: pa.Array) -> dict[str, np.ndarray]:
    """Convert to NumPy arrays, with `id` as its rank in `ids`, plus `angles` and ECEF `xyz`."""
    arrays = {
        name: table[name].to_numpy() for name in table.column_names if name != "id"
    }
    lat, lon = angles = np.radians([arrays["lat"], arrays["lon"]])
    xyz = (
        EARTH_RADIUS_M
        * np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return arrays | {
        "id": pc.index_in(table["id"], ids).to_numpy(),
        "angles": angles,
        "xyz": xyz,
    }


def _find_candidate_ranges(
    probe_cols: dict, indices: np.ndarray, stay_cols: dict, radius: int, ids: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of the stays, and each probe's candidate range starts and lengths.

    Grid cells are as wide as the search sphere, so it overlaps two cells along each axis. The
    ranges exclude the probe's id, so a high-frequency tracker is never paired with itself.
    """

    def hash_cells(slots: np.ndarray, cell_coords: np.ndarray) -> np.ndarray:
        hashes = (
            slots * _HASH_FACTORS[0] + cell_coords.astype(np.int64) @ _HASH_FACTORS[1:]
        )
        return hashes >> ids.bit_length() << ids.bit_length()

    half_width = _padded_radius(radius)
    keys = (
        hash_cells(stay_cols["slot"], np.floor(stay_cols["xyz"] / (2 * half_width)))
        + stay_cols["id"]
    )
    order = np.argsort(keys)
    min_corner = np.floor((probe_cols["xyz"][indices] - half_width) / (2 * half_width))
    cells = hash_cells(
        probe_cols["slot"][indices, None], min_corner[:, None] + _CORNERS
    )
    own_keys = cells + probe_cols["id"][indices, None]
    bounds = np.searchsorted(
        keys[order], np.stack([cells, own_keys, own_keys + 1, cells + ids], axis=2)
    )
    bounds = bounds.reshape(len(indices), 4 * len(_CORNERS))
    return order, bounds[:, ::2], bounds[:, 1::2] - bounds[:, ::2]


def _rounded_distance_metres(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Return the great-circle distance in metres, rounded half up. Coordinates are in radians."""
    lat_term = np.sin((lat_b - lat_a) / 2) ** 2
    lon_term = np.sin((lon_b - lon_a) / 2) ** 2
    haversine = lat_term + np.cos(lat_a) * np.cos(lat_b) * lon_term
    metres = (
        2
        * EARTH_RADIUS_M
        * np.arctan2(np.sqrt(haversine), np.sqrt(np.abs(1 - haversine)))
    )
    return np.floor(metres + 0.5).astype(np.int64)


def _padded_radius(radius: int) -> int:
    """Pad the radius, since distances up to half a metre beyond it round down into range."""
    return radius + 1
