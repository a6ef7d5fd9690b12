"""Graph-based reports on grid cells and driver-vehicle relationships."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    shiftright,
    when,
)

from coldhaul.functions.clock import MINUTE
from coldhaul.functions.readings import (
    has_valid_position,
    is_critical,
    grid_cell_columns,
)
from coldhaul.operators.cleaning import dedup_rows, distinct_values
from coldhaul.operators.fleet import (
    VEHICLE_KEY,
    get_vehicle_positions,
    seconds_since_previous,
)
from coldhaul.operators.graph import connected_components, shortest_paths
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.timeline import with_previous
from coldhaul.sources.scratch import materialize

HOTSPOT_CELLS_PER_DEGREE = 500
ROUTE_CELLS_PER_DEGREE = 100
MIN_MOVE, MAX_MOVE = 2 * MINUTE, 10 * MINUTE

# A cell ID packs both indices, offset to be positive, into 20 bits each. It sorts by latitude first.
_CELL_INDEX_BITS = 20
_ROW_STRIDE = 1 << _CELL_INDEX_BITS
_CELL_INDEX_OFFSET = _ROW_STRIDE // 2

# Shortest paths are computed in tiles of 32x32 cells, each with at most 2^20 internal edges.
_TILE_OFFSET_MASK = 31 * _ROW_STRIDE + 31


def hotspots(telemetry: DataFrame) -> DataFrame:
    """Cluster adjacent grid cells with above-average alert counts into hotspots."""
    cells = materialize(
        dedup_rows(telemetry.filter(is_critical() & has_valid_position()))
        .groupBy(_encode_cell_id(HOTSPOT_CELLS_PER_DEGREE).alias("node"))
        .agg(count("*").alias("alerts"))
    )
    dense_cells = cells.filter(col("alerts") > cells.select(avg("alerts")).scalar())

    # Connect each cell to its neighbours to the east and north. A self-loop keeps isolated cells.
    neighbours = array(
        *(
            col("node") + offset
            for offset in (0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        )
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    ).join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    members = dense_cells.join(connected_components(edges), "node")
    totals = members.groupBy("component").agg(
        F.min("node").alias("anchor"),
        count("*").alias("hotspot_cells"),
        F.sum("alerts").alias("hotspot_alerts"),
    )
    return lookup_join(members, totals, ["component"]).select(
        *_decode_cell_id(col("node"), "cell"),
        "alerts",
        *_decode_cell_id(col("anchor"), "anchor"),
        "hotspot_cells",
        "hotspot_alerts",
    )


def crew_pools(deliveries: DataFrame) -> DataFrame:
    """Group drivers and vehicles into connected components, labelled by smallest vehicle ID."""
    # Prefix node IDs with their type so that driver and vehicle IDs cannot collide.
    edges = distinct_values(deliveries, ["conductor", "vehiculo"]).selectExpr(
        "'c' || conductor AS a", "'v' || vehiculo AS b"
    )
    members = connected_components(edges).selectExpr(
        "if(startswith(node, 'v'), 'vehiculo', 'conductor') AS kind",
        "substring(node, 2) AS member",
        "component",
    )
    is_vehicle = col("kind") == "vehiculo"
    pools = members.groupBy("component").agg(
        F.min(when(is_vehicle, col("member"))).alias("pool"),
        count_if(~is_vehicle).alias("pool_drivers"),
        count_if(is_vehicle).alias("pool_vehicles"),
    )
    return lookup_join(members, pools, ["component"]).drop("component")


def travel_times(telemetry: DataFrame) -> DataFrame:
    """Compute shortest travel times from the busiest cell, using observed moves as edges."""
    cell_id = _encode_cell_id(ROUTE_CELLS_PER_DEGREE).alias("node")
    positions = materialize(
        get_vehicle_positions(telemetry).select("vehiculo", "timestamp", cell_id)
    )
    duration = seconds_since_previous()
    edges = (
        with_previous(positions, VEHICLE_KEY, "timestamp", MAX_MOVE, ["node"])
        .filter((col("previous.node") != col("node")) & (duration >= MIN_MOVE))
        .groupBy(col("previous.node").alias("source"), col("node").alias("target"))
        .agg(floor(F.min(duration)).alias("cost"))
    )
    busiest_cell = (
        positions.groupBy("node").count().orderBy(desc("count"), "node").limit(1)
    )
    paths = shortest_paths(
        edges, busiest_cell, lambda node: node.bitwiseOR(_TILE_OFFSET_MASK)
    )
    return paths.select(
        *_decode_cell_id(col("node"), "cell"),
        col("cost").alias("seconds"),
        col("hops").cast("int"),
    )


def _encode_cell_id(cells_per_degree: int) -> Column:
    lat, lon = (
        index.cast("bigint") + _CELL_INDEX_OFFSET
        for index in grid_cell_columns(cells_per_degree).values()
    )
    return lat * _ROW_STRIDE + lon


def _decode_cell_id(cell_id: Column, prefix: str) -> list[Column]:
    return [
        (shiftright(cell_id, _CELL_INDEX_BITS) - _CELL_INDEX_OFFSET)
        .cast("int")
        .alias(f"{prefix}_lat"),
        (cell_id % _ROW_STRIDE - _CELL_INDEX_OFFSET).cast("int").alias(f"{prefix}_lon"),
    ]
