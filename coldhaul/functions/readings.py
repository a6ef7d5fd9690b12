"""Event label checks, validation and geospatial expressions for tracker readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, floor, radians, sin, sqrt, when

from coldhaul.schemas import CRITICAL

EARTH_RADIUS_M = 6_371_000.0
MIN_TEMPERATURE, MAX_TEMPERATURE = -60, 60


def is_critical() -> Column:
    """Check whether the device labelled the reading critical. No temperature threshold is applied."""
    return col("evento").eqNullSafe(CRITICAL)


def has_valid_temperature() -> Column:
    return col("temperatura").between(MIN_TEMPERATURE, MAX_TEMPERATURE)


def valid_temperature() -> Column:
    """Return the temperature, or null if it is out of range (a device fault)."""
    return when(has_valid_temperature(), col("temperatura"))


def has_valid_position() -> Column:
    """Check that coordinates are in range and not (0, 0), which trackers send without a GPS fix."""
    lat, lon = col("latitud"), col("longitud")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the `cell_lat` and `cell_lon` indices of the grid cell containing the position."""
    return {
        "cell_lat": floor(col("latitud") * cells_per_degree).cast("int"),
        "cell_lon": floor(col("longitud") * cells_per_degree).cast("int"),
    }


def haversine_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Return Cartesian `x`, `y` and `z` in metres, continuous across the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }
