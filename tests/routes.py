"""Helpers for computing a route plan's distance from only its coordinates and stop order."""

import math

import pandas as pd


def total_distance_km(plan: pd.DataFrame) -> float:
    """Sum the distance of all tours, each from its depot through its replanned stops and back."""
    total = 0.0
    for _, tour in (
        plan[plan.replanned].sort_values("stop").groupby(["day", "vehiculo", "tour"])
    ):
        depot = tour.depot_latitud.iloc[0], tour.depot_longitud.iloc[0]
        points = [
            _to_unit_vector(*coords)
            for coords in (depot, *zip(tour.latitud, tour.longitud), depot)
        ]
        total += sum(
            2 * 6371 * math.asin(math.dist(a, b) / 2)
            for a, b in zip(points, points[1:])
        )
    return total


def _to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
