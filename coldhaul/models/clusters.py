"""Depot site selection and buyer segmentation using k-means."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, log1p, stddev_pop, struct

from coldhaul.functions.readings import has_valid_position
from coldhaul.models.kmeans import fit_clusters, nearest_centre
from coldhaul.operators.cleaning import dedup_rows
from coldhaul.reports.customers import buyer_profiles
from coldhaul.session import create_local_df
from coldhaul.sources.scratch import materialize

SITE_TOLERANCE_DEGREES = 0.002
SEGMENT_TOLERANCE_DEVIATIONS = 0.02


def find_depot_sites(telemetry: DataFrame, num_sites: int = 12) -> DataFrame:
    """Cluster the fleet's reported positions into depot sites, numbered from south to north."""
    points = dedup_rows(telemetry.filter(has_valid_position())).select(
        "latitud", "longitud"
    )
    sites = fit_clusters(materialize(points), num_sites, SITE_TOLERANCE_DEGREES)
    return create_local_df(
        telemetry.sparkSession,
        [
            (depot, *site.centre, site.points, site.cost)
            for depot, site in enumerate(sites, 1)
        ],
        "depot int, latitud double, longitud double, points bigint, cost double",
    )


def segment_buyers(orders: DataFrame, num_segments: int = 5) -> DataFrame:
    """Segment buyers by the standardised logarithms of their recency, order count and spend."""
    buyers = buyer_profiles(orders.filter("monto > 0"), col("monto"))
    log_features = [log1p(name) for name in ("recency_days", "orders", "spend")]
    stats = buyers.select(
        *(struct(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    z_scores = [
        (x - mean) / sd if sd else lit(0.0)
        for x, (mean, sd) in zip(log_features, stats)
    ]

    points = buyers.select(*z_scores).toDF("recency", "frequency", "money")
    centres = [
        c.centre
        for c in fit_clusters(points, num_segments, SEGMENT_TOLERANCE_DEVIATIONS)
    ]
    segment = nearest_centre(z_scores, centres)["cluster"] + 1 if centres else lit(1)
    return buyers.withColumn("segment", segment)
