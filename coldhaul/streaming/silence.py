"""Detect vehicle trackers that stop reporting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode_outer, lead
from pyspark.sql.streaming import StreamingQuery

from coldhaul.functions.clock import (
    MINUTE,
    seconds_interval,
    seconds_between,
    time_slot_index,
)
from coldhaul.sources.versioned import VersionedTable
from coldhaul.streaming.runner import StreamRun, cached, for_each_batch

MAX_SILENCE = 30 * MINUTE


def track_silences(
    envelopes: DataFrame,
    silences_table: VersionedTable,
    state_table: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Record each reporting gap once it exceeds 30 minutes, and close it when reporting resumes.

    The current time is the latest arrival time of any envelope, never the wall clock, so replays
    are deterministic. Envelopes are expected in arrival order. `state_table` holds one last-seen
    row per vehicle, plus a null-vehicle row for envelopes without a vehicle ID.
    """
    arrivals_df = envelopes.select(
        explode_outer("records.kinesis.partition_key").alias("vehiculo"), "recibido"
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        # State is committed last, so a retried batch reads the same state as its first attempt.
        if label in state_table.labels():
            return
        # A gap over the threshold cannot fit in one time bucket, so arrivals can be
        # pre-aggregated to at most 48 activity intervals per vehicle per day.
        intervals_df = (
            batch_df.groupBy(
                "vehiculo", time_slot_index(col("recibido"), MAX_SILENCE).alias("slot")
            )
            .agg(
                F.min("recibido").alias("first_heard"),
                F.max("recibido").alias("last_heard"),
            )
            .drop("slot")
        )
        if state_table.exists():
            intervals_df = intervals_df.unionByName(
                state_table.read(), allowMissingColumns=True
            )
        with cached(intervals_df):
            silences_table.upsert(
                {label: _find_silences(intervals_df)}, ["vehiculo", "last_heard"]
            )
            latest_df = intervals_df.groupBy("vehiculo").agg(
                F.max("last_heard").alias("last_heard")
            )
            state_table.replace({label: latest_df})

    return for_each_batch(arrivals_df, run, process_batch)


def _find_silences(intervals_df: DataFrame) -> DataFrame:
    """Return the gaps longer than `MAX_SILENCE` that follow activity intervals.

    Rows from the state table have a null `first_heard`, so they sort before new intervals.
    """
    latest_arrival = intervals_df.select(F.max("last_heard")).scalar()
    vehicle_window = Window.partitionBy("vehiculo").orderBy("first_heard")
    return (
        intervals_df.filter("vehiculo IS NOT NULL")
        .select(
            "vehiculo",
            F.max("last_heard").over(vehicle_window).alias("last_heard"),
            lead("first_heard").over(vehicle_window).alias("heard_again"),
        )
        .withColumn("until", coalesce("heard_again", latest_arrival))
        .filter(col("until") > col("last_heard") + seconds_interval(MAX_SILENCE))
        .withColumn(
            "silent_minutes", seconds_between(col("last_heard"), col("until")) / MINUTE
        )
        .drop("until")
    )
