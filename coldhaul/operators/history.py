"""Change detection across successive full snapshots of a table."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    get,
    isnull,
    lag,
    lit,
    stack,
    struct,
    when,
)

from coldhaul.operators.cleaning import apply_types
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.quality import gate_rules, validate_loads
from coldhaul.schemas import TableSpec
from coldhaul.session import create_local_df


class Snapshots(NamedTuple):
    """Typed rows of full snapshots with their load date (`carga`), and the sorted load dates."""

    rows: DataFrame
    dates: list[date]


def accepted_snapshots(loads: DataFrame, spec: TableSpec) -> Snapshots:
    """Return the snapshots that pass the table's quality gate."""
    dates = [
        day
        for day, failed in validate_loads(loads, gate_rules(spec)).items()
        if not failed
    ]
    return Snapshots(apply_types(loads.filter(col("carga").isin(dates)), spec), dates)


def dedup_snapshots_by_key(
    snapshots: Snapshots, key: str, attributes: Sequence[str]
) -> Snapshots:
    """Deduplicate each snapshot by key, keeping the row that sorts highest by `attributes`."""
    max_row = F.max(struct(*attributes)).alias("_row")
    deduped = (
        snapshots.rows.groupBy("carga", key).agg(max_row).select("carga", key, "_row.*")
    )
    return Snapshots(deduped, snapshots.dates)


def diff_snapshots(snapshots: Snapshots, key: str) -> DataFrame:
    """Return the distinct rows added (`side` new) or removed (old) between consecutive snapshots.

    `change` marks the key as a whole as inserted, deleted or updated. Each row is emitted as new
    in its own snapshot and as old in the next, so one aggregation compares all consecutive pairs.
    """
    columns = [name for name in snapshots.rows.columns if name != "carga"]
    next_date = _next_snapshot_date(
        _snapshot_number(col("carga"), snapshots.dates), snapshots.dates
    )
    diff_sides = stack(lit(2), col("carga"), lit(True), next_date, lit(False))
    compared = (
        snapshots.rows.select(*columns, diff_sides.alias("carga", "_is_new"))
        .filter(col("carga").isin(snapshots.dates[1:]))
        .groupBy("carga", *columns)
        .agg(
            bool_or("_is_new").alias("_in_new"),
            bool_or(~col("_is_new")).alias("_in_old"),
        )
    )
    change_type = (
        when(~bool_or("_in_old"), "insert")
        .when(~bool_or("_in_new"), "delete")
        .otherwise("update")
    )
    key_changes = compared.groupBy("carga", key).agg(change_type.alias("change"))
    changed = lookup_join(
        compared.filter("_in_new != _in_old"), key_changes, ["carga", key]
    )
    side = when(col("_in_new"), "new").otherwise("old")
    return changed.select("carga", side.alias("side"), "change", *columns)


def compute_scd2_changes(
    snapshots: Snapshots, key: str, current: DataFrame | None
) -> DataFrame:
    """Return the SCD Type 2 rows that new snapshots close or insert, by `key` and `valid_from`.

    Snapshots must have one row per key. `current` holds the dimension's open rows, if any. A
    version stays valid while its key appears in consecutive snapshots with unchanged attributes.
    """
    attributes = [name for name in snapshots.rows.columns if name not in ("carga", key)]
    state = struct(*attributes).alias("_state")
    snapshot_number = _snapshot_number(col("carga"), snapshots.dates).alias("_number")
    rows = snapshots.rows.select(
        key, col("carga").alias("valid_from"), state, snapshot_number
    )
    if current is not None:
        rows = rows.unionByName(
            current.select(key, "valid_from", state, lit(0).alias("_number"))
        )

    # Window partitions are bounded because each key has at most one row per snapshot.
    key_window = Window.partitionBy(key).orderBy("_number")
    is_unchanged = (lag("_number").over(key_window) == col("_number") - 1) & (
        lag("_state").over(key_window) == col("_state")
    )
    versions = (
        rows.withColumn(
            "valid_from", when(is_unchanged, None).otherwise(col("valid_from"))
        )
        .withColumn("valid_from", F.max("valid_from").over(key_window))
        .groupBy(key, "valid_from", "_state")
        .agg(
            _next_snapshot_date(F.max("_number"), snapshots.dates).alias("valid_to"),
            (F.min("_number") > 0).alias("_is_new"),
        )
    )
    return versions.filter("_is_new OR valid_to IS NOT NULL").select(
        key,
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "_state.*",
    )


def with_as_of_snapshot(
    df: DataFrame, as_of: Column, dates: Sequence[date]
) -> DataFrame:
    """Add `carga`, the latest snapshot date on or before `as_of`, using a calendar equi-join."""
    if not dates:
        return df.withColumn("carga", lit(None).cast("date"))
    end_dates = [*dates[1:], dates[-1] + timedelta(days=1)]
    calendar_rows = [
        (start + timedelta(days=offset), start)
        for start, end in zip(dates, end_dates)
        for offset in range((end - start).days)
    ]
    calendar = create_local_df(df.sparkSession, calendar_rows, "_day date, carga date")
    capped = df.withColumn("_day", when(as_of > dates[-1], dates[-1]).otherwise(as_of))
    return capped.join(calendar, "_day", "left").drop("_day")


def _snapshot_number(load_date: Column, dates: Sequence[date]) -> Column:
    """Return the 1-based position of `load_date` in `dates`."""
    return array_position(_date_array(dates), load_date).cast("int")


def _next_snapshot_date(snapshot_number: Column, dates: Sequence[date]) -> Column:
    return get(_date_array(dates), snapshot_number)


def _date_array(dates: Sequence[date]) -> Column:
    return lit([day.isoformat() for day in dates]).cast("array<date>")
