"""Reports on delivery performance. `deliveries` is the raw feed; duplicate rows count once."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from coldhaul.functions import clock
from coldhaul.functions.clock import HOUR, to_date, start_of_month, seconds_between
from coldhaul.functions.readings import is_critical
from coldhaul.operators.cleaning import dedup_rows, drop_nulls
from coldhaul.operators.fleet import delay_minutes, is_late
from coldhaul.operators.joins import left_join_many, lookup_join
from coldhaul.operators.ranking import exact_quantiles, first_row_per_group
from coldhaul.operators.star import with_product_attribute
from coldhaul.schemas import CANCELLED, DELIVERED
from coldhaul.sources.scratch import materialize

RECENT_HOURS = 24


def join_order_deliveries(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Left join orders to their delivery attempts and add the delay in minutes."""
    order_details = orders.select("id_pedido", "fecha", "monto", "estado")
    joined = left_join_many(order_details, dedup_rows(deliveries), ["id_pedido"])
    return joined.withColumn("delay_minutes", delay_minutes())


def status_conflicts(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Find orders with inconsistent sales and delivery records, with one row per `conflict`.

    A status applies only if every version of the order has it.
    """
    status = col("estado")
    first_delivery_time = col("first_handover")
    order_statuses = (
        drop_nulls(orders, ["id_pedido"])
        .groupBy("id_pedido")
        .agg(
            F.min("fecha").alias("fecha"),
            bool_and(status.eqNullSafe(DELIVERED)).alias("delivered"),
            bool_and(status.eqNullSafe(CANCELLED)).alias("cancelled"),
        )
    )
    first_deliveries = deliveries.groupBy("id_pedido").agg(
        F.min("hora_real").alias("first_handover")
    )
    conflict_rules = {
        "delivered_without_handover": col("delivered") & first_delivery_time.isNull(),
        "cancelled_but_handed_over": col("cancelled") & first_delivery_time.isNotNull(),
        "handed_over_before_order": first_delivery_time < col("fecha"),
    }
    conflicts = array(
        *(when(condition, name) for name, condition in conflict_rules.items())
    )
    return (
        order_statuses.join(first_deliveries, "id_pedido", "left")
        .select(
            "id_pedido",
            explode(conflicts).alias("conflict"),
            "fecha",
            first_delivery_time,
        )
        .filter("conflict IS NOT NULL")
    )


def activity_by_vehicle(telemetry: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize readings and deliveries per vehicle.

    Both sides are aggregated first to avoid a many-to-many join.
    """
    telemetry_stats = (
        dedup_rows(drop_nulls(telemetry, ["vehiculo"]))
        .groupBy("vehiculo")
        .agg(
            count("*").alias("readings"),
            count_if(is_critical()).alias("alerts"),
            F.max("timestamp").alias("last_reading"),
        )
    )
    delivery_stats = (
        dedup_rows(drop_nulls(deliveries, ["vehiculo"]))
        .groupBy("vehiculo")
        .agg(
            count("*").alias("deliveries"),
            count("hora_real").alias("completed"),
            count_distinct("conductor").alias("drivers"),
        )
    )
    return telemetry_stats.join(delivery_stats, "vehiculo", "full").fillna(0)


def punctuality(deliveries: DataFrame) -> DataFrame:
    """Compute on-time rate, mean delay and exact delay percentiles by zone and scheduled month."""
    group_cols = ["zona", "month"]
    scheduled = dedup_rows(drop_nulls(deliveries, ["hora_programada"]))
    month = start_of_month(col("hora_programada")).alias("month")
    delays = materialize(
        scheduled.select("zona", month, delay_minutes().alias("delay"))
    )
    totals = delays.groupBy(*group_cols).agg(
        count("*").alias("planned"),
        count("delay").alias("completed"),
        avg((col("delay") <= 0).cast("int")).alias("on_time_rate"),
        avg("delay").alias("mean_delay"),
    )
    probabilities = {"p50_delay": Fraction(1, 2), "p95_delay": Fraction(19, 20)}
    percentiles = exact_quantiles(delays, group_cols, "delay", probabilities)
    return lookup_join(totals, percentiles, group_cols, "left", nulls_match=True)


def score_drivers(deliveries: DataFrame) -> DataFrame:
    """Compare each driver's late delivery count with the baseline for the same zones and hours."""
    completed = dedup_rows(
        drop_nulls(deliveries, ["conductor", "hora_programada", "hora_real"])
    )
    completed = completed.withColumn("hour", F.hour("hora_programada"))
    baseline = completed.groupBy("zona", "hour").agg(
        avg(is_late().cast("int")).alias("usual_rate")
    )
    return (
        lookup_join(completed, baseline, ["zona", "hour"], nulls_match=True)
        .groupBy("conductor")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_late()).alias("late"),
            count_distinct(to_date(col("hora_real"))).alias("days_worked"),
            count_distinct("vehiculo").alias("vehicles"),
            F.sum("usual_rate").alias("expected_late"),
        )
        .withColumn("late_ratio", try_divide("late", "expected_late"))
    )


def order_lead_times(
    orders: DataFrame, products: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each order's earliest record with its delivery type, `attempts` and lead time.

    A delivery recorded before the order was placed counts as an attempt but is excluded from
    the lead time (`hours`).
    """
    valid_orders = drop_nulls(orders, ["id_pedido", "fecha"]).select(
        "id_pedido", "fecha", "id_producto"
    )
    earliest_orders = first_row_per_group(
        valid_orders, ["id_pedido"], ["fecha", asc_nulls_last("id_producto")]
    )
    attempts = dedup_rows(deliveries).select("id_pedido", "hora_real")
    lead_hours = seconds_between(col("fecha"), col("hora_real")) / HOUR
    lead_times = (
        lookup_join(
            attempts, earliest_orders.select("id_pedido", "fecha"), ["id_pedido"]
        )
        .groupBy("id_pedido")
        .agg(
            count("*").alias("attempts"),
            F.min(when(lead_hours >= 0, lead_hours)).alias("hours"),
        )
    )
    return with_product_attribute(
        earliest_orders.join(lead_times, "id_pedido", "left"), products, "tipo_entrega"
    )


def lead_time_summary(
    orders: DataFrame, products: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize lead times in hours and retried deliveries by delivery type and order month."""
    group_cols = ["tipo_entrega", "month"]
    lead_times = materialize(
        order_lead_times(orders, products, deliveries).select(
            "tipo_entrega",
            start_of_month(col("fecha")).alias("month"),
            "attempts",
            "hours",
        )
    )
    totals = lead_times.groupBy(*group_cols).agg(
        count("*").alias("orders"),
        count("hours").alias("delivered"),
        count_if(col("attempts") > 1).alias("retried"),
        avg("hours").alias("mean_hours"),
    )
    percentiles = exact_quantiles(
        lead_times, group_cols, "hours", {"p90_hours": Fraction(9, 10)}
    )
    return lookup_join(totals, percentiles, group_cols, "left", nulls_match=True)


def hourly_backlog(deliveries: DataFrame) -> DataFrame:
    """Count deliveries due in each hour and overdue at its start, for each zone's scheduled days.

    To avoid exploding a delivery into one row per overdue hour, emit +1 when it becomes overdue
    and -1 when it is completed. A running sum of these deltas per zone gives the backlog.
    """
    scheduled = dedup_rows(drop_nulls(deliveries, ["hora_programada"])).select(
        "zona",
        clock.time_slot_index(col("hora_programada"), HOUR).alias("planned"),
        clock.ceil_slot_index(col("hora_real"), HOUR).alias("done"),
    )
    overdue_start = col("planned") + 1
    overdue_end = when(isnotnull("done"), greatest("done", overdue_start))
    deltas = array(
        _backlog_delta(col("planned"), due=1),
        _backlog_delta(overdue_start, overdue=1, overdue_recent=1),
        _backlog_delta(overdue_end, overdue=-1),
        _backlog_delta(
            least(overdue_end, overdue_start + RECENT_HOURS), overdue_recent=-1
        ),
    )
    day_starts = scheduled.select(
        "zona", expr("planned - planned % 24 AS midnight")
    ).distinct()
    hour_spine = day_starts.selectExpr(
        "zona", "explode(sequence(midnight, midnight + 23)) AS hour"
    )

    running_window = Window.partitionBy("zona").orderBy("hour")
    running_sums = {
        name: F.sum(name).over(running_window) for name in ("overdue", "overdue_recent")
    }
    return (
        scheduled.select("zona", inline(deltas))
        .filter("hour IS NOT NULL")
        .unionByName(
            hour_spine.select(
                "zona", inline(array(_backlog_delta(col("hour"), shown=1)))
            )
        )
        .groupBy("zona", "hour")
        .agg(*(F.sum(name).alias(name) for name in ("due", "shown", *running_sums)))
        .withColumns(running_sums)
        .filter("shown > 0")
        .select(
            "zona",
            clock.slot_start(col("hour"), HOUR).alias("hour_start"),
            "due",
            *running_sums
        )
    )


def _backlog_delta(hour: Column, **deltas: int) -> Column:
    counters = ("due", "overdue", "overdue_recent", "shown")
    return struct(
        hour.alias("hour"), *(lit(deltas.get(c, 0)).alias(c) for c in counters)
    )
