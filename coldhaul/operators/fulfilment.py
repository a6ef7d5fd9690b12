"""Logistics star schema: a fact table with one row per dispatched order, and a vehicle dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit, struct

from coldhaul.functions.readings import is_critical
from coldhaul.operators.cleaning import drop_nulls, union_all


def fact_deliveries(deliveries: DataFrame) -> DataFrame:
    """Build one row per order with its `attempts`, earliest `promised` time and final attempt.

    The final attempt has the latest actual time, then the latest scheduled time. Ties are broken
    by vehicle, driver and zone in ascending order. Nulls always sort last.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    sort_cols = [
        epoch - F.col(time_col) for time_col in ("hora_real", "hora_programada")
    ]
    sort_cols += map(F.col, ("vehiculo", "conductor", "zona"))
    sort_key = struct(*(part for col in sort_cols for part in (col.isNull(), col)))
    attempt = struct("hora_real", "zona", "conductor", "vehiculo").alias("attempt")
    return (
        drop_nulls(deliveries, ["id_pedido"])
        .groupBy("id_pedido")
        .agg(
            count("*").alias("attempts"),
            F.min("hora_programada").alias("promised"),
            F.min(struct(sort_key, attempt)).alias("closing"),
        )
        .select("id_pedido", "attempts", "promised", "closing.attempt.*")
    )


def dim_vehicle(deliveries: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Build one row per vehicle in either table, with `readings`, `alerts` and `last_seen`."""
    readings = telemetry.withColumn("is_reading", lit(True))
    combined = union_all([readings, deliveries.select("vehiculo")])
    return (
        drop_nulls(combined, ["vehiculo"])
        .groupBy("vehiculo")
        .agg(
            count("is_reading").alias("readings"),
            count_if(is_critical()).alias("alerts"),
            F.max("timestamp").alias("last_seen"),
        )
    )
