"""The daily sales refresh: source CSV files to Bronze, Silver and the Gold star schema."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from coldhaul.operators.quality import QualityGateError
from coldhaul.plans.bronze import land_bronze
from coldhaul.plans.gold import build_gold, read_gold
from coldhaul.plans.silver import promote_to_silver
from coldhaul.schemas import DIM_TIME, FACT_ORDERS, ORDERS, SALES_TABLES, TableSpec
from coldhaul.sources.lake import Lake

log = logging.getLogger(__name__)


class GoldState(NamedTuple):
    """Load date, row counts and total revenue of the data currently in Gold."""

    load_date: date | None = None
    fact_rows: int = 0
    time_rows: int = 0
    revenue: float = 0.0


class DailyRun(NamedTuple):
    run_date: date
    landed: bool
    passed: bool
    gold: GoldState


def refresh_sales(
    spark: SparkSession,
    sources: Mapping[str, str],
    lake: Lake,
    load_date: date | None = None,
) -> None:
    """Land the sources (table name to CSV path), catalog them, and rebuild Silver and Gold.

    A quality gate failure raises `QualityGateError` before Gold is modified. Every stage
    overwrites its output, so the job is safe to rerun after an interruption.
    """
    land_bronze(spark, sources, lake.bronze)
    _refresh_from_bronze(spark, lake, SALES_TABLES, load_date)


def backfill_orders(
    spark: SparkSession, paths_by_date: Mapping[date, str], lake: Lake
) -> Iterator[DailyRun]:
    """Backfill an empty lake by running the order refresh for each day in the files' date range.

    Days without a file reprocess the existing Bronze data. A quality gate failure is logged and
    leaves the last successful load in Gold, and the backfill continues with the next day.
    """
    start_date = min(paths_by_date, default=date.max)
    end_date = max(paths_by_date, default=date.min)
    bronze_load_date, gold_state = None, GoldState()
    for run_date in (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ):
        landed = run_date in paths_by_date and all(
            land_bronze(
                spark, {ORDERS.name: paths_by_date[run_date]}, lake.bronze
            ).values()
        )
        if landed:
            bronze_load_date = run_date
        else:
            log.warning(
                "%s: no order file, so Bronze keeps the load of %s",
                run_date,
                bronze_load_date,
            )
        try:
            _refresh_from_bronze(spark, lake, [ORDERS], bronze_load_date)
        except QualityGateError as error:
            log.error("%s: %s", run_date, error)
            yield DailyRun(run_date, landed, False, gold_state)
        else:
            gold_state = GoldState(bronze_load_date, *_measure_gold(spark, lake.gold))
            yield DailyRun(run_date, landed, True, gold_state)


def _refresh_from_bronze(
    spark: SparkSession, lake: Lake, specs: Sequence[TableSpec], load_date: date | None
) -> None:
    promote_to_silver(
        spark, lake.bronze, lake.silver, specs, load_date, lake.quarantine, lake.catalog
    )
    build_gold(spark, lake.silver, lake.gold, specs)


def _measure_gold(spark: SparkSession, gold: str) -> tuple[int, int, float]:
    fact_df = read_gold(spark, gold, FACT_ORDERS).selectExpr("true AS is_fact", "monto")
    time_df = read_gold(spark, gold, DIM_TIME).selectExpr("false", "null")
    metrics = fact_df.union(time_df).selectExpr(
        "count_if(is_fact)", "count_if(NOT is_fact)", "coalesce(sum(monto), 0)"
    )
    return tuple(metrics.first())
