"""Tests for the physical plan properties that the jobs rely on at scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from coldhaul.operators import fleet, star
from coldhaul.operators.joins import left_join_many, lookup_join
from coldhaul.plans import publish
from coldhaul.queries import logistics, sales
from coldhaul.queries.dataset import DECODE_TASKS_SETTING, ENVELOPES, Dataset
from coldhaul.reports.warehouse import weekly_demand
from coldhaul.schemas import GOLD_TABLES, ORDERS


@pytest.fixture
def data(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["small"])


@pytest.fixture
def default_skew_rules(like_a_cluster, configure) -> None:
    """Use the default (unforced) AQE skew join rules with size thresholds lowered for test data."""
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def get_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_task_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_envelopes_are_repartitioned_only_when_configured(spark, datasets, configure):
    data = Dataset(spark, datasets["large"])
    assert "Exchange" not in get_plan(data.wide(ENVELOPES))
    configure({DECODE_TASKS_SETTING: "5"})
    assert "RoundRobinPartitioning(5)" in get_plan(data.wide(ENVELOPES))


def test_exposure_materializes_handovers_to_avoid_rescanning_deliveries(data):
    exposure_df = logistics.delivery_cold_chain_exposure(data.spark, data.folder)
    assert "entregas" not in "".join(exposure_df.inputFiles())


def test_exposure_shuffles_readings_once(data, like_a_cluster):
    plan = get_plan(logistics.delivery_cold_chain_exposure(data.spark, data.folder))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert (
        sum(
            "timestamp#" in columns or "_time#" in columns for columns in shuffle_inputs
        )
        == 1
    )


def test_publish_writes_readings_only_as_messages(data, tmp_path, monkeypatch):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        written_columns.extend(writer._df.columns)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    publish.publish_telemetry(data.telemetry(), str(tmp_path), "archive")
    assert "value" in written_columns and "temperatura" not in written_columns


def test_fact_orders_requires_no_shuffle(data):
    assert "Exchange" not in get_plan(star.fact_orders(data.typed(ORDERS)))


def test_scan_uses_predicate_pushdown_and_column_pruning(data):
    plan = get_plan(fleet.get_vehicle_positions(data.telemetry()))
    assert "IsNotNull(vehiculo)" in plan
    assert "GreaterThanOrEqual(latitud,-90.0)" in plan
    assert "temperatura" not in plan


@pytest.mark.parametrize(
    "report",
    [
        sales.revenue_by_zone_category_month,
        sales.sales_by_segment,
        sales.top_products_by_zone,
        sales.order_status_transitions,
        logistics.order_deliveries,
        logistics.delivery_backlog_hourly,
        logistics.delivery_cold_chain_exposure,
        logistics.revenue_at_risk,
        logistics.vehicle_trips,
    ],
)
def test_reports_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    data, like_a_cluster, report
):
    plan = get_plan(report(data.spark, data.folder))
    for forbidden in ("Broadcast", "CartesianProduct", "SinglePartition", "Python"):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed_df, aggregated_df: lookup_join(skewed_df, aggregated_df, ["k"]),
        lambda skewed_df, aggregated_df: lookup_join(
            skewed_df, aggregated_df, ["k"], "left"
        ),
        lambda skewed_df, aggregated_df: left_join_many(
            aggregated_df, skewed_df, ["k"]
        ),
    ],
    ids=["inner", "hot on the left", "hot on the right"],
)
def test_skew_join_optimization_applies_against_aggregated_table(
    spark, default_skew_rules, join
):
    skewed_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id % 1000, 0) AS k", "id"
    )
    joined_df = join(
        skewed_df, spark.range(0, 1000, 4).groupBy(col("id").alias("k")).count()
    )
    assert len(joined_df.collect()) == 80_000
    assert "skew=true" in get_plan(joined_df)


def test_dashboard_query_handles_skewed_customer_key(spark, default_skew_rules):
    for spec in GOLD_TABLES:
        customer_expr = "if(id % 2 = 0, 0, id)" if ORDERS.key in spec.columns else "id"
        df = spark.range(0, 40_000, 1, 8).selectExpr(
            f"string({customer_expr}) AS id_cliente",
            *(f"string(id) AS {key}" for key in ("id_producto", "fecha")),
            *(
                f"id % 3 AS {name}"
                for name in ("tipo_cliente", "tipo_entrega", "dia_semana", "monto")
            ),
        )
        df.select(*set(df.columns) & set(spec.columns)).createOrReplaceGlobalTempView(
            spec.name
        )
    demand_df = weekly_demand(spark, "global_temp")
    assert sum(row.orders for row in demand_df.collect()) == 40_000
    assert "skew=true" in get_plan(demand_df)
