"""Tests for model accuracy on held-out data, ground-truth labels and absence of data leakage."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from coldhaul.functions.clock import start_of_day
from coldhaul.models import anomalies, churn, clusters, deliveries, demand, excursions
from coldhaul.models.recommendations import recommend
from coldhaul.queries.dataset import Dataset
from coldhaul.schemas import ORDERS, PRODUCTS, TELEMETRY
from coldhaul.sources.scratch import materialize
from tests.comparison import assert_same_rows, fetch_sql_rows

# The edge-case ("awkward") dataset has rows both before and after this date.
CUTOFF = date(2025, 3, 9)


def parametrize_case(name: str, *dataset_names: str):
    return pytest.mark.parametrize(
        "case", [(name, dataset) for dataset in dataset_names], ids="-".join
    )


@pytest.fixture
def query(case, datasets):
    return lambda sql: fetch_sql_rows(datasets[case[1]], sql)


@pytest.fixture
def awkward(spark, datasets) -> Dataset:
    return Dataset(spark, datasets["awkward"])


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    assert probabilities.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].mean() - (positives + 1) / 2) / negatives


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_injected_anomalies_rank_highest_with_correct_cause(frame):
    rng = np.random.default_rng(9)

    def make_reading(vehicle: int, day: int, step: int) -> tuple:
        temperature = rng.normal(4 if vehicle % 2 else -18, 0.5)
        temperature = {(1, 2): temperature + 12, (3, 3): 4.0}.get(
            (vehicle, day), temperature
        )
        gps_jump = (vehicle, day) == (4, 5) and step % 2
        timestamp = datetime(2026, 1, day, 8 + step // 12, step % 12 * 5)
        return (
            f"V{vehicle}",
            timestamp,
            5 + step / 50 + gps_jump,
            -71.0,
            temperature,
            "OK",
        )

    rows = [
        make_reading(v, day, step)
        for v in range(6)
        for day in range(1, 8)
        for step in range(24)
    ]
    ranked_df = anomalies.rank_vehicle_days(frame(TELEMETRY.ddl, rows)).where(
        "place <= 3"
    )
    assert_same_rows(
        ranked_df.select("vehiculo", F.day("day"), "main_cause"),
        [
            ("V1", 2, "temperature_level"),
            ("V3", 3, "flat_share"),
            ("V4", 5, "jump_share"),
        ],
    )


def test_few_distinct_positions_yield_one_depot_each(frame):
    rows = [
        ("V1", None, 5 + step % 3 * 1e-6, -71.0, float(step), None) for step in range(9)
    ]
    sites_df = clusters.find_depot_sites(frame(TELEMETRY.ddl, rows))
    assert_same_rows(sites_df, [(n + 1, 5 + n * 1e-6, -71.0, 3, 0.0) for n in range(3)])


def test_late_risk_scores_every_delivery_without_label_leakage(awkward):
    deliveries_df = awkward.deliveries()
    is_holdout = col("hora_programada") >= start_of_day(CUTOFF)
    delay = when(is_holdout, expr("INTERVAL 9 DAYS")).otherwise(expr("INTERVAL 0 DAYS"))
    scored_df = deliveries.predict_late_risk(deliveries_df, CUTOFF)
    all_late_df = deliveries.predict_late_risk(
        deliveries_df.withColumn("hora_real", deliveries_df.hora_real + delay), CUTOFF
    )
    assert_same_rows(scored_df.drop("late"), all_late_df.drop("late"))
    expected_sql = f"""SELECT * EXCLUDE (hora_real), hora_real > hora_programada FROM deliveries
                WHERE hora_real IS NOT NULL AND hora_programada >= '{CUTOFF}'"""
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, fetch_sql_rows(awkward.folder, expected_sql))


def test_excursion_risk_does_not_use_future_readings(awkward):
    as_of_filter = "timestamp <= TIMESTAMP_NTZ '2025-03-09 02:00:00'"
    scored_df = excursions.predict_excursion_risk(awkward.telemetry(), CUTOFF)
    scored_as_of_df = excursions.predict_excursion_risk(
        awkward.telemetry().where(as_of_filter), CUTOFF
    )
    assert_same_rows(
        scored_df.where(as_of_filter).drop("turns_critical"),
        scored_as_of_df.drop("turns_critical"),
    )
    expected_sql = f"""
        SELECT vehiculo, timestamp, EXISTS (
            SELECT 1 FROM readings AS r WHERE r.critical AND r.vehiculo = c.vehiculo
            AND r.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 15 MINUTE)
        FROM (SELECT vehiculo, timestamp FROM readings GROUP BY ALL
              HAVING NOT bool_or(critical) AND count(valid_temp) > 0) AS c
        WHERE vehiculo IS NOT NULL AND timestamp >= '{CUTOFF}'"""
    valid_df = scored_df.where("probability BETWEEN 0 AND 1").drop("probability")
    assert_same_rows(valid_df, fetch_sql_rows(awkward.folder, expected_sql))


def test_churn_risk_uses_only_orders_before_cutoff(awkward):
    orders_df = awkward.typed(ORDERS)
    scored_df = churn.predict_churn_risk(orders_df, CUTOFF, horizon=24)
    scored_as_of_df = churn.predict_churn_risk(
        orders_df.where(col("fecha") < start_of_day(CUTOFF)), CUTOFF, horizon=24
    )
    assert_same_rows(scored_df.drop("churned"), scored_as_of_df.drop("churned"))
    expected_sql = f"""SELECT id_cliente, NOT bool_or(fecha::DATE - DATE '{CUTOFF}' BETWEEN 0 AND 23)
                FROM typed_orders WHERE id_cliente IS NOT NULL
                GROUP BY ALL HAVING min(fecha) < '{CUTOFF}'"""
    assert_same_rows(
        scored_df.drop("probability"), fetch_sql_rows(awkward.folder, expected_sql)
    )


def test_demand_forecast_uses_only_orders_before_cutoff(awkward):
    orders_df = awkward.clean(ORDERS)
    products_df = awkward.typed(PRODUCTS)
    forecasts = [
        demand.forecast_demand(input_df, products_df, CUTOFF).drop("actual")
        for input_df in (
            orders_df,
            orders_df.where(col("fecha") < start_of_day(CUTOFF)),
        )
    ]
    assert_same_rows(forecasts[0], forecasts[1].where("forecast BETWEEN 0 AND 1e9"))


def test_delivery_hours_are_predicted_for_unknown_products(awkward):
    orders_df = awkward.typed(ORDERS)
    products_df = awkward.typed(PRODUCTS)
    predictions_df = deliveries.predict_delivery_hours(
        orders_df, products_df, awkward.deliveries(), CUTOFF
    )
    expected_sql = f"""
        SELECT id_pedido, fecha, epoch(min(hora_real) - fecha) / 3600
        FROM (SELECT id_pedido, min(fecha) AS fecha FROM typed_orders GROUP BY ALL)
        JOIN entregas USING (id_pedido)
        WHERE hora_real >= fecha AND fecha >= '{CUTOFF}' GROUP BY id_pedido, fecha"""
    valid_df = predictions_df.where("predicted_hours BETWEEN 0 AND 1e9").drop(
        "predicted_hours"
    )
    assert_same_rows(valid_df, fetch_sql_rows(awkward.folder, expected_sql))


def test_recommends_all_unpurchased_products_from_small_catalog(frame):
    purchases = {"C1": "ABC", "C2": "A", "C3": "BC"}
    rows = [
        (customer, product, datetime(2025, 1, 1))
        for customer in purchases
        for product in purchases[customer]
    ]
    rows += [("C2", "Z", datetime(2025, 3, 9)), ("C4", None, datetime(2025, 1, 1))]
    orders_df = frame(
        "id_cliente string, id_producto string, fecha timestamp_ntz", rows
    )
    assert_same_rows(
        recommend(orders_df, CUTOFF), [("C2", 1, "B"), ("C2", 2, "C"), ("C3", 1, "A")]
    )


def test_recommend_does_not_broadcast_customer_or_product_tables(
    frame, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(
        "coldhaul.models.recommendations.materialize", explain_and_materialize
    )
    rows = [(f"C{n % 7}", f"P{n % 19}", datetime(2025, 1, 1)) for n in range(40)]
    orders_df = frame(
        "id_cliente string, id_producto string, fecha timestamp_ntz", rows
    )
    assert explain_and_materialize(recommend(orders_df, CUTOFF)).count() == 70
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and not [j for j in joins if "Broadcast" in j and "_slice" not in j]
