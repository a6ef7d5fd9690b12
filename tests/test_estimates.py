"""Tests that approximate aggregates and samples stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import reverse

from coldhaul.queries import logistics, sales
from coldhaul.queries.dataset import Dataset
from coldhaul.reports import estimates
from coldhaul.reports.orders import audit_sample
from coldhaul.schemas import ORDERS
from tests.comparison import assert_same_rows, fetch_sql_rows


@pytest.fixture(params=["medium", "awkward", "empty"])
def folder(request, datasets) -> str:
    return datasets[request.param]


def test_approx_active_customers_are_within_five_percent(spark, folder):
    exact = fetch_sql_rows(
        folder,
        """
        WITH bought AS (SELECT DISTINCT id_cliente, fecha::DATE AS day FROM typed_orders
                        WHERE id_cliente IS NOT NULL)
        SELECT until, count(*) FILTER (day = until), count(DISTINCT id_cliente)
        FROM (SELECT DISTINCT day AS until FROM bought) JOIN bought ON until - day BETWEEN 0 AND 27
        GROUP BY until ORDER BY until""",
    )
    estimated = sorted(sales.approx_active_customers(spark, folder).collect())
    for (day, *approx_counts), (expected_day, *exact_counts) in zip(
        estimated, exact, strict=True
    ):
        assert day == expected_day
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        SELECT vehiculo, list(temperatura ORDER BY temperatura) FROM sensores
        WHERE vehiculo IS NOT NULL AND abs(temperatura) <= 60 AND NOT isnan(temperatura)
        GROUP BY ROLLUP (vehiculo) HAVING count(*) > 0"""
    exact = dict(fetch_sql_rows(folder, sql))
    estimated = logistics.approx_temperature_quantiles(spark, folder).collect()
    assert len(estimated) == len(exact)
    for row in estimated:
        values = exact[row.vehiculo]
        tolerance = row.readings / 1000 + 1
        assert row.readings == len(values)
        for name, q in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert min_rank - tolerance <= q * len(values) <= max_rank + tolerance


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, folder):
    heavy_hitters = logistics.approx_heavy_hitters(spark, folder).collect()
    for source in ("pedidos.id_cliente", "pedidos.id_producto", "sensores.vehiculo"):
        table = source.partition(".")[0]
        count_sql = (
            f"SELECT {source}, count(*) FROM {table} WHERE {source} <> '' GROUP BY ALL"
        )
        counts = dict(fetch_sql_rows(folder, count_sql))
        total, rows = sum(counts.values()), [
            row for row in heavy_hitters if row.source == source
        ]
        assert {row.key_value for row in rows} >= {
            k for k in counts if counts[k] >= total / 200
        }
        for row in rows:
            assert row.total == total
            assert (
                abs(row.estimate - counts[row.key_value])
                <= total / 400
                <= counts[row.key_value]
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_tracking_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 401 = 1 THEN 'light' ELSE hex(id) END"
    result_df = estimates.heavy_hitters(
        {"feed": spark.range(200_000).selectExpr(value_expr)}
    )
    assert result_df.collect() == [
        ("feed", "heavy", pytest.approx(1000, abs=500), 200_000)
    ]


def test_audit_sample_uses_expected_fraction_per_status(spark, folder):
    orders = fetch_sql_rows(folder, "SELECT * FROM clean_orders")
    sample = sales.orders_audit_sample(spark, folder).collect()
    assert Counter(row[:6] for row in sample) <= Counter(orders)
    for status, size in Counter(order[-1] for order in orders).items():
        fraction = min(1, max(0.05, 30 / size))
        sampled_rows = [row for row in sample if row.estado == status]
        assert abs(len(sampled_rows) - size * fraction) <= 5 * math.sqrt(
            size * fraction * (1 - fraction)
        )
        assert {(row.stratum_size, row.weight) for row in sampled_rows} == {
            (size, 1 / fraction)
        }


def test_audit_sample_is_independent_of_row_order(spark, datasets):
    orders_df = Dataset(spark, datasets["small"]).clean(ORDERS)
    assert_same_rows(
        audit_sample(orders_df),
        audit_sample(orders_df.repartition(5, reverse("estado"))),
    )
