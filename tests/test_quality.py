"""Tests for data cleaning, the quality gate, quarantine and other data quality checks."""

from dataclasses import replace
from datetime import datetime

import pytest

from coldhaul.operators import cleaning, quality
from coldhaul.operators.quality import QualityGateError
from coldhaul.schemas import ORDERS, PRODUCTS, Field
from tests.comparison import assert_same_rows


def order(order_id="O1", amount="10", time="2026-01-04", status="CREADO"):
    return order_id, "C1", "P1", time, amount, status


@pytest.mark.parametrize(
    ("rows", "rule", "count"),
    [
        ([], "empty", 0),
        ([order(None), order(None)], "null_key", 1),
        ([order(""), order(amount="-1")], "null_key", 1),
        (
            [order(amount="0"), order(amount="-1"), order(amount="abc")],
            "nonpositive_amount",
            2,
        ),
        ([order(), order(amount="abc"), order(amount="NaN")], "text_amount", 2),
    ],
)
def test_gate_reports_table_first_failed_rule_and_violation_count(
    frame, rows, rule, count
):
    with pytest.raises(
        QualityGateError, match=f"pedidos fails rule {rule} with {count} rows"
    ):
        quality.dq_gate(
            frame(ORDERS.text_ddl, rows), "pedidos", quality.gate_rules(ORDERS)
        )


def test_gate_allows_null_amounts_invalid_timestamps_duplicate_keys_and_any_price(
    frame,
):
    orders = [order(amount=None), order(amount="0.5"), order(time="soon")]
    quality.dq_gate(
        frame(ORDERS.text_ddl, orders), "pedidos", quality.gate_rules(ORDERS)
    )
    products_df = frame(
        PRODUCTS.text_ddl, [("P1", None, "-3", None), ("P2", None, "free", None)]
    )
    quality.dq_gate(products_df, "catalogo", quality.gate_rules(PRODUCTS))


def test_quarantine_preserves_all_rows_and_lists_all_failure_reasons(frame):
    rows = [
        order(),
        order(),
        order(amount=None),
        order(None, "-1"),
        order("O" * 11, "x"),
    ]
    rules = quality.quarantine_rules(ORDERS)
    valid_df, quarantined_df = quality.dq_quarantine(
        frame(ORDERS.text_ddl, rows), rules
    )
    assert_same_rows(valid_df, rows[:3])
    reasons = ["null_key,nonpositive_amount", "text_amount,too_long"]
    assert_same_rows(
        quarantined_df, [(*row, reason) for row, reason in zip(rows[3:], reasons)]
    )


def test_contract_check_reports_missing_column(frame):
    spec = replace(
        PRODUCTS, fields=(Field("id_producto", max_length=2), Field("peso", "double"))
    )
    report_df = quality.dq_contract(
        frame("id_producto string", [("ñ😀",), ("P10",)]), spec
    )
    expected = [("id_producto", 2, 0, 0, 1, 3, False), ("peso", 2, 2, 0, 0, 0, False)]
    assert_same_rows(report_df, expected)


def test_foreign_key_repair_requires_exactly_one_parent_match(frame):
    child_df = frame(
        "k string", [(" a1",), (" a1",), ("b2 ",), ("c3",), ("A1",), (None,)]
    )
    parent_df = frame("k string", [("A1",), ("A1",), ("B2",), ("b2",)])
    expected = [(" a1", 2, 1, "A1"), ("b2 ", 1, 2, None), ("c3", 1, 0, None)]
    assert_same_rows(quality.dq_key_repairs(child_df, parent_df, "k"), expected)


def test_cleaning_deduplicates_equivalent_rows_but_keeps_distinct_versions(frame):
    rows = [
        order(),
        order(amount="10.00", time="2026-01-04T00:00:00Z"),
        order(status=""),
    ]
    cleaned_df = cleaning.clean_rows(frame(ORDERS.text_ddl, rows), ORDERS)
    typed_values = ("O1", "C1", "P1", datetime(2026, 1, 4), 10.0)
    assert_same_rows(cleaned_df, [(*typed_values, "CREADO"), (*typed_values, None)])
    assert_same_rows(cleaning.dedup_rows(cleaned_df), cleaned_df)


def test_normalise_timestamps_ignores_missing_columns(frame):
    df = frame("nombre string", [("2026-01-04",)])
    assert cleaning.normalise_timestamps(df, ["fecha"]).dtypes == df.dtypes


def test_nulls_are_dropped_by_key_or_by_any_column(frame):
    df = frame("k string, v int", [("a", 1), ("a", 1), ("b", None), (None, 2)])
    assert cleaning.drop_nulls(df, ["k"]).count() == 3
    assert cleaning.drop_nulls(df).count() == 2
    assert_same_rows(cleaning.distinct_values(df, ["k"]), [("a",), ("b",)])


def test_schema_evolution_adds_columns_and_rejects_type_changes(frame):
    stored_schema = frame("a string, b double", []).schema
    evolved_df = cleaning.evolve_schema(
        frame("c int, a string", [(1, "x")]), stored_schema
    )
    assert evolved_df.first().asDict() == {"a": "x", "b": None, "c": 1}
    with pytest.raises(TypeError, match="b is stored as double"):
        cleaning.evolve_schema(frame("b int", []), stored_schema)
