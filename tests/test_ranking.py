"""Compare partitioned ranking operators with plain Python on skewed data (one key has half the rows)."""

import itertools
import math
import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from coldhaul.operators import ranking
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_rng = random.Random(3)
ROWS = [
    (_rng.choice(["hot", "hot", "hot", "a", "b", None]), _rng.randrange(12), row_id)
    for row_id in range(600)
]


@pytest.fixture
def rows(frame):
    return frame("key string, value int, number int", ROWS)


def sorted_groups() -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: row[1:]):
        groups[row[0]].append(row)
    return groups


def test_running_totals_accumulate_across_partitions(rows):
    expected = [
        (*row, running_total, sum(value for _, value, _ in group))
        for group in sorted_groups().values()
        for row, running_total in zip(
            group, itertools.accumulate(value for _, value, _ in group)
        )
    ]
    totals_df = ranking.running_totals(rows, ["key"], ["value", "number"], ["value"])
    assert_same_rows(totals_df, expected)


def test_duplicate_rows_get_consecutive_row_numbers(rows):
    expected = [
        (key, value, row_number)
        for group in sorted_groups().values()
        for row_number, (key, value, _) in enumerate(group, 1)
    ]
    assert_same_rows(
        ranking.with_row_number(rows.drop("number"), ["key"], ["value"], "n"), expected
    )


def test_global_row_number_handles_all_identical_rows(frame):
    numbered_df = ranking.with_row_number(
        frame("value int", [(7,)] * 300), [], ["value"], "n"
    )
    assert_same_rows(numbered_df, [(7, row_number) for row_number in range(1, 301)])


def test_exact_quantiles_use_nearest_rank(rows):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(19, 20)}
    expected = [
        (
            key,
            len(group),
            *(group[math.ceil(q * len(group)) - 1][1] for q in quantiles.values()),
        )
        for key, group in sorted_groups().items()
    ]
    assert_same_rows(
        ranking.exact_quantiles(rows, ["key"], "value", quantiles, "n"), expected
    )


def test_previous_row_is_found_across_block_boundaries(rows):
    expected = [
        (row[2], previous_row and previous_row[2])
        for group in sorted_groups().values()
        for previous_row, row in zip([None, *group], group)
    ]
    order_by = ["value", "number"]
    lagged_df = ranking.with_previous_row(
        rows, ["key"], order_by, col("value"), ["number"]
    )
    assert_same_rows(lagged_df.select("number", "previous.number"), expected)


def test_top_n_rows_are_ranked_within_each_group(rows):
    groups = sorted_groups().values()
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:3], 1)
    ]
    assert_same_rows(
        ranking.top_n_per_group(rows, ["key"], ["value", "number"], 3, "place"),
        expected,
    )
