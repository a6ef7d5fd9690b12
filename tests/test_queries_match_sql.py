"""Compare every query expressible in SQL against its reference statement, run in DuckDB."""

import pytest

from coldhaul.queries import plain_sql
from coldhaul.queries.index import all_queries
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
STATEMENTS = plain_sql.load_statements()

# The edge-case ("awkward") extracts fail the quality gate, so these queries also run on
# edge-case extracts that pass it.
QUALITY_GATED_QUERIES = ("sales_daily_refresh", "bronze_to_silver")

CASES = [
    (name, dataset) for name in STATEMENTS for dataset in ("small", "awkward", "empty")
]
CASES += [(name, "passing") for name in QUALITY_GATED_QUERIES]


@pytest.fixture(scope="module")
def comparisons(spark, datasets, side_by_side):
    def compare(case):
        name, dataset = case
        assert_matches_sql(
            QUERIES[name](spark, datasets[dataset]), datasets[dataset], STATEMENTS[name]
        )

    return side_by_side("case", compare)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(case, comparisons):
    comparisons[case].result()


def test_every_sql_statement_has_a_registered_query():
    assert set(STATEMENTS) <= set(QUERIES)
