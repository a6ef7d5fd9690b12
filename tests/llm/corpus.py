"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re

import duckdb
from pyspark.sql import DataFrame

from coldhaul.llm import plain_sql, queries
from coldhaul.llm.words import WORD
from tests.comparison import assert_same_rows

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = [
    "key",
    "id",
    "document",
    "node",
    "line",
    "draw",
    "tokens",
    "label",
    "row",
    "a.b",
    "c`d",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstuv"
) -> str:
    """Generate a text of random words, with negligible vocabulary overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    escaped_names = [
        name.replace("`", "``") for name in (*CONFLICTING_COLUMNS, *extra_columns)
    ]
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in escaped_names))


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len(set(map(str.lower, result_df.columns))) == len(result_df.columns)
    rows = result_df.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_query_matches_sql(spark, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        cursor = connection.execute(plain_sql.get_sql_statement(query_name))
        result_df = getattr(queries, query_name)(spark, data_dir)
        assert result_df.columns == [name for name, *_ in cursor.description]
        assert_same_rows(result_df, cursor.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(*plans: str) -> None:
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", "".join(plans))
