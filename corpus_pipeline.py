"""Five-stage pipeline that turns raw documents into packed training data.

Each stage is a function of (spark, docs, sf_dir). Its output is materialized as Parquet in shared
storage and read back by the next stage, so losing an executor never recomputes an earlier stage.
All stages but the last preserve their input columns, including extra ones. Every stage accepts
nulls in any column, as well as empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, lit, struct, when

from coldhaul.llm.frames import to_valid_utf8, word_count
from coldhaul.llm.line_templates import drop_template_lines
from coldhaul.llm.minhash import MinHashConfig, drop_near_duplicates
from coldhaul.llm.mixing import repeat_rows
from coldhaul.llm.packing import pack_chunks
from coldhaul.llm.quality import apply_quality_rules
from coldhaul.llm.queries import (
    SEQUENCE_TOKENS,
    production_mix,
    production_chunks,
    read_table,
)
from coldhaul.llm.words import WORD
from coldhaul.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return (
        apply_quality_rules(_select_with_row_struct(docs, "text"))
        .filter("kept")
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each recurring line from all but the first document containing it, and update `n_chars`.

    Documents that lose all their words are dropped. Those that had no words are left unchanged.
    """
    # Blank the text in the row struct to avoid shuffling it twice.
    row_without_text = col("row").withField("text", lit(""))
    wrapped_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", row_without_text
    )
    cleaned_df = drop_template_lines(wrapped_df, keep_first=True)
    is_changed = col("n_dropped") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    updated_df = cleaned_df.select(
        inline(array(struct(is_changed.alias("changed"), row.alias("row"))))
    )
    return updated_df.filter(~col("changed") | col("row.text").rlike(WORD)).select(
        "row.*"
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the row with the smallest ID in each group.

    Texts without words never match another document and are always kept.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source mix. Copies keep their original ID.

    Documents without words are dropped.
    """
    sized_df = _select_with_row_struct(docs, "doc_id", "source").withColumn(
        "size", word_count(to_valid_utf8("row.text"))
    )
    return repeat_rows(production_mix(sized_df)).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return chunks with token IDs and positions.

    A null text yields a single end-of-document token. `assemble_sequences` pads the result into
    sequences.
    """
    return pack_chunks(production_chunks(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects the input row from column name collisions."""
    return docs.select(*columns, struct("*").alias("row"))
