"""Run the training-data operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
    xxhash64,
)

from coldhaul.llm import quality
from coldhaul.llm.deobfuscation import fit_character_model
from coldhaul.llm.frames import (
    bottom_k_per_label,
    hint_shuffle_hash,
    prefilter_by_hash,
    to_valid_utf8,
    word_count,
)
from coldhaul.llm.language import fit_language_models, identify_languages
from coldhaul.llm.line_templates import drop_template_lines
from coldhaul.llm.minhash import MinHashConfig, near_duplicate_groups
from coldhaul.llm.mixing import cycling_weights, mix_sources
from coldhaul.llm.packing import tokenise_and_chunk, pack_chunks
from coldhaul.llm.search import quantise, top_inner_products
from coldhaul.llm.substrings import remove_repeated_substrings
from coldhaul.llm.toxicity import fit_toxicity, score_toxicity
from coldhaul.sources.scratch import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_COPIES = 2

TOXICITY_TEXTS_PER_LABEL = 5000

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% and marking the rest as `held_out`."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = identify_languages(
        docs, fit_language_models(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(to_valid_utf8("text")).alias("size"))
    )
    return production_mix(doc_sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% similarity threshold on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashConfig(shingle_words=2, threshold=0.8))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using an 80% training split; the rest are `held_out`."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    sample_hash = xxhash64(col("doc_id").cast("bigint"))
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & col("toxic").isin(0, 1)
    )
    # Sample the labels first so that the join only shuffles the sampled texts.
    train_labels = labels.select(
        "doc_id", col("toxic").alias("label"), sample_hash.alias("draw")
    )
    sampled_labels = bottom_k_per_label(
        train_labels.join(docs, "doc_id", "left_semi"), TOXICITY_TEXTS_PER_LABEL
    )
    candidate_docs = prefilter_by_hash(
        docs.withColumn("draw", sample_hash), sampled_labels, "draw"
    )
    train_docs = candidate_docs.join(
        hint_shuffle_hash(sampled_labels), "doc_id"
    ).selectExpr("text", "label AS toxic")

    model = fit_toxicity(
        materialize(train_docs), fit_character_model(docs), TOXICITY_TEXTS_PER_LABEL
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_docs = score_toxicity(docs, model)
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals and whether it passes the quality rules."""
    signal_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality.apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=signal_names
    )
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    base_failed = (col("n_words") < quality.MIN_WORDS) | is_repetitive
    return results.select(
        "doc_id", *signal_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return word counts and a digest of each remaining text."""
    deduplicated_docs = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 20
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalised_text, lit("")), 256)
    return deduplicated_docs.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in at least five documents."""
    cleaned_docs = drop_template_lines(read_table(spark, data_dir, "documents"))
    return cleaned_docs.select("doc_id", "n_lines", "n_dropped", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = production_chunks(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth vector by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(col("embedding"), 64).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def production_mix(doc_sizes: DataFrame) -> DataFrame:
    return mix_sources(
        doc_sizes, cycling_weights(doc_sizes, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES
    )


def production_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and chunk the documents. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenise_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
