"""Toxicity scoring on deobfuscated text.

Each deobfuscated word is weighted by its log-odds of appearing in toxic rather than clean texts.
Rare words back off to words with the same prefix. A logistic regression scores each text from its
top-k word weights, so an insult is not diluted by a long text. Everything is learned from labelled
data; there is no built-in word list.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from coldhaul.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_batch,
    deobfuscate_texts,
)
from coldhaul.llm.frames import (
    make_text_udf,
    sample_texts,
    to_valid_utf8,
    with_struct_fields,
)
from coldhaul.llm.words import (
    EncodedWords,
    enumerate_group_members,
    split_words,
    text_chunks,
)
from coldhaul.session import get_shuffle_partitions
from coldhaul.sources.scratch import materialize

# Stems are prefixes of a word with a space appended. The last length covers the whole word.
STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 1 << 30)
# Each stem uses the next shorter stem's estimate as its prior, with this pseudo-count.
SMOOTHING = 6.0
# A word has zero weight unless it raises the log-odds of toxicity by more than this threshold.
MIN_LOG_ODDS = 1.0
TOP_K_WORDS = 4
# Training features use out-of-fold counts, so sampled texts are treated like unseen data.
FOLDS = 8
RIDGE = 1.0
NEWTON_STEPS = 25


class Lexicon(NamedTuple):
    """`uses[i]` holds stem i's (clean, toxic) counts, counting each distinct word once per text."""

    stems: pa.Array
    uses: np.ndarray
    toxic_share: float


class ToxicityModel(NamedTuple):
    characters: CharacterModel
    lexicon: Lexicon
    coefficients: np.ndarray


def fit_toxicity(
    labelled_df: DataFrame,
    character_model: CharacterModel,
    texts_per_label: int = 5000,
    max_stems: int = 100_000,
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on up to `texts_per_label` distinct texts for each label (0 and 1).

    Deobfuscation and stem counting run in Spark. Only the `max_stems` most frequent stems and a
    small feature vector per sampled text are collected to the driver. Rows with a null text or any
    other label are ignored. With no training rows, the model gives every text a low score.
    """
    valid_df = labelled_df.select(
        col(label_column).try_cast("int").alias("label"),
        to_valid_utf8(text_column).alias("text"),
    ).filter("label IN (0, 1) AND text IS NOT NULL")
    num_partitions = get_shuffle_partitions(valid_df.sparkSession)
    sample_df = sample_texts(valid_df, texts_per_label).repartition(
        num_partitions, "text"
    )
    train_df = materialize(
        deobfuscate_texts(sample_df, character_model).selectExpr(
            "label", f"pmod(xxhash64(restored), {FOLDS}) AS fold", "restored AS text"
        )
    )
    sum_exprs = [F.sum(col("uses")[i]) for i in range(2 * FOLDS)]
    stem_counts = (
        train_df.mapInArrow(_count_stems, "stem string, uses array<int>")
        .groupBy("stem")
        .agg(array(*sum_exprs).alias("uses"), sum(sum_exprs).alias("total"))
        .orderBy(desc("total"), "stem")
        .limit(max_stems)
        .toArrow()
    )
    by_fold = pc.list_flatten(stem_counts["uses"]).to_numpy().reshape(-1, FOLDS, 2)
    toxic_share = (by_fold[..., 1].sum() + 1) / (by_fold.sum() + 2)
    lexicon = Lexicon(
        stem_counts["stem"].combine_chunks(), by_fold.sum(axis=1), toxic_share
    )

    features_udf = make_text_udf(
        partial(_out_of_fold_features, lexicon, by_fold), "features array<double>"
    )
    table = train_df.select(
        "label", features_udf("text", "fold")["features"].alias("features")
    ).toArrow()
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, TOP_K_WORDS + 2)
    )
    return ToxicityModel(
        character_model, lexicon, _fit_logistic(features, table["label"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` (0 to 1) for each full text and its deobfuscated `heaviest_words`.

    Does not shuffle. Null and empty texts have no `heaviest_words` and score as non-toxic. Rows are
    scored independently, so duplicate rows get the same result and empty input gives empty output.
    Other columns are preserved unless an output column has the same name.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model), "score double, heaviest_words array<string>"
    )
    return with_struct_fields(docs, score_udf(to_valid_utf8(text_column)))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> list:
    words = split_words(deobfuscate_batch(model.characters, texts))
    weights = _compute_word_weights(
        model.lexicon, _lookup_stem_indices(model.lexicon, words)
    )
    features, counts, top_word_codes = _build_features(words, weights[words.codes])
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    top_words = pa.ListArray.from_arrays(offsets, words.vocabulary.take(top_word_codes))
    return [_sigmoid(features @ model.coefficients), top_words]


def _extract_stems(words: EncodedWords) -> pa.Array:
    """Return the stems of every vocabulary word, concatenated in `STEM_LENGTHS` order."""
    padded_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded_words, 0, n) for n in STEM_LENGTHS]
    )


def _lookup_stem_indices(lexicon: Lexicon, words: EncodedWords) -> np.ndarray:
    """Return the lexicon index for each (stem length, word) pair, or -1 for an unknown stem."""
    indices = pc.index_in(_extract_stems(words), lexicon.stems).fill_null(-1)
    return indices.to_numpy().reshape(len(STEM_LENGTHS), -1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count stem occurrences by fold and label."""
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        text_indices, _ = enumerate_group_members(np.diff(words.offsets))
        text_word_pairs = pc.unique(
            pa.array(text_indices << 32 | words.codes)
        ).to_numpy()
        fold_label_indices = (2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy())[
            text_word_pairs >> 32
        ]
        stems = _extract_stems(words).dictionary_encode()
        counts = np.zeros((len(stems.dictionary), 2 * FOLDS), np.int32)
        prev_stem_indices = -1
        by_length = stems.indices.to_numpy().reshape(len(STEM_LENGTHS), -1)
        for stem_indices in by_length[:, text_word_pairs & 0xFFFFFFFF]:
            # A short word has the same stem at several lengths, so count it only once.
            is_new = stem_indices != prev_stem_indices
            prev_stem_indices = stem_indices
            np.add.at(
                counts, (stem_indices[is_new], fold_label_indices[is_new]), np.int32(1)
            )
        count_lists = pa.FixedSizeListArray.from_arrays(counts.ravel(), 2 * FOLDS)
        yield pa.record_batch(
            {"stem": stems.dictionary, "uses": count_lists.cast(pa.list_(pa.int32()))}
        )


def _compute_word_weights(lexicon: Lexicon, stem_indices: np.ndarray) -> np.ndarray:
    """Compute word weights by hierarchical smoothing from the shortest stem to the whole word."""
    counts = np.vstack([lexicon.uses, [0, 0]])[stem_indices]
    counts[:-1] = np.maximum(counts[:-1] - counts[1:], 0)
    toxic_prob = lexicon.toxic_share
    for clean, toxic in counts.transpose(0, 2, 1):
        toxic_prob = (toxic + SMOOTHING * toxic_prob) / (clean + toxic + SMOOTHING)
    return np.maximum(
        _logit(toxic_prob) - _logit(lexicon.toxic_share) - MIN_LOG_ODDS, 0
    )


def _build_features(
    words: EncodedWords, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, the number of top words per text, and their vocabulary codes.

    The features are an intercept, the log-scaled length and the top-k distinct words' weights.
    """
    nonzero = np.flatnonzero(weights)
    text_indices = np.searchsorted(words.offsets, nonzero, "right") - 1
    _, unique_indices = np.unique(
        text_indices << 32 | words.codes[nonzero], return_index=True
    )
    unique_indices = unique_indices[
        np.lexsort(
            (
                unique_indices,
                -weights[nonzero[unique_indices]],
                text_indices[unique_indices],
            )
        )
    ]
    counts = np.bincount(text_indices[unique_indices], minlength=len(words.offsets) - 1)
    text_indices, ranks = enumerate_group_members(counts)
    is_top_k = ranks < TOP_K_WORDS
    features = np.zeros((len(counts), TOP_K_WORDS + 2))
    # Include length because longer texts are more likely to contain a high-weight word by chance.
    features[:, 0], features[:, 1] = 1, np.log1p(np.diff(words.offsets) / 100)
    features[text_indices[is_top_k], 2 + ranks[is_top_k]] = weights[
        nonzero[unique_indices[is_top_k]]
    ]
    return (
        features,
        np.minimum(counts, TOP_K_WORDS),
        words.codes[nonzero[unique_indices[is_top_k]]],
    )


def _out_of_fold_features(
    lexicon: Lexicon, by_fold: np.ndarray, restored: pa.Array, folds: pa.Array
) -> list:
    words = split_words(restored)
    stem_indices = _lookup_stem_indices(lexicon, words)
    oof_lexicons = [
        lexicon._replace(uses=lexicon.uses - by_fold[:, fold]) for fold in range(FOLDS)
    ]
    weights = np.stack(
        [
            _compute_word_weights(oof_lexicon, stem_indices)
            for oof_lexicon in oof_lexicons
        ]
    )
    word_folds = np.repeat(folds.to_numpy(), np.diff(words.offsets))
    return [list(_build_features(words, weights[word_folds, words.codes])[0])]


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method, L2-regularised towards a low-toxicity prior."""
    prior = np.zeros(features.shape[1])
    prior[0] = -4
    coefficients = np.zeros_like(prior)
    for _ in range(NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + RIDGE * (coefficients - prior)
        hessian = (features.T * scores * (1 - scores)) @ features + RIDGE * np.eye(
            len(prior)
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    # Round off floating-point differences caused by non-deterministic row order.
    return coefficients.round(8)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(prob: np.ndarray | float) -> np.ndarray:
    prob = np.clip(prob, 1e-9, 1 - 1e-9)
    return np.log(prob / (1 - prob))
