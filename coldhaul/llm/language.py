"""Language identification by cross-parsing entropy.

A text is greedily split, from left to right, into the longest phrases that occur in a language's
reference text. Fewer phrases mean lower cross-entropy with respect to that language (Ziv and
Merhav, "A measure of relative entropy between individual sequences", 1993). A suffix automaton of
the reference finds the longest matches with one table lookup per byte.
"""

import math
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, posexplode, xxhash64

from coldhaul.llm.frames import (
    make_text_udf,
    sample_texts,
    to_valid_utf8,
    temp_column_name,
    with_struct_fields,
)
from coldhaul.llm.words import (
    enumerate_group_members,
    counts_to_offsets,
    segment_sums,
    text_bytes,
)
from coldhaul.operators.ranking import top_n_per_group
from coldhaul.sources.scratch import materialize

UNDETERMINED = "und"

# Block size in bytes. Parsing is vectorised across blocks, and each block starts a new phrase.
BLOCK_BYTES = 256
# Bits to encode a phrase's length, in addition to the bits for its offset in the reference.
LENGTH_BITS = 8

_SPACE, _PADDING = 0x20, 0
_PREDICTION_DDL = "lang_pred string, score double, bits_per_byte double"
_SCORING_STATE_DDL = "leader string, bits double, rivals double, in_leader array<double>, in_any array<double>"


class Automaton(NamedTuple):
    """Suffix automaton with transitions `moves[state, columns[byte]]` and initial state 0.

    When a match can't be extended, the transition starts a new phrase. Only those transitions enter
    the states in `range(1, moves.shape[1])`, so counting visits to them gives the phrase count.
    """

    columns: np.ndarray
    moves: np.ndarray
    reference_bytes: int


class _ScoringState(NamedTuple):
    """Running scores for a batch of texts over the languages evaluated so far.

    Per text: the best language (`leader`), its encoding cost (`bits`), and a weighted count of the
    languages with a similar cost, including the best one (`rivals`). Per block: the cost in the
    text's best language (`in_leader`) and the minimum cost in any language (`in_any`).
    """

    leader: np.ndarray
    bits: np.ndarray
    rivals: np.ndarray
    in_leader: np.ndarray
    in_any: np.ndarray


def fit_language_models(
    labelled_docs: DataFrame,
    sample_documents: int = 400,
    reference_bytes: int = 32_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Fit one automaton per language `label` on a bounded sample and return the model table.

    Samples up to `sample_documents` distinct texts per language, then up to `reference_bytes` of
    blocks from anywhere in those texts. Rows with a null language or no letters are ignored. If no
    rows remain, the model is empty and classifies every text as undetermined.
    """
    training_rows = labelled_docs.select(
        col(language_column).cast("string").alias("label"),
        to_valid_utf8(text_column).alias("text"),
    ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    extract_blocks_udf = make_text_udf(
        _extract_distinct_blocks, "passages array<binary>"
    )
    passages = sample_texts(training_rows, sample_documents).select(
        "label",
        posexplode(extract_blocks_udf("text")["passages"]).alias("turn", "passage"),
    )
    # Take blocks round-robin across texts so that a few long texts don't dominate the sample.
    round_robin_order = ["turn", xxhash64("passage"), "passage"]
    max_passages = sample_documents + math.ceil(reference_bytes / BLOCK_BYTES)
    return materialize(
        top_n_per_group(passages, ["label"], round_robin_order, max_passages, "place")
        .groupBy("label")
        .applyInArrow(
            lambda group: _build_language_model(reference_bytes, group),
            "label string, columns binary, moves binary, state_bytes int, reference_bytes int",
        )
    )


def identify_languages(
    docs: DataFrame,
    model: DataFrame,
    pass_bytes: int = 256 << 20,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and the text's `bits_per_byte` in that language.

    Each text is parsed in full, without a shuffle. The prediction is the language with the fewest
    phrases, normalised for reference size; ties go to the first label by code point. The score is
    the fraction of the text that this language parses best, reduced when other languages are within
    a few phrases of it.

    The automata are sent to every task, at most `pass_bytes` (or a single automaton) per pass. A
    larger model gives the same result in several passes, materialising the documents in between.

    Null texts and texts with no letters get "und", a score of 0 and null bits. Rows are scored
    independently, so duplicate rows get the same result and empty input gives empty output. Other
    columns are preserved unless an output column has the same name.
    """
    languages = model.select(
        "label", length("moves").alias("size"), "reference_bytes"
    ).collect()
    *earlier_passes, final_pass = _plan_passes(
        {row.label: row.size for row in languages}, pass_bytes
    )
    margin = math.fsum(
        _phrase_bits(row.reference_bytes) / len(languages) for row in languages
    )

    text = to_valid_utf8(text_column)
    state_column = temp_column_name()
    inputs = [text]
    for labels in earlier_passes:
        update_udf = make_text_udf(
            partial(_update_scoring_state, _load_automata(model, labels), margin),
            _SCORING_STATE_DDL,
        )
        docs = materialize(docs.withColumn(state_column, update_udf(*inputs)))
        inputs = [text, state_column]
    predict_udf = make_text_udf(
        partial(_predict_languages, _load_automata(model, final_pass), margin),
        _PREDICTION_DDL,
    )
    return with_struct_fields(docs, predict_udf(*inputs)).drop(state_column)


def _plan_passes(sizes: Mapping[str, int], pass_bytes: int) -> list[list[str]]:
    """Batch the sorted labels into passes of at most `pass_bytes`, or one oversized automaton."""
    passes, current_bytes = [[]], 0
    for label, size in sorted(sizes.items()):
        if current_bytes and current_bytes + size > pass_bytes:
            passes.append([])
            current_bytes = 0
        passes[-1].append(label)
        current_bytes += size
    return passes


def _load_automata(model: DataFrame, labels: list[str]) -> dict[str, Automaton]:
    automata = {}
    for row in sorted(model.filter(col("label").isin(labels)).collect()):
        columns = np.frombuffer(row.columns, np.uint8)
        transitions = np.frombuffer(row.moves, f"u{row.state_bytes}").reshape(
            -1, int(columns.max()) + 1
        )
        automata[row.label] = Automaton(columns, transitions, row.reference_bytes)
    return automata


def build_suffix_automaton(reference: bytes) -> Automaton:
    """Build the suffix automaton of `reference` with the online algorithm (Blumer et al., 1985)."""
    edges: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state].get(byte) == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    return _build_transition_table(edges, len(reference))


def _build_transition_table(
    edges: list[dict[int, int]], reference_bytes: int
) -> Automaton:
    """Build a dense transition table. Column 0 is padding; 1 is any byte not in the reference."""
    alphabet = sorted(edges[0])
    width = len(alphabet) + 2
    columns = np.ones(256, np.uint8)
    columns[_PADDING], columns[alphabet] = 0, np.arange(2, width)

    # A phrase starting with column c enters state c, a copy of the root's successor for that byte.
    rows = [{}, {}, *(edges[edges[0][byte]] for byte in alphabet), *edges]
    transitions = np.tile(
        np.arange(width, dtype=np.min_scalar_type(len(rows))), (len(rows), 1)
    )
    for state, row in enumerate(rows):
        for byte, target in row.items():
            transitions[state, columns[byte]] = width + target
    return Automaton(columns, transitions, reference_bytes)


def count_phrases(automaton: Automaton, blocks: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of `blocks`."""
    width = automaton.moves.shape[1]
    transitions = automaton.moves.ravel()
    states = np.zeros(blocks.shape[1], transitions.dtype)
    phrase_counts = np.zeros(blocks.shape[1], np.uint16)
    for row in blocks:
        states = transitions.take(states * np.intp(width) + automaton.columns.take(row))
        phrase_counts += (states > 0) & (states < width)
    return phrase_counts


def to_normalised_blocks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts, collapse runs of ASCII non-letters to one space, and split into blocks.

    Returns the padded blocks (one per column), and each text's block offsets and size in bytes.
    """
    data, byte_offsets = text_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[byte_offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    sizes = segment_sums(keep_mask, byte_offsets)

    block_counts = -(-sizes // BLOCK_BYTES)
    text_indices, block_indices = enumerate_group_members(block_counts)
    blocks = np.full((len(text_indices), BLOCK_BYTES), _PADDING, np.uint8)
    data_mask = (
        np.arange(BLOCK_BYTES)
        < (sizes[text_indices] - block_indices * BLOCK_BYTES)[:, None]
    )
    blocks[data_mask] = np.where(is_letter, data, np.uint8(_SPACE))[keep_mask]
    return np.ascontiguousarray(blocks.T), counts_to_offsets(block_counts), sizes


def _extract_distinct_blocks(texts: pa.Array) -> list:
    """Return each text's distinct blocks, sorted by hash to avoid positional bias."""
    blocks, offsets, _ = to_normalised_blocks(texts)
    passages = [block.tobytes().rstrip(bytes([_PADDING])) for block in blocks.T]
    ranges = zip(offsets[:-1], offsets[1:])
    return [
        [
            sorted(set(passages[start:end]), key=xxhash.xxh3_128_digest)
            for start, end in ranges
        ]
    ]


def _build_language_model(reference_bytes: int, passages: pa.Table) -> pa.Table:
    reference = b"".join(passages.sort_by("place")["passage"].to_pylist())[
        :reference_bytes
    ]
    automaton = build_suffix_automaton(reference)
    return pa.table(
        {
            "label": passages["label"][:1],
            "columns": [automaton.columns.tobytes()],
            "moves": [automaton.moves.tobytes()],
            "state_bytes": pa.array([automaton.moves.itemsize], pa.int32()),
            "reference_bytes": pa.array([len(reference)], pa.int32()),
        }
    )


def _phrase_bits(reference_bytes: int) -> float:
    return math.log2(reference_bytes) + LENGTH_BITS


def _score_languages(
    automata: Mapping[str, Automaton],
    margin: float,
    blocks: np.ndarray,
    offsets: np.ndarray,
    carried: pa.StructArray | None,
) -> _ScoringState:
    """Score the texts against each language, resuming from the `carried` state if given.

    A language that costs `margin` bits more than the best one adds 1/e to `rivals`.
    """
    if carried is None:
        n_texts = len(offsets) - 1
        initial_bits = np.full(offsets[-1], np.inf)
        initial_labels = np.full(n_texts, UNDETERMINED, object)
        state = _ScoringState(
            initial_labels,
            np.full(n_texts, np.inf),
            np.zeros(n_texts),
            initial_bits,
            initial_bits,
        )
    else:
        *text_fields, leader_block_bits, min_block_bits = carried.flatten()
        fields = (*text_fields, leader_block_bits.flatten(), min_block_bits.flatten())
        state = _ScoringState(
            *(field.to_numpy(zero_copy_only=False) for field in fields)
        )

    for label, automaton in automata.items():
        phrase_counts = count_phrases(automaton, blocks)
        bits_per_phrase = _phrase_bits(automaton.reference_bytes)
        bits = segment_sums(phrase_counts, offsets) * bits_per_phrase
        is_better = bits < state.bits
        weight = np.exp(-np.abs(bits - state.bits) / margin)
        state = _ScoringState(
            np.where(is_better, label, state.leader),
            np.minimum(bits, state.bits),
            np.where(is_better, state.rivals * weight + 1, state.rivals + weight),
            np.where(
                np.repeat(is_better, np.diff(offsets)),
                phrase_counts * bits_per_phrase,
                state.in_leader,
            ),
            np.minimum(phrase_counts * bits_per_phrase, state.in_any),
        )
    return state


def _update_scoring_state(
    automata: Mapping[str, Automaton],
    margin: float,
    texts: pa.Array,
    carried: pa.StructArray | None = None,
) -> list:
    """Score the texts against `automata` and return the per-text state for the next pass."""
    blocks, offsets, _ = to_normalised_blocks(texts)
    *text_fields, leader_block_bits, min_block_bits = _score_languages(
        automata, margin, blocks, offsets, carried
    )
    list_offsets = offsets.astype(np.int32)
    return [
        *text_fields,
        *(
            pa.ListArray.from_arrays(list_offsets, bits)
            for bits in (leader_block_bits, min_block_bits)
        ),
    ]


def _predict_languages(
    automata: Mapping[str, Automaton],
    margin: float,
    texts: pa.Array,
    carried: pa.StructArray | None = None,
) -> list:
    if not automata:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)]
    blocks, offsets, sizes = to_normalised_blocks(texts)
    state = _score_languages(automata, margin, blocks, offsets, carried)
    supporting_bytes = (state.in_leader == state.in_any) * np.count_nonzero(
        blocks, axis=0
    )
    scores = (
        segment_sums(supporting_bytes, offsets) / np.maximum(sizes, 1) / state.rivals
    )

    has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL")
    valid_mask = has_letter.to_numpy(zero_copy_only=False)
    return [
        np.where(valid_mask, state.leader, UNDETERMINED),
        np.where(valid_mask, scores, 0.0),
        pa.array(state.bits / np.maximum(sizes, 1), mask=~valid_mask),
    ]
