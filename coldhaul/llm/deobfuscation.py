"""Noisy-channel deobfuscation of leetspeak, spaced-out letters and repeated letters.

Each input character may decode to itself, a lookalike letter or a word boundary, or be skipped.
This gives a lattice of candidates for each word. Viterbi decoding selects the path with the lowest
combined cost under the channel model and a character language model trained on the corpus:

    1d10t -> idiot        s c u m -> scum        stuuupid -> stupid        2026 -> (no word)

All costs are negative natural logarithms of probabilities.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldhaul.llm.frames import make_text_udf, to_valid_utf8, with_struct_fields
from coldhaul.llm.words import (
    WordSpans,
    EncodedWords,
    enumerate_group_members,
    encode_words,
    counts_to_offsets,
    split_words,
    segment_sums,
    text_chunks,
    word_spans,
)

# The model predicts a symbol from the previous four in the same word. The alphabet is end-of-word,
# a-z and "other letter", so the model has at most 28 ** 5 counts regardless of corpus size.
CONTEXT_LENGTH = 4
ALPHABET_SIZE = 28
END, OTHER_LETTER, NOTHING = 0, 27, -1

# Leetspeak substitutions for digits and special characters. An asterisk can mask any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

LOOKALIKE_COST = 1.5
# Penalties for not decoding a digit or other lookalike as a letter in a word that contains letters.
UNREAD_DIGIT_COST, UNREAD_SIGN_COST = 6.0, 3.0
# Costs of skipping a separator within a word, a doubled letter, and each extra letter in a longer run.
SEPARATOR_COST = 1.5
DOUBLING_COST = 6.0
STRETCH_COST = 0.5
# Beam pruning limits: maximum hypotheses per word, and the cost threshold relative to the best one.
BEAM_WIDTH, BEAM = 48, 18.0
# Approximate characters per vectorised batch, and the segment length at which long words are split.
BATCH_CHARACTERS, LANE = 100_000, 64

_SEPARATOR = 128
_FOREIGN_LETTER = 129
_CLOSING = 130
_TRAILING_PUNCTUATION = np.array([ord(char) for char in "\n!\"'),.:;?"])


class CharacterModel(NamedTuple):
    """N-gram model indexed as `costs[rows[context], symbol]`. Unseen contexts back off to shorter ones."""

    rows: np.ndarray
    costs: np.ndarray


class _Lattice(NamedTuple):
    """Code points, character classes and skip costs for a batch of newline-terminated words."""

    points: np.ndarray
    kinds: np.ndarray
    skip_costs: np.ndarray


def fit_character_model(
    docs_df: DataFrame, text_column: str = "text"
) -> CharacterModel:
    """Fit a character 5-gram model on the corpus's alphabetic words. Null texts are ignored."""
    ngram_counts = (
        docs_df.select(to_valid_utf8(text_column).alias("text"))
        .mapInArrow(_count_ngrams, "gram int, count bigint")
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return build_smoothed_model(
        ngram_counts["gram"].to_numpy(), ngram_counts["count"].to_numpy()
    )


def deobfuscate_texts(
    docs_df: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add a `restored` column with the most likely original words, lowercased and space-separated.

    Numbers and punctuation are dropped. Text that is null or has no letters yields "".
    """
    deobfuscate_udf = make_text_udf(
        lambda texts: [deobfuscate_batch(model, texts)], "restored string"
    )
    return with_struct_fields(docs_df, deobfuscate_udf(to_valid_utf8(text_column)))


def build_smoothed_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Apply Witten-Bell interpolation, from the uniform distribution up to the longest contexts."""
    rows = np.zeros(1, np.int32)
    probs = np.full((1, ALPHABET_SIZE), 1 / ALPHABET_SIZE, np.float32)
    for length in range(CONTEXT_LENGTH + 1):
        contexts, inverse = np.unique(
            ngrams // ALPHABET_SIZE % ALPHABET_SIZE**length, return_inverse=True
        )
        freqs = np.bincount(
            inverse * ALPHABET_SIZE + ngrams % ALPHABET_SIZE,
            counts,
            len(contexts) * ALPHABET_SIZE,
        )
        freqs = freqs.reshape(-1, ALPHABET_SIZE).astype(np.float32)
        num_distinct = (freqs > 0).sum(axis=1, keepdims=True, dtype=np.float32)
        rows = np.resize(rows, ALPHABET_SIZE**length)
        smoothed = (freqs + num_distinct * probs[rows[contexts]]) / (
            freqs.sum(axis=1, keepdims=True) + num_distinct
        )
        rows[contexts] = len(probs) + np.arange(len(contexts))
        probs = np.vstack([probs, smoothed])
    return CharacterModel(rows, -np.log(np.maximum(probs, 1e-6)))


def deobfuscate_batch(model: CharacterModel, texts: pa.Array) -> pa.Array:
    """Deobfuscate a batch of texts, decoding each distinct word only once."""
    words = encode_words(_join_spaced_letters(word_spans(texts)))
    lattice = _build_lattice(words.vocabulary)
    code_points = _decode(model, lattice)
    code_points[lattice.points == ord("\n")] = ord("\n")
    decoded_text = code_points[code_points > 0].tobytes().decode("utf-32-le")
    decoded_words = pc.ascii_trim_whitespace(
        pc.split_pattern(pa.array([decoded_text]), "\n").flatten()
    )

    is_nonempty = pc.binary_length(decoded_words).to_numpy()[words.codes] > 0
    offsets = counts_to_offsets(segment_sums(is_nonempty, words.offsets))
    return EncodedWords(words.codes[is_nonempty], offsets, words.vocabulary).joined(
        decoded_words, " "
    )


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate symbols and their costs for each character class.

    Candidate 0 is the literal interpretation. The last is a skip, whose cost depends on position.
    """
    num_candidates = 2 + max(map(len, LOOKALIKES.values()))
    symbols = np.full((_CLOSING + 1, num_candidates), END, np.int8)
    costs = np.full(symbols.shape, np.inf, np.float32)
    costs[:, 0], symbols[:, -1] = 0, NOTHING
    symbols[ord("a") : ord("z") + 1, 0], symbols[_FOREIGN_LETTER, 0] = (
        range(1, 27),
        OTHER_LETTER,
    )
    for char, letters in LOOKALIKES.items():
        costs[ord(char), 0] = UNREAD_DIGIT_COST if char.isdigit() else UNREAD_SIGN_COST
        for candidate, letter in enumerate(letters, 1):
            symbols[ord(char), candidate] = ord(letter) - ord("a") + 1
            costs[ord(char), candidate] = LOOKALIKE_COST + np.log(len(letters))
    return symbols, costs


_READINGS, _READING_COSTS = _build_channel_model()


def _code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and character classes of the lowercased, newline-terminated words."""
    words = pc.utf8_lower(vocabulary).to_numpy(zero_copy_only=False)
    code_points = np.frombuffer("\n".join([*words, ""]).encode("utf-32-le"), np.uint32)
    char_classes = code_points.astype(np.uint8)
    is_non_ascii = code_points > 127
    distinct, inverse = np.unique(code_points[is_non_ascii], return_inverse=True)
    is_letter = np.array(
        [unicodedata.category(chr(code_point))[0] in "LM" for code_point in distinct],
        bool,
    )
    char_classes[is_non_ascii] = np.where(is_letter, _FOREIGN_LETTER, _SEPARATOR)[
        inverse
    ]
    return code_points, char_classes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        is_alphabetic = pc.match_substring_regex(
            words.vocabulary, r"^\pP*[\pL\pM]+\pP*$"
        )
        code_points, char_classes = _code_points(words.vocabulary.filter(is_alphabetic))
        counts = np.bincount(words.codes)[is_alphabetic.to_numpy(zero_copy_only=False)]
        counts = np.repeat(
            counts, np.diff(np.flatnonzero(code_points == ord("\n")), prepend=-1)
        )

        symbols = _READINGS[:, 0].astype(np.int32)[char_classes]
        contexts = np.zeros_like(symbols)
        for _ in range(CONTEXT_LENGTH):
            contexts[1:] = (contexts[:-1] * ALPHABET_SIZE + symbols[:-1]) * (
                symbols[:-1] != END
            )
        ngrams = pa.table({"gram": contexts * ALPHABET_SIZE + symbols, "count": counts})
        totals = ngrams.group_by("gram", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = totals.filter(pc.greater(totals["gram"], 0)).select(
            ["gram", "count_sum"]
        )
        yield from totals.rename_columns(["gram", "count"]).to_batches()


def _join_spaced_letters(spans: WordSpans) -> WordSpans:
    """Merge runs of three or more single characters into one word, allowing a trailing punctuation mark."""
    data, starts, ends, offsets = spans
    lead_bytes = data[starts]
    extra_bytes = (
        ends
        - starts
        - 1
        - (lead_bytes >= 0xC0)
        - (lead_bytes >= 0xE0)
        - (lead_bytes >= 0xF0)
    )
    is_single_char = extra_bytes == 0
    can_end_run = is_single_char | (
        (extra_bytes == 1) & np.isin(data[ends - 1], _TRAILING_PUNCTUATION)
    )
    # Entry i indicates whether word i merges with the previous word.
    merge_mask = np.zeros(len(starts) + 2, bool)
    is_single_space = (starts[1:] - ends[:-1] == 1) & (data[ends[:-1]] == 0x20)
    merge_mask[1:-2] = is_single_char[:-1] & is_single_space & can_end_run[1:]
    merge_mask[offsets] = False
    merge_mask &= np.roll(merge_mask, 1) | np.roll(merge_mask, -1)
    merged_offsets = counts_to_offsets(~merge_mask[:-2])
    return WordSpans(
        data, starts[~merge_mask[:-2]], ends[~merge_mask[1:-1]], merged_offsets[offsets]
    )


def _build_lattice(vocabulary: pa.Array) -> _Lattice:
    code_points, char_classes = _code_points(vocabulary)
    offsets = np.concatenate([[0], np.flatnonzero(code_points == ord("\n")) + 1])
    is_letter = _READINGS[:, 0][char_classes] != END

    # Exclude trailing punctuation and words without letters (numbers or symbols) from decoding.
    positions = np.arange(len(code_points))
    is_punctuation = np.isin(char_classes, _TRAILING_PUNCTUATION)
    last_non_punctuation = np.maximum.reduceat(
        np.where(is_punctuation, -1, positions), offsets[:-1]
    )
    last_decodable = np.where(
        segment_sums(is_letter, offsets) > 0, last_non_punctuation, -1
    )
    char_classes[positions > np.repeat(last_decodable, np.diff(offsets))] = _CLOSING

    is_separator = (_READINGS[:, 0] == END) & (np.arange(_CLOSING + 1) != _CLOSING)
    skip_costs = np.where(is_separator, SEPARATOR_COST + _READING_COSTS[:, 0], np.inf)[
        char_classes
    ]
    is_repeat = (code_points == np.roll(code_points, 1)) & (char_classes != _CLOSING)
    skip_costs[is_repeat] = np.minimum(skip_costs[is_repeat], DOUBLING_COST)
    skip_costs[is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))] = (
        STRETCH_COST
    )
    return _Lattice(code_points, char_classes, skip_costs)


def _decode(model: CharacterModel, lattice: _Lattice) -> np.ndarray:
    """Return the decoded code point for each character, or 0 if it is dropped."""
    decoded = np.where(_READINGS[:, 0][lattice.kinds] == END, 0, lattice.points)
    offsets = np.concatenate([[0], np.flatnonzero(lattice.points == ord("\n")) + 1])
    # Every ambiguous character is skippable, so a word with no skippable character has one decoding.
    is_ambiguous = segment_sums(np.isfinite(lattice.skip_costs), offsets) > 0
    word_indices, segment_indices = enumerate_group_members(
        -(-np.diff(offsets) // LANE) * is_ambiguous
    )
    starts = offsets[word_indices] + segment_indices * LANE
    ends = np.minimum(starts + LANE, offsets[word_indices + 1])
    num_batches = (ends - starts).sum() // BATCH_CHARACTERS + 1
    for segment_bounds in zip(
        np.array_split(starts, num_batches), np.array_split(ends, num_batches)
    ):
        positions, symbols = _viterbi(model, lattice, *segment_bounds)
        decoded[positions] = np.select(
            [symbols == NOTHING, symbols == END, symbols == OTHER_LETTER],
            [0, ord(" "), lattice.points[positions]],
            symbols + ord("a") - 1,
        )
    return decoded


def _viterbi(
    model: CharacterModel, lattice: _Lattice, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and symbols along each segment's lowest-cost path."""
    segments = np.arange(len(starts))
    contexts = np.zeros_like(segments)
    costs = np.zeros(len(segments), np.float32)
    active, trellis = segments, []
    while len(segments):
        positions = starts[segments] + len(trellis)
        arc_costs = _READING_COSTS[lattice.kinds[positions]]
        arc_costs[:, -1] = lattice.skip_costs[positions]
        sources, arcs = np.nonzero(np.isfinite(arc_costs))
        segments = segments[sources]
        positions = positions[sources]
        contexts = contexts[sources]
        symbols = _READINGS[lattice.kinds[positions], arcs]
        symbols[(symbols == END) & (contexts == 0)] = NOTHING
        is_emitted = symbols != NOTHING
        lm_costs = model.costs[model.rows[contexts], symbols] * is_emitted
        costs = costs[sources] + arc_costs[sources, arcs] + lm_costs
        next_contexts = (
            (contexts * ALPHABET_SIZE + symbols)
            % ALPHABET_SIZE**CONTEXT_LENGTH
            * (symbols != END)
        )
        contexts = np.where(is_emitted, next_contexts, contexts)

        beam = _prune_beam(segments, contexts, costs)
        segments = segments[beam]
        positions = positions[beam]
        contexts = contexts[beam]
        costs = costs[beam]
        has_next = positions + 1 < ends[segments]
        finished = np.flatnonzero(~has_next)
        best_finished = finished[
            _prune_beam(segments[finished], np.zeros_like(finished), costs[finished])
        ]
        trellis.append((active[sources[beam]], positions, symbols[beam], best_finished))
        active = np.flatnonzero(has_next)
        segments = segments[active]
        contexts = contexts[active]
        costs = costs[active]

    path = active
    decoded_steps = [(active, np.zeros(0, np.int8))]
    for backpointers, positions, symbols, best_finished in reversed(trellis):
        path = np.concatenate([path, best_finished])
        decoded_steps.append((positions[path], symbols[path]))
        path = backpointers[path]
    return tuple(map(np.concatenate, zip(*decoded_steps)))


def _prune_beam(
    segments: np.ndarray, contexts: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the index of the lowest-cost hypothesis per segment and context, within the beam limits.

    Inputs must be sorted by segment.
    """
    is_segment_start = np.diff(segments, prepend=-1) != 0
    min_costs = np.minimum.reduceat(costs, np.flatnonzero(is_segment_start))[
        np.cumsum(is_segment_start) - 1
    ]
    candidates = np.flatnonzero(costs - min_costs < BEAM)
    states = segments[candidates] * ALPHABET_SIZE**CONTEXT_LENGTH + contexts[candidates]
    quantised_costs = ((costs - min_costs)[candidates] / BEAM * 0xFFFF).astype(np.int64)
    order = np.argsort(states << 16 | quantised_costs, kind="stable")
    order = order[np.diff(states[order], prepend=-1) != 0]
    order = order[
        np.argsort(
            segments[candidates[order]] << 16 | quantised_costs[order], kind="stable"
        )
    ]
    _, ranks = enumerate_group_members(np.bincount(segments[candidates[order]]))
    return candidates[order[ranks < BEAM_WIDTH]]
