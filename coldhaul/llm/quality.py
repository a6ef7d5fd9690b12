"""Apply text quality rules as a short-circuiting filter cascade.

Each rule's cost and rejections are profiled on a sample. Rules are then ordered by rejections per
second, and each evaluates only the texts that passed all earlier rules. The order affects running
time and which rule a rejection is attributed to, but never whether a text is kept.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from coldhaul.llm.frames import make_text_udf, to_valid_utf8, with_struct_fields
from coldhaul.llm.words import (
    WORD,
    EncodedWords,
    coverage_mask,
    first_matching_window,
    is_word_byte,
    counts_to_offsets,
    split_words,
    segment_sums,
    text_bytes,
    text_chunks,
    sliding_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class Signals:
    """Lazily computed, cached counts for a batch of texts, such as `signals["n_words"]`."""

    def __init__(
        self,
        texts: pa.Array,
        cache: dict | None = None,
        words: EncodedWords | None = None,
    ):
        self.texts = texts
        self._known = cache or {}
        self._words = words

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._known:
            self._known[name] = SIGNALS[name](self)
        return self._known[name]

    @property
    def words(self) -> EncodedWords:
        if self._words is None:
            self._words = split_words(self.texts)
        return self._words

    def only(self, mask: np.ndarray) -> "Signals":
        """Return the signals for the texts selected by `mask`, preserving cached values."""
        words = self._words
        if words is not None:
            counts = np.diff(words.offsets)
            codes = words.codes[np.repeat(mask, counts)]
            words = EncodedWords(
                codes, counts_to_offsets(counts[mask]), words.vocabulary
            )
        cache = {name: values[mask] for name, values in self._known.items()}
        return Signals(self.texts.filter(mask), cache, words)

    def count_bytes(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        data, offsets = text_bytes(self.texts)
        return segment_sums(predicate(data), offsets)

    def count_words(self, predicate: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        vocabulary_mask = predicate(self.words.vocabulary).to_numpy(
            zero_copy_only=False
        )
        return segment_sums(vocabulary_mask[self.words.codes], self.words.offsets)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Signals], np.ndarray]


def _lines(signals: Signals) -> tuple[np.ndarray, pa.Array]:
    """Return (document indices, lines) for all lines that contain a word."""
    lines = pc.split_pattern(signals.texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD)
    return pc.list_parent_indices(lines).filter(
        has_word
    ).to_numpy(), lines.flatten().filter(has_word)


def _count_repeated_lines(signals: Signals) -> np.ndarray:
    doc_indices, lines = _lines(signals)
    sorted_keys = np.sort(
        doc_indices << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.bincount(duplicate_keys >> 32, minlength=len(signals.texts))


def _count_repeated_words(signals: Signals) -> np.ndarray:
    words = signals.words
    doc_indices, starts = sliding_windows(words.offsets, REPEAT_WINDOW)
    first_matches = first_matching_window(
        words, starts, REPEAT_WINDOW, within=doc_indices
    )
    repeat_starts = starts[np.bincount(first_matches)[first_matches] > 1]
    repeat_mask = coverage_mask(
        repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.codes)
    )
    return segment_sums(repeat_mask, words.offsets)


def _count_consecutive_repeats(signals: Signals) -> np.ndarray:
    codes = signals.words.codes
    doc_indices, starts = sliding_windows(signals.words.offsets, 2)
    return np.bincount(
        doc_indices[codes[starts] == codes[starts + 1]], minlength=len(signals.texts)
    )


def _starts_word_character(data: np.ndarray) -> np.ndarray:
    return is_word_byte(data) & (data & 0xC0 != 0x80)


def _is_symbol(data: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce([data == symbol for symbol in SYMBOLS])


SIGNALS: dict[str, Callable[[Signals], np.ndarray]] = {
    "n_words": lambda s: np.diff(s.words.offsets),
    # Code points in words.
    "word_chars": lambda s: s.count_bytes(_starts_word_character),
    "n_symbols": lambda s: s.count_bytes(_is_symbol),
    # Lines that contain a word, and how many of those duplicate an earlier line.
    "n_lines": lambda s: np.bincount(_lines(s)[0], minlength=len(s.texts)),
    "n_dup_lines": _count_repeated_lines,
    # Words covered by an 8-gram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
    # Words identical to the preceding word.
    "n_stutter_words": _count_consecutive_repeats,
    "n_upper_words": lambda s: s.count_words(lambda words: pc.utf8_is_upper(words)),
    "n_letter_words": lambda s: s.count_words(
        lambda w: pc.match_substring_regex(w, r"\pL")
    ),
}

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Rules for prose, based on Rae et al., "Scaling Language Models" (2021), appendix A.
PROSE_RULES = (
    Rule("too_short", lambda s: s["n_words"] < MIN_WORDS),
    Rule(
        "repetitive",
        lambda s: 100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"],
    ),
    Rule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    Rule("short_words", lambda s: s["word_chars"] < 3 * s["n_words"]),
    Rule("long_words", lambda s: s["word_chars"] > 12 * s["n_words"]),
    Rule("stutter", lambda s: 3 * s["n_stutter_words"] > s["n_words"]),
    Rule("shouting", lambda s: 2 * s["n_upper_words"] > s["n_words"]),
    Rule("few_letters", lambda s: 2 * s["n_letter_words"] < s["n_words"]),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text_column: str = "text",
) -> DataFrame:
    """Add `kept`, `rejected_by` (a rule's name, or null) and the `SIGNALS` named in `report`.

    Rules are ordered on a sample of about `sample_rows` rows, then applied to the full text of
    every row without a shuffle. A null text is treated as empty, so its counts are 0 and the prose
    rules reject it. Rows are evaluated independently, so duplicates get the same result. Empty
    input gives empty output. Other columns, including their nulls, are preserved unless an output
    column has the same name.
    """
    ordered_rules = order_rules(docs, rules, report, sample_rows, text_column)
    schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean, rejected_by string"]
    )
    quality_udf = make_text_udf(partial(run_cascade, ordered_rules, report), schema)
    return with_struct_fields(docs, quality_udf(to_valid_utf8(text_column)))


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = 2000,
    text_column: str = "text",
) -> list[Rule]:
    """Order rules by rejections per CPU second on a sample, treating `report` signals as cached."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.sample(fraction, seed=0).select(
        to_valid_utf8(text_column).alias("text")
    )
    profiles = sample.mapInArrow(
        partial(_profile_rules, rules, report),
        "verdicts array<boolean>, seconds array<double>",
    )
    total_seconds = array(*(F.sum(col("seconds")[i]) for i in range(len(rules))))
    outcome_stats = (
        profiles.groupBy("verdicts").agg(count("*"), total_seconds).collect()
    )
    counts = {
        tuple(rejections): num_texts for rejections, num_texts, _ in outcome_stats
    }
    costs = [
        sum(seconds[i] for *_, seconds in outcome_stats) for i in range(len(rules))
    ]
    return [rules[i] for i in greedy_rule_order(counts, costs)]


def greedy_rule_order(
    counts: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices, greedily ordered by marginal rejections per unit cost.

    `counts` maps each combination of rule outcomes to its number of texts. Ignoring texts that are
    already rejected prevents two redundant rules from both ranking early (Babu et al., "Adaptive
    ordering of pipelined stream filters", 2004). Ties go to the cheaper rule.
    """
    order: list[int] = []

    def score_rule(rule_index: int) -> tuple[float, float]:
        num_rejected = sum(
            num_texts
            for rejections, num_texts in counts.items()
            if rejections[rule_index] and not any(rejections[i] for i in order)
        )
        return num_rejected / max(costs[rule_index], 1e-9), -costs[rule_index]

    for _ in costs:
        order.append(
            max((i for i in range(len(costs)) if i not in order), key=score_rule)
        )
    return order


def run_cascade(rules: Sequence[Rule], report: Sequence[str], texts: pa.Array) -> list:
    """Return each text's reported signals, whether it passed, and the first rule to reject it."""
    signals = Signals(texts)
    reported_signals = [signals[name] for name in report]
    keep_mask = np.ones(len(texts), bool)
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        if not keep_mask.any():
            break
        reject_mask = rule.rejects(signals)
        if reject_mask.any():
            rejected_indices = np.flatnonzero(keep_mask)[reject_mask]
            keep_mask[rejected_indices], rejected_by[rejected_indices] = (
                False,
                rule.name,
            )
            signals = signals.only(~reject_mask)
    return [*reported_signals, keep_mask, rejected_by]


def _profile_rules(
    rules: Sequence[Rule], report: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every rule's outcome for each text, with the rule's mean CPU time per text."""
    for batch in text_chunks(batches):
        reported_signals = Signals(batch["text"])
        for name in report:
            reported_signals[name]
        rejections = np.zeros((len(batch), len(rules)), bool)
        seconds = []
        for rule_index, rule in enumerate(rules):
            signals = reported_signals.only(np.ones(len(batch), bool))
            start_time = time.thread_time()
            rejections[:, rule_index] = rule.rejects(signals)
            seconds.append((time.thread_time() - start_time) / len(batch))
        yield pa.record_batch(
            {
                "verdicts": pa.array(rejections.tolist(), pa.list_(pa.bool_())),
                "seconds": pa.array([seconds] * len(batch), pa.list_(pa.float64())),
            }
        )
