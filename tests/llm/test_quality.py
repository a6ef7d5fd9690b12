"""Tests for the quality filter cascade: signal counts, rule ordering and filter results."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coldhaul.llm import quality, queries
from coldhaul.llm.quality import PROSE_RULES, Rule, apply_quality_rules, run_cascade
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text, split_words

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
fragment_strategy = st.sampled_from(
    ["a ", "a b ", "a a a a a ", "\n", "é#", " \r\n", "語<|", "\xa0", "B\n"]
)
texts_strategy = st.lists(
    st.none() | st.lists(fragment_strategy, max_size=40).map("".join), min_size=1
)


def reference_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


@settings(deadline=None)
@given(texts_strategy, st.permutations(PROSE_RULES))
def test_counts_match_reference_and_filtering_is_order_independent(
    texts, shuffled_rules
):
    array = pa.array(texts, pa.string())
    *counts, keep_mask, _ = run_cascade(PROSE_RULES, COUNT_COLUMNS, array)
    assert [list(row) for row in zip(*counts)] == [
        reference_counts(text) for text in texts
    ]
    assert run_cascade(shuffled_rules, [], array)[0].tolist() == keep_mask.tolist()


def test_cascade_short_circuits_on_first_failed_rule():
    seen = []

    def spy(signals):
        seen.extend(signals.texts.to_pylist())
        return signals["n_words"] > 2

    rules = [Rule("single", lambda s: s["n_words"] < 2), Rule("spy", spy)]
    _, failed_rules = run_cascade(rules, [], pa.array(["a", "a b", None, "a b c"]))
    assert seen == ["a b", "a b c"]
    assert failed_rules.tolist() == ["single", None, "single", "spy"]


def test_orders_redundant_rule_last():
    counts = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    assert quality.greedy_rule_order(counts, [2.0, 1.0, 3.0]) == [1, 2, 0]


def test_orders_cheap_selective_rule_first(frame):
    def slow_predicate(signals):
        sum(range(2_000_000))
        return signals["n_symbols"] > 0

    rules = [
        Rule("slow", slow_predicate),
        Rule("idle", lambda s: s["n_symbols"] < 0),
        Rule("quick", lambda s: s["n_symbols"] > 0),
    ]
    docs_df = frame(TEXT_SCHEMA, [(n, "#" if n % 2 else "a") for n in range(400)])
    ordered_rules = quality.order_rules(docs_df, rules, sample_rows=100)
    assert [rule.name for rule in ordered_rules] == ["quick", "idle", "slow"]


def test_handles_low_quality_text_and_edge_case_rows(frame):
    clean_text = generate_text(1, 60)
    expected = {
        clean_text: True,
        generate_text(2, 500_000): True,
        None: False,
        "": False,
        clean_text.upper(): False,
        clean_text.replace(" ", "## "): False,
        " ".join(word for word in split_words(clean_text) for _ in range(3)): False,
        f"{clean_text} {clean_text}": False,
        " ".join(map(str, range(1000, 1060))): False,
    }
    docs_df = frame(TEXT_SCHEMA, [(None, text) for text in expected] * 2)
    result_df = apply_quality_rules(
        corpus.with_conflicting_columns(docs_df, "KEPT"), report=["n_words"]
    )
    assert [row.kept for row in result_df.collect()] == [*expected.values()] * 2
    corpus.assert_conflicting_columns_preserved(result_df)
    plan = corpus.get_executed_plan(result_df.filter("kept"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert apply_quality_rules(frame(TEXT_SCHEMA, [])).collect() == []


def test_quality_verdicts_match_labels(spark, datasets):
    docs_df = queries.read_table(spark, datasets["medium"], "documents")
    labels_df = queries.read_table(spark, datasets["medium"], "labels")
    result_df = queries.quality_verdicts(spark, datasets["medium"])
    rows = result_df.join(docs_df, "doc_id").join(labels_df, "doc_id").collect()
    assert all(
        [row[name] for name in COUNT_COLUMNS] == reference_counts(row.text)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    assert sum(
        row.kept != row.quality for row in rows if not row.base_failed
    ) <= 0.01 * len(rows)
