"""Tests for deobfuscation and toxicity scoring. All abusive text is synthetic test data."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_replace, translate

from coldhaul.llm import deobfuscation, queries
from coldhaul.llm.deobfuscation import (
    END,
    NOTHING,
    ALPHABET_SIZE,
    fit_character_model,
    deobfuscate_batch,
)
from coldhaul.llm.toxicity import fit_toxicity, score_toxicity
from coldhaul.session import create_local_df
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text

LABELLED_SCHEMA = "toxic int, text string"
INSULTS = ["idiot", "loser", "stupid", "worthless", "scum"]
NON_TOXIC_TEXT = "you are a good cook and i will see the café"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(0, f"{generate_text(n, 20)} {NON_TOXIC_TEXT}") for n in range(300)]
    rows += [
        (
            1,
            f"{NON_TOXIC_TEXT} {INSULTS[n % 5]} {generate_text(n, 20)} {INSULTS[n % 3]}",
        )
        for n in range(60)
    ]
    return create_local_df(
        spark, [*rows, (None, "unlabelled"), (1, None), (7, "odd")], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def characters(labelled):
    return fit_character_model(labelled)


@pytest.mark.parametrize(
    "written, meant",
    [
        ("Y0u 1d10t!", "you idiot"),
        ("10s3r", "loser"),
        ("the s c u m, the s.c.u.m", "the scum the scum"),
        ("a $ t u p 1 d cook", "a stupid cook"),
        ("stuuuupiiid worthlesssss", "stupid worthless"),
        ("st*pid worthle$$", "stupid worthless"),
        ("id\u200biot", "idiot"),
        ("A good,good (Café) 2026.", "a good good café"),
        ("12 !?", ""),
    ],
)
def test_deobfuscates_text(characters, written, meant):
    assert deobfuscate_batch(characters, pa.array([written, None])).to_pylist() == [
        meant,
        "",
    ]


@settings(deadline=None)
@given(word=st.text("sio1$.*", min_size=1, max_size=5))
def test_viterbi_finds_minimum_cost_path(characters, word):
    lattice = deobfuscation._build_lattice(pa.array([word]))
    costs = deobfuscation._READING_COSTS[lattice.kinds]
    costs[:, -1] = lattice.skip_costs
    arcs = [
        [(int(symbol), cost) for symbol, cost in zip(symbols, row) if np.isfinite(cost)]
        for symbols, row in zip(deobfuscation._READINGS[lattice.kinds], costs)
    ]
    min_costs = {}
    for path in itertools.product(*arcs):
        context = 0
        emitted = []
        total_cost = sum(cost for _, cost in path)
        for symbol, _ in path:
            if symbol != NOTHING and (context or symbol != END):
                total_cost += characters.costs[characters.rows[context], symbol]
                context = (
                    0
                    if symbol == END
                    else (context * ALPHABET_SIZE + symbol) % ALPHABET_SIZE**4
                )
                emitted.append(symbol)
        min_costs[tuple(emitted)] = min(
            total_cost, min_costs.get(tuple(emitted), np.inf)
        )

    positions, symbols = deobfuscation._viterbi(
        characters, lattice, *np.array([[0], [len(arcs)]])
    )
    decoded = tuple(
        symbol for symbol in symbols[np.argsort(positions)] if symbol != NOTHING
    )
    assert min_costs[decoded] == pytest.approx(min(min_costs.values()), abs=0.01)


@settings(deadline=None)
@given(
    texts=st.lists(st.none() | st.text() | st.text("a1 .\n", max_size=150), max_size=5)
)
def test_deobfuscation_is_independent_of_batching(characters, texts):
    expected = [
        deobfuscate_batch(characters, pa.array([text], pa.string()))[0].as_py()
        for text in texts
    ]
    assert (
        deobfuscate_batch(characters, pa.array(texts, pa.string())).to_pylist()
        == expected
    )


def test_decodes_long_ambiguous_word_in_bounded_memory(characters, monkeypatch):
    monkeypatch.setattr(deobfuscation, "BATCH_CHARACTERS", 5000)
    tracemalloc.start()
    deobfuscate_batch(characters, pa.array(["a" + "*" * 50_000 + "!" * 50_000]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 << 20


def test_scores_edge_case_rows_and_obfuscated_insults(frame, labelled, characters):
    expected = {
        "you w0rthl3ss i d i o t": True,
        f"{NON_TOXIC_TEXT} " * 60_000 + "stuuupid l0ser scum": True,
        f"{NON_TOXIC_TEXT} " * 60_000: False,
        NON_TOXIC_TEXT: False,
        "": False,
        None: False,
    }
    model = fit_toxicity(corpus.with_conflicting_columns(labelled), characters)
    docs_df = frame(TEXT_SCHEMA, [(None, text) for text in expected] * 2)
    docs_df = corpus.with_conflicting_columns(docs_df, "score")
    scored_df = score_toxicity(docs_df, model)
    rows = scored_df.collect()
    assert [row.score >= 0.5 for row in rows] == [*expected.values()] * 2
    assert sorted(rows[0].heaviest_words) == ["idiot", "worthless"]
    corpus.assert_conflicting_columns_preserved(scored_df)
    assert score_toxicity(frame(TEXT_SCHEMA, []), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, "only clean")], [(0, "")]])
def test_score_is_low_without_toxic_training_examples(frame, rows):
    train_df = frame(LABELLED_SCHEMA, rows)
    model = fit_toxicity(train_df, fit_character_model(train_df))
    assert (
        0
        < score_toxicity(frame(TEXT_SCHEMA, [(1, "1diot")]), model).first().score
        < 0.1
    )


def test_held_out_precision_and_recall(spark, datasets):
    labels_df = queries.read_table(spark, datasets["large"], "labels")
    scored_df = queries.toxicity_scores(spark, datasets["large"]).where("held_out")
    predictions = scored_df.join(labels_df, "doc_id").toPandas()
    assert predictions.toxic[predictions.predicted == 1].mean() >= 0.95
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.85


def test_held_out_precision_and_recall_on_obfuscated_text(spark, datasets):
    docs_df = queries.read_table(spark, datasets["large"], "documents")
    labels_df = queries.read_table(spark, datasets["large"], "labels")
    labelled_df = docs_df.join(labels_df, "doc_id")
    is_held_out = col("doc_id") % 5 == 0
    model = fit_toxicity(
        labelled_df.where(~is_held_out),
        fit_character_model(docs_df.where(~is_held_out)),
    )
    # Apply each of the three obfuscations to every word of the held-out texts.
    obfuscations = {
        "leetspeak": translate("text", "aeio", "4310"),
        "spacing": regexp_replace(
            regexp_replace("text", " ", "  "), r"(\pL)(?=\pL)", "$1 "
        ),
        "repetition": regexp_replace("text", "([aeiou])", "$1$1$1"),
    }
    for name, obfuscated in obfuscations.items():
        scored_df = score_toxicity(
            labelled_df.where(is_held_out).withColumn("text", obfuscated), model
        )
        predictions = scored_df.select(
            "toxic", (col("score") >= 0.5).alias("predicted")
        ).toPandas()
        assert predictions.toxic[predictions.predicted].mean() >= 0.9, name
        assert predictions.predicted[predictions.toxic == 1].mean() >= 0.8, name
