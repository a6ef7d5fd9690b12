"""Tests for cross-parsing phrase counts and language identification of unseen texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldhaul.llm import language, queries
from coldhaul.llm.language import fit_language_models, identify_languages
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text

LABELLED_SCHEMA = "lang string, text string"
LATIN = "abcdeilmnost"
GREEK = "αβγδεικλμνοτ"


@settings(deadline=None, max_examples=300)
@given(st.text("abc", min_size=1, max_size=200), st.text("abcd", max_size=60))
def test_suffix_automaton_matches_naive_substring_search(reference, text):
    expected_count, phrase = 0, None
    for char in text:
        if phrase and phrase + char in reference:
            phrase += char
        else:
            expected_count, phrase = expected_count + 1, char
    block = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert language.count_phrases(
        language.build_suffix_automaton(reference.encode()), block
    ) == [expected_count]


def test_handles_edge_case_rows(frame):
    train_rows = [("latin", generate_text(n, 50, LATIN)) for n in range(20)]
    train_rows += [("greek", generate_text(1, 300, GREEK))] * 9
    train_rows += [
        (None, "unlabelled"),
        ("mute", None),
        ("numbers", "1 2 3"),
        ("tiny", "ab"),
    ]
    model = fit_language_models(
        corpus.with_conflicting_columns(frame(LABELLED_SCHEMA, train_rows))
    )
    assert sorted(row.label for row in model.collect()) == ["greek", "latin", "tiny"]

    expected = {
        generate_text(99, 30, LATIN).upper(): "latin",
        f"{generate_text(98, 100_000, LATIN)} {generate_text(97, 200_000, GREEK)}": "greek",
        None: "und",
        "": "und",
        "12 € …": "und",
    }
    docs = frame(TEXT_SCHEMA, [(None, text) for text in expected] * 2)
    docs = corpus.with_conflicting_columns(docs, "score")
    predictions_df = identify_languages(docs, model)
    rows = predictions_df.collect()
    assert [row.lang_pred for row in rows] == [*expected.values()] * 2
    assert [row.score for row in rows] == pytest.approx(
        [1, 0.79, 0, 0, 0] * 2, abs=0.01
    )
    corpus.assert_conflicting_columns_preserved(predictions_df)
    assert identify_languages(frame(TEXT_SCHEMA, []), model).collect() == []


def test_handles_tied_scores_and_empty_model(frame):
    docs = frame(TEXT_SCHEMA, [(1, "same words")])
    tied_model = fit_language_models(
        frame(LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    assert identify_languages(docs, tied_model).first()[2:4] == ("a", 0.5)
    assert identify_languages(
        docs, fit_language_models(frame(LABELLED_SCHEMA, []))
    ).first()[2:4] == ("und", 0.0)


def test_multi_pass_scoring_matches_single_pass(frame, stored_plans):
    alphabets = {"a": LATIN, "b": GREEK, "c": LATIN, "d": LATIN[:6] + GREEK[:6]}
    train_rows = [
        (label, generate_text(n, 50, alphabets[label]))
        for label in alphabets
        for n in range(5)
    ]
    model = fit_language_models(frame(LABELLED_SCHEMA, train_rows))
    texts = [generate_text(90, 200, alphabet) for alphabet in alphabets.values()]
    docs = frame(
        TEXT_SCHEMA, list(enumerate([*texts, " ".join(texts[:2]), None, "", "12"]))
    )
    docs = corpus.with_conflicting_columns(docs, "score", "leader")

    stored_plans.clear()
    single_pass_rows = identify_languages(docs, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in single_pass_rows[:4]] == [
        "a",
        "b",
        "a",
        "d",
    ] and not stored_plans
    assert (
        identify_languages(docs, model, pass_bytes=1).orderBy("doc_id").collect()
        == single_pass_rows
    )
    assert len(stored_plans) == len(alphabets) - 1
    assert (
        identify_languages(frame(TEXT_SCHEMA, []), model, pass_bytes=1).collect() == []
    )


def test_accuracy_on_held_out_documents(spark, datasets):
    docs = queries.read_table(spark, datasets["medium"], "documents")
    predictions = (
        queries.document_languages(spark, datasets["medium"])
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(predictions) == docs.count() and 0.2 < predictions.held_out.mean() < 0.3
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
