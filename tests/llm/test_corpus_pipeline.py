"""Tests for the corpus pipeline stages on typical and edge-case input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from coldhaul.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "All rights reserved by the makers of this page"


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, frame):
    texts = {n: f"{generate_text(n, 100)}\n{FOOTER} {n}" for n in range(30)}
    texts |= {n: generate_text(40, 100) for n in range(40, 50)}
    texts |= {
        50: generate_text(50, 200),
        51: f"{generate_text(50, 200)} again",
        60: "too short",
        61: None,
    }
    docs = frame(
        DOCUMENT_SCHEMA,
        [(n, t, "en", f"s{n % 2}", t and len(t)) for n, t in texts.items()],
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.collect())
    filtered, cleaned, deduped, mixed, packed = outputs

    assert {row.doc_id for row in filtered} == texts.keys() - {60, 61}
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert sorted(row.doc_id for row in cleaned) == [*range(30), 40, 50, 51]
    assert sorted(row.doc_id for row in deduped) == [*range(30), 40, 50]
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.04)
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("filled", [True, False])
def test_stages_handle_edge_cases_and_empty_input(spark, frame, filled):
    rows = [(1, generate_text(1, 50), None, None, None)] * 2 + [
        (None, generate_text(2, 30_000), "en", "a", 1)
    ]
    rows += [(2, None, "en", "a", 5), (3, "", None, "b", 0), (None,) * 5]
    output_columns = "kept", "size", "copies", "n_dropped", "target"
    docs = corpus.with_conflicting_columns(
        frame(DOCUMENT_SCHEMA, rows if filled else []), *output_columns
    )
    with ThreadPoolExecutor() as pool:
        outputs = list(
            pool.map(
                lambda stage: stage[1](spark, docs, "").collect(),
                corpus_pipeline.STAGES,
            )
        )
    filtered, cleaned, deduped, mixed, packed = outputs
    assert set(filtered + cleaned + deduped + mixed) <= set(docs.collect())
    first_chunks = [chunk for chunk in packed if chunk.start == 0]
    assert [*map(len, (filtered, cleaned, deduped, first_chunks))] == (
        [3, 6, 5, 6] if filled else [0] * 4
    )
    assert bool(mixed) == filled


def test_pipeline_runs_end_to_end_on_sample_data(spark, datasets):
    chunks = corpus_pipeline.run(spark, datasets["small"]).toPandas()
    assert (chunks.ids.map(len) == 4 * chunks.length).all()
    assert chunks.groupby("sequence_id").length.sum().between(1, 2048).all()
    assert 100 < chunks.doc_id.nunique() < 200
