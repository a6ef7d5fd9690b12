"""Tests that source mixing meets its targets with exponential tilting and no Python UDFs."""

import math
import random

import pytest

from coldhaul.llm import mixing, queries
from tests.comparison import assert_same_rows
from tests.llm import corpus

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while unallocated := sizes.keys() - targets.keys():
        shares = {
            s: remaining * weights[s] / sum(map(weights.get, unallocated))
            for s in unallocated
        }
        capped = {s: 2 * sizes[s] for s in unallocated if shares[s] > 2 * sizes[s]}
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def test_source_mix_meets_targets_without_python_operators(
    spark, datasets, stored_plans
):
    result_df = queries.source_mix(spark, datasets["medium"])
    corpus.assert_no_python_operators(
        *stored_plans, corpus.get_executed_plan(result_df)
    )
    result_df = result_df.join(
        queries.read_table(spark, datasets["medium"], "documents"), "doc_id"
    )
    mix_pdf = result_df.toPandas()
    sources = mix_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "max"}
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources.index)}
    assert dict(sources.target) == pytest.approx(
        reference_targets(dict(sources["size"]), weights, 1.5)
    )
    assert list(sources.taken) == pytest.approx(list(sources.target), rel=0.02)
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()


def test_sampling_is_deterministic_with_rates_exponential_in_size(
    frame, like_a_cluster
):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(5, 1)) + 1 for _ in range(3000)]
    rows = [(n, "hot" if n % 3 else f"s{n % 2}", size) for n, size in enumerate(sizes)]
    weights_df = frame(WEIGHT_SCHEMA, [("hot", 2.0), ("s0", 2.0), ("s1", 0.01)])
    mixed_df, rerun_df = (
        mixing.mix_sources(
            frame(DOC_SIZE_SCHEMA, input_rows), weights_df, budget=0.9, max_copies=3
        )
        for input_rows in (rows, rows[::-1])
    )
    assert sorted(mixed_df.collect()) == sorted(rerun_df.collect())
    for _, source in mixed_df.toPandas().groupby("source"):
        unclipped = source[source.rate.between(1e-100, 2.999)]
        tilts = unclipped.rate.map(math.log) / unclipped["size"]
        assert tilts.min() == pytest.approx(tilts.max())
        assert (source.rate * source["size"]).sum() == pytest.approx(
            source.target.max(), rel=2e-4
        )
        assert abs((source.copies * source["size"]).sum() - source.target.max()) < 30
        assert ((source.copies - source.rate).abs() < 1).all()


def test_handles_edge_case_rows(frame):
    expected = [
        (1, None, 10, 2),
        (1, None, 10, 2),
        (None, "a", 30, 2),
        (2, "a", None, 0),
        (3, "empty", 0, 0),
        (4, "unweighted", 5, 0),
        (5, "huge", 10**12, 1),
    ]
    docs_df = corpus.with_conflicting_columns(
        frame(DOC_SIZE_SCHEMA, [row[:3] for row in expected]), "target"
    )
    weights_df = frame(
        WEIGHT_SCHEMA,
        [(source, 1.0) for source in (None, "a", "empty", "huge", "gone")],
    )
    mixed_df = mixing.mix_sources(docs_df, weights_df, budget=1.2)
    assert_same_rows(mixed_df.select("doc_id", "source", "size", "copies"), expected)
    assert mixing.repeat_rows(mixed_df).count() == 7
    corpus.assert_conflicting_columns_preserved(mixed_df)
    assert mixing.mix_sources(frame(DOC_SIZE_SCHEMA, []), weights_df).collect() == []


def test_weights_cycle_by_code_point_with_null_last(frame):
    docs_df = frame(
        "source string", zip(["é", None, "a", "Z", "a", "\U0001f600", "\uff21"])
    )
    assert_same_rows(
        mixing.cycling_weights(docs_df, (3, 1, 2)),
        zip(["Z", "a", "é", "\uff21", "\U0001f600", None], [3.0, 1.0, 2.0] * 2),
    )
