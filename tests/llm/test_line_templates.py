"""Tests that lines matching recurring templates are removed and other lines are preserved."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

from coldhaul.llm import queries
from coldhaul.llm.line_templates import TemplateConfig, drop_template_lines
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import TEXT_SCHEMA, generate_text, split_words


def reference_clean_texts(texts: dict[int, str]) -> dict[int, str]:
    def extract_fields(line: str) -> list[tuple]:
        tokens = [
            "<*>" if re.search("[0-9]", token) else token for token in split_words(line)
        ]
        return [
            (len(tokens), *tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    lines = [
        (doc_id, line)
        for doc_id, text in texts.items()
        for line in set(text.split("\n"))
    ]
    support = Counter(field for _, line in lines for field in extract_fields(line))
    templates, docs_by_template = {}, defaultdict(set)
    for doc_id, line in lines:
        if fields := extract_fields(line):
            support_cutoff = sorted(map(support.get, fields))[
                -math.ceil(Fraction(7, 10) * len(fields))
            ]
            template = tuple(
                field[-1] if support[field] >= support_cutoff else "<*>"
                for field in fields
            )
            if support_cutoff >= 5 and set(template) != {"<*>"}:
                templates[line] = template
                docs_by_template[template].add(doc_id)
    dropped_lines = {
        line
        for line, template in templates.items()
        if len(docs_by_template[template]) >= 5
    }
    return {
        doc_id: "\n".join(
            line for line in text.split("\n") if line not in dropped_lines
        )
        for doc_id, text in texts.items()
    }


def test_masks_variable_fields_and_preserves_prose(frame, like_a_cluster):
    def build_page_lines(n: int) -> list[str]:
        return [
            f"Posted by {generate_text(n, 1)} in the news section on 2026-01-{n}",
            f"It was {generate_text(n + 50, 8)}",
            "",
            f"{n}:00 worker {n * 7} is done",
            f"{n * 1000}",
        ]

    docs = frame(
        TEXT_SCHEMA, [(n, "\n".join(build_page_lines(n))) for n in range(1, 9)]
    )
    for row in drop_template_lines(docs).collect():
        assert row.text.split("\n") == [
            build_page_lines(row.doc_id)[i] for i in (1, 2, 4)
        ]
        assert (row.n_lines, row.n_dropped) == (5, 2)
        assert row.templates == [
            "<*> worker <*> is done",
            "Posted by <*> in the news section on <*>",
        ]


def test_keep_first_handles_edge_case_rows(frame):
    long_text = "\n".join(f"step {n} of this log" for n in range(60_000))
    cases = [
        (1, "Menu\nMenu", "Menu\nMenu"),
        (2, " Menu\r\nown", "own"),
        (3, "Menu", ""),
        (None, "Menu\n", ""),
        (4, "twice", "twice"),
        (4, "twice", "twice"),
        (5, None, None),
        (6, "", ""),
        (7, f"{long_text}\nMenu", long_text),
    ]
    docs = corpus.with_conflicting_columns(
        frame(TEXT_SCHEMA, [row[:2] for row in cases]), "templates"
    )
    cleaned_df = drop_template_lines(
        docs, TemplateConfig(min_documents=2), keep_first=True
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), [row[::2] for row in cases])
    corpus.assert_conflicting_columns_preserved(cleaned_df)
    assert drop_template_lines(frame(TEXT_SCHEMA, [])).collect() == []


def test_sample_data_matches_reference_without_python_operators(
    spark, datasets, stored_plans
):
    result_df = queries.boilerplate_lines(spark, datasets["medium"])
    corpus.assert_no_python_operators(
        *stored_plans, corpus.get_executed_plan(result_df)
    )
    docs = queries.read_table(spark, datasets["medium"], "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    cleaned_texts = dict(result_df.select("doc_id", "text").collect())
    assert cleaned_texts == reference_clean_texts(texts) != texts
