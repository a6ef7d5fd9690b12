"""Template-based removal of boilerplate lines, using only DataFrame operations.

Lines are parsed like log messages (He et al., "Drain: an online log parsing approach with fixed
depth tree", 2017). Tokens containing a digit become wildcards. The parse tree groups lines by token
count and then by their leading tokens. Within a leaf, a line keeps the tokens that most lines have
in the same position, and its remaining tokens also become wildcards:

    Posted by Ana in the news section on 2026-01-03
    Posted by <*> in the news section on <*>

Drain compares each line with the clusters built so far. This module counts token support per
position instead, which is order-independent and never collects a whole leaf in one task. Lines,
leaves and fields are counted by their 64-bit hashes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    exists,
    explode,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coldhaul.llm.frames import (
    document_key,
    let,
    hint_shuffle_hash,
    prefilter_by_hash,
    to_valid_utf8,
    join_details,
)
from coldhaul.llm.words import WORD
from coldhaul.operators.joins import lookup_join
from coldhaul.sources.scratch import materialize

WILDCARD = "<*>"


class TemplateConfig(NamedTuple):
    """Settings for extracting templates and detecting recurring ones.

    The first `depth` tokens determine the leaf. A line's template must match other lines in at
    least a `similarity` fraction of its positions and contain a non-wildcard token. A template is
    recurring if it appears in at least `min_documents` documents.
    """

    min_documents: int = 5
    depth: int = 2
    similarity: float = 0.7


def drop_template_lines(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines matching recurring templates, and add `n_lines`, `n_dropped` and `templates`.

    With `keep_first`, each template's lines are kept in the document with the smallest id, so one
    copy of a heavily duplicated text is retained. Texts are split on line feeds, and lines with no
    tokens are always kept.

    A null text stays null and has no lines; a text may become empty. Rows with the same id and text
    count as one document and get the same result. Null ids sort last. Empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    template_lines = find_template_lines(docs, config, id_column, text_column)
    if keep_first:
        template_lines = template_lines.filter("document != first_document")
    lines_to_drop = template_lines.groupBy(col("document").alias("key")).agg(
        collect_set("number").alias("numbers"),
        sort_array(collect_set("template")).alias("templates"),
    )
    text = to_valid_utf8(text_column)

    def build_output_columns(match: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(
                sequence(lit(0), size(lines) - 1), match["numbers"]
            )
            return array_join(
                transform(line_numbers, lambda number: lines[number]), "\n"
            )

        lines = split(text, "\n")
        return {
            text_column: when(match.isNull(), text).otherwise(
                let(lines, join_remaining_lines)
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("bigint"),
            "n_dropped": coalesce(array_size(match["numbers"]), lit(0)).cast("bigint"),
            "templates": coalesce(match["templates"], array()),
        }

    return join_details(
        docs,
        document_key(id_column, text_column),
        hint_shuffle_hash(lines_to_drop),
        build_output_columns,
    )


def find_template_lines(
    docs: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per line matching a recurring template, with its `document`, line `number` and
    `template`, plus the template's `documents` count and `first_document`.
    """
    lines = docs.select(
        document_key(id_column, text_column).alias("document"),
        to_valid_utf8(text_column).alias("text"),
    ).select("document", posexplode(split("text", "\n")).alias("number", "text"))
    lines = lines.withColumn("line", xxhash64("text"))

    # Materialise only hashes for the full corpus. Text is joined back for the frequent leaves.
    tokens = col("tokens")
    leaf_path = [
        size(tokens),
        *(_mask_numeric_token(get(tokens, level)) for level in range(config.depth)),
    ]
    parsed_lines = materialize(
        lines.withColumn("tokens", explode(array(_tokenise(col("text")))))
        .filter(size(tokens) > 0)
        .select("document", "number", "line", xxhash64(*leaf_path).alias("leaf"))
    )
    line_counts = parsed_lines.groupBy("leaf", "line").agg(
        count_distinct("document").alias("weight")
    )
    leaf_counts = line_counts.groupBy("leaf").agg(F.sum("weight").alias("lines"))
    frequent_leaves = leaf_counts.filter(col("lines") >= config.min_documents)
    candidate_keys = materialize(
        lookup_join(
            line_counts, hint_shuffle_hash(frequent_leaves), ["leaf"], "left_semi"
        )
    )
    texts = prefilter_by_hash(
        lines.select("line", "text"), candidate_keys, "line"
    ).distinct()
    candidates = materialize(texts.join(hint_shuffle_hash(candidate_keys), "line"))
    templates = materialize(_extract_templates(candidates, config))

    prefiltered_lines = prefilter_by_hash(parsed_lines, templates, "line")
    matched_lines = materialize(
        lookup_join(prefiltered_lines, hint_shuffle_hash(templates), ["leaf", "line"])
    )
    recurring_templates = (
        matched_lines.groupBy("template")
        .agg(
            count_distinct("document").alias("documents"),
            F.min("document").alias("first_document"),
        )
        .filter(col("documents") >= config.min_documents)
    )
    return lookup_join(
        matched_lines.drop("leaf", "line"),
        hint_shuffle_hash(recurring_templates),
        ["template"],
    )


def _extract_templates(lines: DataFrame, config: TemplateConfig) -> DataFrame:
    """Extract a `template` for each distinct line that meets the similarity threshold in its leaf."""
    fields = (
        lines.select("leaf", "line", "weight", _tokenise(col("text")).alias("tokens"))
        .select(
            "leaf", "line", "weight", posexplode("tokens").alias("position", "token")
        )
        .withColumn(
            "field", xxhash64("leaf", "position", _mask_numeric_token(col("token")))
        )
    )
    frequent_fields = materialize(
        fields.groupBy("field")
        .agg(F.sum("weight").alias("support"))
        .filter(col("support") >= config.min_documents)
    )
    prefiltered_fields = prefilter_by_hash(
        fields.select("line", "position", "field"), frequent_fields, "field"
    )
    support_by_line = (
        lookup_join(prefiltered_fields, hint_shuffle_hash(frequent_fields), ["field"])
        .groupBy("line")
        .agg(
            sort_array(collect_list(struct("support", "position")), False).alias(
                "agreed"
            )
        )
    )

    def build_template(tokens: Column) -> Column:
        min_matches = ceil(
            size(tokens) * lit(config.similarity).cast("decimal(7, 6)")
        ).cast("int")
        min_support = get("agreed", min_matches - 1)["support"]
        fixed_positions = F.filter(
            "agreed", lambda field: field["support"] >= min_support
        )["position"]
        wildcard_positions = array_except(
            sequence(lit(0), size(tokens) - 1), fixed_positions
        )
        positional_tokens = concat(
            transform(
                fixed_positions,
                lambda pos: _positional_token(pos, _mask_numeric_token(tokens[pos])),
            ),
            transform(
                wildcard_positions, lambda pos: _positional_token(pos, lit(WILDCARD))
            ),
        )
        return sort_array(positional_tokens)["token"]

    template_tokens = let(_tokenise(col("text")), build_template)
    return (
        lines.join(hint_shuffle_hash(support_by_line), "line")
        .select("leaf", "line", explode(array(template_tokens)).alias("tokens"))
        .filter(exists("tokens", lambda token: token != WILDCARD))
        .select("leaf", "line", array_join("tokens", " ").alias("template"))
    )


def _tokenise(line: Column) -> Column:
    return regexp_extract_all(line, lit(WORD), 0)


def _mask_numeric_token(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _positional_token(position: Column, token: Column) -> Column:
    return struct(position.alias("position"), token.alias("token"))
