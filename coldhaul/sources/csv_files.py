"""Lossless reading and writing of CSV folders with headers.

The same parsing rules apply to files of any size, and file splits are read in parallel. A record
ends at the first line break outside quotes, and blank records are skipped.
"""

import csv
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lag,
    last,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from coldhaul.functions.csv_text import csv_cells, ends_in_quotes
from coldhaul.functions.values import blank_to_null, quoted_column, parse_as
from coldhaul.operators.cleaning import with_column_evaluated_once
from coldhaul.operators.profiling import INFERRED_TYPE_MAP, infer_schema
from coldhaul.session import create_local_df, map_concurrently
from coldhaul.sources import folders
from coldhaul.sources.scratch import materialize

log = logging.getLogger(__name__)

# Column holding the raw record if its quoting is invalid or its cell count differs from the header.
MALFORMED_COLUMN = "malformed_line"

# Spark's defaults escape quotes with a backslash, trim cells and truncate times to milliseconds.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# With Unicode noncharacters as delimiter and quote, Spark's reader returns whole lines. It still
# skips each file's header, and fails if the headers differ.
_RAW_LINE_READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "sep": "\uffff",
    "quote": "\ufffe",
}
# Suffix for files written with one record per line, which need no scan for multiline records.
_SINGLE_LINE_SUFFIX = ".single-line.csv"
_QUOTE_STATES = ("outside", "inside")
# `monotonically_increasing_id` starts each partition at a multiple of this value.
_PARTITION_ID_STRIDE = 1 << 33


class CsvText(NamedTuple):
    """The raw header of CSV files and their unparsed data rows, in a `record` column."""

    header: str
    records: DataFrame
    spans_lines: bool


def read_csv_records(
    spark: SparkSession, path: str, search: bool = True
) -> CsvText | None:
    """Read raw records from a CSV file, or a folder of files sharing a header. None if empty.

    An extra pass first scans for multiline records. With `search=False`, reading such a
    record fails instead; see `consume_csv_records`.
    """
    if not folders.has_data(spark, path):
        return None
    lines = spark.read.text(path)
    line = col("value")
    file_names = [
        name
        for name in folders.entry_names(spark, path)
        if not name.startswith(("_", "."))
    ]
    may_span_lines = not all(name.endswith(_SINGLE_LINE_SUFFIX) for name in file_names)
    has_unclosed_quote = ends_in_quotes(line) if may_span_lines else lit(False)
    actions = [
        lines.filter(_is_non_blank(line))
        .withColumn("unclosed", has_unclosed_quote)
        .first
    ]
    if may_span_lines and search:
        actions.append(lines.filter(has_unclosed_quote).count)
    header_row, *unclosed_counts = map_concurrently(
        spark, lambda action: action(), actions
    )
    if header_row is None:
        return None
    if header_row.unclosed or any(unclosed_counts):
        return _reassemble_multiline_records(spark, path)
    schema = StructType().add(header_row.value, "string")
    records = (
        spark.read.options(**_RAW_LINE_READ_OPTIONS).csv(path, schema).toDF("record")
    )
    if may_span_lines and not search:
        is_complete = ~ends_in_quotes(col("record")).eqNullSafe(True)
        records = records.filter(
            isnull(assert_true(is_complete, "a CSV record spans lines"))
        )
    return CsvText(header_row.value, records, spans_lines=False)


def consume_csv_records(
    spark: SparkSession, path: str, consume: Callable[[CsvText], None]
) -> bool:
    """Pass `read_csv_records` output to `consume` without a pre-scan. Return False if empty.

    Lines are validated as they are read. The first multiline record aborts the read, and
    `consume` is retried with the reassembled records. It must therefore finish reading before it
    returns, and leave no partial output visible on failure.
    """
    text = read_csv_records(spark, path, search=False)
    if text is None:
        return False
    try:
        consume(text)
    except (Py4JJavaError, PySparkException):
        unclosed_lines = spark.read.text(path).filter(ends_in_quotes(col("value")))
        if text.spans_lines or unclosed_lines.isEmpty():
            raise
        log.warning("%s: some records span lines, starting again to rejoin them", path)
        consume(_reassemble_multiline_records(spark, path))
    return True


def csv_columns(text: CsvText) -> DataFrame:
    """Parse records into `MALFORMED_COLUMN` followed by one string column per header name.

    Empty cells become null. Spark can't handle blank names or names that differ only in case, so
    those get underscores appended. Each column's metadata keeps its original `header`.
    """
    headers = next(csv.reader([text.header]))
    cells = col("cells")
    parsed = with_column_evaluated_once(
        text.records, "cells", csv_cells(col("record"), stray_quotes=True)
    )
    return parsed.select(
        when(~array_size(cells).eqNullSafe(len(headers)), col("record")).alias(
            MALFORMED_COLUMN
        ),
        *(
            blank_to_null(get(cells, index)).alias(
                name, metadata={"header": headers[index]}
            )
            for index, name in enumerate(_sanitize_column_names(headers))
        ),
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as string columns. A malformed record fails the read."""
    text = read_csv_records(spark, path)
    if text is None:
        raise FileNotFoundError(f"no CSV at {path}")
    error_message = concat(lit(f"malformed CSV record in {path}: "), MALFORMED_COLUMN)
    df = csv_columns(text)
    return df.filter(isnull(assert_true(isnull(MALFORMED_COLUMN), error_message))).drop(
        MALFORMED_COLUMN
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read with `read_csv_as_text` and cast to `schema`, inferring it in an extra pass if omitted.

    A cell that can't be parsed as its declared type becomes null.
    """
    df = read_csv_as_text(spark, path)
    if schema is None:
        inferred_columns = infer_schema(df).collect()
        column_types = {
            column.column_name: INFERRED_TYPE_MAP[column.data_type]
            for column in inferred_columns
        }
    else:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        column_types = {
            field.name: field.dataType.simpleString() for field in declared_schema
        }
    return df.select(
        *(
            parse_as(quoted_column(name), dtype).alias(name)
            for name, dtype in column_types.items()
        )
    )


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write `df` to a CSV folder, overwriting existing data."""
    # A null in a single-column row must be quoted, or readers skip it as an empty line.
    is_single_column = len(df.columns) - len(partition_by) == 1
    writer = df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by)
    writer.csv(path, mode="overwrite", quoteAll=is_single_column)


def write_csv_records(text: CsvText, path: str) -> None:
    """Write the records unchanged to a new folder, with the header at the top of every file."""
    spark = text.records.sparkSession
    header = when(
        monotonically_increasing_id() % _PARTITION_ID_STRIDE == 0, lit(text.header)
    )
    lines = text.records.select(concat_ws("\n", header, "record"))
    lines.write.options(maxRecordsPerFile=0).text(path)
    if not folders.total_bytes(spark, path):
        create_local_df(spark, [(text.header,)], "header string").write.mode(
            "append"
        ).text(path)
    suffix = ".csv" if text.spans_lines else _SINGLE_LINE_SUFFIX
    for name in folders.entry_names(spark, path):
        if name.endswith(".txt"):
            folders.move(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}{suffix}"
            )


def _reassemble_multiline_records(spark: SparkSession, path: str) -> CsvText:
    """Reassemble records with embedded line breaks, without reading a whole file in one task.

    Each split is evaluated for both initial states: inside and outside quotes. One summary row
    per split then determines its actual initial state and the number of preceding records.
    """
    terminated_lines = regexp_extract_all(
        concat("value", lit("\n")), lit(r"[^\r\n]*+\r?\n?"), 0
    )
    lines = (
        spark.read.text(path, lineSep="\n")
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            explode(array_remove(terminated_lines, "")).alias("line"),
        )
        .withColumn("place", monotonically_increasing_id())
    )
    line, split_key = col("line"), ["file", "split"]
    split_window = Window.partitionBy(*split_key).orderBy("place")
    file_window = Window.partitionBy("file").orderBy("split")
    continuation_line = concat(lit('"'), line)
    lines = materialize(
        _with_quote_state(
            lines, split_window, ends_in_quotes(line), ends_in_quotes(continuation_line)
        )
    )

    split_summaries = lines.groupBy(*split_key).agg(
        *(
            max_by(f"open_{state}", "place").alias(f"exit_{state}")
            for state in _QUOTE_STATES
        ),
        *(
            count_if(~col(f"open_{state}")).alias(f"ends_{state}")
            for state in _QUOTE_STATES
        ),
    )
    record_count = expr("if(inside, ends_inside, ends_outside)")
    initial_states = (
        _with_quote_state(
            split_summaries, file_window, col("exit_outside"), col("exit_inside")
        )
        .withColumn("inside", lag("open_outside", default=False).over(file_window))
        .select(
            *split_key,
            "inside",
            (F.sum(record_count).over(file_window) - record_count).alias("before"),
        )
    )
    ends_record = expr("int(NOT if(inside, open_inside, open_outside))")
    ordered_lines = sort_array(collect_list(struct("split", "place", "line")))["line"]
    records = materialize(
        lines.join(initial_states, split_key)
        .withColumn(
            "number",
            col("before") + F.sum(ends_record).over(split_window) - ends_record,
        )
        .groupBy("file", "number")
        .agg(
            regexp_replace(array_join(ordered_lines, ""), r"\r?\n?\z", "").alias(
                "record"
            )
        )
        .filter(_is_non_blank(col("record")))
    )

    header_keys = records.groupBy("file").agg(F.min("number").alias("number"))
    headers = records.join(header_keys, ["file", "number"])
    (_, header), *other_headers = (
        headers.groupBy(lower("record")).agg(F.min("record")).take(2)
    )
    if other_headers:
        raise ValueError(f"the CSV files in {path} have different headers")
    data_records = records.join(header_keys, ["file", "number"], "left_anti").select(
        "record"
    )
    return CsvText(header, data_records, spans_lines=True)


def _with_quote_state(
    df: DataFrame, window: WindowSpec, from_outside: Column, from_inside: Column
) -> DataFrame:
    """Add columns flagging an open quote after each row, for both initial states of the window.

    `from_outside` and `from_inside` give the same flags for the row alone. Each row preserves,
    toggles or resets the state, so only the toggles since the last reset matter.
    """
    toggle_count = col("flips")
    with_toggles = df.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(window)
    )
    reset_value = when(
        from_outside == from_inside, from_outside.cast("int") + toggle_count
    )
    last_reset = last(reset_value, ignorenulls=True).over(window)
    return with_toggles.withColumns(
        {
            f"open_{state}": (coalesce(last_reset, lit(initial_value)) + toggle_count)
            % 2
            == 1
            for initial_value, state in enumerate(_QUOTE_STATES)
        }
    ).drop("flips")


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^\x00-\x20]")


def _sanitize_column_names(headers: Sequence[str]) -> list[str]:
    names, used_names = [], {"", MALFORMED_COLUMN}
    for name in headers:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names
