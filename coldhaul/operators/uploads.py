"""Parse uploaded CSV files. Each `contenido` value holds an entire file, including its header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_size,
    col,
    explode,
    get,
    posexplode,
    when,
)

from coldhaul.functions.csv_text import csv_cells, csv_lines
from coldhaul.functions.values import blank_to_null
from coldhaul.operators.cleaning import with_column_evaluated_once


def with_header(uploads: DataFrame) -> DataFrame:
    """Replace each file's content with its `header`, which is null if missing or badly quoted."""
    return _split_lines(uploads).drop("_lines")


def header_columns(uploads: DataFrame) -> DataFrame:
    """Return one row per file and distinct header `column_name`, with its first `position`."""
    column_names = array_remove(array_distinct("header"), "")
    return (
        with_header(uploads)
        .withColumn("column_name", explode(column_names))
        .withColumn(
            "position", array_position("header", col("column_name")).cast("int")
        )
        .drop("header")
    )


def parse_data_lines(uploads: DataFrame) -> DataFrame:
    """Return one row per data line, with the raw `line`, the file's `header` and parsed `cells`.

    `cells` is null for malformed lines (invalid quoting or the wrong number of cells).
    """
    lines = (
        _split_lines(uploads)
        .select("*", posexplode("_lines").alias("_number", "line"))
        .filter("_number > 0")
        .drop("_lines", "_number")
    )
    lines = with_column_evaluated_once(lines, "cells", csv_cells(col("line")))
    matches_header_size = array_size("cells") == array_size("header")
    return lines.withColumn("cells", when(matches_header_size, col("cells")))


def get_cell_by_name(name: Column) -> Column:
    """Return the cell for the first header column matching `name`, or null if blank or missing."""
    index = array_position("header", name).cast("int") - 1
    return blank_to_null(get("cells", index))


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode well-formed lines into one row per cell, with its `column_name` and `value`."""
    column_name = get("header", "_index")
    return (
        lines.select("*", posexplode("cells").alias("_index", "value"))
        .filter(array_position("header", column_name) == col("_index") + 1)
        .withColumn("column_name", column_name)
        .drop("line", "header", "cells", "_index")
    )


def _split_lines(uploads: DataFrame) -> DataFrame:
    files = with_column_evaluated_once(
        uploads, "_lines", csv_lines(col("contenido"))
    ).drop("contenido")
    return with_column_evaluated_once(files, "header", csv_cells(get("_lines", 0)))
