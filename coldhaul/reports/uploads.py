"""Data quality and schema drift reports for the files that branches upload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    when,
)

from coldhaul.functions.values import parse_as
from coldhaul.operators.cleaning import union_all
from coldhaul.operators.joins import lookup_join
from coldhaul.operators.uploads import get_cell_by_name, parse_data_lines, with_header
from coldhaul.schemas import TEXT, TableSpec


def file_audit(uploads: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Audit each declared table's files for header mismatches, malformed lines and parse errors."""
    return union_all(
        _audit_table_files(uploads.filter(col("tabla") == spec.name), spec)
        for spec in specs
    )


def schema_changes(upload_schemas: DataFrame) -> DataFrame:
    """List the columns added, dropped or retyped per load in `discover_upload_schemas` output."""
    load_window = Window.partitionBy("tabla").orderBy("carga")
    loads = upload_schemas.select("tabla", "carga").distinct()
    loads = loads.withColumns(
        {
            "prior": lag("carga").over(load_window),
            "following": lead("carga").over(load_window),
        }
    )
    columns = lookup_join(upload_schemas, loads, ["tabla", "carga"])
    old_columns = columns.filter("following IS NOT NULL").selectExpr(
        "tabla", "following AS carga", "column_name", "data_type AS old_type"
    )
    new_columns = columns.filter("prior IS NOT NULL").selectExpr(
        "tabla", "carga", "column_name", "data_type AS new_type"
    )
    change_type = when(isnull("old_type"), "added").when(isnull("new_type"), "dropped")
    return (
        old_columns.join(new_columns, ["tabla", "carga", "column_name"], "full")
        .filter("old_type IS DISTINCT FROM new_type")
        .withColumn("change", change_type.otherwise("retyped"))
    )


def _audit_table_files(files: DataFrame, spec: TableSpec) -> DataFrame:
    parse_error_count = lit(0)
    for field in spec.fields:
        if field.kind != TEXT:
            cell = get_cell_by_name(lit(field.name))
            parse_error_count += (
                cell.isNotNull() & parse_as(cell, field.kind).isNull()
            ).cast("int")
    counts = (
        parse_data_lines(files)
        .groupBy("id_archivo")
        .agg(
            count("*").alias("data_lines"),
            count_if(isnull("cells")).alias("malformed_lines"),
            F.sum(parse_error_count).alias("unreadable_values"),
        )
    )
    actual_cols = array_remove(coalesce("header", array()), "")
    expected_cols = lit(spec.columns)
    headers = with_header(files).select(
        "id_archivo",
        "tabla",
        "carga",
        array_join(array_except(expected_cols, actual_cols), ",").alias(
            "missing_columns"
        ),
        array_join(array_except(actual_cols, expected_cols), ",").alias(
            "extra_columns"
        ),
    )
    return headers.join(counts, "id_archivo", "left").fillna(0)
