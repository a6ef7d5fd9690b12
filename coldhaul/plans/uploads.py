"""Jobs that process branch CSV uploads, whose schemas drift between loads."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnull,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from coldhaul.functions.values import quoted_column
from coldhaul.operators.cleaning import apply_types, dedup_rows, union_all
from coldhaul.operators.profiling import infer_types
from coldhaul.operators.uploads import (
    get_cell_by_name,
    parse_data_lines,
    header_columns,
    explode_cells,
)
from coldhaul.plans.silver import silver_table, silver_write
from coldhaul.schemas import TableSpec
from coldhaul.session import create_local_df, map_concurrently
from coldhaul.sources.lake import upsert_catalog_schemas
from coldhaul.sources.scratch import materialize
from coldhaul.sources.versioned import Version, VersionedTable

EVOLUTION_DDL = (
    "tabla string, carga date, column_name string, first_carga date, in_load boolean, "
    "row_count bigint, filled bigint"
)

_COLUMN_KEY = ["tabla", "carga", "column_name"]


def parse_uploads(uploads: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a table's files into one typed row per data line, mapping columns by file header.

    Malformed lines keep their file ID, load date and raw text (`bad_line`); other values are null.
    """
    lines_df = parse_data_lines(uploads.filter(col("tabla") == spec.name))
    raw_df = lines_df.select(
        "id_archivo",
        "carga",
        *(get_cell_by_name(lit(name)).alias(name) for name in spec.columns),
        when(isnull("cells"), col("line")).alias("bad_line"),
    )
    return apply_types(raw_df, spec)


def discover_upload_schemas(uploads: DataFrame, catalog: VersionedTable) -> DataFrame:
    """Infer the schema of every load and upsert each table's latest schema into the catalog."""
    types_df = infer_types(explode_cells(parse_data_lines(uploads)), _COLUMN_KEY)
    schemas_df = materialize(
        _layouts(uploads)
        .join(types_df, _COLUMN_KEY, "left")
        .fillna({"data_type": "string", "filled": 0})
    )
    table_window = Window.partitionBy("tabla")
    latest_df = (
        schemas_df.withColumn("_newest", F.max("carga").over(table_window))
        .filter("carga = _newest")
        .withColumn(
            "position",
            row_number().over(table_window.orderBy("usual_place", "column_name")),
        )
    )
    upsert_catalog_schemas(catalog, latest_df)
    return schemas_df.select(*_COLUMN_KEY, "data_type", "files", "filled")


def evolve_upload_schemas(
    uploads: DataFrame, silver_path: str
) -> dict[str, VersionedTable]:
    """Overwrite each Silver table once per load, with additive schema evolution.

    Each version holds the load's deduplicated, well-formed rows as strings. Already committed
    loads are skipped. Returns the Silver tables keyed by uploaded table name.
    """
    spark = uploads.sparkSession
    tables, pending_dates = {}, defaultdict(list)
    for name, load_date in sorted(
        uploads.select("tabla", "carga").distinct().collect()
    ):
        folder = quote(name, safe="").replace(".", "%2E") or "%"
        tables.setdefault(name, silver_table(spark, silver_path, folder))
        if load_date.isoformat() not in tables[name].labels():
            pending_dates[name].append(load_date)

    pending_loads = [
        (name, load_date)
        for name, dates in pending_dates.items()
        for load_date in dates
    ]
    pending_df = uploads.join(
        create_local_df(spark, pending_loads, "tabla string, carga date"),
        ["tabla", "carga"],
    )
    # Hash the user-supplied table name so that it is always safe as a partition directory name.
    headers_df, lines_df = map_concurrently(
        spark,
        lambda df: materialize(df.withColumn("tabla", md5("tabla")), "tabla", "carga"),
        [
            _layouts(pending_df),
            parse_data_lines(pending_df)
            .filter("cells IS NOT NULL")
            .drop("id_archivo", "line"),
        ],
    )

    def write_pending_loads(name: str) -> None:
        table, column_by_header = tables[name], {}
        if table.exists():
            column_by_header = {
                f.metadata.get("header", f.name): f.name for f in table.read().schema
            }
        for load_date in pending_dates[name]:
            load_filter = (col("tabla") == md5(lit(name))) & (col("carga") == load_date)
            # Safe to collect: there is only one row per column in this load's schema.
            ordered_headers = sorted(
                headers_df.filter(load_filter)
                .select("usual_place", "column_name")
                .collect()
            )
            if columns := _load_columns(
                [header for _, header in ordered_headers], column_by_header
            ):
                silver_write(
                    table,
                    {
                        load_date: dedup_rows(
                            lines_df.filter(load_filter).select(*columns)
                        )
                    },
                )

    map_concurrently(spark, write_pending_loads, pending_dates)
    return tables


def evolution_report(
    spark: SparkSession, tables: Mapping[str, VersionedTable]
) -> DataFrame:
    """Report each column's first load date and non-null count for every stored version."""
    reports = [create_local_df(spark, [], EVOLUTION_DDL)]
    for name, table in tables.items():
        first_seen: dict[str, date] = {}
        reports += [
            _describe_version(name, table, version, first_seen)
            for version in table.versions()
        ]
    return union_all(reports)


def _describe_version(
    name: str, table: VersionedTable, version: Version, first_seen: dict[str, date]
) -> DataFrame:
    version_df = table.read(version.number)
    load_date = date.fromisoformat(version.label)
    column_stats = [
        struct(
            lit(field.metadata.get("header", field.name)).alias("column_name"),
            lit(first_seen.setdefault(field.name, load_date)).alias("first_carga"),
            lit(field.metadata.get("in_load", True)).alias("in_load"),
            count("*").alias("row_count"),
            count(quoted_column(field.name)).alias("filled"),
        )
        for field in version_df.schema
    ]
    return version_df.agg(array(*column_stats).alias("columns")).select(
        lit(name).alias("tabla"), lit(load_date).alias("carga"), inline("columns")
    )


def _layouts(uploads: DataFrame) -> DataFrame:
    """Return each header column's file count and average position, by table and load."""
    return (
        header_columns(uploads)
        .groupBy(*_COLUMN_KEY)
        .agg(count("*").alias("files"), avg("position").alias("usual_place"))
    )


def _load_columns(
    headers: Sequence[str], column_by_header: dict[str, str]
) -> list[Column]:
    """Add new headers to `column_by_header` in place and return a projection of all its columns.

    Spark can't store names that differ only in case, so later ones get trailing underscores.
    Each column's metadata records its original header and whether it is present in this load.
    """
    for header in headers:
        if header not in column_by_header:
            used_names, name = {
                existing.lower() for existing in column_by_header.values()
            }, header
            while name.lower() in used_names:
                name += "_"
            column_by_header[header] = name
    return [
        get_cell_by_name(lit(header)).alias(
            name, metadata={"header": header, "in_load": header in headers}
        )
        for header, name in column_by_header.items()
    ]
