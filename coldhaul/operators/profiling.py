"""Column profiling: completeness, cardinality and type inference.

Tables are unpivoted to one row per cell and counted by value, so skewed values are aggregated
map-side and any number of columns can be profiled in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    col,
    count_if,
    get,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
)

from coldhaul.functions.values import (
    NUMBER_PATTERN,
    blank_to_null,
    quoted_column,
    null_to_zero,
    parse_time,
)
from coldhaul.schemas import NUMBER, TEXT, TIME
from coldhaul.session import create_local_df

# Maps each inferred type to the Spark type used to store it.
INFERRED_TYPE_MAP = {
    "bigint": "bigint",
    "double": NUMBER,
    "timestamp": TIME,
    "string": TEXT,
}

# Bitmasks of the types a value can be parsed as; an integer is also a valid decimal. A column's
# mask is the bitwise AND of its values' masks.
_WHOLE, _DECIMAL, _TIME = 0b011, 0b010, 0b100


def unpivot_to_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with `column_name`, 1-based `position` and string `value`."""
    values = array(*(quoted_column(name).cast("string") for name in columns))
    cells = df.select(*keep, posexplode(values).alias("_index", "value"))
    return cells.select(
        *keep,
        get(lit(list(columns)), "_index").alias("column_name"),
        (col("_index") + 1).alias("position"),
        "value",
    )


def summarize_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count, exact distinct count and total length."""
    value_counts = unpivot_to_cells(df, df.columns).groupBy("position", "value").count()
    stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNotNull(), col("count"))).alias("filled"),
        F.count("value").alias("distinct_values"),
        F.sum(length("value") * col("count")).alias("characters"),
    )
    header_rows = enumerate(
        (field.metadata.get("header", field.name) for field in df.schema), 1
    )
    headers = create_local_df(
        df.sparkSession, header_rows, "position int, column_name string"
    )
    return (
        headers.join(stats, "position", "left")
        .fillna(0)
        .select("column_name", *stats.columns)
    )


def infer_types(cells: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Infer the narrowest `data_type` that fits each group's non-empty values, and count them.

    The types are bigint, double, timestamp and string. There is no sampling, so a single
    incompatible value widens the type.
    """
    value = col("value")
    return cells.groupBy(*group_cols).agg(
        _narrowest_type(value).alias("data_type"), count_if(value != "").alias("filled")
    )


def infer_schema(raw: DataFrame) -> DataFrame:
    """Infer an all-string table's schema as rows of `position`, `column_name` and `data_type`."""
    return raw.agg(infer_schema_expr(raw.columns).alias("columns")).select(
        inline("columns")
    )


def infer_schema_expr(names: Sequence[str]) -> Column:
    """Return the `infer_schema` rows as one aggregate, which another job's scan can `observe`."""
    columns = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            _narrowest_type(quoted_column(name)).alias("data_type"),
        )
        for position, name in enumerate(names, 1)
    ]
    return array(*columns)


def profile_loads(raw: DataFrame, load_col: str, columns: Sequence[str]) -> DataFrame:
    """Profile each column per load: null rate, cardinality, top value and new value count."""
    value, count = col("value"), col("count")
    not_null = value.isNotNull()
    first_load = F.min(load_col).over(Window.partitionBy("column_name", "value"))
    most_frequent = F.min(when(not_null, struct((-count).alias("negated"), value)))
    return (
        unpivot_to_cells(raw, columns, keep=[load_col])
        .groupBy(load_col, "column_name", blank_to_null(value).alias("value"))
        .count()
        .withColumn("_is_new", not_null & (first_load == col(load_col)))
        .groupBy(load_col, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            (null_to_zero(F.sum(when(~not_null, count))) / F.sum(count)).alias(
                "null_share"
            ),
            F.count(value).alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            null_to_zero(-most_frequent["negated"]).alias("top_count"),
            count_if("_is_new").alias("new_values"),
        )
    )


def _narrowest_type(value: Column) -> Column:
    """Return an aggregate giving the narrowest type that fits all non-empty values in a group."""
    # Timestamps and numbers start with a space, a sign or a digit, which all sort before ":".
    type_mask = (
        when(value >= ":", 0)
        .when(
            value.rlike(NUMBER_PATTERN),
            when(value.contains("."), _DECIMAL).otherwise(_WHOLE),
        )
        .when(parse_time(value).isNotNull(), _TIME)
        .when(value != "", 0)
    )
    common_mask = bit_and(type_mask)
    return (
        when(common_mask == _WHOLE, "bigint")
        .when(common_mask == _DECIMAL, "double")
        .when(common_mask == _TIME, "timestamp")
        .otherwise("string")
    )
