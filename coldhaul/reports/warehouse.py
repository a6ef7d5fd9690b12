"""Reports that query a loaded warehouse by catalog table name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, replace

from coldhaul.functions.values import null_to_zero
from coldhaul.operators.cleaning import union_all
from coldhaul.operators.profiling import summarize_columns
from coldhaul.operators.quality import dq_foreign_key
from coldhaul.plans.warehouse import FOREIGN_KEY, PRIMARY_KEY
from coldhaul.schemas import GOLD_TABLES, TIME, TableSpec
from coldhaul.session import map_concurrently

WEEKLY_DEMAND_SQL = """
SELECT tipo_cliente, tipo_entrega, dia_semana,
       count(*) AS orders, sum(monto) AS revenue, count(DISTINCT id_cliente) AS customers
FROM IDENTIFIER(:warehouse || '.fact_pedidos')
JOIN IDENTIFIER(:warehouse || '.dim_cliente') USING (id_cliente)
JOIN IDENTIFIER(:warehouse || '.dim_producto') USING (id_producto)
JOIN IDENTIFIER(:warehouse || '.dim_tiempo') USING (fecha)
GROUP BY ALL
"""


def manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """List each warehouse column with its catalog type and profiling counts."""

    def describe_table(spec: TableSpec) -> DataFrame:
        table = f"{warehouse}.{spec.name}"
        declared_types = spark.sql(f"DESCRIBE TABLE {table}").select(
            lit(spec.name).alias("tabla"),
            col("col_name").alias("column_name"),
            replace("data_type", lit(TIME), lit("timestamp")).alias("declared_type"),
        )
        return summarize_columns(spark.table(table)).join(declared_types, "column_name")

    count_cols = ("row_count", "filled", "distinct_values")
    profiles = union_all(map_concurrently(spark, describe_table, GOLD_TABLES))
    return profiles.select(
        "tabla", "column_name", "position", "declared_type", *count_cols
    )


def key_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the values and rows that violate each key the catalog records but can't enforce.

    Nulls and duplicates violate a primary key. Orphaned values violate a foreign key.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        table = f"{warehouse}.{spec.name}"
        df, summaries = spark.table(table), []
        for name, value in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
            key_kind, _, column = name.partition(".")
            if key_kind == PRIMARY_KEY:
                violations = (
                    df.groupBy(value).count().filter(isnull(value) | (col("count") > 1))
                )
                summaries.append(
                    _summarize_key_violations(violations, spec.name, value, key_kind)
                )
            elif key_kind == FOREIGN_KEY:
                violations = dq_foreign_key(
                    df, spark.table(f"{warehouse}.{value}"), column
                )
                summaries.append(
                    _summarize_key_violations(violations, spec.name, column, key_kind)
                )
        return union_all(summaries)

    return union_all(map_concurrently(spark, audit_table, GOLD_TABLES))


def weekly_demand(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate orders, revenue and customers by customer type, delivery type and weekday."""
    return spark.sql(WEEKLY_DEMAND_SQL, {"warehouse": warehouse})


def _summarize_key_violations(
    violations: DataFrame, table: str, column: str, key_kind: str
) -> DataFrame:
    return violations.toDF("value", "rows").select(
        lit(table).alias("tabla"),
        lit(column).alias("column_name"),
        lit(key_kind).alias("key_kind"),
        count("*").alias("bad_values"),
        null_to_zero(F.sum("rows")).alias("bad_rows"),
    )
