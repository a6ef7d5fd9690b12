"""Access to a directory with one Parquet table per source feed, named `<table>.parquet`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldhaul import schemas
from coldhaul.operators.cleaning import apply_types, clean_rows
from coldhaul.operators.star import build_order_star
from coldhaul.schemas import (
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    PRODUCTS,
    TELEMETRY,
    TableSpec,
)
from coldhaul.session import map_concurrently
from coldhaul.sources.csv_files import write_csv
from coldhaul.sources.scratch import scratch_folder
from coldhaul.sources.streams import replay_as_stream, read_parquet_stream
from coldhaul.sources.versioned import VersionedTable
from coldhaul.streaming.runner import StreamRun

ORDER_LOADS = "pedidos_lotes"
PRODUCT_LOADS = "catalogo_cargas"
UPLOADS = "archivos"
ENVELOPES = "sobres"
ADDRESSES = "direcciones"
DEPOTS = "bases"

# Spark can't split a Parquet row group across tasks. If the uploads or envelopes have too few row
# groups to use all cores, set this session config to repartition them before decoding.
DECODE_TASKS_SETTING = "spark.coldhaul.decodeTasks"

# Sales extracts come from CSV, so all their columns are strings; the logistics feeds are typed.
TABLE_SCHEMAS = {
    **{spec.name: spec.text_ddl for spec in schemas.SALES_TABLES},
    **{spec.name: spec.ddl for spec in (DELIVERIES, TELEMETRY)},
    ORDER_LOADS: schemas.ORDER_LOADS_DDL,
    PRODUCT_LOADS: schemas.PRODUCT_LOADS_DDL,
    UPLOADS: schemas.UPLOADS_DDL,
    ENVELOPES: schemas.ENVELOPES_DDL,
    ADDRESSES: schemas.ADDRESSES_DDL,
    DEPOTS: schemas.DEPOTS_DDL,
}


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def raw(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self._path(table_name)
        )

    def wide(self, table_name: str) -> DataFrame:
        """Read a raw table for expensive per-row work, repartitioned per `DECODE_TASKS_SETTING`."""
        return self._dealt_out(self.raw(table_name))

    def raw_tables(self, specs: Sequence[TableSpec]) -> dict[TableSpec, DataFrame]:
        return {spec: self.raw(spec.name) for spec in specs}

    def stream(self, table_name: str) -> DataFrame:
        """Read the table's files in place as a stream."""
        return read_parquet_stream(
            self.spark, self._path(table_name), TABLE_SCHEMAS[table_name]
        )

    def envelope_stream(self) -> DataFrame:
        return self._dealt_out(self.stream(ENVELOPES))

    def envelope_replay(self) -> DataFrame:
        """Replay the envelopes as a stream in arrival order, which may differ from file order."""
        return replay_as_stream(
            self.raw(ENVELOPES), "recibido", scratch_folder(self.spark, "replay")
        )

    def typed(self, spec: TableSpec) -> DataFrame:
        """Read and cast a sales table without deduplicating, for work unaffected by duplicates."""
        return apply_types(self.raw(spec.name), spec)

    def clean(self, spec: TableSpec) -> DataFrame:
        """Read a sales table, typed and deduplicated as in Silver."""
        return clean_rows(self.raw(spec.name), spec)

    def star(self) -> DataFrame:
        return build_order_star(
            self.clean(ORDERS), self.typed(CUSTOMERS), self.typed(PRODUCTS)
        )

    def deliveries(self) -> DataFrame:
        return self.raw(DELIVERIES.name)

    def telemetry(self) -> DataFrame:
        return self.raw(TELEMETRY.name)

    def export_csv(self, paths: Mapping[str, str]) -> None:
        """Export tables in the source systems' CSV format, including any undeclared columns."""

        def export_table(table_name: str) -> None:
            write_csv(
                self.spark.read.parquet(self._path(table_name)), paths[table_name]
            )

        map_concurrently(self.spark, export_table, paths)

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        num_partitions = int(self.spark.conf.get(DECODE_TASKS_SETTING, "0"))
        return df.repartition(num_partitions) if num_partitions else df

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"


def scratch_table(spark: SparkSession, purpose: str) -> VersionedTable:
    return VersionedTable(spark, scratch_folder(spark, purpose))


def scratch_run(spark: SparkSession) -> StreamRun:
    """Create a stream run with a new checkpoint that stops after processing all available data."""
    return StreamRun(scratch_folder(spark, "checkpoint"))
