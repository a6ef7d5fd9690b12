"""Bulk-publish archived telemetry as messages for backfill or replay."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, monotonically_increasing_id

from coldhaul.functions.payload import encode_payload, to_base64
from coldhaul.functions.values import blank_to_null, finite_or_null
from coldhaul.operators.cleaning import apply_types
from coldhaul.operators.messages import MEASURES
from coldhaul.operators.timeline import number_in_time
from coldhaul.schemas import TELEMETRY
from coldhaul.session import get_observed_metrics
from coldhaul.sources import folders
from coldhaul.sources.csv_files import CsvText, csv_columns, consume_csv_records

log = logging.getLogger(__name__)


def publish_telemetry(
    telemetry: DataFrame,
    target: str,
    publication_id: str,
    base64: bool = False,
    by_time: bool = True,
) -> None:
    """Write one (`key`, `seq`, `value`) message per reading to a streaming source directory.

    The key is the vehicle, and `seq` numbers its readings from 1 in event-time order. If consumers
    don't need ordering, set `by_time=False` to avoid a shuffle: `seq` then increases monotonically
    in source order, with gaps.

    Readings without a vehicle are skipped and their count is logged. Messages are written to a
    staging directory hidden from consumers, then moved into place. A retry moves only the
    remaining staged files, so no message is published twice.
    """
    if not re.fullmatch(r"[\w-]+", publication_id):
        raise ValueError(
            f"publication {publication_id!r} may hold only letters, digits, '_' and '-'"
        )
    spark = telemetry.sparkSession
    staging_dir = f"{target}/_staged/{publication_id}"
    output_dir = f"{target}/publication={publication_id}"
    if completed_attempts := folders.entry_names(spark, f"{staging_dir}/complete"):
        attempt_id = completed_attempts[0]
        log.info("%s: already written", publication_id)
    elif folders.has_data(spark, output_dir):
        log.info(
            "%s: already published, and its staging folder cleared", publication_id
        )
        return
    else:
        attempt_id = uuid.uuid4().hex
        if skipped_count := _write_messages(
            telemetry, f"{staging_dir}/{attempt_id}", base64, by_time
        ):
            log.warning(
                "%s: skipped %d readings without a vehicle",
                publication_id,
                skipped_count,
            )
        folders.create_marker(spark, f"{staging_dir}/complete/{attempt_id}")

    for filename in folders.entry_names(spark, f"{staging_dir}/{attempt_id}"):
        if filename.endswith(".parquet"):
            folders.move(
                spark,
                f"{staging_dir}/{attempt_id}/{filename}",
                f"{output_dir}/{filename}",
            )


def publish_csv(
    spark: SparkSession,
    source: str,
    target: str,
    publication_id: str,
    base64: bool = False,
    by_time: bool = True,
) -> bool:
    """Publish telemetry CSV files. Log an error and return False if the source is missing.

    Invalid values never fail the job: unparseable timestamps and measures are published as empty.
    """

    def publish_records(csv_text: CsvText) -> None:
        readings = apply_types(csv_columns(csv_text), TELEMETRY).select(
            *TELEMETRY.columns
        )
        publish_telemetry(readings, target, publication_id, base64, by_time)

    if not consume_csv_records(spark, source, publish_records):
        log.error("%s: no telemetry at %s, nothing published", publication_id, source)
        return False
    return True


def restore_types(df: DataFrame) -> DataFrame:
    """Cast published telemetry columns from strings back to their declared types."""
    return df.withColumns(
        {
            field.name: blank_to_null(col(field.name)).try_cast(field.kind)
            for field in TELEMETRY.fields
            if field.name in df.columns
        }
    )


def _write_messages(
    telemetry: DataFrame, path: str, base64: bool, by_time: bool
) -> int:
    """Write messages as Parquet and return the number of readings skipped for a missing vehicle."""
    sanitized_cols = {name: finite_or_null(col(name)) for name in MEASURES}
    sanitized_cols |= {
        name: blank_to_null(col(name)) for name in ("vehiculo", "evento")
    }
    readings = telemetry.withColumns(sanitized_cols)
    if by_time:
        readings = number_in_time(readings, ["vehiculo"], TELEMETRY.columns[1:], "seq")
    else:
        readings = readings.withColumn("seq", monotonically_increasing_id() + 1)

    observation = Observation()
    payload = encode_payload(TELEMETRY.fields)
    (
        readings.observe(observation, count_if(isnull("vehiculo")).alias("skipped"))
        .filter("vehiculo IS NOT NULL")
        .select("vehiculo", "seq", to_base64(payload) if base64 else payload)
        .toDF("key", "seq", "value")
        .write.parquet(path)
    )
    return get_observed_metrics(observation).get("skipped", 0)
