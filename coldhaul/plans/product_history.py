"""SCD Type 2 product dimension, built from full extracts of the product catalogue."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldhaul.operators.history import (
    accepted_snapshots,
    dedup_snapshots_by_key,
    compute_scd2_changes,
)
from coldhaul.schemas import PRODUCTS
from coldhaul.sources.versioned import UPSERT, VersionedTable

log = logging.getLogger(__name__)

# When a product has conflicting rows in one extract, keep the row that sorts highest by these columns.
PRECEDENCE_COLUMNS = ("precio", "categoria", "tipo_entrega")


def update_product_history(extracts: DataFrame, history: VersionedTable) -> list[date]:
    """Apply the extracts (`carga`) that pass the quality gate and are newer than the stored history.

    Changed or deleted rows are expired and new versions inserted, in a single commit for all
    extracts. Unchanged rows are not rewritten. Returns the applied load dates.
    """
    applied_labels = [
        version.label for version in history.versions() if version.kind == UPSERT
    ]
    if applied_labels:
        extracts = extracts.filter(
            col("carga") > date.fromisoformat(max(applied_labels))
        )
    snapshots = dedup_snapshots_by_key(
        accepted_snapshots(extracts, PRODUCTS), PRODUCTS.key, PRECEDENCE_COLUMNS
    )
    current_df = history.read().filter("is_current") if history.exists() else None
    changes = compute_scd2_changes(snapshots, PRODUCTS.key, current_df).select(
        PRODUCTS.key, "valid_from", "valid_to", "is_current", *PRODUCTS.columns[1:]
    )
    if snapshots.dates:
        history.upsert(
            {snapshots.dates[-1].isoformat(): changes}, [PRODUCTS.key, "valid_from"]
        )
    elif current_df is None:
        history.replace({"empty": changes})
    log.info("product history: applied %d extracts", len(snapshots.dates))
    return snapshots.dates
