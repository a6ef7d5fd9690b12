"""Layer paths for the sales data lake, and its catalog of discovered schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from coldhaul.schemas import LOGISTICS_TABLES
from coldhaul.sources.versioned import VersionedTable

CATALOG_COLUMNS = ("tabla", "position", "column_name", "data_type")
CATALOG_DDL = "tabla string, position int, column_name string, data_type string"


@dataclass(frozen=True)
class Lake:
    """Paths to raw CSV (Bronze), cleaned tables (Silver), the star schema (Gold) and the catalog.

    If `catalog` is unset, refreshes skip schema discovery. If `quarantine` is set, rows that
    violate a quality rule are written there instead of failing the refresh.
    """

    bronze: str
    silver: str
    gold: str
    catalog: str | None = None
    quarantine: str | None = None

    @classmethod
    def under(cls, root: str) -> "Lake":
        return cls(
            *(f"{root}/{layer}" for layer in ("bronze", "silver", "gold", "catalog"))
        )


def table_path(layer: str, table: str) -> str:
    """Return a table's path. Reject an unset layer, which would resolve to the file system root."""
    if not layer:
        raise ValueError(f"no layer location was given for table {table}")
    if not table.strip(".") or "/" in table:
        raise ValueError(f"table name {table!r} would not name a folder of its own")
    domain = (
        "logistics" if any(spec.name == table for spec in LOGISTICS_TABLES) else "sales"
    )
    return f"{layer.rstrip('/')}/{domain}/{table}"


def upsert_catalog_schemas(catalog: VersionedTable, columns: DataFrame) -> None:
    """Replace the catalog entries for the tables in `columns`, leaving other tables unchanged."""
    entries = columns.select(*CATALOG_COLUMNS)
    if catalog.exists():
        entries = (
            catalog.read().join(entries, "tabla", "left_anti").unionByName(entries)
        )
    catalog.replace({"discovery": entries})
