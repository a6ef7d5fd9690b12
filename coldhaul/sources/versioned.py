"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Here each change is
a regular Spark write to a new directory, which becomes visible only once an empty marker of the
same name exists in `_commits`. Nothing is ever deleted, so earlier versions stay readable. A table
supports only one writer at a time.

Each table instance caches its listing of commit markers. A writer records each version number in
`_numbers` before committing, so one existence check for the next number detects a stale cache.
"""

import re
import uuid
from collections.abc import Mapping, Sequence, Set
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from coldhaul.session import map_concurrently
from coldhaul.sources import folders

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

# Optional tombstone column for upserts: a true value deletes the row's key from the table.
DELETED = "_deleted"
# Version number of each upserted row. The column's metadata lists the key columns.
_VERSION = "_version"

# Upserts since the last full snapshot are merged on read, so compact after this many.
COMPACT_AFTER = 32


class Version(NamedTuple):
    """A committed change. Its label identifies the input, such as a load date or a batch."""

    number: int
    kind: str
    label: str
    folder: str


class VersionedTable:
    """A versioned table. Writes take a mapping of label to DataFrame and commit in mapping order.

    An append or upsert whose label is already committed is skipped, so retries are idempotent
    for a job that derives its labels from its input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._history: list[Version] | None = None
        self._labels: set[str] = set()
        self._kinds: set[str] = set()

    def versions(self) -> Sequence[Version]:
        """Return the committed versions, oldest first, numbered from 0."""
        if self._history is None or folders.exists(
            self.spark, self._number(len(self._history))
        ):
            marker_names = folders.entry_names(self.spark, f"{self.path}/_commits")
            self._history = []
            for name in marker_names:
                number, kind, label, _ = name.split(".")
                self._remember(Version(int(number), kind, label, f"{self.path}/{name}"))
        return self._history

    def exists(self) -> bool:
        return bool(self.versions())

    def labels(self) -> Set[str]:
        self.versions()
        return self._labels

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot as of the given version."""
        history = [v for v in self.versions() if version is None or v.number <= version]
        if not history or version not in (None, history[-1].number):
            requested = "committed version" if version is None else f"version {version}"
            raise LookupError(f"{self.path} has no {requested}")
        base_versions, upsert_versions = _get_active_versions(history)
        if not upsert_versions:
            return self._scan(base_versions)

        changes_df = self._scan(upsert_versions)
        key = changes_df.schema[_VERSION].metadata["key"]
        latest_df = changes_df
        if len(upsert_versions) > 1:
            row_number = F.row_number().over(
                Window.partitionBy(*key).orderBy(desc(_VERSION))
            )
            latest_df = (
                changes_df.withColumn("_age", row_number)
                .filter("_age = 1")
                .drop("_age")
            )
        if not base_versions:
            return _drop_deleted_rows(latest_df)
        base_df = self._scan(base_versions)
        join_condition = [base_df[name].eqNullSafe(changes_df[name]) for name in key]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            _drop_deleted_rows(latest_df)
        )

    def read_written(self, versions: Sequence[Version]) -> DataFrame:
        """Read the rows written by the given versions, including rows superseded since."""
        df = self._scan(versions)
        return _drop_deleted_rows(df) if versions[-1].kind == UPSERT else df

    def replace(self, snapshots: Mapping[str, DataFrame]) -> list[Version]:
        """Commit each DataFrame in order as a full snapshot that replaces the table's contents."""
        return self._commit(REPLACE, snapshots)

    def append(self, batches: Mapping[str, DataFrame]) -> list[Version]:
        """Append each DataFrame's rows."""
        return self._commit(APPEND, batches)

    def upsert(
        self, changes: Mapping[str, DataFrame], key: Sequence[str]
    ) -> list[Version]:
        """Upsert each DataFrame, which must have one row per key.

        A row replaces all existing rows with the same key, using null-safe equality. Only changed
        rows are written, so the cost scales with the size of the change rather than the table.
        """
        committed = self._commit(UPSERT, changes, key)
        if len(_get_active_versions(self.versions())[1]) >= COMPACT_AFTER:
            self.compact()
        return committed

    def compact(self) -> None:
        """Rewrite the current snapshot as one version, so that readers scan a single directory."""
        self.replace({"compaction": self.read()})

    def stage(
        self, kind: str, dfs_by_label: Mapping[str, DataFrame], key: Sequence[str] = ()
    ) -> list[Version]:
        """Write the next versions concurrently. They are not visible until `mark` commits them."""
        next_number = len(self.versions())
        if kind == APPEND and UPSERT in self._kinds:
            raise ValueError(
                f"{self.path} is kept by upserts, so an append could repeat a key"
            )
        pending = [
            label
            for label in dfs_by_label
            if kind == REPLACE or label not in self._labels
        ]
        staged = [
            self._name(number, kind, label)
            for number, label in enumerate(pending, next_number)
        ]
        map_concurrently(
            self.spark, lambda v: self._write(v, dfs_by_label[v.label], key), staged
        )
        return staged

    def mark(self, staged: list[Version]) -> list[Version]:
        """Commit staged versions, in order."""
        for version in staged:
            if not folders.exists(self.spark, self._number(version.number)):
                folders.create_marker(self.spark, self._number(version.number))
            name = version.folder.rpartition("/")[2]
            folders.create_marker(self.spark, f"{self.path}/_commits/{name}")
            self._remember(version)
        return staged

    def _commit(
        self, kind: str, dfs_by_label: Mapping[str, DataFrame], key: Sequence[str] = ()
    ) -> list[Version]:
        return self.mark(self.stage(kind, dfs_by_label, key))

    def _remember(self, version: Version) -> None:
        self._history.append(version)
        self._labels.add(version.label)
        self._kinds.add(version.kind)

    def _number(self, number: int) -> str:
        return f"{self.path}/_numbers/{number}"

    def _name(self, number: int, kind: str, label: str) -> Version:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"label {label!r} may hold only letters, digits, '_' and '-'"
            )
        attempt_id = uuid.uuid4().hex[:8]
        return Version(
            number, kind, label, f"{self.path}/{number:08d}.{kind}.{label}.{attempt_id}"
        )

    def _write(self, version: Version, df: DataFrame, key: Sequence[str]) -> None:
        if version.kind == UPSERT:
            if DELETED not in df.columns:
                df = df.withColumn(DELETED, lit(False))
            version_col = lit(version.number).alias(
                _VERSION, metadata={"key": list(key)}
            )
            df = df.select("*", version_col)
        df.write.parquet(version.folder)
        self._schemas[version.folder] = df.schema

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        latest_folder = versions[-1].folder
        schema = (
            self._schemas.get(latest_folder)
            or self.spark.read.parquet(latest_folder).schema
        )
        return self.spark.read.schema(schema).parquet(
            *(version.folder for version in versions)
        )


def _get_active_versions(
    history: Sequence[Version],
) -> tuple[list[Version], list[Version]]:
    """Return the versions from the last replace onwards, split into base versions and upserts."""
    replace_indices = [
        index for index, version in enumerate(history) if version.kind == REPLACE
    ]
    active = history[max(replace_indices, default=0) :]
    return [v for v in active if v.kind != UPSERT], [
        v for v in active if v.kind == UPSERT
    ]


def _drop_deleted_rows(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(~col(DELETED)).drop(DELETED, _VERSION)
