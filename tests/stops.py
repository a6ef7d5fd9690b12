"""Fault injection helpers that crash a job at the points where recovery is hardest."""

from datetime import date
from coldhaul.sources.versioned import VersionedTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingTable(VersionedTable):
    """A table that raises SimulatedCrash immediately after committing the given version."""

    def __init__(self, table: VersionedTable, after_version: int):
        super().__init__(table.spark, table.path)
        self.after_version = after_version

    def _commit(self, *args):
        committed = super()._commit(*args)
        if self.after_version in (version.number for version in committed):
            raise SimulatedCrash(self.path)
        return committed
