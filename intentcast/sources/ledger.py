"""Track which delivered files have been ingested into a table.

A delivery is identified by its base name and content fingerprint. A copy of a file from another
directory is therefore skipped, while a modified file with the same name is a new delivery. Files
whose path, size and modification time are already recorded are skipped without being opened.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession

from intentcast.sources.folders import VersionedFolder


class LoadLedger:
    """Ingestion state: current `fingerprints` by base name and `stamps` of all files read."""

    def __init__(self, spark: SparkSession, work_dir: str, table_name: str) -> None:
        self._folder = VersionedFolder(spark, f"{work_dir}/deliveries/{table_name}")
        state = json.loads(self._folder.newest()[1]) if self._folder.finished() else {}
        self.fingerprints: dict[str, str] = state.get("fingerprints", {})
        self.stamps: set[str] = set(state.get("stamps", []))

    def record(
        self, fingerprints: Mapping[str, str], stamps: Iterable[str] = ()
    ) -> None:
        """Mark deliveries as ingested. A load interrupted before this is redone on the next run."""
        updated = self.fingerprints | fingerprints, self.stamps.union(stamps)
        if updated != (self.fingerprints, self.stamps):
            self.fingerprints, self.stamps = updated
            state = {"fingerprints": self.fingerprints, "stamps": sorted(self.stamps)}
            self._folder.finish(self._folder.begin(), "ledger", json.dumps(state))
