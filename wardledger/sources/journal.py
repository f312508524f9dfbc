"""A durable commit log that tracks a job's completed work."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from wardledger.sources.folders import SharedPath, child


@dataclass(frozen=True)
class Journal:
    """A single-writer log of numbered, immutable JSON entries under ``<folder>/_journal``."""

    spark: SparkSession
    folder: str

    def count(self) -> int:
        """Count entries by exponential search, since listing a streaming job's journal is slow."""

        def is_missing(index: int) -> bool:
            return not self._entry(index).exists()

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, lo=upper_bound // 2, key=is_missing
        )

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        count = self.count()
        return json.loads(self._entry(count - 1).read_text()) if count else {}

    def append(self, **entry: Any) -> None:
        self._entry(self.count()).create_text(json.dumps(entry))

    def _entry(self, index: int) -> SharedPath:
        return SharedPath(
            self.spark, child(self.folder, "_journal", f"{index:08d}.json")
        )


class NotPublishedError(FileNotFoundError):
    """Raised when an output is missing or only partially written."""


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as incomplete while its tables are overwritten, and complete on success."""
    journal = Journal(spark, folder)
    journal.append(complete=False)
    yield
    journal.append(complete=True)


def require_published(
    spark: SparkSession, folder: str, if_journalled: bool = False
) -> None:
    """Raise unless ``folder`` is published. ``if_journalled`` allows a missing publish status."""
    if not Journal(spark, folder).latest().get("complete", if_journalled):
        raise NotPublishedError(f"{folder} is missing or only partly written")
