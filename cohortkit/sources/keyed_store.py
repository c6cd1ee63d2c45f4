"""A table kept unique by key, stored as immutable Parquet versions.

Plain Parquet has no ``MERGE INTO``, and overwriting the folder a job is
reading from would destroy its own input. So every change writes a complete
new table into a folder of its own, and then publishes it under the next
version number::

    <root>/data/<random name>/part-*.parquet
    <root>/versions/00000001, 00000002, ...   each names its data folder

A version file appears complete or not at all, and only if its number is
still free. Of two writers that merged into the same version, one publishes
and the other merges again into what the first wrote, so no change is lost. A
writer that dies leaves an unpublished folder that nobody reads or waits for.
Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources import files


class KeyedStore:
    """Versioned Parquet table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Published version numbers, oldest first."""
        return sorted(int(name) for name in files.child_names(self.spark, f"{self.root}/versions") if name.isdigit())

    def latest_version(self) -> int | None:
        return max(self.versions(), default=None)

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the newest one; None for an empty store."""
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        folder = files.read_text(self.spark, f"{self.root}/versions/{version:08d}")
        return self.spark.read.parquet(f"{self.root}/data/{folder}")

    def update(self, merge: Callable[[DataFrame | None], DataFrame]) -> int:
        """Publish ``merge(newest version)`` as the next version and return its number.

        ``merge`` gets None for an empty store. It runs again whenever another
        writer published in the meantime.
        """
        while True:
            newest = self.latest_version()
            folder = uuid.uuid4().hex
            merge(None if newest is None else self.read(newest)).write.parquet(f"{self.root}/data/{folder}")
            version = (newest or 0) + 1
            if files.publish_text(self.spark, f"{self.root}/versions/{version:08d}", folder):
                return version

    def commit(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version, whatever the version before it holds."""
        return self.update(lambda _: df)

    def create(self, df: DataFrame) -> None:
        """Publish ``df`` as version 1, unless the store has one already."""
        if self.latest_version() is None:
            self.update(lambda current: df if current is None else current)
