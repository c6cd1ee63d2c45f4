"""A table kept unique by key in buckets, so that a change rewrites only its own.

Keys are dealt into buckets by a hash. A version is a small file that names
the data folder of each bucket::

    <root>/data/<random name>/bucket=<number>/part-*.parquet
    <root>/versions/00000001, 00000002, ...   each lists its buckets' folders

A change writes the buckets that its keys fall into and leaves the others
where they are. It is published under the next version number, which only one
writer can take. A writer that comes second keeps what it wrote if the first
one changed other buckets, and merges again if not, so no change is lost.
Nothing is deleted, and every version stays readable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import files

BUCKETS = 64


class BucketedStore:
    """Versioned Parquet table under ``root``, unique by the column ``key``.

    The number of buckets is fixed when the store is made. Choose it so that
    one bucket is a good amount of work for one task.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        newest = self.latest_version()
        self.buckets = buckets if newest is None else self._version(newest)["buckets"]

    def latest_version(self) -> int | None:
        names = files.child_names(self.spark, f"{self.root}/versions")
        return max((int(name) for name in names if name.isdigit()), default=None)

    def _version(self, number: int) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.root}/versions/{number:08d}"))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Data folder of each bucket that has rows, in the given version or the newest one."""
        version = self.latest_version() if version is None else version
        return {} if version is None else {int(b): f for b, f in self._version(version)["folders"].items()}

    def read(self, version: int | None = None, buckets: Collection[int] | None = None) -> DataFrame | None:
        """The rows of a version, all or those of some buckets; None if there are none."""
        folders = self.folders(version)
        paths = [f"{self.root}/data/{f}/bucket={b}" for b, f in folders.items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def upsert(self, changes: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Publish the next version, in which ``merge(stored rows, changes)`` replaces the buckets of ``changes``.

        ``merge`` gets the stored rows of these buckets, or None, and returns
        all rows they shall have. It must be repeatable and keep to the keys
        it was given. Returns the version number.
        """
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")
        touched = {row[0] for row in changes.select(bucket).distinct().collect()}
        merged_with: dict[int, str] | None = None
        while True:
            newest = self.latest_version()
            folders = self.folders(newest)
            own = {b: f for b, f in folders.items() if b in touched}
            if own != merged_with:
                merged_with, folder = own, uuid.uuid4().hex
                stored = self.read(newest, touched) if own else None
                rows = merge(stored, changes).withColumn("bucket", bucket)
                rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/data/{folder}")
                names = files.child_names(self.spark, f"{self.root}/data/{folder}")
                written = {int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")}
                if not written <= touched:
                    raise ValueError(f"merged rows have keys outside of the changed buckets: {sorted(written - touched)}")
            kept = {b: f for b, f in folders.items() if b not in touched}
            text = json.dumps({"buckets": self.buckets, "folders": kept | dict.fromkeys(sorted(written), folder)})
            version = (newest or 0) + 1
            if files.publish_text(self.spark, f"{self.root}/versions/{version:08d}", text):
                return version
