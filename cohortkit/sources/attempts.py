"""Tables written by steps that may run more than once.

Each run of a step writes into a fresh folder, ``<root>/step=<name>/attempt=...``,
so a retry never meets its own half-written output. Readers take one finished
attempt per step, which makes repeated runs of a step count once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import files


def write_attempt(df: DataFrame, root: str, step: str) -> DataFrame:
    """Write ``df`` as a new attempt of ``step`` and return it as read back."""
    path = f"{root}/step={step}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_batch(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a step named for its rows.

    Batches with different rows are steps of their own, so readers get them
    all. A batch that is written again counts once.
    """
    rows = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    count, total = df.agg(F.count(F.lit(1)), F.coalesce(rows, F.lit(0))).first()
    return write_attempt(df, root, f"rows-{count}-{int(total) % (1 << 64):016x}")


def finished_steps(spark: SparkSession, root: str, step: str = "*") -> list[str]:
    """One finished attempt's folder for each step that has any."""
    by_step: dict[str, str] = {}
    for folder in sorted(files.committed_folders(spark, f"{root}/step={step}/attempt=*")):
        by_step.setdefault(folder.rsplit("/", 1)[0], folder)
    return list(by_step.values())


def read_attempts(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The rows of all steps under ``root``, each step's once; empty with ``schema`` if there are none."""
    folders = finished_steps(spark, root)
    if not folders and schema:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*folders)


def once(spark: SparkSession, root: str, step: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a finished earlier run of ``step``, or else ``build()`` written as a new attempt."""
    done = finished_steps(spark, root, step)
    return spark.read.parquet(done[0]) if done else write_attempt(build(), root, step)
