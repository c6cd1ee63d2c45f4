"""The few file-system operations the jobs need, through Hadoop's FileSystem API.

Spark reads and writes tables itself; these cover what it has no DataFrame
call for: checking that a folder exists, listing finished folders, moving one
finished file into place, and small text files. They go through the session's
Hadoop configuration, so they work on any URI Spark can write to (HDFS,
object stores, local disks).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; empty when ``path`` is missing."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """Contents of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing an earlier one."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the small file ``path`` complete and at once; False if it exists already.

    The text is written beside it first. A local disk then links it into
    place, other file systems rename it, and both refuse a name that is taken.
    """
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, draft, text)
    fs, source = _fs(spark, draft)
    _, target = _fs(spark, path)
    if fs.getUri().getScheme() == "file":
        try:
            os.link(source.toUri().getPath(), target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(source, False)
    if not fs.exists(target) and fs.rename(source, target):
        return True
    fs.delete(source, False)
    return False


def committed_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching the glob ``pattern`` whose write completed (they hold ``_SUCCESS``)."""
    fs, p = _fs(spark, f"{pattern.rstrip('/')}/_SUCCESS")
    return [s.getPath().getParent().toString() for s in (fs.globStatus(p) or [])]


def files_named(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Paths of the files in ``folder`` whose names start with ``prefix``."""
    fs, p = _fs(spark, folder)
    return [s.getPath().toString() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, refusing to replace an existing file."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst):
        raise FileExistsError(f"{target} already exists")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")


def gather(spark: SparkSession, folders: str, target: str) -> None:
    """Move the data files of all folders matching the glob ``folders`` into the one folder ``target``.

    Streams list one folder in a single call, but many folders in jobs with a
    task for each. A file's new name begins with the value in its folder's name.
    """
    make_folder(spark, target)
    fs, pattern = _fs(spark, f"{folders}/part-*")
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for status in fs.globStatus(pattern) or []:
        source = status.getPath()
        *_, folder, name = source.toString().split("/")
        move_to = f"{target}/{folder.rsplit('=', 1)[-1]}-{name}"
        if not fs.rename(source, new_path(move_to)):
            raise RuntimeError(f"could not move {source} to {move_to}")


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run (never one it was given)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
