"""File-system helpers through the Hadoop API the session is configured with, so the same code
works on local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file, or a folder's list of files, last changed (0 if it does not exist)."""
    p, fs = _fs(spark, path)
    return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else 0


def make_folder(spark: SparkSession, path: str) -> bool:
    """Create ``path`` (and parents) if absent; return whether it was created."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        return False
    return bool(fs.mkdirs(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (staged batches only)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly below ``folder``; none if it does not exist."""
    p, fs = _fs(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file aside and give it its name in one step. Return False, and leave the file that is
    there, if the name is taken."""
    p, fs = _fs(spark, path)
    aside = p.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(aside, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(p) and fs.rename(aside, p):
        return True
    fs.delete(aside, False)
    return False
