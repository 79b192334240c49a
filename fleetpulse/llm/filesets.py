"""Sets of files that Spark tasks write themselves, for formats that Spark has no writer for.

Each task attempt writes under names of its own in a staging folder and reports its files as rows.
The rows of the attempts that succeeded are stored as the manifest; only then do files get their
final names. A lost executor or a repeated task leaves unlisted files in the staging folder, which is
removed at the end. Readers take the list of files from the manifest, never from the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MANIFEST = "_manifest"
_STAGING = "_staging"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, and the path inside it. Works for local paths, ``file:``,
    ``hdfs:``, ``s3:``, ``s3a:`` and ``gs:``."""
    uri = uri.replace("s3a://", "s3://", 1)
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


class Staged(NamedTuple):
    """A file being written: its stream, and its name in the staging folder."""

    stream: pa.NativeFile
    name: str


def open_staged(folder: str) -> Staged:
    store, path = file_system(folder)
    name = uuid.uuid4().hex
    store.create_dir(f"{path}/{_STAGING}", recursive=True)
    return Staged(store.open_output_stream(f"{path}/{_STAGING}/{name}", compression=None), name)


def open_published(folder: str, name: str) -> pa.NativeFile:
    store, path = file_system(folder)
    return store.open_input_stream(f"{path}/{name}", compression=None)


def publish(files: DataFrame, folder: str, suffix: str) -> DataFrame:
    """Run the writing tasks and give their files final names in order.

    ``files`` has a row for each file with at least ``part`` and ``number`` (its order) and
    ``staged`` (its staging name). Returns the stored manifest: the same rows with ``file``, the
    final name. Running a rename again does no harm.
    """
    spark = files.sparkSession
    reported = f"{folder}/{_STAGING}/_reported"
    files.write.parquet(reported)
    place = F.row_number().over(Window.orderBy("part", "number")) - 1
    named = spark.read.schema(files.schema).parquet(reported).withColumn(
        "file", F.concat(F.lit("part-"), F.lpad(place.cast("string"), 6, "0"), F.lit(suffix))
    )
    named.write.parquet(f"{folder}/{MANIFEST}")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            for old, new in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if store.get_file_info(f"{path}/{new}").type == fs.FileType.NotFound:
                    store.move(f"{path}/{_STAGING}/{old}", f"{path}/{new}")
            yield batch

    manifest = read_manifest(spark, folder, named)
    manifest.select("staged", "file").repartition(_tasks(spark)).mapInArrow(rename, "staged string, file string").count()
    store, path = file_system(folder)
    store.delete_dir(f"{path}/{_STAGING}")
    return manifest


def read_manifest(spark: SparkSession, folder: str, like: DataFrame | None = None) -> DataFrame:
    reader = spark.read if like is None else spark.read.schema(like.schema)
    return reader.parquet(f"{folder}/{MANIFEST}")


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dealt(manifest: DataFrame) -> DataFrame:
    """Spread the listed files over tasks."""
    return manifest.repartition(_tasks(manifest.sparkSession))
