"""Partitioned Parquet tables whose changes appear all at once.

New contents of some partitions are written to a fresh version folder, which no reader looks at. A small
manifest then names the folder of every partition of the table; giving it its final name is the one step
that publishes the change. Readers follow the newest manifest, so they see the table before the change or
after it, also if the writer dies in between, and a reader that has begun keeps the files it began with.

    <table>/version=<id>/<partition>=<value>/part-*.parquet
    <table>/_manifests/<number>.json

Folders of earlier versions stay until whoever runs the warehouse removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetpulse.sinks.files import file_names, publish_text, read_text

_MANIFESTS = "_manifests"


class ConcurrentChange(RuntimeError):
    """Another writer published first; the change can be made again on top of theirs."""


def _newest(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """Number of the newest manifest (0 for none), and each partition value's version."""
    names = [n for n in file_names(spark, f"{table}/{_MANIFESTS}") if n.endswith(".json")]
    if not names:
        return 0, {}
    name = max(names)
    return int(name.removesuffix(".json")), json.loads(read_text(spark, f"{table}/{_MANIFESTS}/{name}"))


def read_versioned(
    spark: SparkSession, table: str, schema: T.StructType, partition: str, values: list | None = None
) -> DataFrame:
    """The table as last published, or only its partitions ``values``. No other folder is listed."""
    _, versions = _newest(spark, table)
    wanted = versions if values is None else {str(v) for v in values}
    paths = [f"{table}/version={v}/{partition}={value}" for value, v in sorted(versions.items()) if value in wanted]
    if not paths:
        return spark.createDataFrame([], schema)
    last = [T.StructField("version", T.StringType()), *(f for f in schema.fields if f.name == partition)]
    stored = T.StructType([f for f in schema.fields if f.name != partition] + last)
    return spark.read.schema(stored).option("basePath", table).parquet(*paths).select(*schema.fieldNames())


def write_version(rows: DataFrame, table: str, partition: str) -> str:
    """Write new contents of partitions without publishing them; return the version's name.

    Rows are gathered by partition first, and large partitions split, so that a change of many
    partitions does not leave a small file in each from every task."""
    version = uuid.uuid4().hex
    rows.hint("rebalance", partition).write.partitionBy(partition).parquet(f"{table}/version={version}")
    return version


def publish_version(spark: SparkSession, table: str, version: str, values: list, based_on: int) -> None:
    """Let readers see ``version`` for the partitions ``values``. ``based_on`` is the number of the manifest
    that the new contents were made from."""
    number, versions = _newest(spark, table)
    versions |= {str(v): version for v in values}
    path = f"{table}/{_MANIFESTS}/{based_on + 1:012d}.json"
    if number != based_on or not publish_text(spark, path, json.dumps(versions)):
        raise ConcurrentChange(table)


def newest_number(spark: SparkSession, table: str) -> int:
    return _newest(spark, table)[0]
