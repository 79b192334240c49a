"""Reading input tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.session import shared_scratch

BROADCAST_ROWS = 4_000_000
"""Most ids sent to every executor at once (about 64 MB); longer lists are joined by a shuffle."""


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back, so that later
    steps neither recompute it nor depend on the executors that made it. ``options`` are those of the Parquet writer."""
    path = shared_scratch(frame.sparkSession, label)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``ids``, a stored table of distinct keys. A list of up to
    :data:`BROADCAST_ROWS` is broadcast, so that long texts stay where they are."""
    few = ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(ids) if few else ids, key, "left_semi")
