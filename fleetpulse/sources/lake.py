"""The telemetry lake: raw rows filed by the UTC date they landed.

Two physical layouts are supported, both giving the same rows for a folder date:

* ``folders``: ``<root>/curated/<prefix>/year=YYYY/month=MM/day=DD/*.parquet``. A scan of some
  folder dates is a partition-pruned read; only those folders are listed and opened.
* ``landed``: one Parquet dataset per table at ``<root>/<table>.parquet`` whose rows carry
  ``landed_at``; a row's folder is the UTC date of ``landed_at``, so a folder scan is a pushed
  range filter on that column.

Scans check the declared schema (see :mod:`fleetpulse.sources.raw`) and return the declared
columns followed by ``landed_at`` when the source has it.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.periods import (
    folder_date,
    folder_parts,
    month_end,
    month_start,
    ts_literal,
)
from fleetpulse.schemas import LAKE_PREFIXES, LANDED_AT, RAW_TABLES, lake_schema
from fleetpulse.sinks.files import exists
from fleetpulse.sources.raw import conform, read_raw, table_path


class MissingFolder(FileNotFoundError):
    """A lake folder a reload depends on has not been delivered."""


EVENT_TABLES = {"sudden_acceleration", "collision", "warning_light"}

_FOLDER_COLUMNS = [
    T.StructField("year", T.IntegerType(), True),
    T.StructField("month", T.IntegerType(), True),
    T.StructField("day", T.IntegerType(), True),
]


@dataclass(frozen=True)
class Lake:
    spark: SparkSession
    root: str
    layout: str = "landed"

    def __post_init__(self) -> None:
        if self.layout not in ("folders", "landed"):
            raise ValueError(f"unknown lake layout {self.layout!r}")

    def dataset_path(self, table: str) -> str:
        root = self.root.rstrip("/")
        if self.layout == "folders":
            return f"{root}/curated/{LAKE_PREFIXES[table]}"
        return table_path(root, table)

    def folder_path(self, table: str, day: dt.date) -> str:
        y, m, d = folder_parts(day)
        return f"{self.dataset_path(table)}/year={y}/month={m}/day={d}"

    def _read_folders(self, table: str, first: dt.date, last: dt.date) -> DataFrame:
        """Rows of the delivered folders of some days. Only these are listed, and the schema that their
        files really have is checked, a file of each."""
        days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
        paths = [p for p in (self.folder_path(table, d) for d in days) if exists(self.spark, p)]
        schema = T.StructType(lake_schema(table).fields + _FOLDER_COLUMNS)
        if not paths:
            return self.spark.createDataFrame([], schema)
        with ThreadPoolExecutor(8) as pool:
            for found in pool.map(lambda p: self.spark.read.parquet(p), paths):
                conform(found, lake_schema(table))
        return self.spark.read.schema(schema).option("basePath", self.dataset_path(table)).parquet(*paths)

    def scan_days(
        self, table: str, first: dt.date, last: dt.date, *, with_folder: bool = False
    ) -> DataFrame:
        """Every row filed in folders ``first`` through ``last``, repeats kept.

        ``with_folder=True`` adds ``folder_date``, the date of the folder each row was read from.
        """
        if self.layout == "folders":
            df = self._read_folders(table, first, last)
            folder = folder_date()
            has_landed = True
        else:
            df = read_raw(self.spark, self.root, table)
            has_landed = LANDED_AT in df.columns
            lo = dt.datetime.combine(first, dt.time())
            hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time())
            df = df.where((F.col(LANDED_AT) >= ts_literal(lo)) & (F.col(LANDED_AT) < ts_literal(hi)))
            folder = F.to_date(F.col(LANDED_AT))
        declared = lake_schema(table) if has_landed else RAW_TABLES[table]
        checked = conform(df, declared)
        if with_folder:
            return df.select(*checked.columns, folder.alias("folder_date"))
        return checked

    def scan_day(self, table: str, day: dt.date) -> DataFrame:
        return self.scan_days(table, day, day)

    def scan_month(self, table: str, month: dt.date) -> DataFrame:
        m = month_start(month)
        return self.scan_days(table, m, month_end(m))

    def require_folders(self, table: str, first: dt.date, last: dt.date) -> None:
        """Fail when the folder of a day is absent, so a late delivery cannot empty a reload. Tables of rare
        events have days without any, and so without a folder."""
        if self.layout != "folders" or table in EVENT_TABLES:
            return
        for k in range((last - first).days + 1):
            path = self.folder_path(table, first + dt.timedelta(days=k))
            if not exists(self.spark, path):
                raise MissingFolder(path)


def write_landed_folders(df: DataFrame, dataset_path: str, mode: str = "append") -> None:
    """File rows of a raw table into ``year/month/day`` folders by the UTC date they landed."""
    d = F.to_date(F.col(LANDED_AT))
    (
        df.withColumn("year", F.date_format(d, "yyyy"))
        .withColumn("month", F.date_format(d, "MM"))
        .withColumn("day", F.date_format(d, "dd"))
        .write.mode(mode)
        .partitionBy("year", "month", "day")
        .parquet(dataset_path)
    )
