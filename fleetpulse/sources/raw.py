"""Reading raw telemetry tables with their declared schema.

Parquet binds columns by name. A renamed or retyped column would otherwise read as NULL without
notice, so every read checks the file schema against the declared one and fails on a mismatch
before any job runs. ``positional=True`` binds a file's columns by position instead, for sources
written with other column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetpulse.schemas import LANDED_AT, lake_schema
from fleetpulse.sinks.files import changed_at


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with another type."""


def conform(df: DataFrame, declared: T.StructType, *, positional: bool = False) -> DataFrame:
    """Select ``declared`` columns from ``df`` in declared order, failing on any mismatch."""
    if positional:
        if len(df.columns) < len(declared.fields):
            raise SchemaMismatch(
                f"source has {len(df.columns)} columns, {len(declared.fields)} declared"
            )
        df = df.select(df.columns[: len(declared.fields)]).toDF(*declared.fieldNames())
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*declared.fieldNames())


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


# Sources whose file schema has been checked in this session, as they were then; later reads pass the
# declared schema instead of inferring it from file footers again.
_CHECKED: set[tuple[str, str, int]] = set()


def read_raw(
    spark: SparkSession, data_dir: str, table: str, *, positional: bool = False
) -> DataFrame:
    """A raw table with its landing time: the declared columns, then ``landed_at``."""
    path = table_path(data_dir, table)
    key = (spark.sparkContext.applicationId, path, changed_at(spark, path))
    if key in _CHECKED and not positional:
        return spark.read.schema(lake_schema(table)).parquet(path)
    df = conform(spark.read.parquet(path), lake_schema(table), positional=positional)
    if not positional:
        _CHECKED.add(key)
    return df


def landed_before(df: DataFrame, cutoff) -> DataFrame:
    """The table as it stood at ``cutoff``: rows that had landed before it."""
    from pyspark.sql import functions as F

    from fleetpulse.functions.periods import ts_literal

    return df.where(F.col(LANDED_AT) < ts_literal(cutoff))
