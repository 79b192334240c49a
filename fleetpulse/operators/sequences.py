"""Ordered-sequence helpers that stay balanced when one key holds a large share of the rows.

A window ``partitionBy(vehicle).orderBy(time)`` sends every row of a vehicle to one task. The
placeholder id shared by unprovisioned units holds about a tenth of every table, so at full scale
such a window would put a tenth of the data into a single task. These helpers split each key's
sequence into time buckets (an hour by default):

1. inside a (key, bucket) window each row sees its predecessor, except the bucket's first row;
2. one summary row per (key, bucket) carries the bucket's last values, and a window over the
   summaries (one row per bucket, so small even for the hottest key) hands them to the next
   non-empty bucket;
3. a join on (key, bucket) gives each bucket's first row its predecessor from the summaries.

The order column must be unique within a key (aggregate to distinct timestamps first), and key
columns must be non-NULL.

Bucket width adapts to the data: by default one aggregation counts rows per (key, hour), and keys
whose busiest hour holds more than ``max_bucket_rows`` rows get proportionally narrower buckets
(down to one second). Only those keys travel to the driver, and there can be at most
``total rows / max_bucket_rows`` of them, so a key holding a third of a table still spreads over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.periods import epoch_seconds

HOUR_SECONDS = 3600
MAX_BUCKET_ROWS = 2_000_000


def time_bucket(ts: str | Column, seconds: int | Column = HOUR_SECONDS) -> Column:
    """Whole ``seconds``-long buckets since 1970 of a ``timestamp_ntz``."""
    s = epoch_seconds(ts)
    w = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.call_function("div", s - F.pmod(s, w), w)


def _key_text(keys: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def bucket_width(
    df: DataFrame, keys: list[str], order: str, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> Column:
    """Bucket width in seconds per key: an hour, or less for keys with busier hours."""
    per_hour = df.groupBy(*keys, time_bucket(order, HOUR_SECONDS).alias("_h")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    hot = (
        per_hour.where(F.col("_n") > max_bucket_rows)
        .groupBy(*keys)
        .agg(F.max("_n").alias("_n"))
        .select(_key_text(keys).alias("k"), "_n")
        .collect()
    )
    if not hot:
        return F.lit(HOUR_SECONDS)
    widths = []
    for row in hot:
        w = max(1, HOUR_SECONDS * max_bucket_rows // row["_n"])
        widths += [F.lit(row["k"]), F.lit(w)]
    return F.coalesce(F.create_map(*widths)[_key_text(keys)], F.lit(HOUR_SECONDS))


def _bucketed(df, keys, order, bucket_seconds, max_bucket_rows, b):
    if bucket_seconds is None:
        bucket_seconds = bucket_width(df, keys, order, max_bucket_rows)
    return df.withColumn(b, time_bucket(order, bucket_seconds))


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    bucket_seconds: int | Column | None = None,
    bucket_col: str = "_bucket",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
    skip_nulls: bool = False,
) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the previous row of the same key in
    ``order`` order, NULL on a key's first row. Adds ``is_first`` (no previous row).

    ``bucket_seconds`` fixes the bucket width (seconds, or a column such as the result of
    :func:`bucket_width`); by default it adapts per key (see module notes). With ``skip_nulls`` each
    value comes from the latest earlier row on which it is not NULL.
    """
    b = bucket_col
    with_b = _bucketed(df, keys, order, bucket_seconds, max_bucket_rows, b)
    w_in = Window.partitionBy(*keys, b).orderBy(order)
    inner = with_b.withColumn("_rn", F.row_number().over(w_in))
    earlier = w_in.rowsBetween(Window.unboundedPreceding, -1)
    before = {f"_in_prev_{v}": F.last(v, True).over(earlier) if skip_nulls else F.lag(v).over(w_in) for v in values}
    inner = inner.withColumns(before)

    # The summary aggregates the windowed rows, which are already partitioned by (key, bucket),
    # so it needs no shuffle of its own; only the small per-bucket table moves.
    w_b = Window.partitionBy(*keys).orderBy(b)
    if skip_nulls:
        lasts = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col(order))).alias(v) for v in values]
        upto = w_b.rowsBetween(Window.unboundedPreceding, -1)
        carried = F.struct(*[F.last(v, True).over(upto).alias(v) for v in values])
        carry = F.when(F.row_number().over(w_b) > 1, carried)
        summary = inner.groupBy(*keys, b).agg(*lasts).select(*keys, b, carry.alias("_carry"))
    else:
        last = F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.col(order))
        summary = inner.groupBy(*keys, b).agg(last.alias("_last"))
        summary = summary.select(*keys, b, F.lag("_last").over(w_b).alias("_carry"))
    out = inner.join(summary, on=[*keys, b], how="left")
    for v in values:
        own = F.col(f"_in_prev_{v}")
        reach = own.isNull() if skip_nulls else F.col("_rn") == 1
        out = out.withColumn(f"prev_{v}", F.when(reach, F.col(f"_carry.{v}")).otherwise(own))
    out = out.withColumn("is_first", (F.col("_rn") == 1) & F.col("_carry").isNull())
    drop = ["_rn", "_carry", b] + [f"_in_prev_{v}" for v in values]
    return out.drop(*drop)


def _order_list(order: str | list[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    value: str,
    out: str,
    bucket_seconds: int | Column | None = None,
    bucket_col: str = "_bucket",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` is a column or a list of columns whose first is the timestamp; later columns break
    ties, which fixes where rows at equal times fall. Balanced like :func:`with_previous`.
    """
    b = bucket_col
    cols = _order_list(order)
    with_b = _bucketed(df, keys, cols[0], bucket_seconds, max_bucket_rows, b)
    v = F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))
    w_in = Window.partitionBy(*keys, b).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_b.withColumn("_v", v).withColumn("_in_cum", F.sum("_v").over(w_in))
    per_bucket = inner.groupBy(*keys, b).agg(F.sum("_v").alias("_n"))
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*keys, b, F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_before"))
    joined = inner.join(per_bucket, on=[*keys, b], how="left")
    return joined.withColumn(out, F.col("_before") + F.col("_in_cum")).drop("_v", "_in_cum", "_before", b)


def running_count(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    flag: str,
    out: str,
    bucket_seconds: int | Column | None = None,
    bucket_col: str = "_bucket",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: how many rows of the key up to and including this one (in ``order``) have
    ``flag`` true. Balanced like :func:`with_previous`."""
    flagged = df.withColumn("_flag_n", F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)))
    summed = running_sum(
        flagged, keys, order, "_flag_n", out, bucket_seconds, bucket_col, max_bucket_rows
    )
    return summed.drop("_flag_n")


def carry_each(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    values: dict[str, str],
    bucket_seconds: int | Column | None = None,
    bucket_col: str = "_bucket",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add, for each column of ``values``, the one it names: its last non-NULL value on the key's rows up
    to and including this one, NULL before the first. Rows at equal places in ``order`` must not carry
    different values. Balanced like :func:`with_previous`, in one pass for all columns."""
    b = bucket_col
    cols = _order_list(order)
    with_b = _bucketed(df, keys, cols[0], bucket_seconds, max_bucket_rows, b)
    w_in = Window.partitionBy(*keys, b).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    inner = with_b.withColumns({f"_in_{out}": F.last(v, ignorenulls=True).over(w_in) for v, out in values.items()})
    rank = F.struct(*[F.col(c) for c in cols])
    per_bucket = inner.groupBy(*keys, b).agg(*[F.max_by(f"_in_{out}", rank).alias(f"_b_{out}") for out in values.values()])
    w_b = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.last(f"_b_{out}", ignorenulls=True).over(w_b).alias(f"_carry_{out}") for out in values.values()]
    joined = inner.join(per_bucket.select(*keys, b, *carried), on=[*keys, b], how="left")
    found = {out: F.coalesce(F.col(f"_in_{out}"), F.col(f"_carry_{out}")) for out in values.values()}
    return joined.withColumns(found).drop(b, *(f"{x}_{out}" for x in ("_in", "_carry") for out in values.values()))


def carry_last(
    df: DataFrame,
    keys: list[str],
    order: str | list[str],
    value: str,
    out: str,
    bucket_seconds: int | Column | None = None,
    bucket_col: str = "_bucket",
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the key at or before this row (an as-of
    lookup), NULL before the first. Balanced like :func:`with_previous`."""
    return carry_each(df, keys, order, {value: out}, bucket_seconds, bucket_col, max_bucket_rows)
