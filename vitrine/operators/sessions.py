"""Sessionization that survives a hot key.

A session starts at a user's first event and at every event more than `gap`
after the previous one. A plain window per user would put one very active
account (a shared guest login) into a single task. Instead events are cut into
(user, hour) buckets, each bucket is reduced to its sessions in parallel, and
these parts are stitched where they cross bucket edges. Parts are more than a
gap apart within a bucket, so their number per user is bounded by the time
span, not by the number of events, and events are read once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_sessions(
    df: DataFrame,
    user_col: str = "user_id",
    ts_col: str = "event_ts",
    counts: Mapping[str, Column] | None = None,
    first_values: Sequence[str] = (),
    gap_seconds: int = 1800,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: user, session_start, session_end and events (their number).

    `counts` adds, by name, the number of the session's events for which a
    condition holds. `first_values` adds columns as they are at the session's
    first instant (the least value where several events share it). Rows need
    non-null user and time. A gap of exactly `gap_seconds` continues the session.
    """
    counts, t = counts or {}, F.unix_micros(ts_col)
    events = df.select(
        user_col, t.alias("_first"), t.alias("_last"), F.floor(t / (bucket_seconds * 1_000_000)).alias("_bucket"),
        F.lit(1).alias("events"), *[F.coalesce(c, F.lit(False)).cast("int").alias(name) for name, c in counts.items()],
        *first_values,
    )
    totals = ["events", *counts]
    parts = _joined(events, [user_col, "_bucket"], totals, first_values, gap_seconds)
    return _joined(parts, [user_col], totals, first_values, gap_seconds).select(
        user_col, F.timestamp_micros("_first").alias("session_start"), F.timestamp_micros("_last").alias("session_end"),
        *totals, *first_values,
    )


def _joined(parts: DataFrame, keys: Sequence[str], totals: Sequence[str], first_values: Sequence[str], gap_seconds: int) -> DataFrame:
    """Parts of sessions (from _first to _last), joined where at most a gap lies between them, for each of the keys."""
    in_order = Window.partitionBy(*keys).orderBy("_first")
    previous = F.lag("_last").over(in_order)
    opens = previous.isNull() | (F.col("_first") - previous > gap_seconds * 1_000_000)
    return (
        parts.withColumn("_opened", F.when(opens, F.col("_first")))
        .withColumn("_start", F.last("_opened", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_start")
        .agg(
            F.max("_last").alias("_last"),
            *[F.sum(c).alias(c) for c in totals],
            *[F.min(F.when(F.col("_first") == F.col("_start"), F.col(c))).alias(c) for c in first_values],
        )
        .withColumnRenamed("_start", "_first")
    )
