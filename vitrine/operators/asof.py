"""As-of join: attach to each left row the latest right row at or before its time.

Both sides are cut into (key, time bucket) partitions so that a hot key is
spread over many tasks. Each bucket is seeded with the latest right row before
the bucket starts, found over a per-key list of the left side's buckets (at
most one row per key and bucket) and the right rows, which is small. No pair
of rows is ever enumerated: matching is one ordered pass per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_tiebreak: str,
    right_values: Sequence[str],
    match_col: str = "match",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Left rows plus `match_col`, a struct of the right row (its time, tiebreak and values)
    with equal `key` and the latest `right_time <= left_time`, ties broken by the greatest
    `right_tiebreak`; null when none. Left rows need non-null key and time.
    """
    bucket_us = bucket_seconds * 1_000_000
    value = F.struct(
        F.col(right_time).alias(right_time), F.col(right_tiebreak).alias(right_tiebreak),
        *[F.col(c).alias(c) for c in right_values]
    )
    left_cols = left.columns
    l = left.select(
        F.col(key).alias("_k"),
        F.unix_micros(F.col(left_time).cast("timestamp")).alias("_t"),
        F.struct(*[F.col(c) for c in left_cols]).alias("_l"),
    ).withColumn("_b", F.floor(F.col("_t") / bucket_us))
    r = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_k"),
        F.unix_micros(F.col(right_time).cast("timestamp")).alias("_t"),
        F.col(right_tiebreak).alias("_tie"),
        value.alias("_v"),
    ).withColumn("_b", F.floor(F.col("_t") / bucket_us))
    value_type = r.schema["_v"].dataType
    left_type = l.schema["_l"].dataType

    # Seeds: for each (key, bucket) of the left side, the latest right row before the bucket starts.
    # Only a bucket's last right row can seed later ones, so a key's change log shrinks before it meets in one task.
    buckets = l.select("_k", "_b").distinct()
    newest = r.groupBy("_k", "_b").agg(F.max_by(F.struct("_t", "_tie", "_v"), F.struct("_t", "_tie")).alias("_r")).select("_k", "_b", "_r.*")
    seed_input = buckets.select(
        "_k", "_b", (F.col("_b") * bucket_us).alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"), F.lit(None).cast(value_type).alias("_v"),
    ).unionByName(newest.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_tie", "_v"))
    per_key = Window.partitionBy("_k").orderBy("_t", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    seeds = (
        seed_input.withColumn("_seed", F.last("_v", ignorenulls=True).over(per_key))
        .where(F.col("_kind") == 0)
        .select("_k", "_b", (F.col("_t") - 1).alias("_t"), F.lit(0).alias("_kind"),
                F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"), F.col("_seed").alias("_v"),
                F.lit(None).cast(left_type).alias("_l"))
    )

    rights = r.select("_k", "_b", "_t", F.lit(1).alias("_kind"), "_tie", "_v", F.lit(None).cast(left_type).alias("_l"))
    lefts = l.select("_k", "_b", "_t", F.lit(2).alias("_kind"), F.lit(None).cast(r.schema["_tie"].dataType).alias("_tie"),
                     F.lit(None).cast(value_type).alias("_v"), "_l")
    # Right rows at the same instant as a left row apply to it (kind 1 sorts before kind 2).
    per_bucket = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        seeds.unionByName(rights).unionByName(lefts)
        .withColumn("_m", F.last("_v", ignorenulls=True).over(per_bucket))
        .where(F.col("_kind") == 2)
    )
    return matched.select(*[F.col("_l").getField(c).alias(c) for c in left_cols], F.col("_m").alias(match_col))
