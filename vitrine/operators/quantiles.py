"""Exact and approximate quantiles per group.

The exact form counts each distinct value per group, then takes a running
sum over the distinct values in order. Those values are cut into ranges so
that the running sums of one group run in several tasks; the work grows with
distinct values, not rows.
A quantile p is the smallest value v such that at least p of the values are
at most v (so the median of 1, 2, 3, 4 is 2).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int], prefix: str = "p",
    weight_col: str | None = None, slices: int = 16, checkpoint: bool = True,
    max_unsliced_values: int = 1_000_000,
) -> DataFrame:
    """Per group: `n` (non-null values) and `<prefix><pct>` for each whole percent in `percents`.

    With `weight_col`, each input row stands for that many values (rows
    already counted per value). `checkpoint=False` skips materializing the
    per-value counts, for input that is itself already materialized. Each
    group's distinct values are cut into
    `slices` ranges at approximate boundaries; running sums run per range,
    offset by the totals of the ranges before it, so one group with very
    many distinct values is spread over many tasks.
    """
    group_cols = list(group_cols)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.sum(weight).alias("_c"))
    # The counts feed three steps; a reliable checkpoint (in the shared checkpoint folder) computes the
    # input once and lets the small-table size checks below run without recomputing it.
    if checkpoint:
        checkpoint_dir(df.sparkSession)
        counts = counts.checkpoint()
    if not group_cols:
        counts = counts.withColumn("_all", F.lit(0))
        group_cols_eff = ["_all"]
    else:
        group_cols_eff = group_cols

    # Integer arithmetic: cum / n >= pct / 100  <=>  cum * 100 >= pct * n.
    def pick(cum_df: DataFrame) -> DataFrame:
        aggs = [F.first("_n").alias("n")] + [
            F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * pct, F.col(value_col))).alias(f"{prefix}{pct}")
            for pct in percents
        ]
        out = cum_df.groupBy(*group_cols_eff).agg(*aggs)
        return out.drop("_all") if not group_cols else out

    if counts.count() <= max_unsliced_values:
        # Few distinct values in all: one ordered pass per group is cheap.
        w_group = Window.partitionBy(*group_cols_eff)
        return pick(counts.withColumn("_cum", F.sum("_c").over(w_group.orderBy(value_col).rowsBetween(
            Window.unboundedPreceding, 0))).withColumn("_n", F.sum("_c").over(w_group)))

    # Range boundaries per group over its distinct values: one small row per group.
    qs = [k / slices for k in range(1, slices)]
    bounds = counts.groupBy(*group_cols_eff).agg(F.percentile_approx(value_col, qs, 1000).alias("_bounds"))
    sliced = _join_small(counts, bounds, group_cols_eff).withColumn(
        "_s", F.size(F.filter("_bounds", lambda b: b < F.col(value_col)))).drop("_bounds")

    # Totals per (group, slice) and the offset of each slice: a table of groups x slices rows.
    totals = sliced.groupBy(*group_cols_eff, "_s").agg(F.sum("_c").alias("_sc"))
    w_group = Window.partitionBy(*group_cols_eff)
    totals = totals.withColumn(
        "_off", F.coalesce(F.sum("_sc").over(w_group.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0))
    ).withColumn("_n", F.sum("_sc").over(w_group)).drop("_sc")

    within = Window.partitionBy(*group_cols_eff, "_s").orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = _join_small(sliced, totals, group_cols_eff + ["_s"]).withColumn(
        "_cum", F.col("_off") + F.sum("_c").over(within))
    return pick(cum)


def _join_small(big: DataFrame, small: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on keys where null equals null (a null group is a group)."""
    renamed = small.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond).drop(*[f"_k_{k}" for k in keys])


def approx_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, percents: Sequence[int], prefix: str = "q",
    accuracy: int = 10000,
) -> DataFrame:
    """Per group: exact `n` and approximate quantiles (rank error about n / accuracy)."""
    probs = [p / 100 for p in percents]
    v = df.where(F.col(value_col).isNotNull())
    qs = F.percentile_approx(value_col, probs, accuracy)
    out = v.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(f"{prefix}{p}") for i, p in enumerate(percents)])
