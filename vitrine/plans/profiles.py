"""Previews, profiles and calendar averages of any table.

A profile unpivots the numeric columns into (column, value) rows so one
grouped aggregation computes every column's statistics at once; exact
quartiles come from per-value counts (see `operators.quantiles`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.calendar import iso_weekday
from vitrine.operators.quantiles import exact_quantiles
from vitrine.plans.medallion import GOLD_EVENTS_SQL
from vitrine.session import checkpoint_dir

STAT_COLUMNS = ["column_name", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]


def _long_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_kv")
    return df.select(pairs).select("_kv.column_name", "_kv.value")


def summary_stats(df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One typed row per column: count, mean, sample stddev, min, quartiles and max, as doubles.

    Exact (default): the input is read once into counts per (column, value);
    quartiles are running sums over those counts and the moments are
    computed from them too (mean first, then squared deviations), so memory
    and shuffle grow with distinct values, not rows. Approximate: one
    aggregation per column with Spark's quantile sketch (rank error about
    n / accuracy), for columns with very many distinct values.
    """
    long = _long_form(df, columns)
    if exact:
        stats = _exact_stats(long)
    else:
        stats = long.groupBy("column_name").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
            F.min("value").alias("min"),
            F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
            F.max("value").alias("max"),
        ).select("column_name", "count", "mean", "stddev", "min", F.col("_q")[0].alias("p25"),
                 F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    # Columns with no non-null value still get a row, with null statistics.
    out = names.join(stats, "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min", "p25", "p50", "p75", "max",
    )


def _exact_stats(long: DataFrame) -> DataFrame:
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    # Read the input once: the quartiles and both moment steps reuse these counts.
    checkpoint_dir(long.sparkSession)
    counts = counts.checkpoint()
    q = exact_quantiles(counts, ["column_name"], "value", [25, 50, 75], weight_col="_c",
                        checkpoint=False).drop("n")
    sums = counts.groupBy("column_name").agg(
        F.sum("_c").alias("count"), (F.sum(F.col("value") * F.col("_c")) / F.sum("_c")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    dev = counts.join(sums.select("column_name", "mean"), "column_name").groupBy("column_name").agg(
        F.sqrt(F.sum(F.col("_c") * (F.col("value") - F.col("mean")) ** 2) / (F.sum("_c") - 1)).alias("stddev"))
    return sums.join(dev, "column_name").join(q, "column_name")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in order."""
    numeric = ("tinyint", "smallint", "int", "bigint", "float", "double")
    return [n for n, t in df.dtypes if t in numeric or t.startswith("decimal")]


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any n rows; no order asked for, so Spark stops after reading enough input."""
    return df.limit(n)


def preview_ordered(df: DataFrame, keys: Sequence[str], n: int = 100) -> DataFrame:
    """The first n rows in key order (a per-task top-n merged once), so the preview repeats."""
    return df.orderBy(*keys).limit(n)


def calendar_average(df: DataFrame, date_col: str, value_col: str, unit: str = "weekday") -> DataFrame:
    """Mean of a measure per ISO weekday (1 Monday .. 7 Sunday) or per month, in calendar order."""
    if unit == "weekday":
        key = iso_weekday(date_col).alias("weekday")
    elif unit == "month":
        key = F.month(date_col).cast("int").alias("month")
    else:
        raise ValueError("unit must be 'weekday' or 'month'")
    rows = df.where(F.col(value_col).isNotNull())
    name = "weekday" if unit == "weekday" else "month"
    return (
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col(value_col).cast("double")).alias(f"avg_{value_col}"))
        .orderBy(name)
    )


# --------------------------------------------------------------------------- DuckDB statements of the results
def _profile_sql(source: str, columns: Sequence[str]) -> str:
    parts = []
    for c in columns:
        x = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, count({x}) AS count, avg({x}) AS mean, stddev_samp({x}) AS stddev, "
            f"min({x}) AS min, quantile_disc({x}, 0.25) AS p25, quantile_disc({x}, 0.5) AS p50, "
            f"quantile_disc({x}, 0.75) AS p75, max({x}) AS max FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


FORECAST_MEASURES = ["temp_max_f", "temp_min_f", "precip_in", "humidity_pct"]

SUMMARY_STATS_SQL = _profile_sql("daily_forecast", FORECAST_MEASURES)

CALENDAR_AVERAGE_WEEKDAY_SQL = """
SELECT CAST(isodow(forecast_date) AS INTEGER) AS weekday, count(*) AS rows, avg(temp_max_f) AS avg_temp_max_f
FROM daily_forecast WHERE temp_max_f IS NOT NULL GROUP BY 1
"""

CALENDAR_AVERAGE_MONTH_SQL = """
SELECT CAST(month(forecast_date) AS INTEGER) AS month, count(*) AS rows, avg(temp_max_f) AS avg_temp_max_f
FROM daily_forecast WHERE temp_max_f IS NOT NULL GROUP BY 1
"""

PREVIEW_ORDERED_SQL = "SELECT * FROM daily_forecast ORDER BY city_code, forecast_date LIMIT 100"

GOLD_MEASURES = ["age", "monthly_income_k", "click_seconds", "support_chats", "active_coupons", "nps_score",
                 "days_since_last_visit", "price"]

GOLD_PROFILE_SQL = "WITH gold AS (" + GOLD_EVENTS_SQL + ")\n" + _profile_sql("gold", GOLD_MEASURES)
