"""Mixing sources to target weights.

Every document gets a hash-random key. Each source is put in key order, and a
running sum of document sizes along that order says where the source's budget
is used up. The order is cut into ranges of keys: sizes are summed per range,
then added up over the ranges, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.words import WORD
from vitrine.session import checkpoint_dir

# Documents in one range of keys, on average.
RANGE_DOCUMENTS = 5_000


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], share: float, most_epochs: int) -> DataFrame:
    """Budget of each source.

    `sizes` has one row per source (source, source_size, ...). Sources in code
    point order, null last, weigh `weights`, repeating. They share `share` of
    the total size; none gets more than `most_epochs` times its own size, and
    what it can't take goes to the others by weight. Adds `target`.

    A source is full when the level (budget per weight) reaches its own
    most_epochs * size / weight, so sources fill in the order of that ratio;
    the level is fixed by the first source that stays below its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.lit(most_epochs) * F.col("source_size")
    pattern = F.array(*[F.lit(w) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(pattern, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("ratio"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        weighed.withColumn("ratio", limit / F.col("weight"))
        .withColumn("_left", F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("_level", F.col("_left") / F.col("_weights"))
        .withColumn("_place", F.row_number().over(filling))
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("ratio"), F.struct("_place", "_level"))).over(everything)["_level"])
    )
    target = F.least(limit.cast("double"), F.coalesce(F.col("_level") * F.col("weight"), limit).cast("double"))
    return levels.withColumn("target", target).drop("weight", "ratio", "_left", "_weights", "_level", "_place")


def mix_sources(
    documents: DataFrame, weights: list[int], share: float = 1.5, most_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target (of the source) and taken, one
    row per input row. A source's documents are repeated whole as often as its
    target allows; the last, partial epoch takes them in key order up to the
    target, the last one in part, so the words taken from a source equal its
    target rounded to a whole number. Runs on equal input agree.

    Null text has size 0 and is never taken; null sources form one source;
    rows that repeat a doc_id count one by one. Other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    sized = documents.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(seed)).alias("key"),
    ).checkpoint()
    ranges = max(1, sized.count() // RANGE_DOCUMENTS)
    sized = sized.withColumn("range", F.pmod(F.shiftrightunsigned("key", 33), F.lit(ranges)))

    per_range = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sources = source_targets(per_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        per_range.withColumn("start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(sources, F.col("of").eqNullSafe(F.col("source")))
        .select("of", F.col("range").alias("in_range"), "start", "source_size", "target")
    )

    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("start") + F.coalesce(F.sum("size").over(in_range), F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - epochs * F.col("source_size")
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left - at))).cast("long").alias("taken"),
    )


def repeat_taken(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    A document taken in part counts as taken when at least half of it is.
    Documents without a doc_id can't be matched and are left out.
    """
    copies = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0)
    wanted = mixed.groupBy("doc_id").agg(F.max(copies).cast("int").alias("_copies")).where("_copies > 0")
    return (
        documents.join(wanted, "doc_id")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*documents.columns)
    )
