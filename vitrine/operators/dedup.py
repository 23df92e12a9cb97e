"""Whole-record deduplication.

Rows are equal when every listed field is equal (nulls equal). Instead of
shuffling the full text of each record (payloads run to several KB), rows are
keyed by a 128-bit hash of the fields and only the key is hashed and
compared; the remaining columns depend on it and ride along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_key(df: DataFrame, cols: Sequence[str]) -> Column:
    """A 128-bit key of the named fields: equal fields give equal keys, nulls included.

    Two 64-bit xxHash values with different seeds, over each field and a flag
    telling whether it is null (so a null never hashes like a missing
    field). xxHash runs inside generated code and costs a fraction of a
    cryptographic digest; with 128 bits, an accidental collision among 10^11
    records has a probability near 10^-17.
    """
    types = dict(df.dtypes)
    parts = []
    for c in cols:
        v = F.unix_micros(F.col(c).cast("timestamp")) if types[c] in ("timestamp", "timestamp_ntz") else F.col(c)
        parts.extend([F.col(c).isNull(), v])
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("h1"), F.xxhash64(F.lit(2), *parts).alias("h2"))


def distinct_records(df: DataFrame, cols: Sequence[str], key_col: str = "_record_key") -> DataFrame:
    """Keep one row per distinct combination of `cols`, hashing and comparing only their key.

    When `cols` are all the columns, a distinct over key and columns plans
    as a hash aggregate; with other columns present, one row per key is kept
    with those columns taken from any of its rows.
    """
    keyed = df.withColumn(key_col, record_key(df, cols))
    if set(cols) == set(df.columns):
        return keyed.distinct().drop(key_col)
    return keyed.dropDuplicates([key_col]).drop(key_col)
