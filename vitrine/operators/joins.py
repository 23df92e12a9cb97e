"""Joins of facts to dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_dimension(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join `fact` to `dim`.

    Without a hint: adaptive execution broadcasts the dimension when its
    measured size allows, and otherwise splits partitions that a hot key makes
    too large.
    """
    return fact.join(dim, on, how)
