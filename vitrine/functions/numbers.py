"""Strict parsing of numerals written as text.

Spark's CSV reader accepts thousands separators in decimals (`12,5` reads as
125); these functions accept only plain numerals and give null otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMERAL = r"^[+-]?\d+(\.\d+)?\z"
SCIENTIFIC_NUMERAL = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
INTEGER_NUMERAL = r"^[+-]?\d+\z"


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2, numeral: str = DECIMAL_NUMERAL) -> Column:
    """Plain decimal numeral to DECIMAL(precision, scale), rounded half-up; null for other text or overflow."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(numeral), c.try_cast(f"decimal({precision},{scale})"))


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Plain integer numeral to an integer type; null for other text or overflow."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER_NUMERAL), c.try_cast(type_name))
