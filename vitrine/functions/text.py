"""Text cleaning of tracker fields.

The tracker wraps most payloads in double quotes and doubles every inner quote.
`repair_payload` undoes that only for wrapped values, so clean JSON holding an
empty string ("") is left intact; `repair_payload_unconditionally` applies the
three steps to every value, as a plain trim-strip-collapse repair would.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and newlines stay."""
    return F.trim(_col(c))


def strip_outer_quotes(c: Column | str) -> Column:
    """Remove one double quote at the start and one at the end, each end on its own."""
    # \z (not $) so that a quote followed by a final newline is not taken as the last character.
    return F.regexp_replace(_col(c), r'^"|"\z', "")


def collapse_doubled_quotes(c: Column | str) -> Column:
    """Replace each pair of double quotes by one, left to right without overlap."""
    return F.replace(_col(c), F.lit('""'), F.lit('"'))


def repair_payload_unconditionally(c: Column | str) -> Column:
    """Trim, strip one quote per end, collapse doubled quotes: applied to every value."""
    return collapse_doubled_quotes(strip_outer_quotes(trim_spaces(c)))


def repair_payload(c: Column | str) -> Column:
    """Trim spaces; if the value is then wrapped in quotes, unwrap it and collapse doubled quotes."""
    t = trim_spaces(c)
    wrapped = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    return F.when(wrapped, collapse_doubled_quotes(inner)).otherwise(t)


def null_if_empty(c: Column | str) -> Column:
    """Empty text becomes null, as a CSV reader returns an empty field."""
    c = _col(c)
    return F.when(c != "", c)


def event_kind(c: Column | str = "event_type") -> Column:
    """The event type as a comparable kind: trimmed of spaces and lower-cased."""
    return F.lower(trim_spaces(c))


def customer_id(c: Column | str = "user_id") -> Column:
    """The customer a user id stands for: trimmed of spaces and lower-cased; null for empty text."""
    return null_if_empty(F.lower(trim_spaces(c)))


def _nfc_udf():
    # Built inside a function so executors receive the function itself and need not import this package.
    @F.pandas_udf("string")
    def nfc_series(s: pd.Series) -> pd.Series:
        import unicodedata as _ud

        return s.map(lambda v: _ud.normalize("NFC", v) if isinstance(v, str) else v)

    return nfc_series


def nfc(c: Column | str) -> Column:
    """Unicode composed form (NFC); Spark has no built-in normalisation function."""
    return _nfc_udf()(_col(c))


def normalize_label(c: Column | str) -> Column:
    """Trim spaces, compose accents (NFC) and lower-case, so spelling variants compare equal."""
    return F.lower(nfc(trim_spaces(c)))
