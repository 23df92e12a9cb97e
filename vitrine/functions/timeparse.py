"""Parsing of event times written in several spellings.

Accepted: ISO-8601 dates and date-times with a space or `T`, an optional
fraction of a second, and an optional `Z` or `+hh:mm`/`-hh:mm` offset. A value
without an offset is taken as UTC, whatever the session time zone. Anything
else (for example day-first `01/03/2024 10:00`) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 date, 2 hh:mm, 3 :ss with optional fraction, 4 zone.
ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?\z"

# Export file names: tracker-NN/YYYY-MM-DD/events_HH.csv
FILE_NAME_PATTERN = r"(\d{4}-\d{2}-\d{2})/events_(\d{2})\.csv\z"


def _group(c: Column, pattern: str, idx: int) -> Column:
    g = F.regexp_extract(c, pattern, idx)
    return F.when(g != "", g)


def is_iso_timestamp(c: Column | str) -> Column:
    """True when the text has an accepted ISO-8601 shape (the value may still be out of range)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(ISO_TIMESTAMP_PATTERN)


def parse_event_time(c: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; null for anything else.

    One regular expression checks the shape; the text is then completed to
    a form that always carries its zone (`Z` when none was given) and cast,
    so the result never depends on the session's time zone. Common spellings
    take only cheap string checks; the rare ones (no seconds, date only) are
    rebuilt from the pattern's groups.
    """
    c = F.col(c) if isinstance(c, str) else c
    p = ISO_TIMESTAMP_PATTERN
    n = F.length(c)
    has_zone = c.endswith("Z") | (F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == ":"))
    has_seconds = (n >= 19) & (F.substring(c, 17, 1) == ":")
    rebuilt = F.concat(
        _group(c, p, 1),
        F.lit("T"),
        F.coalesce(_group(c, p, 2), F.lit("00:00")),
        F.coalesce(_group(c, p, 3), F.lit(":00")),
        F.coalesce(_group(c, p, 4), F.lit("Z")),
    )
    canonical = (
        F.when(has_seconds & has_zone, c)
        .when(has_seconds, F.concat(c, F.lit("Z")))
        .otherwise(rebuilt)
    )
    return F.when(c.rlike(p), canonical.try_cast("timestamp"))


def parse_file_hour(c: Column | str) -> Column:
    """The UTC hour an export file covers, read from its name (`.../YYYY-MM-DD/events_HH.csv`)."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.concat(_group(c, FILE_NAME_PATTERN, 1), F.lit("T"), _group(c, FILE_NAME_PATTERN, 2), F.lit(":00:00Z"))
    return text.try_cast("timestamp")
