"""Column-level functions: text repair, time parsing, JSON parsing, UTC calendar helpers.

Every function takes and returns `Column` expressions built from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from vitrine.functions.calendar import iso_weekday, utc_date, utc_hour, week_start
from vitrine.functions.jsonpayload import is_json_object, parse_payload, payload_columns, payload_schema
from vitrine.functions.text import (
    collapse_doubled_quotes,
    event_kind,
    nfc,
    normalize_label,
    null_if_empty,
    repair_payload,
    repair_payload_unconditionally,
    strip_outer_quotes,
    trim_spaces,
)
from vitrine.functions.timeparse import is_iso_timestamp, parse_event_time, parse_file_hour
from vitrine.functions.numbers import parse_decimal, parse_integer

__all__ = [
    "collapse_doubled_quotes",
    "event_kind",
    "is_iso_timestamp",
    "is_json_object",
    "iso_weekday",
    "nfc",
    "normalize_label",
    "null_if_empty",
    "parse_decimal",
    "parse_event_time",
    "parse_file_hour",
    "parse_integer",
    "parse_payload",
    "payload_columns",
    "payload_schema",
    "repair_payload",
    "repair_payload_unconditionally",
    "strip_outer_quotes",
    "trim_spaces",
    "utc_date",
    "utc_hour",
    "week_start",
]
