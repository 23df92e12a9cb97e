"""Parsing of the click payload JSON into typed columns.

Parsing is permissive: keys match exactly (case-sensitive), unknown keys are
ignored, a missing or mistyped field is null while the others survive, and
text that is not a JSON object gives nulls in every field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.numbers import SCIENTIFIC_NUMERAL, parse_decimal
from vitrine.schemas import PAYLOAD_FIELDS

STRICT = {"allowSingleQuotes": "false"}


def payload_schema(fields=PAYLOAD_FIELDS) -> T.StructType:
    """Struct of the payload keys as the tracker writes them, with declared types.

    Decimals are read as text: Spark's JSON reader would drop a comma in them.
    """
    return T.StructType([T.StructField(key, T.StringType() if isinstance(dtype, T.DecimalType) else dtype, True)
                         for key, _, dtype in fields])


def parse_payload(c: Column | str, fields=PAYLOAD_FIELDS) -> Column:
    """JSON text to the payload struct.

    The parser is outermost and has no options: only so does Spark leave out
    the fields that a query does not read. Other text becomes null before it.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.from_json(F.when(is_json_object(c), c), payload_schema(fields))


def payload_columns(struct_col: Column | str, fields=PAYLOAD_FIELDS) -> list[Column]:
    """Flatten the parsed struct into our column names, in declared order."""
    s = F.col(struct_col) if isinstance(struct_col, str) else struct_col
    return [(parse_decimal(s.getField(key), dtype.precision, dtype.scale, SCIENTIFIC_NUMERAL)
             if isinstance(dtype, T.DecimalType) else s.getField(key)).alias(name) for key, name, dtype in fields]


def is_json_object(c: Column | str) -> Column:
    """True when the text is one well-formed JSON object and nothing else.

    Spark's readers stop at the end of the first value. Inside an array, the
    text must be a list of elements, which refuses text or objects after it
    and named values; inside an object it must be a value, which refuses a
    closing bracket and elements without a name. Only one object is both.
    The one field asked for keeps Spark from building the others.
    """
    c = F.col(c) if isinstance(c, str) else c
    listed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<struct<value:string>>", STRICT)
    inside = F.json_object_keys(F.concat(F.lit('{"value":'), c, F.lit("}")))
    return F.coalesce(inside.isNotNull() & F.exists(listed, lambda x: x.isNotNull()), F.lit(False))
