"""JSON read strictly: one value and nothing after it, and every field by its JSON type.

Spark's parsers are lenient: they stop after the first value, accept single
quotes and turn numbers into text.  VARIANT columns keep the JSON type, so it
can be asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Options of `from_json`; what does not fit the schema sets `_corrupt_record`.
STRICT = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_INTEGERS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))\z"
_NUMBERS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(.*|FLOAT|DOUBLE)\z"


def is_one_value(text: Column) -> Column:
    """True if the text holds exactly one JSON value, also when other text follows a valid one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))


def kind(value: Column) -> Column:
    """JSON type of a VARIANT: BIGINT, STRING, BOOLEAN, VOID for null, and so on."""
    return F.schema_of_variant(value)


def is_integer(value: Column) -> Column:
    return F.coalesce(kind(value).rlike(_INTEGERS), F.lit(False))


def is_number(value: Column) -> Column:
    return F.coalesce(kind(value).rlike(_NUMBERS), F.lit(False))


def is_boolean(value: Column) -> Column:
    return F.coalesce(kind(value) == "BOOLEAN", F.lit(False))


def text_at(value: Column, path: str = "$") -> Column:
    """The JSON string at a path of a VARIANT; null if there is none or it is of another type."""
    found = F.try_variant_get(value, path, "variant") if path != "$" else value
    return F.when(kind(found) == "STRING", F.try_variant_get(found, "$", "string"))
