"""Strictly typed field access on parsed JSON (VARIANT) values.

``json_value`` accepts exactly RFC 8259 text: NaN, truncated text and text after
the value are rejected. A field is returned only when its JSON type matches: text fields
must be JSON strings, integer fields JSON integers, number fields JSON
numbers; anything else, a missing field or JSON null gives SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
END_MARK = "tidewater: end of the value"


def _path(field: str) -> str:
    return "$." + field


def json_value(text) -> Column:
    """Parse text to a VARIANT when all of it is one valid JSON value, else NULL.

    ``try_parse_json`` alone stops at the end of the first value and ignores what follows. So the text is parsed
    as the first of two elements of an array, and the second must still be there.
    """
    t = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{END_MARK}"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == END_MARK
    return F.when(whole, F.variant_get(pair, "$[0]", "variant"))


def json_object(text) -> Column:
    """Parse text to a VARIANT when it is a valid JSON object, else NULL.

    A valid JSON text is an object exactly when its first non-blank character is ``{``.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[ \t\n\r]*\{"), json_value(t))


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, _path(field), "variant"))


def json_field_string(v: Column, field: str) -> Column:
    """The field when it is a JSON string."""
    return F.when(_kind(v, field) == "STRING", F.try_variant_get(v, _path(field), "string"))


def json_field_int(v: Column, field: str, sql_type: str = "int") -> Column:
    """The field when it is a JSON integer that fits ``sql_type``."""
    return F.when(_kind(v, field).isin(*INTEGER_TYPES), F.try_variant_get(v, _path(field), sql_type))


def json_is_number(v: Column, field: str) -> Column:
    """Whether the field is a JSON number; null when it is missing."""
    kind = _kind(v, field)
    return kind.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def json_field_double(v: Column, field: str) -> Column:
    """The field when it is a JSON number, as a double."""
    return F.when(json_is_number(v, field), F.try_variant_get(v, _path(field), "double"))


def json_number_text(text: Column, v: Column, field: str) -> Column:
    """The digits of a number field as they stand in the text that ``v`` was parsed from, NULL when it is no number.

    Fields of that name in nested objects do not count: the digits are those that give the field's own value.
    """
    found = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1)
    own = F.filter(found, lambda digits: digits.try_cast("double") == json_field_double(v, field))
    return F.try_element_at(own, F.lit(-1))
