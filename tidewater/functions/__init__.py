"""Column expressions shared by the jobs. All are native Spark expressions (no Python UDFs)."""

from tidewater.functions.time import (
    iso_instant,
    iso_instant_strict_z,
    utc_date,
    utc_year,
    whole_units_between,
    utc_text,
    utc_midnight,
)
from tidewater.functions.geo import haversine_km
from tidewater.functions.text import python_title, strip_unicode, UNICODE_SPACE
from tidewater.functions.json import json_field_string, json_field_int, json_field_double, json_object, json_value

__all__ = [
    "iso_instant",
    "iso_instant_strict_z",
    "utc_date",
    "utc_year",
    "whole_units_between",
    "utc_text",
    "utc_midnight",
    "haversine_km",
    "python_title",
    "strip_unicode",
    "UNICODE_SPACE",
    "json_field_string",
    "json_field_int",
    "json_field_double",
    "json_object",
    "json_value",
]
