"""Checks and rewrites of JSON text that keep its values as they are spelled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything up to the next number outside strings, then that number.
_NEXT_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether ``text`` is exactly one valid JSON value; NULL gives false.

    Spark's JSON readers stop after the first value, so the text is read
    inside an array and inside an object: whatever follows the value breaks
    at least one of the two.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,string>", _STRICT).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def quote_numbers(text: Column) -> Column:
    """Valid JSON with every number turned into a string of the same spelling,
    so that reading it as text keeps ``25000000.5`` and ``17.410``."""
    return F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
