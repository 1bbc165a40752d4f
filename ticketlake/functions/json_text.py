"""Fields of JSON objects as text, with numbers and booleans told apart from strings.

Spark reads a JSON object into a text map, but prints numbers its own way and
leaves no trace of what was a string.  So numbers and booleans are quoted before
parsing, with a mark in front.  Escaped backslashes are set aside meanwhile, so
that a backslash before a quote always escapes it.  Both marks are Unicode
noncharacters, which no exchanged text holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BARE, BACKSLASH = "\ufdd0", "\ufdd1"

# The quote that ends a name (not an escaped one), its colon, and a complete number or boolean.
_AFTER_NAME = r'(?<!\\)"(\s*:\s*)'
_VALUE = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)"
_END = r"(?=\s*[,}])"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def marked_fields(text: Column) -> Column:
    """Text map of a JSON object; numbers and booleans start with a mark.

    NULL unless the text is one JSON object and nothing else.
    """
    pair = F.lit("\\\\")
    quoted = F.regexp_replace(F.replace(text, pair, F.lit(BACKSLASH)), _AFTER_NAME + _VALUE + _END, f'"$1"{BARE}$2"')
    quoted = F.replace(quoted, F.lit(BACKSLASH), pair)
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), "array<map<string,string>>", _STRICT)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def as_written(value: Column) -> Column:
    """A marked value as its JSON text has it; objects and arrays within it too."""
    nested = F.regexp_replace(value, f'"{BARE}([^"]*)"', "$1")
    return F.when(value.startswith(BARE), F.substr(value, F.lit(2))).otherwise(nested)


def as_python_text(value: Column) -> Column:
    """A marked value as the text that Python's ``str`` gives: 12.0, 0.001, True."""
    bare = F.substr(value, F.lit(2))
    number = F.when(bare.rlike("^-?[0-9]+$"), bare).otherwise(plain_double(bare))
    return F.when(value.startswith(BARE), F.when(bare.isin("true", "false"), F.initcap(bare)).otherwise(number)).otherwise(as_written(value))


def plain_double(number: Column) -> Column:
    """Shortest decimal that reads back as the same double, without an exponent."""
    text = number.cast("double").cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    whole = F.concat(F.rpad(digits, exponent + 1, "0"), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), exponent + 1), F.lit("."), F.substr(digits, exponent + 2))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    plain = F.when(exponent < 0, small).when(F.length(digits) > exponent + 1, split).otherwise(whole)
    return F.when(exponent.isNull(), text).otherwise(F.concat(sign, plain))
