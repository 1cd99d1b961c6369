"""JSON texts whose numbers keep their spelling.

``from_json`` with string columns gives the text of any member, but it writes numbers
anew (``1.50`` becomes ``1.5``) and doesn't tell a string from another value.  A *tagged*
text is the same document with every value that is a string or a number turned into a
string behind a control character of its kind.  Members parsed from it are read with the
functions below.  Members may repeat; the last one counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: RFC 8259, without the parser's own extensions or limits on long values.
OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1)}
END_OF_TEXT = "~end of text~"

NUMBER, STRING = "\x01", "\x02"
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
#: Everything up to a string that is no member name, and that string.
_STRING_VALUE = rf'\G((?:[^"]++|"{_CHARACTERS}"\s*+:)*+)"({_CHARACTERS})"'
#: Everything up to a number outside of strings, and that number.
_NUMBER_VALUE = (rf'\G((?:[^"0-9-]++|"{_CHARACTERS}")*+)'
                 r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[\s,\]}]|$)")


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; false for NULL.

    The parser alone stops after the first value and ignores what follows, so the text
    is read as the first of two array elements."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{END_OF_TEXT}"]')),
                         "array<string>", OPTIONS)
    return F.coalesce((F.size(parsed) == 2) & (F.element_at(parsed, -1) == END_OF_TEXT),
                      F.lit(False))


def success_member(text: Column) -> Column:
    """Whether a JSON object's member ``success`` is the JSON value true."""
    success = F.from_json(text, "struct<success: boolean>", OPTIONS)["success"]
    return F.coalesce(success, F.lit(False))


def tagged(text: Column) -> Column:
    """The tagged form of a JSON text; a text that isn't JSON stays unreadable."""
    strings = F.regexp_replace(text, _STRING_VALUE, r'$1"\\u0002$2"')
    return F.regexp_replace(strings, _NUMBER_VALUE, r'$1"\\u0001$2"')


def members(text: Column, names: Sequence[str]) -> Column:
    """Struct of the named members of a tagged object."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return F.from_json(text, schema, OPTIONS)


def array_items(text: Column) -> Column:
    """The items of a tagged array; NULL for any other value."""
    return F.when(text.rlike(r"^\s*\["), F.from_json(text, "array<string>", OPTIONS))


def is_string(value: Column) -> Column:
    return value.startswith(STRING)


def is_number(value: Column) -> Column:
    return value.startswith(NUMBER)


def _untagged(value: Column) -> Column:
    numbers = F.regexp_replace(value, r'(?<!\\)"\\u0001([^"]++)"(?!:)', "$1")
    return F.regexp_replace(numbers, r'(?<!\\)"\\u0002', '"')


def value_text(value: Column) -> Column:
    """A string's own characters; the JSON text of any other value.  NULL for a missing
    member and for JSON null."""
    return F.when(is_string(value) | is_number(value), F.substring(value, F.lit(2), F.length(value))
                  ).otherwise(_untagged(value))


def json_text(value: Column) -> Column:
    """The compact JSON text of a value, members in their order."""
    quoted = F.to_json(F.array(value_text(value)))
    return F.when(is_string(value), F.substring(quoted, F.lit(2), F.length(quoted) - 2)
                  ).otherwise(value_text(value))
