"""JSON text helpers that run inside the JVM, plus one Arrow-batched encoder.

Offer records stay JSON text from the decoder to the writer: a struct would merge "absent" with
"null", and a variant reorders keys. These helpers work on that text directly.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Matches the text up to the next empty object that is not inside a string literal, then the empty
# object itself. \G anchors each match where the previous one ended, so string literals are always
# consumed whole and a "{}" inside text is never seen as an object.
EMPTY_OBJECT_PATTERN = r'\G((?:[^"{]++|"(?:[^"\\]++|\\.)*+"|\{(?!\s*+\}))*+)\{\s*+\}'

# A JSON string literal, escapes included.
STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

STRING_LITERAL = re.compile(r'"(?:[^"\\]|\\.)*"')
LONE_SURROGATE = re.compile("[\ud800-\udfff]")

# A string literal without raw control characters, and what valid JSON holds besides its strings.
STRICT_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\.)*+"'
STRUCTURE_PATTERN = r"^[\s{}\[\],:0-9eE+\-.truefalsn]*$"
# A raw control character, or a single quote where a string may begin.
LOOSE_PATTERN = r"[\x00-\x1f'](?<=[\x00-\x1f]|^'|[\[{,: ]')"

# A number that a parser may not keep as written: one with an exponent, or with 16 characters or more.
LONG_NUMBER = r"-?[0-9][0-9.eE+\-]{15,}+|-?[0-9.]++[eE][+\-]?[0-9]++"
# The text up to the next such number outside string literals, then the number.
LONG_NUMBER_PATTERN = (
    r'\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+"|(?!' + LONG_NUMBER + r")-?[0-9][0-9.eE+\-]*+)*+)(" + LONG_NUMBER + ")"
)
# Put before such a number when it travels as a string.
NUMBER_MARK = r"\u0001number "

# White space that JSON allows around a value.
JSON_SPACE = " \t\n\r"
BYTE_ORDER_MARK = "﻿"


def null_empty_objects(col: Column | str) -> Column:
    """Replace every empty JSON object with null, at any depth, without cascading.

    {"a":{"b":{}}} becomes {"a":{"b":null}}; keys, array positions, strings holding "{}", [] and
    other values are left as they are. A whole value {} becomes null. Expects valid JSON text.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit(EMPTY_OBJECT_PATTERN), F.lit("$1null"))


def count_empty_objects(col: Column | str) -> Column:
    """Number of empty objects in JSON text, ignoring any "{}" that sits inside a string."""
    c = F.col(col) if isinstance(col, str) else col
    structure = F.regexp_replace(c, F.lit(STRING_LITERAL_PATTERN), F.lit('""'))
    return F.size(F.regexp_extract_all(structure, F.lit(r"\{\s*\}"), F.lit(0)))


def strip_json_text(col: Column | str) -> Column:
    """Drop one leading byte-order mark, then JSON white space on both sides."""
    c = F.col(col) if isinstance(col, str) else col
    no_bom = F.when(c.startswith(BYTE_ORDER_MARK), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return _unless_braced(c, F.btrim(no_bom, F.lit(JSON_SPACE)))


def _unless_braced(text: Column, stripped: Column) -> Column:
    """The stripped text. Text from brace to brace has nothing to strip and is not searched for it."""
    return F.when(text.startswith("{") & text.endswith("}"), text).otherwise(stripped)


def is_json_object(col: Column | str) -> Column:
    """True when the text, white space aside, is exactly one JSON object; never null."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = _unless_braced(c, F.btrim(c, F.lit(JSON_SPACE)))
    return is_complete_json(trimmed) & F.coalesce(trimmed.startswith("{"), F.lit(False))


def is_complete_json(trimmed: Column | str) -> Column:
    """True when already-trimmed text is exactly one JSON value.

    The text must be the only element of an array and the only member of an object at once, so it
    can neither end early nor go on after its value. Spark's parser takes single quotes and raw
    control characters; what is left without the proper string literals shows them. Only text that may
    hold either is searched for them.
    """
    t = F.col(trimmed) if isinstance(trimmed, str) else trimmed
    one_element = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    one_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit("}")))) == 1
    structure = F.regexp_replace(t, F.lit(STRICT_STRING_PATTERN), F.lit(""))
    strict = ~t.rlike(LOOSE_PATTERN) | structure.rlike(STRUCTURE_PATTERN)
    return F.coalesce((t != "") & one_element & one_member & strict, F.lit(False))


def as_json_text(texts: Column, values: Column) -> Column:
    """Array elements as JSON text. `texts` holds them as Spark reads an array of strings, where a
    string has lost its quotes; `values` holds the same elements as variants, which tell strings.

    There are no variants when an object of the text repeats a key and the session does not allow that.
    Then an element that is no JSON by itself is taken for a string."""
    quoted = F.zip_with(
        texts, values, lambda t, v: F.when(F.schema_of_variant(v) == "STRING", F.to_json(v)).otherwise(t)
    )
    guessed = F.transform(texts, lambda t: F.when(t.isNull() | is_complete_json(t), t).otherwise(_as_string(t)))
    return F.when(F.exists(texts, lambda t: ~t.startswith("{")), F.coalesce(quoted, guessed)).otherwise(texts)


def _as_string(text: Column) -> Column:
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]$", 1)


def shield_numbers(text: Column) -> Column:
    """JSON text whose long numbers are marked strings, so that parsing keeps every digit."""
    marked = F.regexp_replace(text, F.lit(LONG_NUMBER_PATTERN), F.lit(f'$1"\\{NUMBER_MARK}$2"'))
    # Few texts have any: only a number after a bracket, colon or comma is worth the long way.
    return F.when(text.rlike(r"[\[:,]\s*+-?(?:[0-9.]{15}|[0-9.]++[eE])"), marked).otherwise(text)


def unshield_numbers(text: Column) -> Column:
    """The marked strings as numbers again."""
    plain = F.regexp_replace(text, F.lit(f'"\\{NUMBER_MARK}([^"]*)"'), F.lit("$1"))
    return F.when(F.contains(text, F.lit(NUMBER_MARK)), plain).otherwise(text)


def _plain_string(match: re.Match) -> str:
    """One string literal with every escape undone that a line can do without. Half of a surrogate
    pair is no character and stays an escape."""
    literal = match.group()
    if "\\" not in literal:
        return literal
    plain = json.dumps(json.loads(literal), ensure_ascii=False)
    return LONE_SURROGATE.sub(lambda m: f"\\u{ord(m.group()):04x}", plain)


@F.pandas_udf(StringType())
def _undo_escapes(line: pd.Series) -> pd.Series:
    return line.map(lambda x: None if x is None else STRING_LITERAL.sub(_plain_string, x))


def encode_json_line(col: Column | str) -> Column:
    """Encode JSON text as one compact line: key order, nulls and numbers kept as written, non-ASCII
    characters as themselves.

    Control characters, quote and backslash stay escaped, so the line holds no raw line break. A null
    payload gives the text null. Only lines with escapes to undo pass through Python.
    """
    c = F.col(col) if isinstance(col, str) else col
    compact = F.regexp_replace(F.coalesce(c, F.lit("null")), F.lit(f"({STRING_LITERAL_PATTERN})|[ \\t\\r\\n]+"), F.lit("$1"))
    escaped = c.rlike(r"\\[u/]")  # asked of the text as it is, or most lines would be made compact twice
    return F.coalesce(_undo_escapes(F.when(escaped, compact)), compact)
