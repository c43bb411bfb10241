"""HTML character references, decoded with built-in expressions.

Spark has no regex replace with a callback, so each pass splits the text at the
references, maps the captured names through a literal lookup, and zips the pieces
back together.  Rows without an ``&`` skip the array work.

The two-pass rule: decimal references ``&#N;`` are decoded first (kept when N is
not a code point).  Then, only if the text holds a named reference other than
``&amp;``, every known HTML 4.01 name is decoded, ``&amp;`` becomes " and ", and
unknown names stay.  Hexadecimal references always stay.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_REF = r"&#[0-9]+;"
DECIMAL_DIGITS = r"&#([0-9]+);"
NAMED_REF = r"&[\p{L}\p{N}_]+;"
NAMED_NAME = r"&([\p{L}\p{N}_]+);"
# Replacement for &amp; once the named pass runs.
AMP_WORD = " and "
MAX_CODE_POINT = 0x10FFFF


def entity_map() -> Column:
    """Literal map from the 252 HTML 4.01 entity names to their characters (standard library table)."""
    pairs = sorted(html.entities.name2codepoint.items())
    return F.create_map(*[x for name, cp in pairs for x in (F.lit(name), F.lit(chr(cp)))])


def _splice(text: Column, split_pattern: str, capture_pattern: str, replace) -> Column:
    pieces = F.split(text, split_pattern, -1)
    captured = F.regexp_extract_all(text, F.lit(capture_pattern), 1)
    replacements = F.concat(F.transform(captured, replace), F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, replacements, lambda p, r: F.concat(p, r)), "")


def _decimal_char(digits: Column) -> Column:
    trimmed = F.regexp_replace(digits, "^0+", "")
    code = F.when(F.length(trimmed) == 0, F.lit(0)).when(F.length(trimmed) <= 7, trimmed.cast("int"))
    valid = code.isNotNull() & (code <= MAX_CODE_POINT) & ~code.between(0xD800, 0xDFFF)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(F.concat(F.lit("&#"), digits, F.lit(";")))


def decode_decimal(text: Column) -> Column:
    return F.when(text.contains("&#"), _splice(text, DECIMAL_REF, DECIMAL_DIGITS, _decimal_char)).otherwise(text)


def decode_named(text: Column, amp: str = AMP_WORD) -> Column:
    names = F.regexp_extract_all(text, F.lit(NAMED_NAME), 1)
    trigger = F.exists(names, lambda n: n != F.lit("amp"))
    known = entity_map()

    def replace(name: Column) -> Column:
        return F.when(name == F.lit("amp"), F.lit(amp)).otherwise(
            F.coalesce(F.try_element_at(known, name), F.concat(F.lit("&"), name, F.lit(";")))
        )

    return F.when(text.contains("&") & trigger, _splice(text, NAMED_REF, NAMED_NAME, replace)).otherwise(text)


def decode_entities(text: Column) -> Column:
    """Decode the character references of ``text`` by the two-pass rule."""
    return decode_named(decode_decimal(text))
