"""Column expressions for the dump dialect: ';'-separated, optionally quoted fields.

Inside double quotes ';' is text and a doubled quote stands for one quote.
A quote that closes a field early ends the field there; anything up to the
next separator is dropped (a backslash before the quote stays in the text).
Everything runs as JVM regular expressions, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field and the separator before it, read from left to right: quoted text first, if
# the field opens with a quote, then everything up to the next separator.  The possessive
# quantifiers never step back, so a field of any length is read without recursion.
FIELD = r';((?:"[^"]*+(?:""[^"]*+)*+"?)?[^;]*+)'
QUOTED_FIELD = r'^"([^"]*+(?:""[^"]*+)*+)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def split_fields(line: Column) -> Column:
    """The raw fields of a line (quotes still on), trailing empty fields kept."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Field text without its quotes and with doubled quotes collapsed."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_FIELD, 1), '""', '"')
    return F.when(field.startswith('"'), inner).otherwise(field)


def text_or_null(field: Column) -> Column:
    """Unquoted text; a missing or empty field gives null."""
    value = unquote(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def integer_or_null(field: Column, type_name: str = "bigint") -> Column:
    """An integer field; empty, non-integer or out-of-range text gives null."""
    value = F.trim(unquote(field))
    return F.when(value.rlike(INTEGER_TEXT), value.try_cast(type_name))


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based), null when the line is shorter."""
    return F.get(fields, i)
