"""Encoding classes and the Latin-1 to UTF-8 reinterpretation, as Spark expressions.

A common kind of damage in text exports is UTF-8 bytes decoded as Latin-1
("mojibake": ``café`` stored as ``cafÃ©``). Re-reading the Latin-1 bytes of the
text as UTF-8 undoes one layer of it, but applied blindly it damages correct
text. These expressions classify values so that only damaged ones are fixed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.util import as_col

REPLACEMENT_CHAR = "�"

# Encoding classes, in the order they are tested; the first match wins.
ENCODING_CLASSES = ("null", "lossy", "ascii", "mojibake", "clean")

_BEYOND_LATIN1 = r"[^\x00-\xFF]"
_BEYOND_ASCII = r"[^\x00-\x7F]"


def latin1_bytes(value) -> Column:
    """Latin-1 bytes of the text, with characters beyond U+00FF written as '?'."""
    return F.encode(F.regexp_replace(as_col(value), _BEYOND_LATIN1, "?"), "ISO-8859-1")


def reinterpret_latin1_as_utf8(value) -> Column:
    """Re-read the value's Latin-1 bytes as UTF-8; invalid sequences become U+FFFD.

    Fixes one layer of mojibake (``Ã©`` to ``é``) but turns a correct ``é`` into
    U+FFFD and ``€`` into ``?``. Null stays null.
    """
    return F.make_valid_utf8(latin1_bytes(value).cast("string"))


def is_ascii(value) -> Column:
    return ~as_col(value).rlike(_BEYOND_ASCII)


def latin1_bytes_are_utf8(value) -> Column:
    """True when every character is at most U+00FF and those bytes form valid UTF-8."""
    v = as_col(value)
    return ~v.rlike(_BEYOND_LATIN1) & F.is_valid_utf8(latin1_bytes(v).cast("string"))


def encoding_class(value) -> Column:
    """One of ``null``, ``lossy``, ``ascii``, ``mojibake`` or ``clean``."""
    v = as_col(value)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v.contains(REPLACEMENT_CHAR), F.lit("lossy"))
        .when(is_ascii(v), F.lit("ascii"))
        .when(latin1_bytes_are_utf8(v), F.lit("mojibake"))
        .otherwise(F.lit("clean"))
    )


def repair_mojibake(value) -> Column:
    """Reinterpret values classed as mojibake, once; keep every other value as it is."""
    v = as_col(value)
    return F.when(encoding_class(v) == "mojibake", reinterpret_latin1_as_utf8(v)).otherwise(v)
