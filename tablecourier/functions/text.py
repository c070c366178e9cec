"""Column expressions for the character rules the loaders share.

Digit and white-space classes are built from the Unicode database at import time
rather than listed by hand.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def _build_digit_table() -> tuple[str, str]:
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


# Every non-ASCII decimal digit (general category Nd) and its ASCII value.
NON_ASCII_DIGITS, ASCII_VALUES = _build_digit_table()

# Characters Python's str.strip() and int() treat as white space.
PY_SPACE_CLASS = "[" + "".join(
    f"\\x{{{cp:X}}}" for cp in range(sys.maxunicode + 1) if chr(cp).isspace()
) + "]"


def ascii_digits(c: Column) -> Column:
    """Replace decimal digits of any script by their ASCII digits.

    Text that is all ASCII (almost every field) skips the table lookup.
    """
    return F.when(F.octet_length(c) != F.length(c), F.translate(c, NON_ASCII_DIGITS, ASCII_VALUES)) \
        .otherwise(c)


# Characters U+0000 to U+0020, which Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(cp) for cp in range(0x21))


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def py_strip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, rf"\A{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+\z", "")


def signed_long(c: Column) -> Column:
    """An optional sign then decimal digits of any script, in 64-bit range; else null."""
    a = ascii_digits(c)
    return F.when(a.rlike(r"\A[+-]?[0-9]+\z"), a.try_cast("bigint"))


def underscored_long(c: Column) -> Column:
    """Like ``signed_long`` but single underscores may separate digits."""
    a = ascii_digits(c)
    return F.when(
        a.rlike(r"\A[+-]?[0-9]+(_[0-9]+)*\z"), F.regexp_replace(a, "_", "").try_cast("bigint")
    )


def drop_bom(c: Column) -> Column:
    """Remove one U+FEFF at the very start of the text."""
    return F.regexp_replace(c, "\\A\\x{FEFF}", "")


def utf8_lenient(payload: Column) -> Column:
    """Decode bytes as UTF-8, turning every invalid byte sequence into U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))
