"""Word rules shared by the text operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return, so ``bytes.split()`` and the pattern below agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def word_count(text: Column) -> Column:
    """Number of words; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
