"""Tokens that stand for values: equal values have equal tokens, and only the secret's owner can recompute them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes of a SHA-256 block


def keyed_token(value: Column, secret: str) -> Column:
    """Lower-case hex HMAC-SHA-256 of the value's text in UTF-8; null stays null.

    The secret's padded form is a literal of the query plan, so keep plans and event logs as private as the secret.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)
