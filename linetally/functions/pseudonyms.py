"""Keyed pseudonyms as column expressions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes in at a time


def hmac_sha256(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text's UTF-8 bytes as lowercase hex (RFC 2104)."""
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonym(text: Column, key: bytes) -> Column:
    """A name for ``text`` that can't be traced back without the key: ``x`` and 32 hex digits."""
    return F.concat(F.lit("x"), F.substring(hmac_sha256(text, key), 1, 32))


def pseudonymized_line(line: Column, key: bytes) -> Column:
    """An access-log line with its client address and user name (fields 1 and 3) replaced.

    Fields are separated by runs of spaces, which stay as they are, like
    everything else. A user name of ``-`` stays too.
    """
    # up to the address, the address, up to the user name, the user name
    pieces = [F.regexp_extract(line, "^( *)([^ ]*)( +[^ ]+ +(?=[^ ]))?([^ ]*)", i) for i in range(1, 5)]
    lead, address, between, user = pieces
    rest = F.substring(line, F.length(F.concat(*pieces)) + 1, F.length(line))
    return F.concat(lead, F.when(address == "", "").otherwise(pseudonym(address, key)), between,
                    F.when(user.isin("", "-"), user).otherwise(pseudonym(user, key)), rest)
