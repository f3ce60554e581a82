"""Base64url decoding and UTF-8 repair."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_base64url(data: Column) -> Column:
    """Bytes of base64url text, padding optional.

    ``unbase64`` ignores ``-`` and ``_``, so they are mapped to the standard
    alphabet first, with ``replace``, which is several times faster than ``translate``.
    """
    return F.unbase64(F.replace(F.replace(data, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")))


def is_valid_base64url(data: Column) -> Column:
    """True when ``data`` is well-formed base64url.

    Only ``A-Z a-z 0-9 - _``, optionally followed by ``=`` padding that makes
    the length divisible by 4; the unpadded length mod 4 must not be 1.

    One pattern match checks the characters; once it holds, every ``=`` is
    trailing padding, so the unpadded length comes from a trim.
    """
    shape_ok = data.rlike(r"^[A-Za-z0-9_-]*={0,2}\z")
    unpadded_length = F.length(F.rtrim(data, F.lit("=")))
    pad_ok = (unpadded_length == F.length(data)) | ((F.length(data) % 4) == 0)
    return shape_ok & pad_ok & ((unpadded_length % 4) != 1)


def decoded_size(data: Column) -> Column:
    """Number of bytes that well-formed base64url ``data`` decodes to: six bits a character."""
    return F.floor(F.length(F.rtrim(data, F.lit("="))) * 6 / 8).cast("bigint")


def utf8_text(raw: Column) -> Column:
    """Read bytes as UTF-8, each maximal ill-formed subsequence becoming U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))
