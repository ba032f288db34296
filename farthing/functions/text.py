"""Text and key expressions: JSON members, key concatenation, surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_member_text(c: Column | str, member: str) -> Column:
    """Top-level JSON member as text; NULL for NULL or invalid JSON or a missing member.

    The member name is matched exactly (``clientid`` is not ``clientId``); a
    number gives its digits and a string its content. Text behind the value, or
    quotes other than ``"``, make the JSON invalid.
    """
    text = _col(c)
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.when(single & F.try_parse_json(text).isNotNull(), F.get_json_object(text, f"$.{member}"))


def joined_text(*parts: Column | str, sep: str = "-") -> Column:
    """Parts cast to text and joined by ``sep``; a missing part is empty text."""
    return F.concat_ws(sep, *[F.coalesce(_col(p).cast("string"), F.lit("")) for p in parts])


def surrogate_key(*parts: Column | str, salt: str, sep: str = "-") -> Column:
    """MD5 (32 lower-case hex digits) of the salt and the parts joined by ``sep``."""
    return F.md5(joined_text(F.lit(salt), *parts, sep=sep))


def row_key(*cols: Column | str, salt: str) -> Column:
    """Opaque key of a whole tuple of values, unique per distinct tuple and salt.

    The tuple is encoded as JSON (names, quoting and NULLs included) before
    hashing, so no two distinct tuples share the text that is hashed, unlike a
    plain separator join of values that may contain the separator.
    """
    named = [_col(c) for c in cols]
    return F.md5(F.concat(F.lit(salt + "|"), F.to_json(F.struct(*named))))


COMPACT_BYTES = 12


def compact_key(c: Column | str) -> Column:
    """At most 12 bytes that stand for a value's text where it is only compared, such as a join key.

    Short texts stand for themselves, longer ones are replaced by the start of their SHA-256; NULL stays NULL.
    Two of a billion texts share a key with a chance below 1 in 10^10.
    """
    text = _col(c).cast("string")
    return F.when(F.octet_length(text) <= COMPACT_BYTES, text.cast("binary")).otherwise(
        F.substring(F.unhex(F.sha2(text, 256)), 1, COMPACT_BYTES))


UUID = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def packed_text(c: Column | str) -> Column:
    """A text in a shorter form that ``unpacked_text`` reverses: UUIDs take 17 bytes, other texts one byte more than before."""
    text = _col(c)
    return F.when(text.rlike(UUID), F.concat(F.lit(b"\x01"), F.unhex(F.replace(text, F.lit("-"), F.lit(""))))).otherwise(
        F.concat(F.lit(b"\x00"), text.cast("binary")))


def unpacked_text(c: Column | str) -> Column:
    packed = _col(c)
    # Each byte is turned into digits once: within a condition, Spark would work out a shared text again for every part.
    parts = [F.hex(F.substring(packed, start, length)) for start, length in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))]
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.concat_ws("-", *parts))).otherwise(
        F.substring(packed, 2, 2**31 - 1).cast("string"))


def all_present(*cols: Column | str) -> Column:
    """True when every column is non-NULL, otherwise false; never NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & _col(c).isNotNull()
    return cond
