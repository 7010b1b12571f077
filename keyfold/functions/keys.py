"""Business-key expressions: the undelimited key text, its 32-bit fingerprint, a wide
fingerprint that tells every key apart, and the text behind a repeatable sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyfold.schema import KEY_COLUMNS


def _text(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    # Integers print as plain digits, timestamps as yyyy-MM-dd HH:mm:ss with a
    # fraction only when it is not zero.
    return col.cast("string")


def key_text(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """The key parts as text run together with no separator; null if any part is null.

    This is the text the 32-bit fingerprint is computed from.  It is ambiguous by
    construction: zones (1, 23) and (12, 3) render alike.
    """
    return F.concat(*[_text(c) for c in columns])


def key_hash(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Signed 32-bit Murmur3 (seed 42) of :func:`key_text`; 42 when a key part is null.

    Spark's ``hash`` mixes each byte after the last whole 4-byte word as a word of its
    own, which is exactly the fingerprint stored with every target row.
    """
    return F.hash(key_text(columns))


def tagged_key_text(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """An injective text encoding of the key: each part is ``N;`` when null, else
    ``V<length>:<text>;``.  Equal keys give equal text and distinct keys distinct text,
    so (1, 23) differs from (12, 3) and (1, null) from (null, 1).
    """
    parts = []
    for c in columns:
        t = _text(c)
        parts.append(
            F.when(t.isNull(), F.lit("N;")).otherwise(
                F.concat(F.lit("V"), F.length(t).cast("string"), F.lit(":"), t, F.lit(";"))
            )
        )
    return F.concat(*parts)


def wide_key_fingerprint(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """256-bit SHA-2 fingerprint (hex) of :func:`tagged_key_text`."""
    return F.sha2(tagged_key_text(columns), 256)


def sample_key_text(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """Key parts joined by ``|``, null written as empty text."""
    return F.concat_ws("|", *[F.coalesce(_text(c), F.lit("")) for c in columns])


def key_sample_point(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """The first 8 hex digits of the MD5 of :func:`sample_key_text`, as an unsigned
    number in [0, 2**32).  Depends on the key only, never on partitioning or seeds."""
    return F.conv(F.substring(F.md5(sample_key_text(columns)), 1, 8), 16, 10).cast("bigint")


def any_null(columns: Sequence[str] = KEY_COLUMNS) -> Column:
    """True when at least one of the columns is null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_safe_equal(left: Sequence[str], right: Sequence[str]) -> Column:
    """Column-by-column equality where null equals null, as one join condition.

    Spark plans ``<=>`` keys as ordinary equi-join keys, so this still hashes or
    sorts on the key and never degrades to a nested loop.
    """
    return reduce(
        lambda a, b: a & b, [F.col(l).eqNullSafe(F.col(r)) for l, r in zip(left, right)]
    )
