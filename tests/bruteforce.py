"""Plain-Python versions of what some jobs compute, for checking them row by row."""

from __future__ import annotations

import datetime as dt

_MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _MASK


def _mix(h: int, k: int) -> int:
    k = (k * 0xCC9E2D51) & _MASK
    k = _rotl(k, 15)
    k = (k * 0x1B873593) & _MASK
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & _MASK


def murmur3_spark(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86 32-bit as Spark's ``hash`` computes it on a string: whole
    little-endian 4-byte words, then every remaining byte (sign-extended) as a word of
    its own, then the standard finalisation.  Signed result."""
    h = seed
    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h = _mix(h, int.from_bytes(data[i : i + 4], "little"))
    for b in data[n:]:
        h = _mix(h, (b - 256 if b > 127 else b) & _MASK)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def spark_text(v) -> str | None:
    """How Spark casts a whole number or wall-clock time to text."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        text = v.strftime("%Y-%m-%d %H:%M:%S")
        if v.microsecond:
            text += ("." + f"{v.microsecond:06d}").rstrip("0")
        return text
    return str(int(v))


def key_hash(parts) -> int:
    texts = [spark_text(p) for p in parts]
    if any(t is None for t in texts):
        return 42
    return murmur3_spark("".join(texts).encode("utf-8"))
