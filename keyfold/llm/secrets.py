"""Finding secrets in text.

Three patterns find assignments to secret names, cloud access keys and long hexadecimal
strings.  A token-efficiency test finds the rest: ordinary words need few tokens for their
length, random strings nearly one for every character or two.  Words joined to a random
string, as in a path or an assignment, would hide it in the average, so the parts of a
long string are judged as well.  Digests and identifiers of known form are random but no
secrets, so the test leaves them out.
"""

from __future__ import annotations

import math
import re
from itertools import islice, takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.vocabulary import byte_pairs, read_vocabulary

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: UUIDs and digests of 128 to 512 bits.
_IDENTIFIER = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}"
    r"|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
)
_KNOWN = re.compile(rf"{_IDENTIFIER}|[0-9_+/=-]+")
#: What stands between signs in a run: an identifier, a number, or anything else.
_PART = re.compile(rf"(?P<known>(?:{_IDENTIFIER})(?![A-Za-z0-9]))|(?P<number>[0-9]+(?![A-Za-z0-9]))|[A-Za-z0-9]+")
_SHORTEST = 20


def _random_parts(text: str, start: int, end: int, encoding, most_characters_per_token: float) -> list[tuple[int, int, int]]:
    """The stretches of whole parts of ``text[start:end]`` that need most tokens for their
    length.  A part counts for a stretch by the tokens it has too many and against it by
    those it saves; signs don't count, as random strings and joined words both hold them."""
    parts = []
    for m in _PART.finditer(text, start, end):
        size = m.end() - m.start()
        if m["known"]:
            excess = -math.inf
        elif m["number"]:
            excess = -size
        else:
            excess = most_characters_per_token * len(encoding.encode_ordinary(m.group())) - size
        parts.append((m.start(), m.end(), excess))
    found, at = [], 0
    while at < len(parts):
        total = most = 0.0
        last = at
        for i in range(at, len(parts)):
            total += parts[i][2]
            if total <= 0:
                break
            if total > most:
                most, last = total, i
        first, behind = parts[at][0], end if last == len(parts) - 1 else parts[last][1]  # with any padding
        if most and behind - first >= _SHORTEST:
            found.append((first, 3, behind))
        at = last + 1
    return found


def secret_spans(text: str | None, encoding, most_characters_per_token: float) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of every secret, in order."""
    spans: list[tuple[int, int, int]] = []
    if not text:
        return spans
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    runs = []
    # Access keys and hexadecimal strings always lie within a long run of such characters.
    for run in _RUN.finditer(text):
        runs.append(run.span())
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text, *run.span())]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text, *run.span())]
    taken: list[list[int]] = []  # what these secrets cover, in disjoint stretches
    for start, _, end in sorted(spans):
        if taken and start <= taken[-1][1]:
            taken[-1][1] = max(end, taken[-1][1])
        else:
            taken.append([start, end])
    at = 0
    for start, end in runs:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            string = text[start:end]
            if _KNOWN.fullmatch(string):
                continue
            if len(string) < most_characters_per_token * len(encoding.encode_ordinary(string)):
                spans.append((start, 3, end))
                continue
        for first, last in [*takewhile(lambda t: t[0] < end, islice(taken, at, None)), (end, end)]:
            if first - start >= _SHORTEST:
                spans += _random_parts(text, start, first, encoding, most_characters_per_token)
            start = last
    return sorted(spans)


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    most_characters_per_token: float = 1.8,
    vocabulary: str = "byte_bpe_50k.tiktoken",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """``docs`` with ``secrets``: an array of ``kind``, ``start`` and ``end`` in characters,
    by start and then by kind; empty for a null text.

    ``random`` marks strings of 20 or more characters with fewer than
    ``most_characters_per_token`` characters a token, also where ``+ / = _`` or ``-`` join
    them to words or other secrets.  It never overlaps another secret.
    A column named ``secrets`` is replaced.
    """
    ranks = read_vocabulary(vocabulary, tokenizer_dir)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(text: pd.Series) -> pd.Series:
        encoding = byte_pairs(ranks)
        return pd.Series([
            [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t, encoding, most_characters_per_token)]
            for t in text
        ], dtype=object)

    return docs.withColumn("secrets", spans(F.col(text_column)))
