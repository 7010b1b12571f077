"""Public tokenizer files.  The driver reads a file once and sends its contents (a few MB)
with the task, so executors need no copy."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

#: Splits text before byte pairs are merged; belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from ``folder``, or else from the one named in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def byte_pairs(ranks: bytes):
    """A ``tiktoken`` encoding of a rank file's contents."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
