"""Finding and removing documents that contain passages of a benchmark.

The documents of a task form shards.  Each shard gets a suffix array over its words:
suffixes are ranked by their first 1, 2, 4, ... words, and every suffix of the benchmark is
looked up by binary search among the ranks of each step, which yields all places where
its passage starts.  Neighbouring places of one benchmark text join into the longest
verbatim matches, with their locations on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import set_aside, staged
from keyfold.llm.memory import released_after
from keyfold.llm.words import ALPHANUMERIC, LOWER, hash_words, slices

_MATCH = "array<struct<item_id:string,start:int,item_start:int,n_words:int>>"


@dataclass(frozen=True)
class Passages:
    """A block of benchmark texts: word codes (0 ends a text), and all windows."""

    words: np.ndarray  # distinct word hashes, sorted
    codes: np.ndarray  # one number per word: its place in ``words`` plus one
    starts: np.ndarray  # where each window starts in ``codes``
    lengths: np.ndarray  # its number of words
    item: np.ndarray  # the text it belongs to
    offset: np.ndarray  # its first word within that text
    item_ids: list


def passages(item_ids: list, texts: list, window: int) -> Passages:
    hashes, first = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC, LOWER)
    words, codes = np.unique(hashes, return_inverse=True)
    sizes = np.diff(first)
    spaced = np.zeros(len(codes) + len(texts), np.int64)
    spaced[np.arange(len(codes)) + np.repeat(np.arange(len(texts)), sizes)] = codes + 1
    windows = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    return Passages(words, spaced, first[item] + item + offset, np.minimum(sizes, window)[item], item, offset, item_ids)


class SuffixArray:
    """Suffixes of a word sequence in the order of their first words."""

    def __init__(self, codes: np.ndarray, sought: np.ndarray):
        self.ranks, self.sought = [codes], [sought]

    def _pairs(self, ranks: np.ndarray, step: int) -> np.ndarray:
        pairs = np.zeros(len(ranks), np.int64)
        if step < len(ranks):
            left, right = ranks[:-step], ranks[step:]
            pairs[:-step] = np.where((left > 0) & (right > 0), (left << 32) | right, 0)
        return pairs

    def _rank(self, level: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks by twice as many words or fewer; the sought sequence's suffixes get the
        rank of the equal suffix here, or 0 if there is none."""
        distinct, ranks = np.unique(np.append(self._pairs(self.ranks[level], step), 0), return_inverse=True)
        pairs = self._pairs(self.sought[level], step)
        found = np.searchsorted(distinct, pairs)
        found[found == len(distinct)] = 0
        return ranks[:-1], np.where(distinct[found] == pairs, found, 0)

    def by_first(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of all suffixes by their first ``length`` words, here and in the sought
        sequence; equal words have equal ranks, and 0 stands for none."""
        level = length.bit_length() - 1
        while len(self.ranks) <= level:
            ranks, sought = self._rank(len(self.ranks) - 1, 1 << (len(self.ranks) - 1))
            self.ranks.append(ranks)
            self.sought.append(sought)
        if length > 1 << level:
            return self._rank(level, length - (1 << level))
        return self.ranks[level], self.sought[level]


def _found(ranks: np.ndarray, document: np.ndarray, sought: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, ...]:
    """Places whose words are sought, and pairs of a place and a sought passage.

    Of places in one document, or passages in one text, that have the same words only the
    first is paired, so the pairs don't multiply where a text repeats itself."""
    held = np.zeros(max(ranks.max(initial=0), sought.max(initial=0)) + 1, bool)
    held[sought] = True
    held[0] = False
    places = np.flatnonzero(held[ranks])
    _, once = np.unique(document[places] * len(held) + ranks[places], return_index=True)
    own = places[once]
    known = np.flatnonzero(sought)
    _, once = np.unique(sought[known] * (item.max(initial=0) + 1) + item[known], return_index=True)
    passages = known[once]  # in the order of their ranks
    low, high = (np.searchsorted(sought[passages], ranks[own], side) for side in ("left", "right"))
    n = high - low
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
    return places, np.repeat(own, n), passages[at]


def _shard_matches(column: pa.Array, sought: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each document's words start, which words of the shard are hit, and the matches
    as rows of document, first word, text, first word there, length."""
    hashes, first = hash_words(column, ALPHANUMERIC, LOWER)
    sizes = np.diff(first)
    codes = np.searchsorted(sought.words, hashes)
    codes[codes == len(sought.words)] = 0
    known = sought.words[codes] == hashes if len(sought.words) else np.zeros(len(hashes), bool)
    document = np.repeat(np.arange(len(sizes)), sizes)
    # Suffixes can only match within stretches of words the benchmark has; the others
    # are left out, with a gap (code 0) where they or a document's end were.
    kept = np.flatnonzero(known)
    gap = np.ones(len(kept), np.int64)
    gap[1:] = (np.diff(kept) > 1) | (np.diff(document[kept]) > 0)
    place = np.arange(len(kept)) + np.cumsum(gap)
    sequence = np.zeros(len(kept) + int(gap.sum()) + 1, np.int64)
    sequence[place] = codes[kept] + 1
    word_at = np.zeros(len(sequence), np.int64)
    word_at[place] = kept
    suffixes = SuffixArray(sequence, sought.codes)
    found, change = [], np.zeros(len(hashes) + 1, np.int64)
    for length in np.unique(sought.lengths):
        windows = np.flatnonzero(sought.lengths == length)
        ranks, ranks_sought = suffixes.by_first(int(length))
        places, where, which = _found(ranks, document[word_at] if len(hashes) else word_at, ranks_sought[sought.starts[windows]], sought.item[windows])
        change[word_at[places]] += 1
        change[word_at[places] + length] -= 1
        word, window = word_at[where], windows[which]
        found.append(np.stack([document[word], word - first[document[word]], sought.item[window], sought.offset[window], np.full(len(word), length)]))
    matches = np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)
    d, s, i, o, n = matches[:, np.lexsort((matches[1], matches[1] - matches[3], matches[2], matches[0]))]
    opens = np.ones(len(d), bool)
    opens[1:] = (d[1:] != d[:-1]) | (i[1:] != i[:-1]) | (s[1:] != s[:-1] + 1) | (o[1:] != o[:-1] + 1)
    head = np.flatnonzero(opens)
    length = np.diff(np.append(head, len(d))) - 1 + n[head]
    return first, np.cumsum(change[:-1]) > 0, np.stack([d[head], s[head], i[head], o[head], length])


def _matcher(sought: Passages, text: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            earlier = "matches" in batch.schema.names
            for part in slices(batch, batch.schema.names[text], 4 << 20):
                first, hit, (d, s, i, o, n) = _shard_matches(part.column(text), sought)
                ids = pa.array([sought.item_ids[k] for k in i], pa.string())
                columns, names = part.columns, part.schema.names
                if earlier:
                    *columns, _, _, before, known = columns
                    names = names[:-4]
                    for start, marks in zip(first, known):
                        own = np.unpackbits(np.frombuffer(marks.as_buffer(), np.uint8)).astype(bool)
                        hit[start : start + len(own)] |= own[: len(hit) - start]
                    fields = before.flatten().flatten()
                    d = np.append(np.repeat(np.arange(len(before)), before.value_lengths().to_numpy()), d)
                    ids = pa.concat_arrays([fields[0], ids])
                    s, o, n = (np.append(f.to_numpy(), c) for f, c in zip(fields[1:], (s, o, n)))
                order = np.lexsort((o, s, d))
                d, s, o, n, ids = d[order], s[order], o[order], n[order], ids.take(pa.array(order))
                hits = np.append(0, np.cumsum(hit))
                entries = pa.StructArray.from_arrays(
                    [ids, *(pa.array(c.astype(np.int32)) for c in (s, o, n))],
                    ["item_id", "start", "item_start", "n_words"],
                )
                lists = pa.ListArray.from_arrays(np.searchsorted(d, np.arange(len(first))).astype(np.int32), entries)
                marks = [np.packbits(hit[a:b]).tobytes() if hits[b] > hits[a] else b"" for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.diff(first)), pa.array(hits[first[1:]] - hits[first[:-1]]), lists, pa.array(marks, pa.binary())],
                    [*names, "n_words", "n_hit", "matches", "hit_words"],
                )

    return rows


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int, most: int) -> Iterator[Passages]:
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_column).cast("string"), text_column).where(F.col(text_column).isNotNull())
    for item, text in rows.toLocalIterator():
        if texts and size + len(text) > most:
            yield passages(ids, texts, window)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text)
    yield passages(ids, texts, window)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 13,
    block_characters: int = 32 << 20,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark passage) and
    ``matches``: the longest verbatim matches of at least ``window`` words, or of a whole
    benchmark text that is shorter.  Each has the item, the first word on both sides and
    its length.  Where a document or an item repeats a passage, its first place is listed.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII;
    ASCII capitals count as small letters.  A null text has no words.  Items without an id
    mark words and have a null ``item_id``.  The benchmark goes to the tasks in blocks of
    at most ``block_characters``; each further block is one more pass over ``docs``, whose
    rows are written to the shared work folder in between.  Columns of the three result
    names are replaced.
    """
    found = docs.drop("n_words", "n_hit", "matches", "hit_words")
    given = found.columns
    text = found.columns.index(text_column)
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in found.schema)
    schema += f", n_words long, n_hit long, matches {_MATCH}, hit_words binary"
    for number, block in enumerate(_blocks(benchmark, item_column, item_text_column, window, block_characters)):
        if number:
            found = staged(found, "benchmark-matches")
        found = found.mapInArrow(released_after(_matcher(block, text)), schema)
    return found.select(*given, "n_words", "n_hit", "matches")


def is_contaminated(share: float = 0.05) -> F.Column:
    """At least this share of a document's words is benchmark text."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, share: float = 0.05, **options) -> DataFrame:
    """``docs`` without those of whose words at least ``share`` lie in passages of the
    benchmark.  Options are those of :func:`benchmark_matches`."""
    docs, own = set_aside(docs, "n_words", "n_hit", "matches", "hit_words")
    return benchmark_matches(docs, benchmark, **options).where(~is_contaminated(share)).select(*own)
