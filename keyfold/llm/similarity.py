"""Near-duplicate documents by the Jaccard similarity of their word n-grams, exactly.

All n-grams have one common order, rare ones first.  Two similar sets then share at least k
n-grams among the first few of each, their prefixes.  Every document chooses its own k: a
longer prefix meets more documents, but a pair needs k matches before it is worth comparing,
so k is set where the estimated work is least.

Groups of alike documents are not compared pair by pair.  Each document is first compared
with the most typical one among those that share its prefix.  What this joins needs no
further comparison among itself; only pairs from different groups are looked at again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import components
from keyfold.llm.frames import staged
from keyfold.llm.memory import released_after
from keyfold.llm.words import LOWER, NOT_BLANK, hash_phrases, hash_words, mix, slices

#: Prefixes are lengthened by at most so many n-grams.
MOST_MATCHES = 8
#: Comparing two documents costs about as much as meeting so many others.
_COMPARISON = 20
_CHUNK = 1 << 14
_BLOCK_ENTRIES = 1 << 21
_SET = "key long, n long, grams binary"
_BLOCK = "block int, frequent boolean, size int, entries binary"
_ENTRY = {"gram": np.int64, "key": np.int64, "n": np.int32, "at": np.int32, "matches": np.int32, "typical": np.int64}


def _sets(shingle: int, with_grams: bool, wanted: np.ndarray | None = None):
    """Each text's set of n-grams as sorted hashes, with a key that equal sets share.  With
    n-grams, a task passes on each set once, and only those that ``wanted`` may hold."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                words, first = hash_words(part.column("text"), NOT_BLANK, LOWER)
                phrases = mix(hash_phrases(words, shingle))
                keys, sizes, grams = [], [], []
                for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
                    few = end - start < shingle
                    found = mix(hash_phrases(words[start:end], max(end - start, 1))) if few else np.unique(phrases[start : end - shingle + 1])
                    key = int(mix(found).sum(dtype=np.uint64).view(np.int64))
                    keys.append(key)
                    sizes.append(len(found))
                    if with_grams:
                        new = len(found) and key not in seen and (wanted is None or _may_hold(wanted, key))
                        grams.append(found.tobytes() if new else None)
                        seen.add(key)
                sets = pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())], ["key", "n"])
                if with_grams:
                    yield sets.append_column("grams", pa.array(grams, pa.binary())).filter(pc.is_valid(pa.array(grams, pa.binary())))
                else:
                    yield pa.RecordBatch.from_arrays([part.column("id"), *sets.columns], ["id", "key", "n"])

    return released_after(rows)


def _slot(bits: int) -> F.Column:
    return F.shiftrightunsigned("key", 64 - bits) + 1


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each key of ``keys``, by its first bits: 2 MB for a million keys and never
    more than 16 MB.  It spares moving sets that no one asks for; a join decides."""
    bits = min(max((16 * keys.count()).bit_length(), 15), 27)
    slot = _slot(bits)
    buckets = keys.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    held = np.zeros(((1 << bits) >> 15, 1 << 12), np.uint8)
    for bucket, packed in buckets.toLocalIterator():
        held[bucket - 1] = np.frombuffer(packed, np.uint8)
    return held.ravel()


def _may_hold(held: np.ndarray, key: int) -> bool:
    slot = (key & 0xFFFFFFFFFFFFFFFF) >> (64 - (8 * len(held)).bit_length() + 1)
    return bool(held[slot >> 3] >> (slot & 7) & 1)


def _hashes(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(value.as_buffer(), np.uint64) for value in column)


def _tally(bits: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for found in _hashes(batch.column("grams")):
                np.add.at(counts, found >> np.uint64(64 - bits), 1)
        chunks = np.split(counts, max(len(counts) // _CHUNK, 1))
        used = [i for i, chunk in enumerate(chunks) if chunk.any()]
        packed = [chunks[i].astype(np.int32).tobytes() for i in used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(packed, pa.binary())], ["chunk", "counts"])

    return rows


def _add_up(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.int32).astype(np.int64) for c in table["counts"])
    return pa.table({"chunk": table["chunk"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def gram_frequencies(sets: DataFrame, total: int) -> np.ndarray:
    """About how many sets hold an n-gram, by the first bits of its hash.  The table grows
    with the ``total`` of n-grams, up to 2**24 counts, and never has to be exact.  What
    other n-grams add to a count on average is taken off."""
    bits = min(max((total >> 7).bit_length(), 18), 24)
    tallies = sets.select("grams").mapInArrow(released_after(_tally(bits)), "chunk int, counts binary")
    counts = np.zeros((max((1 << bits) // _CHUNK, 1), _CHUNK), np.int64)
    for chunk, packed in tallies.groupBy("chunk").applyInArrow(_add_up, "chunk int, counts binary").toLocalIterator():
        counts[chunk] = np.frombuffer(packed, np.int64)
    return np.maximum(counts.ravel() - int(counts.mean()), 1)


def choose_matches(frequency: np.ndarray, least: int) -> int:
    """How many matches to ask for, given the frequencies of a set's n-grams in order.

    A prefix for k matches has k - 1 n-grams more than the shortest one.  It meets as many
    sets as its frequencies add up to, and at most a k-th of that are met k times."""
    shortest = len(frequency) - least + 1
    k = np.arange(1, min(MOST_MATCHES, least) + 1)
    met = np.cumsum(np.maximum(frequency - 1, 0))[shortest + k - 2]
    return int(k[np.argmin(met + _COMPARISON * met / k)])


def _entries(frequencies: np.ndarray, percent: int, blocks: int):
    """The n-grams in each set's prefix, packed by the block in which equal ones meet.  Those
    known to be frequent need not meet and are dealt out evenly."""
    shift = np.uint64(64 - (len(frequencies).bit_length() - 1))
    frequent = max(1 << 12, 8 * int(frequencies.std()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            for key, found in zip(batch.column("key").to_pylist(), _hashes(batch.column("grams"))):
                frequency = frequencies[found >> shift]
                order = np.lexsort((found, frequency))
                frequency, n = frequency[order], len(found)
                least = -(-percent * n // 100)
                matches = choose_matches(frequency, least)
                prefix = found[order[: n - least + matches]].view(np.int64)
                same = np.ones(len(prefix), np.int64)
                typical = int(frequency[0]) << 32 | key & 0xFFFFFFFF
                prefixes.append((prefix, same * key, same * n, np.arange(len(prefix)), same * matches, same * typical, frequency[: len(prefix)]))
            if not prefixes:
                continue
            *columns, frequency = (np.concatenate(c) for c in zip(*prefixes))
            often = frequency >= frequent
            block = (np.where(often, columns[1] ^ columns[0], columns[0]).view(np.uint64) % np.uint64(blocks)).astype(np.int64) * 2 + often
            order = np.argsort(block, kind="stable")
            columns, block = [c[order].astype(t) for c, t in zip(columns, _ENTRY.values())], block[order]
            cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            packed = [b"".join(c[s:e].tobytes() for c in columns) for s, e in zip(cuts[:-1], cuts[1:])]
            of = block[cuts[:-1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array((of // 2).astype(np.int32)), pa.array(of % 2 == 1), pa.array(np.diff(cuts).astype(np.int32)), pa.array(packed, pa.binary())],
                ["block", "frequent", "size", "entries"],
            )

    return released_after(rows)


def _unpacked(size: int, entries: pa.Scalar) -> list[np.ndarray]:
    columns, at = [], 0
    for kind in _ENTRY.values():
        columns.append(np.frombuffer(entries.as_buffer(), kind, size, at))
        at += columns[-1].nbytes
    return columns


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of a block whose n-gram is in the prefix of another set too."""
    rare = []
    for batch in batches:
        for frequent, size, entries in zip(batch.column("frequent").to_pylist(), batch.column("size").to_pylist(), batch.column("entries")):
            columns = _unpacked(size, entries)
            if frequent:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], list(_ENTRY))
            else:
                rare.append(columns)
    if rare:
        columns = [np.concatenate(c) for c in zip(*rare)]
        del rare
        order = np.lexsort((columns[1], columns[0]))
        gram, key = columns[0][order], columns[1][order]
        first = np.append(True, (gram[1:] != gram[:-1]) | (key[1:] != key[:-1]))  # several tasks may pass on a set
        order, gram = order[first], gram[first]
        alone = np.append(True, gram[1:] != gram[:-1]) & np.append(gram[1:] != gram[:-1], True)
        order = order[~alone]
        yield pa.RecordBatch.from_arrays([pa.array(c[order]) for c in columns], list(_ENTRY))


def shared_prefixes(sets: DataFrame, total: int, percent: int) -> DataFrame:
    """Entries (gram, key, n, at, matches, typical) for the n-grams that several sets have
    in their prefixes.  Most n-grams occur once; they are dropped where they would meet."""
    shuffles = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(shuffles, total * (100 - percent) // 100 // _BLOCK_ENTRIES)
    packed = sets.mapInArrow(_entries(gram_frequencies(sets, total), percent, blocks), _BLOCK)
    kinds = ", ".join(f"{name} {'long' if kind is np.int64 else 'int'}" for name, kind in _ENTRY.items())
    met = packed.repartitionById(blocks, "block").mapInArrow(released_after(_shared), kinds)
    # Several tasks may pass on the same set.
    return staged(met.repartition("key").dropDuplicates(["gram", "key"]), "shared-prefixes")


def _alike(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(_hashes(batch.column("grams_a")), _hashes(batch.column("grams_b"))):
                if len(a) > len(b):
                    a, b = b, a
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                both = int((b[at] == a).sum())
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows


def _compared(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.  Sets take more room than their texts,
    so they are made again here, and only those of the pairs are moved."""
    pairs = staged(pairs, "similar-candidates")
    if pairs.isEmpty():
        return pairs
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "compared-keys")
    sets = texts.mapInArrow(_sets(shingle, True, key_filter(wanted)), _SET).join(wanted, "key", "left_semi")
    # Both joins read one shuffle of the sets.
    chosen = sets.select("key", "grams").repartition("key").dropDuplicates(["key"])
    with_b = pairs.join(chosen.toDF("b", "grams_b"), "b")
    both = with_b.join(chosen.toDF("a", "grams_a"), "a").select("a", "b", "grams_a", "grams_b")
    links = both.mapInArrow(released_after(_alike(percent)), "a long, b long")
    return staged(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "similar-links")


def _in_common(percent: int) -> F.Column:
    """How many n-grams a similar pair of these sizes shares at least."""
    return F.ceil(percent * (F.col("a_n") + F.col("n")) / F.lit(100 + percent))


def _meetings(a: DataFrame, b: DataFrame, entries: DataFrame, percent: int, also: F.Column) -> DataFrame:
    """Pairs of sets with enough matches in their prefixes, and their number.  Columns of
    ``a`` start with ``a_``.

    A similar pair has its first match before too few n-grams are left on either side, and
    its k-th match at most k - 1 places later.  So pairs are formed by their first matches
    only; then the longer prefixes are counted."""
    left = _in_common(percent)
    near = (
        (F.col("a_gram") == F.col("gram"))
        & (100 * F.least("a_n", "n") >= percent * F.greatest("a_n", "n"))
        & (F.col("a_at") <= F.col("a_n") - left)
        & (F.col("at") <= F.col("n") - left)
    )
    pairs = a.join(b, near & also).select(F.least("a_key", "key").alias("a_key"), F.greatest("a_key", "key").alias("key")).distinct()
    prefix = F.sort_array(F.collect_list(F.struct("at", "gram"))).alias("prefix")
    prefixes = entries.groupBy("key").agg(F.first("n").alias("n"), F.first("matches").alias("matches"), prefix)
    k = F.least("a_matches", "matches")

    def grams(side: str) -> F.Column:
        return F.filter(f"{side}prefix", lambda e: e["at"] < F.col(f"{side}n") - left + k)["gram"]

    counted = pairs.join(_as_a(prefixes), "a_key").join(prefixes, "key")
    met = F.size(F.array_intersect(grams("a_"), grams("")))
    return counted.where(met >= k).select(F.col("a_key").alias("a"), F.col("key").alias("b"), met.alias("met"))


def _as_a(entries: DataFrame) -> DataFrame:
    return entries.toDF(*[f"a_{c}" for c in entries.columns])


def _with_hubs(entries: DataFrame, percent: int) -> DataFrame:
    """For each set one candidate pair: with the most typical set that it meets most often."""
    hubs = entries.groupBy("gram").agg(F.max_by("key", "typical").alias("hub"))
    marked = entries.join(hubs, "gram")
    pairs = _meetings(_as_a(marked.where("key = hub")), entries, entries, percent, F.col("a_key") != F.col("key"))
    both = pairs.select(F.explode(F.array(F.struct("a", F.struct("met", "b").alias("to")), F.struct(F.col("b").alias("a"), F.struct("met", F.col("a").alias("b")).alias("to")))).alias("p"))
    best = both.groupBy("p.a").agg(F.max("p.to").alias("to"))
    return best.select(F.least("a", "to.b").alias("a"), F.greatest("a", "to.b").alias("b")).distinct()


def _across_groups(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of sets from different groups.

    Most sets that share a frequent n-gram are in the group of the most typical one there.
    Only the others look for partners, so nothing is paired within that group."""
    grouped = entries.join(groups.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    grouped = staged(grouped, "grouped-prefixes")
    main = grouped.groupBy("gram").agg(F.max_by("root", "typical").alias("main"))
    others = grouped.join(main, "gram").where("root <> main")
    once = (F.col("root") == F.col("a_main")) | (F.col("a_key") < F.col("key"))
    return _meetings(_as_a(others), grouped, entries, percent, (F.col("a_root") != F.col("root")) & once).select("a", "b")


def similar_sets(texts: DataFrame, total: int, shingle: int = 4, percent: int = 85) -> DataFrame:
    """``node`` and ``root``, both keys of sets, for every text (one column, ``text``) whose
    set has similar ones; ``total`` is the number of n-grams in all sets."""
    entries = shared_prefixes(texts.mapInArrow(_sets(shingle, True), _SET), total, percent)
    links = _compared(_with_hubs(entries, percent), texts, shingle, percent)
    groups = components(links)
    more = _compared(_across_groups(entries, groups, percent), texts, shingle, percent)
    return groups if more.isEmpty() else components(links.union(more))


def with_similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, percent: int = 85
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` (distinct ``shingle``-word
    sequences; fewer words count as one) and ``component_id``, the smallest id among all
    documents reachable over pairs whose sets have at least ``percent`` % in common.

    Words are separated by blanks and line breaks; ASCII capitals count as small letters.
    Texts that are null or have no words are like no other.  Rows without an id are compared
    too but never name a group.  Word sequences are compared by 64-bit hashes.
    """
    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    keyed = staged(given.mapInArrow(_sets(shingle, False), f"id {kind}, key long, n long"), "document-sets")
    groups = similar_sets(given.select("text"), keyed.agg(F.sum("n")).first()[0] or 0, shingle, percent)
    per_set = keyed.where("n > 0").groupBy("key").agg(F.min("id").alias("least"))
    named = per_set.join(groups.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    of_set = named.join(names, "root").select("key", "component_id")
    found = keyed.where("n > 0").join(of_set, "key").select("id", "n", "component_id")
    return found.union(keyed.where("n = 0").select("id", "n", "id")).toDF(id_column, "n_shingles", "component_id")
