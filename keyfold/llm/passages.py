"""Removing passages that already occurred earlier in the corpus.

Every run of ``window`` words is looked up by its hash in an index spread over the
cluster.  The index is the corpus itself, cut into blocks by content: a run goes to the
block of its smallest ``seed``-word phrase, so equal runs always meet in one block.  Runs
around a phrase that very many documents have are dealt out by their own hash instead.  A
block knows where each of its runs starts first and answers every later run with that
source.  Consecutive answers with one source are joined to a factor: words copied from
elsewhere.  The words that a document's factors cover are removed.  Runs across the
boundary of two factors have been looked up like all others, so no repeated run is missed.

Only hashes (64 bits a run), never texts or pairs of documents, travel to the blocks, and
each task first answers repeats among its own documents, so a line found in a third of all
documents reaches its block about once a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import free_names
from keyfold.llm.words import (
    NOT_BLANK,
    hash_phrases,
    hash_words,
    slices,
    window_minimum,
)

_LAST = (1 << 63) - 1
_BLOCK_BYTES = 32 << 20
#: Beyond so many partitions, each works through several blocks in turn.
_MOST_PARTITIONS = 1 << 15
_BLOCK_ROW = "block int, docs binary, runs binary, hashes binary, answered binary"
_FACTOR_ROW = "doc long, text_key long, start int, runs int, source_doc long, source_start int"


def _answer(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every run: does an equal one start earlier, and which of them is the first."""
    order = np.lexsort((start, doc, hashes))
    ordered = hashes[order]
    opens = np.ones(len(order), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    heads = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    first = np.empty(len(order), np.int64)
    first[order] = heads
    return (doc != doc[first]) | (start != start[first]), first


def _stretches(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every stretch of neighbouring runs of one document on
    which all of ``same`` stay equal."""
    cut = np.ones(len(doc), bool)
    cut[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)
    for values in same:
        cut[1:] |= values[1:] != values[:-1]
    at = np.flatnonzero(cut)
    return at, np.diff(np.append(at, len(doc)))


def _runs(part: pa.RecordBatch, window: int, seed: int) -> tuple[np.ndarray, ...] | None:
    """Document, first word, hash and smallest phrase of every run in a batch."""
    words, first = hash_words(part.column("text"), NOT_BLANK)
    if len(words) < window:
        return None
    of = np.repeat(np.arange(len(part)), np.diff(first))
    at = np.flatnonzero(of[: len(of) - window + 1] == of[window - 1 :])
    phrase = window_minimum(hash_phrases(words, seed), window - seed + 1)[at]
    return of[at], at - first[of[at]], hash_phrases(words, window)[at], phrase


def _phrase_counts(window: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                if (runs := _runs(part, window, seed)) is not None:
                    phrase, n = np.unique(runs[3], return_counts=True)
                    often = n > 2 * window  # a phrase in one place is in fewer runs
                    yield pa.RecordBatch.from_arrays([pa.array(phrase[often].view(np.int64)), pa.array(n[often])], ["phrase", "n"])

    return rows


def common_phrases(keyed: DataFrame, window: int, seed: int, most: int) -> np.ndarray:
    """Phrases by which more than ``most`` runs would go to one block, in order.  There are
    fewer of them than runs divided by ``most``."""
    counted = keyed.mapInArrow(_phrase_counts(window, seed), "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    found = [row[0] for row in counted.where(F.col("n") > most).select("phrase").toLocalIterator()]
    return np.sort(np.array(found, np.int64).view(np.uint64))


def _index_rows(window: int, seed: int, blocks: int, common: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int32())] + [(n, pa.binary()) for n in ("docs", "runs", "hashes", "answered")])
        for batch in batches:
            for part in slices(batch, "text"):
                if (runs := _runs(part, window, seed)) is None:
                    continue
                doc, start, hashes, phrase = runs
                ids = part.column("doc").to_numpy(zero_copy_only=False)
                keys = part.column("text_key").to_numpy(zero_copy_only=False)
                block = np.where(np.isin(phrase, common), hashes, phrase) % np.uint64(blocks)
                later, source = _answer(hashes, ids[doc], start)

                out: list[tuple] = []
                if later.any():
                    d, s, o = doc[later], start[later], source[later]
                    head, length = _stretches(d, s, ids[doc[o]], start[o] - s)
                    answered = np.stack([ids[d[head]], keys[d[head]], s[head], length, ids[doc[o[head]]], start[o[head]]])
                    out.append((int(keys[0] % blocks), b"", b"", b"", answered.astype(np.int64).tobytes()))
                doc, start, hashes, block = doc[~later], start[~later], hashes[~later], block[~later]
                order = np.argsort(block, kind="stable")
                bounds = np.flatnonzero(np.diff(block[order], prepend=np.uint64(blocks), append=np.uint64(blocks)))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    rows_ = order[a:b]
                    head, length = _stretches(doc[rows_], start[rows_])
                    known, index = np.unique(doc[rows_][head], return_inverse=True)
                    out.append((
                        int(block[rows_[0]]),
                        np.stack([ids[known], keys[known]]).astype(np.int64).tobytes(),
                        np.stack([index, start[rows_][head], length]).astype(np.int32).tobytes(),
                        hashes[rows_].tobytes(),
                        b"",
                    ))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    return rows


def _block_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers all runs of the index blocks in one partition, block after block."""
    schema = pa.schema([
        ("doc", pa.int64()), ("text_key", pa.int64()), ("start", pa.int32()), ("runs", pa.int32()),
        ("source_doc", pa.int64()), ("source_start", pa.int32()),
    ])

    def batch_of(columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, schema.types)], schema=schema)

    rows = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(rows, lambda row: row["block"]):
        docs, keys, of, starts, hashes, known = [], [], [], [], [], 0
        for row in block:
            if row["answered"]:
                yield batch_of(np.frombuffer(row["answered"], np.int64).reshape(6, -1))
            if not row["hashes"]:
                continue
            ids, text_keys = np.frombuffer(row["docs"], np.int64).reshape(2, -1)
            index, start, length = np.frombuffer(row["runs"], np.int32).reshape(3, -1)
            offset = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            docs.append(ids)
            keys.append(text_keys)
            of.append((np.repeat(index, length) + known).astype(np.int32))
            starts.append((np.repeat(start, length) + offset).astype(np.int32))
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            known += len(ids)
        if not hashes:
            continue
        ids, text_keys, doc, start = map(np.concatenate, (docs, keys, of, starts))
        later, source = _answer(np.concatenate(hashes), ids[doc], start)
        if later.any():
            d, s, o = doc[later], start[later], source[later]
            order = np.lexsort((s, d))
            d, s, o = d[order], s[order], o[order]
            head, length = _stretches(d, s, ids[doc[o]], start[o] - s)
            yield batch_of([ids[d[head]], text_keys[d[head]], s[head], length, ids[doc[o[head]]], start[o[head]]])


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST)).alias("doc"),
        F.xxhash64(text_column).alias("text_key"),
        F.col(text_column).alias("text"),
    )


def copied_factors(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, seed: int = 8
) -> DataFrame:
    """Stretches of each document copied from an earlier place: ``doc``, ``text_key``
    (a hash of the text, as ids may repeat), first word ``start``, the number of
    ``window``-word ``runs`` that start there one after another, and the source.

    Earlier means a smaller id, or the same id and an earlier word.  Documents without an
    id count as one, after all others.  Texts that are null or shorter than ``window``
    words have no factors.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // _BLOCK_BYTES + 1)
    keyed = _keyed(docs, id_column, text_column)
    # A word takes about six bytes and starts a run; a phrase may add an eighth to a block.
    common = common_phrases(keyed, window, seed, max(size // 48 // blocks, 4 * window))
    indexed = keyed.mapInArrow(_index_rows(window, seed, blocks, common), _BLOCK_ROW)
    parts = min(blocks, _MOST_PARTITIONS)
    # Rows of a block must follow each other, as several blocks may share a partition.
    dealt = indexed.repartitionById(parts, F.col("block") % parts).sortWithinPartitions("block")
    return dealt.mapInArrow(_block_factors, _FACTOR_ROW)


def parse(n_words: int, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The disjoint word spans that the factors cover, from left to right."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return [(s, min(e, n_words)) for s, e in spans]


def _without_factors(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    rows = []
    for body, s, e in zip(text, starts, ends):
        words = body.encode().split() if body else []
        n, removed = len(words), 0
        if s is not None:
            for a, b in reversed(parse(n, s, e)):
                del words[a:b]
                removed += b - a
        rows.append((n, removed, b" ".join(words).decode()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])


def remove_copied_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20, seed: int = 8
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``: the words outside every
    ``window``-word run that also starts earlier in the corpus, joined by single spaces.

    Runs count as equal if their 64-bit hashes are; the words themselves aren't compared.
    Among five billion runs about one false repeat is to be expected.

    All runs are judged on the texts as given.  A null text has no words and an empty
    ``kept_text``.  Rows that agree in id and text get the same result.  Columns of the
    three result names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    doc, key, spans, result = free_names(docs, "doc", "text_key", "spans", "result")
    factors = (
        copied_factors(docs, id_column, text_column, window, seed)
        .groupBy(F.col("doc").alias(doc), F.col("text_key").alias(key))
        .agg(F.collect_set(F.struct("start", (F.col("start") + F.col("runs") + (window - 1)).alias("end"))).alias(spans))
    )
    keyed = docs.withColumn(doc, F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST))).withColumn(
        key, F.xxhash64(text_column)
    )
    parser = F.pandas_udf(_without_factors, "n_words long, n_removed long, kept string")
    parsed = parser(F.col(text_column), F.col(f"{spans}.start"), F.col(f"{spans}.end"))
    return (
        keyed.join(factors.hint("shuffle_hash"), [doc, key], "left")
        .withColumn(result, parsed)
        .select(*docs.columns, f"{result}.n_words", f"{result}.n_removed", F.col(f"{result}.kept").alias("kept_text"))
    )
