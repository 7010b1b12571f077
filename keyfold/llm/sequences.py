"""Token files for training: Arrow files of equal-length sequences.

Documents are encoded in the order of their ids, each with an end token, and the ids are
cut into sequences of one length.  A file's record batches hold two fixed-size-list
columns, ``ids`` and ``mask`` (false on the padding after a file's last document), so a
memory-mapped file gives any sequence without copying.  Beside each token file lies an
index of its documents.  A manifest lists the files in order; files of failed attempts
are not in it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.memory import released_after
from keyfold.llm.vocabulary import read_vocabulary
from keyfold.llm.words import slices

_FILE_BYTES = 64 << 20
#: Files grow beyond that rather than in number.
_MOST_FILES = 1 << 16
_BATCH = 512
_MANIFEST = "part int, tokens_file string, index_file string, n_documents long, n_tokens long"


class Encoder:
    """A tokenizer that remembers the ids of pieces between spaces.

    Byte-level tokenizers never join a space that precedes a word with what stands before
    it, so a text's ids are those of its pieces, each starting with such a space.
    Tokenizers of other kinds, and texts with special tokens or separators on which
    definitions of white space differ, are encoded as a whole.
    """

    _UNSURE = re.compile("[\x1c-\x1f\x85]")
    _WIDE = re.compile(r"\s (?:\s|\Z)")
    _BEFORE_WORD = re.compile(r"(?= \S)")

    def __init__(self, definition: bytes, most_pieces: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            parts.get("normalizer") is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
        )
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.most_pieces = most_pieces
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # byte-level tokens have a character a byte
            self.token_bytes[number] = len(token)
        self.id_type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.known: dict = {}
        self.ids = np.empty(0, self.id_type)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int64)

    def _forget(self) -> None:
        """Keep at most half as many pieces as allowed: those used most, and twice at least."""
        most = self.most_pieces // 2
        limit = max(1, int(np.partition(self.uses, -most)[-most])) if most and len(self.uses) > most else 1
        kept = np.flatnonzero(self.uses > limit)
        place = np.full(len(self.uses), -1)
        place[kept] = np.arange(len(kept))
        self.known = {k: int(place[i]) for k, i in self.known.items() if place[i] >= 0}
        self.ids, sizes = self._gather(kept)
        self.ends, self.uses = np.append(0, np.cumsum(sizes)), self.uses[kept]

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces one after another, and each piece's count."""
        starts = self.ends[places]
        sizes = self.ends[places + 1] - starts
        before = np.cumsum(sizes) - sizes
        return self.ids[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)], sizes

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and each text's count."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), self.id_type, int(sizes.sum())), sizes

    def _learn(self, keys: list) -> None:
        """Remember new pieces.  Those that start with a space and a word are encoded many
        at a time; the lengths of the tokens tell where each piece ends."""
        words = [k for k in keys if isinstance(k, str) and k and not k[0].isspace()]
        others = [k for k in keys if not isinstance(k, str) or not k or k[0].isspace()]
        lines = ["".join([" " + w for w in words[at : at + 500]]) for at in range(0, len(words), 500)]
        ids, _ = self._encode(lines)
        ends = np.cumsum(np.fromiter((len(w.encode()) + 1 for w in words), np.int64, len(words)))
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1
        more, sizes = self._encode([k[0] if isinstance(k, tuple) else " " + k for k in others])
        ends = np.concatenate([ends, len(ids) + np.cumsum(sizes)])
        self.known.update(zip(words + others, range(len(self.ends) - 1, len(self.ends) - 1 + len(keys))))
        self.ends = np.append(self.ends, self.ends[-1] + ends)
        self.ids = np.concatenate([self.ids, ids, more])
        self.uses = np.append(self.uses, np.zeros(len(keys), np.int64))

    def _pieces(self, text: str) -> list:
        """Keys of a text's pieces: a string stands for itself after a space, a tuple
        for its first piece or a whole text."""
        if not self.by_piece or self._UNSURE.search(text) or any(s in text for s in self.special):
            return [(text,)]
        if self._WIDE.search(text):
            first, *rest = self._BEFORE_WORD.split(text)
            return [(first,), *[p[1:] for p in rest]]
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each with ``end_id`` after it, and each text's count."""
        if len(self.known) > self.most_pieces:
            self._forget()
        keys, counts = [], []
        for text in texts:
            pieces = self._pieces(text)
            keys += pieces
            counts.append(len(pieces))
        places = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [keys[i] for i in missing]
            self._learn(list(dict.fromkeys(new)))
            places[missing] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        self.uses += np.bincount(places, minlength=len(self.uses))
        ids, sizes = self._gather(places)
        upto = np.append(0, np.cumsum(sizes))
        text_ends = upto[np.cumsum(counts, dtype=np.int64)] if counts else np.empty(0, np.int64)
        return np.insert(ids, text_ends, end_id), np.diff(np.append(0, text_ends)) + 1


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> Encoder:
    return Encoder(definition)


class _SequenceFile:
    """Writes a stream of ids as sequences."""

    def __init__(self, sink, length: int, id_type):
        self.length, self.left = length, np.empty(0, id_type)
        self.schema = pa.schema([
            ("ids", pa.list_(pa.from_numpy_dtype(id_type), length)), ("mask", pa.list_(pa.bool_(), length))
        ])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.left = np.append(self.left, ids)
        step = self.length * _BATCH
        whole = len(self.left) // step * step
        for at in range(0, whole, step):
            self._write(self.left[at : at + step], step)
        self.left = self.left[whole:]

    def close(self) -> None:
        if n := len(self.left):
            self._write(np.append(self.left, np.zeros(-n % self.length, self.left.dtype)), n)
        self.file.close()


def _writer(folder: str, definition: bytes, length: int, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoder, tokens = TaskContext.get().partitionId(), _encoder(definition), None
        ids, sizes = [], []
        store, path = fs.FileSystem.from_uri(folder)
        names = [f"part-{part:06d}-{uuid.uuid4().hex}.{kind}.arrow" for kind in ("tokens", "documents")]
        for batch in batches:
            for piece in slices(batch, "text", 2 << 20):
                if tokens is None:
                    sink = store.open_output_stream(f"{path}/{names[0]}")
                    tokens = _SequenceFile(sink, length, encoder.id_type)
                encoded, counts = encoder.encode([t or "" for t in piece.column("text").to_pylist()], end_id)
                tokens.add(encoded)
                ids.append(piece.column("id"))
                sizes.append(counts)
        if tokens is None:
            return
        tokens.close()
        sink.close()
        counts = np.concatenate(sizes)
        index = pa.table({"id": pa.chunked_array(ids), "start": np.cumsum(counts) - counts, "n_tokens": counts})
        with store.open_output_stream(f"{path}/{names[1]}") as out, pa.ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "tokens_file": [names[0]], "index_file": [names[1]],
            "n_documents": [len(counts)], "n_tokens": [int(counts.sum())],
        })

    return rows


def write_sequences(
    docs: DataFrame,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    vocabulary: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
    length: int = 2048,
    end_id: int = 2,
    shuffle_seed: int | None = None,
) -> None:
    """Encode ``docs`` and write them as token files to the new ``folder``, which all
    executors must reach (a local, HDFS, S3 or GCS address).

    Documents follow their ids, those without an id last and equal ids by a hash of the
    text.  With a ``shuffle_seed`` they are in a random order instead, so that repeats of a
    document lie far apart.  Null and empty texts have the end token alone.  Ids take two
    bytes where the vocabulary allows.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = max(4 * spark.sparkContext.defaultParallelism, min(size // _FILE_BYTES + 1, _MOST_FILES))
    given = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    order = [F.asc_nulls_last("id"), F.xxhash64("text")]
    if shuffle_seed is not None:
        given, order = given.withColumn("draw", F.rand(shuffle_seed)), [F.col("draw")]
    ordered = given.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "text")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    definition = read_vocabulary(vocabulary, tokenizer_dir)
    written = ordered.mapInArrow(released_after(_writer(folder, definition, length, end_id)), _MANIFEST)
    written.write.parquet(f"{folder}/manifest")


def open_tokens(folder: str, name: str) -> pa.ipc.RecordBatchFileReader:
    """A token file for random access; a local one is mapped into memory, not read."""
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def _documents(folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                index = open_tokens(folder, file["index_file"]).read_all()
                tokens = open_tokens(folder, file["tokens_file"])
                starts, counts = index["start"].to_numpy(), index["n_tokens"].to_numpy()
                sums, held, at, done = [], np.empty(0, np.uint32), 0, 0
                for number in range(tokens.num_record_batches):
                    sequences = tokens.get_batch(number)
                    ids = sequences.column("ids").flatten().to_numpy()
                    real = sequences.column("mask").flatten().to_numpy(zero_copy_only=False)
                    held = np.append(held, ids[real].astype("<u4"))
                    while done < len(starts) and starts[done] + counts[done] <= at + len(held):
                        first = starts[done] - at
                        sums.append(zlib.crc32(held[first : first + counts[done]].tobytes()))
                        done += 1
                    passed = (starts[done] if done < len(starts) else at + len(held)) - at
                    held, at = held[passed:], at + passed
                yield pa.RecordBatch.from_arrays(
                    [index["id"].combine_chunks(), pa.array(starts + file["before"]), pa.array(counts), pa.array(sums, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    return rows


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the token files of ``folder`` hold of each document: ``id``, ``start`` (ids
    before it in all files), ``n_tokens`` and ``ids_crc32`` over its ids as little-endian
    32-bit numbers."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    spread = files.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(released_after(_documents(folder)), "id long, start long, n_tokens long, ids_crc32 long")
