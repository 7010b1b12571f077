"""Language identification with a small byte-level convolutional network.

Filters of several widths slide over the bytes of a fixed-length window; each filter's
highest response goes to a softmax layer.  The network is trained with numpy on windows of
labelled documents and applied to all windows of a text, whose probabilities are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.frames import free_names
from keyfold.llm.memory import released_after
from keyfold.llm.words import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"


def _byte_groups() -> np.ndarray:
    """0 is padding; letters count by themselves in either case, digits, blanks and other
    signs as one group each, and the bytes of letters beyond ASCII by themselves."""
    groups = np.full(256, 3)
    groups[[9, 10, 11, 12, 13, 32]] = 1
    groups[ord("0") : ord("9") + 1] = 2
    for first in (ord("a"), ord("A")):
        groups[first : first + 26] = np.arange(4, 30)
    groups[128:192] = np.arange(30, 94)
    groups[192:] = 94 + np.arange(64) % 8
    return groups


GROUPS = _byte_groups()
N_GROUPS = int(GROUPS.max()) + 1


@dataclass
class ByteNetwork:
    """``taps`` has a weight for each filter, place and byte group; places beyond a
    filter's width stay zero."""

    languages: list[str]
    taps: np.ndarray  # place, group, filter
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first and the last two places, by pair of byte groups."""
        first, second, third, fourth = self.taps
        late = len(first[0]) // len(WIDTHS)  # the narrowest filters have no later places
        return (
            (first[:, None] + second[None]).reshape(N_GROUPS**2, -1),
            (third[:, None] + fourth[None]).reshape(N_GROUPS**2, -1)[:, late:].copy(),
        )

    def probabilities(self, peaks: np.ndarray) -> np.ndarray:
        logits = np.maximum(peaks + self.bias, 0) @ self.output + self.output_bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def _responses(groups: np.ndarray, tables: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """Filter responses at the first ``n`` places; three more must follow."""
    pairs = groups[: n + 2] * N_GROUPS + groups[1 : n + 3]
    found = tables[0][pairs[:n]]
    found[:, -tables[1].shape[1] :] += tables[1][pairs[2:]]
    return found


def cut_windows(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte groups of all texts, each padded to whole windows, and their window counts."""
    sizes = np.diff(texts)
    windows = (sizes + 3) // WINDOW + 1
    starts = (np.cumsum(windows) - windows) * WINDOW
    groups = np.zeros(int(windows.sum()) * WINDOW + 3, np.int32)
    groups[np.arange(len(data)) + np.repeat(starts - texts[:-1], sizes)] = GROUPS[data]
    return groups, windows


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 8, seed: int = 7) -> ByteNetwork:
    """Fit the network to windows of byte groups (each with three more bytes) by Adam."""
    random = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    width = np.repeat(WIDTHS, FILTERS)
    taps = random.normal(0, 0.3, (4, N_GROUPS, total)).astype(np.float32)
    taps *= (np.arange(4)[:, None] < width)[:, None, :]
    padding = np.where(np.arange(4)[:, None] < width, np.float32(-20), np.float32(0))
    taps[:, 0] = padding
    net = ByteNetwork(
        languages, taps, np.zeros(total, np.float32),
        random.normal(0, 0.2, (total, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32),
    )
    weights = [net.taps, net.bias, net.output, net.output_bias]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    filters = np.arange(total)
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            chosen = order[at : at + 64]
            batch, tables = windows[chosen], net.tables()
            found = np.stack([_responses(w, tables, WINDOW) for w in batch])
            peak = found.argmax(1)
            peaks = np.take_along_axis(found, peak[:, None], 1)[:, 0]
            error = net.probabilities(peaks)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            active = np.maximum(peaks + net.bias, 0)
            back = (error @ net.output.T) * (active > 0)
            slopes = np.zeros_like(net.taps)
            for place in range(4):
                seen = np.take_along_axis(batch, peak + place, 1)
                np.add.at(slopes[place], (seen, filters), back * (place < width))
            slopes[:, 0] = 0
            step += 1
            for w, slope, m, v in zip(weights, (slopes, back.sum(0), active.T @ error, error.sum(0)), means, squares):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def train_on(
    labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = 500
) -> ByteNetwork | None:
    """Train on up to four windows from each of about ``per_language`` documents of every
    language, picked by a hash of the text; null if there are none.  Copies of a picked
    text count once, so that a text found very often can't fill the sample.

    This bound keeps the sample small enough for the driver, however large the corpus is.
    """
    rows = labelled.select(F.col(language_column).alias("language"), F.col(text_column).alias("text"))
    rows = rows.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["language"]: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, per_language / counts[name])])
    draw = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    at = F.sequence(F.lit(0), F.lit(3))
    cuts = F.transform(at, lambda i: F.substring("text", F.floor(i * F.length("text") / 4).cast("int") + 1, F.lit(WINDOW + 3)))
    sample = rows.where(draw < share[F.col("language")])
    sample = sample.select("language", F.xxhash64("text").alias("order"), F.explode(F.array_distinct(cuts)).alias("cut"))
    sample = sample.where("cut <> ''").distinct().orderBy("order", "cut", "language").limit(8 * per_language * len(languages)).collect()
    windows = np.zeros((len(sample), WINDOW + 3), np.int64)
    for row, line in zip(windows, sample):
        data = np.frombuffer(line["cut"].encode()[: WINDOW + 3], np.uint8)
        row[: len(data)] = GROUPS[data]
    labels = np.array([languages.index(line["language"]) for line in sample])
    return train(windows, labels, languages)


def _predictor(net: ByteNetwork):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = net.tables()
        chunk = 128 * WINDOW
        for batch in batches:
            language, score = [], []
            for part in slices(batch, batch.schema.names[-1], 2 << 20):
                groups, windows = cut_windows(*text_bytes(part.column(part.num_columns - 1)))
                peaks = [
                    _responses(groups[at:], tables, min(chunk, len(groups) - 3 - at)).reshape(-1, WINDOW, len(net.bias)).max(1)
                    for at in range(0, len(groups) - 3, chunk)
                ]
                chances = net.probabilities(np.concatenate(peaks))
                mean = np.add.reduceat(chances, np.cumsum(windows) - windows, axis=0) / windows[:, None]
                language += [net.languages[i] for i in mean.argmax(1)]
                score.append(np.minimum(mean.max(1), 1).astype(np.float64))
            if language:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(language), pa.array(np.concatenate(score))],
                    [*batch.schema.names[:-1], "lang_pred", "score"],
                )

    return rows


def identify_language(docs: DataFrame, net: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged on the whole text and on
    nothing else.  Texts that are null or have no letter, and all texts without a trained
    network, are ``und`` with score 0.  Columns of the result names are replaced."""
    docs = docs.drop("lang_pred", "score")
    if net is None:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    (letters, body) = free_names(docs, "has_letters", "body")
    given = docs.withColumn(letters, F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))).withColumn(body, F.col(text_column))
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in given.drop(body).schema)
    judged = given.mapInArrow(released_after(_predictor(net)), f"{schema}, lang_pred string, score double")
    return judged.select(
        *docs.columns,
        F.when(F.col(letters), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col(letters), F.col("score")).otherwise(0.0).alias("score"),
    )


def with_known_language(docs: DataFrame, net: ByteNetwork | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, without the rows whose text is null or has
    no letter and so is in no language.  All others stay, whatever their labels are called
    and also without a trained network."""
    return identify_language(docs.where(F.col(text_column).rlike(r"\p{L}")), net, text_column)
