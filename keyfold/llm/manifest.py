"""A tamper-proof manifest of a dataset: Merkle trees kept as an append log.

Every row has a digest, its leaf.  The leaves of a group, in order, are hashed in runs of
16, the resulting nodes again in runs of 16, until one is left: the group's root.  The
groups' roots form a tree of the same kind, whose root stands for the whole dataset.

Nodes are logged in postorder, each as soon as it is complete.  Aligned blocks of 4096
nodes are built independently of each other, because a node's place in the log follows from
its level, its index and the number of leaves alone (:func:`position`).  The same formula
finds the siblings that prove a leaf to belong to the tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.frames import present, staged
from keyfold.sources.workspace import new_work_folder

FAN = 16
_BITS = 4
#: Levels that one builder completes before the next one takes over.
LEVELS = 3
_BLOCK = FAN**LEVELS
_PROOF = "array<struct<place:int,siblings:string>>"
_NODE = "tree string, leaves long, level int, index long, position long, digest string"
_PLACE_BITS = 33  # of monotonically_increasing_id: the row's number within its partition


def leaf_digest(columns: Sequence[str]) -> F.Column:
    """SHA-256 of a row's values: ``-`` for null, else the number of UTF-8 bytes, a colon
    and the value, so that no two different rows read alike."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def height(leaves: int) -> int:
    """Levels above the leaves: runs are hashed until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def position(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where a node stands in its tree's log: behind all nodes of its own subtree and all
    that were complete before its first leaf."""
    first = index * FAN**level
    end = np.minimum(first + FAN**level, leaves)
    below = sum(-(-end // FAN**j) for j in range(level + 1))
    above = sum(first // FAN**j for j in range(level + 1, height(leaves) + 1))
    return below + above - 1


def _build(base: int):
    """Completes the nodes above one aligned block of a tree's nodes of level ``base``."""

    def rows(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        tree, leaves = table["tree"][0].as_py(), table["leaves"][0].as_py()
        digests, first = table["digest"].to_pylist(), table["index"][0].as_py()
        levels, found = [], []
        for level in range(base + 1, min(base + LEVELS, height(leaves)) + 1):
            digests = [sha256("".join(digests[i : i + FAN]).encode()).hexdigest() for i in range(0, len(digests), FAN)]
            first //= FAN
            index = np.arange(first, first + len(digests))
            levels.append((np.full(len(index), level), index, position(level, index, leaves)))
            found += digests
        level, index, at = np.concatenate(levels, axis=1) if levels else np.empty((3, 0), np.int64)
        order = np.argsort(at)
        return pa.table({
            "tree": pa.array([tree] * len(at), pa.string()), "leaves": np.full(len(at), leaves), "level": level[order].astype(np.int32),
            "index": index[order], "position": at[order], "digest": pa.array(found, pa.string()).take(pa.array(order)),
        })

    return rows


def _prove(base: int):
    """Proofs for one block's nodes of level ``base``.  The block's top node comes with the
    proof that continues all of them."""

    def rows(table: pa.Table) -> pa.Table:
        leaves, level = table["leaves"][0].as_py(), table["level"].to_numpy()
        at = position(base, table["index"].to_numpy(), leaves)
        at = np.where(level == base, at, table["position"].fill_null(0).to_numpy())
        table = table.take(pa.array(np.argsort(at)))
        at, digest = np.sort(at), table["digest"].to_pylist()
        above, top = table["proof"][-1].as_py(), table["top"][-1].as_py()  # the top is complete last
        own = table.filter(pc.equal(table["level"], base))
        index, paths = own["index"].to_numpy(), [above] * len(own)
        for level in reversed(range(base, min(base + LEVELS, height(leaves)))):
            nodes, member = np.unique(index // FAN ** (level - base), return_inverse=True)
            steps = []
            for node in nodes.tolist():
                run = np.arange(node // FAN * FAN, min(node // FAN * FAN + FAN, -(-leaves // FAN**level)))
                siblings = np.searchsorted(at, position(level, run[run != node], leaves))
                steps.append({"place": node % FAN, "siblings": "".join([digest[i] for i in siblings])})
            paths = [[steps[m], *path] for m, path in zip(member.tolist(), paths)]
        proof = pa.array(paths, pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())])))
        return own.select(["tree", "index", "row"]).append_column("top", pa.array([top] * len(own), pa.string())).append_column("proof", proof)

    return rows


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, rank, digest, row) with ``index``, their number in their tree by rank
    and digest, and ``leaves``, how many the tree has.

    Rows are sorted across the cluster and numbered where they lie; only one count per tree
    and partition is summed up.  So a tree of any size is spread over many tasks."""
    order = ["tree", "rank", "digest", "tie"]  # the tie spreads equal rows, whose order makes no difference
    ordered = rows.withColumn("tie", F.rand(7)).repartitionByRange(*order).sortWithinPartitions(*order).drop("rank", "tie")
    placed = staged(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("place", _PLACE_BITS)
    counts = placed.groupBy("tree", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shift = (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")
    starts = counts.select("tree", "part", shift, F.sum("n").over(tree).alias("leaves"))
    numbered = placed.withColumn("part", part).join(starts, ["tree", "part"])
    return numbered.select("tree", "leaves", (F.col("place") + F.col("shift")).alias("index"), "digest", "row")


def _height() -> F.Column:
    return sum((F.col("leaves") > FAN**j).cast("int") for j in range(16))


def _block(base: int) -> F.Column:
    """The aligned block of level-``base`` nodes that a node of this or a higher level is in."""
    return F.expr(f"shiftleft(index, {_BITS} * (level - {base})) div {_BLOCK}").alias("block")


def _build_trees(leaves: DataFrame, log: str) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame]:
    """Completes the trees of ``leaves`` (tree, leaves, index, digest, row).

    Returns the top node of each tree, and for every turn the nodes it started from and
    those it appended to ``log``.  Each turn takes up the tops of the last one's blocks, a
    4096th as many."""
    spark, turns = leaves.sparkSession, []
    tallest = height(leaves.agg(F.max("leaves")).first()[0] or 0)
    nodes = leaves.withColumn("level", F.lit(0))
    tops = nodes.where("leaves = 1").select("tree", "digest")
    for base in range(0, max(tallest, 1), LEVELS):
        path = f"{log}/built-from={base}"
        nodes.drop("row").groupBy("tree", _block(base)).applyInArrow(_build(base), _NODE).write.parquet(path)
        built = spark.read.schema(_NODE).parquet(path)
        turns.append((nodes, built))
        tops = tops.union(built.where(F.col("level") == _height()).select("tree", "digest"))
        nodes = built.where((F.col("level") == base + LEVELS) & (F.col("level") < _height())).withColumn("row", F.lit(None).cast("struct<x:int>"))
    return turns, tops


def _proofs(turns: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """``row``, ``top`` and ``proof`` of every leaf.  ``above`` has for each tree the ``top``
    to report and the ``proof`` that continues at the tree's own top."""
    above = above.select("tree", F.lit(0).cast("long").alias("index"), F.lit(True).alias("whole"), "top", "proof")
    known = above
    for number, (nodes, built) in reversed(list(enumerate(turns))):
        base = number * LEVELS
        log = built.unionByName(nodes.select("tree", "leaves", "level", "index", "digest", "row"), allowMissingColumns=True)
        is_top = F.col("level") == F.least(F.lit(base + LEVELS), _height())
        whole = F.col("level") == _height()
        tops = log.where(is_top).withColumn("whole", whole).join(known, ["tree", "index", "whole"], "left").drop("whole")
        segments = tops.unionByName(log.where(~is_top), allowMissingColumns=True)
        row = nodes.schema["row"].dataType.simpleString()
        proven = segments.groupBy("tree", _block(base)).applyInArrow(_prove(base), f"tree string, index long, row {row}, top string, proof {_PROOF}")
        known = above.unionByName(proven.select("tree", "index", F.lit(False).alias("whole"), "top", "proof"))
    return proven


def with_proofs(
    docs: DataFrame, digest_column: str = "leaf", order_column: str = "doc_id", group_column: str = "source", log: str | None = None
) -> DataFrame:
    """``docs`` with ``subroot`` (of the row's group), ``root`` (of all groups) and
    ``proof``: for every level up to the root the digests of the node's siblings, run
    together, and how many of them stand before it.  :func:`folded` checks a leaf by it.

    Leaves of a group are ordered by ``order_column``, null first, and then by digest, so
    repeated rows are leaves of their own.  Groups are ordered by name, null first.  The
    log is written to the folder ``log``, or to a new one in the shared work folder.
    Columns of the three result names are replaced.
    """
    docs = docs.drop("subroot", "root", "proof")
    log = log or new_work_folder(docs.sparkSession, "merkle-log")
    rows = docs.select(present(group_column).alias("tree"), F.col(order_column).alias("rank"), F.col(digest_column).alias("digest"), F.struct("*").alias("row"))
    turns, subroots = _build_trees(_numbered(rows), f"{log}/groups")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree", "digest").alias("row"))
    group_turns, root = _build_trees(_numbered(groups), f"{log}/root")
    of_groups = _proofs(group_turns, root.select("tree", F.col("digest").alias("top"), F.array().cast(_PROOF).alias("proof")))
    proven = _proofs(turns, of_groups.select("row.tree", F.col("row.digest").alias("top"), "proof"))
    return proven.select("row.*", F.col("top").alias("subroot"), root.select("digest").scalar().alias("root"), "proof")


def folded(leaf: str, proof: str = "proof") -> F.Column:
    """The root that follows from a leaf and the siblings in its proof."""

    def step(node: F.Column, at: F.Column) -> F.Column:
        before = at["place"] * 64
        left, right = F.substring(at["siblings"], F.lit(1), before), F.substring(at["siblings"], before + 1, F.length(at["siblings"]))
        return F.sha2(F.concat(left, node, right), 256)

    return F.aggregate(proof, F.col(leaf), step)
