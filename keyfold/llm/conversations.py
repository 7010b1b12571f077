"""Checking and repairing the structure of conversations.

Turns must follow the pattern: at most one system turn, then user and assistant in turn,
ending with the assistant.  Blank and repeated turns have to go, truncated ones should.
The cheapest edits that get there are found for all conversations together: each is written
as a signature with one letter per turn (its role and fault), and signatures with the same
ending share the nodes of that ending.  A node knows, for every state of the pattern, the
least cost to the end and the edits that reach it, so an ending is worked out once however
many conversations have it.

Turns stream through the tasks in order: only signatures and edits, a letter per turn, are
ever held for a whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
# States of the pattern, and where a role's initial leads: 0 start, 1 after the system turn,
# 2 after a user turn, 3 after an assistant turn.  0 and 3 may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The only role of the two that may follow, for inserted and changed turns.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
FINE, REMOVE, TRUNCATED = "+", "-", "~"
CHANGE_ROLE, DELETE, INSERT, LEAVE_TRUNCATED = 1, 2, 5, 5

_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_FOUND = f"{', '.join(f'{c} long' for c in _COUNTS)}, signature string"
_REPAIR = f"{', '.join(f'{c} long' for c in _COUNTS)}, cost long, audit string"


def symbol(initial: str, fault: str) -> str:
    """One letter for a turn's role and fault."""
    return chr(ord("A") + 3 * "sua".find(initial or "?") + 3 + (FINE, REMOVE, TRUNCATED).index(fault))


def _options(letter: str, state: int) -> Iterator[tuple[int, str, int]]:
    """Edits of one turn: cost, initial and the state they lead to."""
    role, fault = divmod(ord(letter) - ord("A"), 3)
    yield DELETE, "D", state
    if fault != 1:
        extra = LEAVE_TRUNCATED if fault == 2 else 0
        kept = STEPS[state].get("?sua"[role])
        if kept is not None:
            yield extra, "K", kept
        yield extra + CHANGE_ROLE, "R", NEXT[state]


def _with_insertions(best: list[tuple[int, str, int, int]]) -> list[tuple[int, str, int, int]]:
    """``best`` (cost, edits, order of what follows, state after) where turns may be
    inserted first."""
    for _ in STEPS:
        for state, after in enumerate(NEXT):
            cost, edits, rank, then = best[after]
            best[state] = min(best[state], (cost + INSERT, "I" + edits, rank, then))
    return best


@lru_cache(1 << 16)
def _node(letter: str, costs: tuple[int, ...], ranks: tuple[int, ...]) -> tuple[list, int, tuple, tuple]:
    """A node from what its successor knows: for every state the edits up to and including
    this turn and the state after it; the least cost of all; and for its own predecessors
    the costs above that, and the order of the edits to the end."""
    best = [min((c + costs[to], edit, ranks[to], to) for c, edit, to in _options(letter, q)) for q in range(len(STEPS))]
    return _summary(_with_insertions(best))


def _summary(best: list[tuple[int, str, int, int]]) -> tuple[list, int, tuple, tuple]:
    least = min(b[0] for b in best)
    order = sorted({b[1:3] for b in best})
    return [(b[1], b[3]) for b in best], least, tuple(b[0] - least for b in best), tuple(order.index(b[1:3]) for b in best)


_NEVER = 1 << 30
_END = _summary(_with_insertions([(0, "", 0, START), (_NEVER, "~", 0, 0), (_NEVER, "~", 0, 0), (0, "", 0, ASSISTANT)]))


class SharedEndings:
    """Costs and edits of signatures that arrive ordered by their reversed letters.

    Signatures with a common ending then follow each other, so the nodes of the last one
    hold all that the next can share."""

    def __init__(self) -> None:
        self.last, self.nodes, self.costs = "", [_END], [_END[1]]

    def cheapest(self, signature: str) -> tuple[int, str]:
        """Least cost, and of the edits with that cost the first in ASCII order."""
        ending = signature[::-1]
        shared = len(commonprefix([self.last, ending]))
        del self.nodes[shared + 1 :], self.costs[shared + 1 :]
        for letter in ending[shared:]:
            node = _node(letter, *self.nodes[-1][2:])
            self.nodes.append(node)
            self.costs.append(self.costs[-1] + node[1])
        self.last = ending
        state, audit = START, []
        for node in reversed(self.nodes):
            edits, state = node[0][state]
            audit.append(edits)
        return self.costs[-1] + self.nodes[-1][2][START], "".join(audit)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 1024):
            yield from batch.slice(start, 1024).to_pylist()


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 1024) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield batch()
            held = []
    if held:
        yield batch()


def _streamed(judge: Callable[[Iterator[dict]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]]):
    """A function for ``mapInArrow`` that hands each conversation's rows to ``judge``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv", first.schema.field("conv").type), *fields])
        rows = _rows(b for part in ([first], batches) for b in part)
        results = ((conv, *row) for conv, turns in groupby(rows, lambda r: r["conv"]) for row in judge(turns))
        yield from _batches(results, schema)

    return run


def _signature(turns: Iterator[dict]) -> Iterator[tuple]:
    first = last = before = None
    distinct = illegal = 0
    letters, faults = [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for row in turns:
        if not row["is_turn"]:
            continue
        if row["turn"] is not None and row["turn"] != last:
            first, last, distinct = row["turn"] if first is None else first, row["turn"], distinct + 1
        text = row["text"].strip(BLANKS)
        fault = "blank" if not text else "duplicate" if row["repeated"] else "truncated" if text[-1] not in ".!?" else None
        if fault:
            faults[fault] += 1
        initial = row["role"][:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        letters.append(symbol(initial, TRUNCATED if fault == "truncated" else REMOVE if fault else FINE))
    gaps = last - first + 1 - distinct if distinct else 0
    yield gaps, *faults.values(), illegal, "".join(letters)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings = SharedEndings()
    for batch in batches:
        found = [endings.cheapest(s) for s in batch.column("signature").to_pylist()]
        columns = [batch.column(c) for c in ("conv", *_COUNTS)]
        cost, audit = zip(*found) if found else ((), ())
        yield pa.RecordBatch.from_arrays([*columns, pa.array(cost, pa.int64()), pa.array(audit, pa.string())], ["conv", *_COUNTS, "cost", "audit"])


def edited(audit: str, turns: Iterator[dict]) -> Iterator[tuple[str, str, str]]:
    """Role, text and edit of every turn after the edits in ``audit``."""
    state, edits = START, iter(audit)
    for edit in edits:
        row = None if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = STEPS[state][row["role"][0]]
            yield row["role"], row["text"], edit
        else:
            state = NEXT[state]
            yield ROLE[state], row["text"] if row else "", edit


def _repaired(turns: Iterator[dict]) -> Iterator[tuple]:
    audit = next(turns)["repair"]["audit"]
    for number, (role, text, edit) in enumerate(edited(audit, turns)):
        yield number, role, text, edit


def _digest(turns: Iterator[dict]) -> Iterator[tuple]:
    repair = next(turns)["repair"]
    digest, between = sha256(), ""
    for role, text, _ in edited(repair["audit"], turns):
        digest.update(f"{between}{role}:{text}".encode())
        between = "\n"
    yield *repair.values(), digest.hexdigest()


def _in_order(turns: DataFrame, marks: DataFrame) -> DataFrame:
    """Each conversation's mark and then its turns, together in one partition."""
    rows = marks.withColumn("is_turn", F.lit(False)).unionByName(turns.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("conv")


_ORDER = ["conv", "is_turn", "turn", "role", "text"]  # marks first


def _turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    texts = [F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    return conversations.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), *texts)


def find_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Per conversation in ``ids`` (conv): counts of what is wrong, and the cheapest edits."""
    same = Window.partitionBy("conv", "is_turn", "role", "text").orderBy("turn")
    rows = _in_order(turns, ids).withColumn("repeated", F.row_number().over(same) > 1)
    conv = ids.schema["conv"].dataType.simpleString()
    fields = [(c, pa.int64()) for c in _COUNTS] + [("signature", pa.string())]
    found = rows.sortWithinPartitions(*_ORDER, "repeated").mapInArrow(_streamed(_signature, fields), f"conv {conv}, {_FOUND}")
    # Equal signatures may be spread over several tasks: the id tells them apart.
    ending = F.reverse("signature")
    ordered = found.repartitionByRange(ending, "conv").sortWithinPartitions(ending)
    return ordered.mapInArrow(_audits, f"conv {conv}, {_REPAIR}")


def _judged(conversations: DataFrame, columns: dict[str, str], ids: DataFrame | None) -> tuple[DataFrame, str]:
    turns = _turns(conversations, **columns)
    ids = turns.select("conv") if ids is None else ids.toDF("conv")
    repairs = find_repairs(turns, ids.distinct())
    marks = repairs.select("conv", F.struct(*_COUNTS, "cost", "audit").alias("repair"))
    return _in_order(turns, marks).sortWithinPartitions(*_ORDER), ids.schema["conv"].dataType.simpleString()


def audit_conversations(
    conversations: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: ``gaps`` (turn numbers that are missing), ``blank``,
    ``duplicate`` and ``truncated`` turns (each turn counts for its first fault),
    ``illegal`` successions of roles, the ``cost`` of the cheapest repair, its edits as
    ``audit`` (Keep, Rerole, Delete, Insert) and the SHA-256 of the repaired turns.

    Turns are ordered by number, null first, then by role and text.  A null role or text
    counts as empty, and rows without a conversation id form one conversation.  ``ids``
    (one column) may name conversations that have no turns; they need no repair."""
    rows, kind = _judged(conversations, {"conv": conv, "turn": turn, "role": role, "text": text}, ids)
    fields = [(c, pa.int64()) for c in (*_COUNTS, "cost")] + [("audit", pa.string()), ("repaired_sha256", pa.string())]
    found = rows.mapInArrow(_streamed(_digest, fields), f"conv {kind}, {_REPAIR}, repaired_sha256 string")
    return found.withColumnRenamed("conv", conv)


def repair_conversations(
    conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns after the cheapest repair, numbered from 0, with the ``edit`` that each
    comes from.  Inserted turns have an empty text.  Rows are treated as in
    :func:`audit_conversations`; further columns are left out."""
    rows, kind = _judged(conversations, {"conv": conv, "turn": turn, "role": role, "text": text}, None)
    fields = [("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    found = rows.mapInArrow(_streamed(_repaired, fields), f"conv {kind}, turn long, role string, text string, edit string")
    return found.toDF(conv, turn, role, text, "edit")
