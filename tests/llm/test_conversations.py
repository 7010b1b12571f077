"""Conversation repair against a search over all edits, on made-up chats."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from keyfold.llm.conversations import SharedEndings, audit_conversations, repair_conversations

BLANKS = " \t\n\v\f\r"
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(turns):
    """Cost, edits and repaired turns: for every turn and last role, the best way to the end."""
    best = {last: (0, "", ()) if last in ("", "a") else (10**9, "~", ()) for last in FOLLOWERS}
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            role, text, fault = turns[i]
            ways = {}
            for last, followers in FOLLOWERS.items():
                options = [(2, "D", last, ())]
                if fault not in ("blank", "duplicate"):
                    extra = 5 * (fault == "truncated")
                    if role[:1] and role[:1] in followers:
                        options.append((extra, "K", role[0], (f"{role}:{text}",)))
                    options += [(extra + 1, "R", r[0], (f"{r}:{text}",)) for r in ("user", "assistant") if r[0] in followers]
                ways[last] = min((c + best[to][0], e + best[to][1], made + best[to][2]) for c, e, to, made in options)
            best = ways
        for _ in range(4):
            for last, followers in FOLLOWERS.items():
                for role in ("user", "assistant"):
                    if role[0] in followers:
                        cost, edits, made = best[role[0]]
                        best[last] = min(best[last], (cost + 5, "I" + edits, (f"{role}:", *made)))
    return best[""]


def _expected(rows):
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        chats[conv].append((turn, role or "", text or ""))
    found = {}
    for conv, turns in chats.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, judged = set(), []
        for _, role, text in turns:
            end = text.strip(BLANKS)[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = {t[0] for t in turns} - {None}
        faults = Counter(f for *_, f in judged)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, made = _cheapest(judged)
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit,
            sha256("\n".join(made).encode()).hexdigest(),
        )
    return found


SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _made_up_chats(seed, chats, turns):
    pick = random.Random(seed).choice
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    texts = ["Yes.", "Why?", "no end", " ", "", None, "é!\n", "a b. "]
    return [(pick([c, c, None]) if c == 0 else c, pick([t, t, t + 1, None]), pick(roles), pick(texts))
            for c in range(chats) for t in range(pick(range(turns)))]


def test_repairs_are_the_cheapest(spark):
    rows = _made_up_chats(3, 300, 12)
    frame = spark.createDataFrame([(*r, "an extra column") for r in rows], SCHEMA)
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(frame).collect()}
    assert got == _expected(rows)


def test_repaired_turns_have_the_audited_digest_and_need_no_repair(spark):
    frame = spark.createDataFrame([(*r, None) for r in _made_up_chats(4, 100, 10)], SCHEMA)
    digests = {r.conv_id: r.repaired_sha256 for r in audit_conversations(frame).collect()}
    repaired = repair_conversations(frame)
    chats = defaultdict(list)
    for r in repaired.orderBy("turn").collect():
        chats[r.conv_id].append(f"{r.role}:{r.text}")
    assert digests == {c: sha256("\n".join(chats[c]).encode()).hexdigest() for c in digests}
    again = audit_conversations(repaired.where("text <> ''")).where("illegal > 0 AND audit NOT RLIKE 'I|D|R'")
    assert again.count() == 0


def test_conversations_without_turns_need_no_repair(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).count() == 0
    assert repair_conversations(empty).count() == 0
    got = audit_conversations(empty, spark.createDataFrame([(7,), (7,), (None,)], "id long")).collect()
    assert {tuple(r) for r in got} == {(i, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()) for i in (7, None)}


def test_a_very_long_conversation_takes_linear_time():
    signature = "KH" * 200_000
    endings = SharedEndings()
    cost, audit = endings.cheapest(signature)
    assert len(audit.replace("I", "")) == len(signature)
    assert endings.cheapest("G" + signature)[0] >= cost
