"""Conversation repair against every possible sequence of edits, on turns made up for the tests."""

import hashlib
import itertools
import re

import pytest

from larder.llm.conversation_repair import repair_conversations, review_conversations, review_with_digests

SCHEMA = "conv_id long, turn long, role string, text string, fault string, cost string"
EMPTY = hashlib.sha256(b"").hexdigest()


def targets(n):
    """The role initials of n turns in a valid conversation, if there are any."""
    return ["ua" * (n // 2)] if n % 2 == 0 else ["s" + "ua" * (n // 2)] if n > 2 else []


def best_audit(turns):
    """The cheapest edits of (role, must go, truncated) turns, tried one by one with up to two inserts in each place."""
    found = []
    slots = ["", "I", "II"]
    for edits in itertools.product(*["D" if gone else "DKR" for _, gone, _ in turns]):
        for inserts in itertools.product(slots, repeat=len(turns) + 1):
            audit = "".join(i + e for i, e in zip(inserts, edits)) + inserts[-1]
            kept = [(e, role[:1], late) for e, (role, _, late) in zip(edits, turns) if e != "D"]
            parts = iter(kept)
            roles = ["?" if e == "I" else next(parts) for e in audit if e != "D"]
            roles = "".join("?" if r == "?" or r[0] == "R" else r[1] or "-" for r in roles)
            if any(all(a == b or (a == "?" and b in "ua") for a, b in zip(roles, t)) for t in targets(len(roles))):
                cost = 4 * edits.count("D") + 3 * edits.count("R") + 3 * audit.count("I") + 3 * sum(late for *_, late in kept)
                found.append((cost, audit))
    return min(found)


def expected(turns):
    """The report of one conversation, straight from its definition."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or " ", hashlib.md5((t[2] or " ").encode()).hexdigest()))
    turns = [(n, " " if r is None else r, " " if x is None else x) for n, r, x in turns]
    seen, marks, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marks.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = [n for n, *_ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit = best_audit(marks)
    lines, at, role = [], iter(turns), ""
    for edit in audit:
        _, own, text = (None, None, "") if edit == "I" else next(at)
        if edit != "D":
            role = own if edit == "K" else "assistant" if role[:1] == "u" else "user"
            lines.append(f"{role}:{text}")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return (gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "And then", " \n", "", None, "Yes. \t"]
    made = {}
    for i in range(160):
        turn = [(i * 7 + k * k * 3 + i * k) for k in range(i % 5)]
        made[i] = [(None if t % 11 == 10 else t % 9, roles[t // 3 % (3 if i % 3 else 6)], texts[t % (3 if i % 2 else 7)]) for t in turn]
    made[None] = [(1, "user", "Is it?"), (2, "assistant", "It is.")]
    made[200] = [(1, "user", "Is it?")] * 3 + [(2, "assistant", "It is.")] * 2
    return made


def test_review_matches_every_edit(spark, conversations):
    rows = [(i, *t, "x", "y") for i, turns in conversations.items() for t in turns]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i, "x") for i in conversations], "conv_id long, turn string")
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    got = {r.conv_id: tuple(r[c] for c in columns) for r in review_with_digests(turns, ids).collect()}
    assert got == {i: expected(t) for i, t in conversations.items()}
    assert got[0] == (0, 0, 0, 0, 0, 0, "", EMPTY)


def test_repaired_turns_are_in_place(spark):
    data = [("a", 2, "assistant", "Fine."), ("a", 1, "system", "Be kind."), ("b", 1, "user", " "), ("c", 5, "user", "Hi.")]
    turns = spark.createDataFrame(data, "conv_id string, turn int, role string, text string")
    fixed = repair_conversations(turns, review_conversations(turns))
    assert sorted(map(tuple, fixed.collect())) == [
        ("a", 1, "K", "system", "Be kind."),
        ("a", 2, "I", "user", ""),
        ("a", 3, "K", "assistant", "Fine."),
        ("c", 1, "K", "user", "Hi."),
        ("c", 2, "I", "assistant", ""),
    ]


def test_long_and_empty_conversations(spark):
    n = 30_000
    turns = spark.range(n).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    row = review_conversations(turns.where("turn <> 1000")).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 1000 + "I" + "K" * (n - 1001)
    assert review_with_digests(turns.limit(0)).count() == 0
