"""Repairing the turns of conversations at the least cost.

A conversation should be empty or read ``system? (user assistant)+``. Blank and repeated turns have to
go, and text that stops in the middle of a sentence costs extra when it stays.

What a repair may cost depends only on each turn's role and fault. So a conversation is first reduced
to a signature, one letter per turn, and equal signatures are planned once. Signatures that end alike
also share their ending: sorted from the end, they form an automaton in which every shared ending is
one path. For each node and each state of the role order it holds the cheapest next edit, worked out
once from the node behind it. A plan is then read off from front to back.

Conversations of any length are streamed in order, never held whole: memory is needed for one letter
and one node reference per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.staging import staged

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

#: States of the role order, named after the turn before: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a kept turn of each role, by the state before it; None where it doesn't fit.
KEPT = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None), "x": (None,) * 4}
#: The state after an inserted turn or one with a new role.
FILLED = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The letter of a turn that has to go.
GONE = "-"

#: Per state: the cost to the end beyond the cheapest state's, and the next edit.
Node = tuple[tuple[int, str], ...]
END: Node = ((0, ""), (2 * INSERT_COST, "I"), (INSERT_COST, "I"), (0, ""))

WHITE_SPACE = " \t\n\x0b\x0c\r"


@lru_cache(maxsize=None)
def node_before(node: Node, letter: str) -> Node:
    """The node one turn before ``node``; of edits that cost the same the first in the alphabet counts."""
    late = TRUNCATED_COST if letter.isupper() else 0
    best = []
    for state in range(4):
        edits = [(DELETE_COST + node[state][0], "D")]
        if letter != GONE:
            edits.append((REROLE_COST + late + node[FILLED[state]][0], "R"))
            kept = KEPT[letter.lower()][state]
            if kept is not None:
                edits.append((late + node[kept][0], "K"))
        best.append(min(edits))
    for state in (USER, ASSISTANT, START, SYSTEM):  # the first two lead to each other, the others to USER
        best[state] = min(best[state], (INSERT_COST + best[FILLED[state]][0], "I"))
    least = min(cost for cost, _ in best)
    return tuple((cost - least, edit) for cost, edit in best)


def read_plan(signature: str, nodes: list[Node]) -> tuple[int, str]:
    """Cost and edits of a signature; ``nodes[i]`` is the node with i turns left."""
    state, cost, left, edits = START, 0, len(signature), []
    while edit := nodes[left][state][1]:
        edits.append(edit)
        if edit == "I":
            state, cost = FILLED[state], cost + INSERT_COST
            continue
        letter = signature[len(signature) - left]
        left -= 1
        if edit == "D":
            cost += DELETE_COST
            continue
        cost += (REROLE_COST if edit == "R" else 0) + (TRUNCATED_COST if letter.isupper() else 0)
        state = FILLED[state] if edit == "R" else KEPT[letter.lower()][state]
    return cost, "".join(edits)


def _plan_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans for signatures sorted from their ends; nodes of an ending shared with the last one are reused."""
    last, nodes = "", [END]
    for batch in batches:
        signatures = batch["signature"].to_pylist()
        plans = []
        for signature in signatures:
            shared = 0
            for a, b in zip(reversed(last), reversed(signature)):
                if a != b:
                    break
                shared += 1
            del nodes[shared + 1 :]
            for at in range(len(signature) - shared - 1, -1, -1):
                nodes.append(node_before(nodes[-1], signature[at]))
            plans.append(read_plan(signature, nodes))
            last = signature
        yield pa.RecordBatch.from_arrays(
            [batch["signature"], pa.array([c for c, _ in plans], pa.int64()), pa.array([e for _, e in plans], pa.string())],
            ["signature", "cost", "audit"],
        )


class _Summary:
    """What is counted in one conversation while its turns pass by in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.role = ""
        self.letters = bytearray()

    def add(self, turn, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.letters and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        letter = role if role in KEPT else "x"
        if fault:
            self.faults[fault] += 1
            letter = letter.upper() if fault == "truncated" else GONE
        self.letters += letter.encode()

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.letters.decode())


def _summary_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, now = None, None
    for batch in batches:
        counts = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")]
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *counts, ("signature", pa.string())])
        done = []
        for conv_id, is_turn, turn, role, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "turn", "role", "fault"))):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.row())
                now = _Summary(conv_id)
            if is_turn:
                now.add(turn, role, fault)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(now.row(), schema)], schema=schema)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, its turns in order; rows that are no turn come first."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text_key")


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    columns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    return columns.select(F.lit(True).alias("is_turn"), "*", F.md5("text").alias("text_key"))


def review_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that mend it.

    ``turns`` needs ``conv_id`` (a number, string or date), ``turn`` (long), ``role`` and ``text``; other columns are ignored.
    A null role or text counts as one space, and a null ``conv_id`` as a conversation of its own. Turns
    are taken by number, nulls first; under one number by role, then by a hash of the text.
    ``conversations`` may list the ``conv_id`` of conversations to report even if they have no turns.

    Returns one row per conversation: ``conv_id``; ``gaps`` (turn numbers missing between the first
    and the last); ``blank``, ``duplicate`` and ``truncated`` turns, each turn counted under its first
    fault; ``illegal`` (neighbours whose roles may not follow each other); ``cost``; and ``audit``, a
    letter per edit in order: K keeps a turn, R gives it the role that fits (user or assistant), D
    deletes it, I inserts an empty one. Of the cheapest audits it is the first in the alphabet. A
    conversation without turns has zeros and an empty audit. No rows give no rows.
    """
    ended = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    marks = _turns(turns).select("conv_id", "is_turn", "turn", "role", "text_key", ended.alias("ended"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id", F.lit(False).alias("is_turn")).distinct(), allowMissingColumns=True)
    copies = Window.partitionBy("conv_id", "is_turn", "role", "text_key").orderBy("turn")
    fault = (
        F.when(F.col("ended") == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.col("ended").isin(".", "!", "?"), "truncated")
    )
    faulty = marks.repartition("conv_id").withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault)
    ordered = faulty.sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text_key")
    columns = ordered.select("conv_id", "is_turn", "turn", F.left("role", F.lit(1)).alias("role"), "fault")
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long"
    summaries = staged(columns.mapInArrow(_summary_rows, f"conv_id {kind}, {counts}, signature string"), "conversation_summaries")
    endings = F.reverse("signature")
    signatures = summaries.select("signature").distinct().repartitionByRange(endings).sortWithinPartitions(endings)
    plans = staged(signatures.mapInArrow(_plan_rows, "signature string, cost long, audit string"), "repair_plans")
    return summaries.join(plans, "signature").drop("signature")


class _Repair:
    """The edits of one conversation, applied while its turns pass by in order."""

    def __init__(self, conv_id, audit: str):
        self.conv_id, self.audit = conv_id, audit
        self.at = self.place = 0
        self.state = START

    def _put(self, edit: str, role: str, text: str) -> tuple:
        self.place += 1
        return (self.conv_id, self.place, edit, role, text)

    def _fill(self, edit: str, text: str) -> tuple:
        self.state = FILLED[self.state]
        return self._put(edit, ROLE_NAMES[self.state], text)

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._fill("I", "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "R":
            yield self._fill(edit, text)
        elif edit == "K":
            self.state = KEPT[role[0]][self.state]
            yield self._put(edit, role, text)


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, now = None, None
    for batch in batches:
        schema = pa.schema(
            [("conv_id", batch.schema.field("conv_id").type), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
        )
        out: list[tuple] = []
        for conv_id, is_turn, audit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "is_turn", "audit", "role", "text"))):
            if is_turn:
                out += now.turn(role, text)
                continue
            if now is not None:
                out += now.inserted()
            now = _Repair(conv_id, audit)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if now is not None and (out := list(now.inserted())):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)


def repair_conversations(turns: DataFrame, review: DataFrame) -> DataFrame:
    """The mended turns, by the audits that ``review_conversations`` gave for the same ``turns``.

    Returns ``conv_id``, ``place`` (from 1), ``edit`` (K, R or I), ``role`` and ``text``. The turns of a
    conversation lie in order in one partition. Conversations without any turn left have no rows.
    """
    audits = review.select("conv_id", F.lit(False).alias("is_turn"), "audit")
    ordered = _in_order(_turns(turns).unionByName(audits, allowMissingColumns=True))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "is_turn", "audit", "role", "text").mapInArrow(
        _repaired_rows, f"conv_id {kind}, place long, edit string, role string, text string"
    )


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, conv_id, digest = None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        done = []
        for owner, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
            if place == 1:
                if digest is not None:
                    done.append((conv_id, digest.hexdigest()))
                conv_id, digest = owner, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in done], kind), pa.array([d for _, d in done])], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conv_id], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def review_with_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``review_conversations`` with ``repaired_sha256``, the hash of each mended conversation's
    ``role:text`` lines; for one without turns it is that of an empty text."""
    review = staged(review_conversations(turns, conversations), "conversation_reviews")
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repair_conversations(turns, review).mapInArrow(_digest_rows, f"conv_id {kind}, sha256 string")
    digests = digests.withColumnRenamed("conv_id", "_owner")
    joined = review.join(digests, F.col("conv_id").eqNullSafe(F.col("_owner")), "left")
    return joined.withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256))).drop("_owner", "sha256")
