"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or a system message may open it and user and
assistant take turns from then on, the assistant last. Of all ways to get there
the cheapest is taken. What the rest of a conversation costs depends on who may
speak next; with the smallest of these costs taken off, only a few different
cost vectors can occur. Tables hold what a block of BLOCK messages makes of
each vector, so long conversations are worked through block by block, backward,
and different stretches of one conversation on different machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import save
from kerbside.session import ship_package

# Kinds of message: system, user, assistant or another role, in capitals if the
# text is cut off, and - for one that has to go.
KINDS = "suaxSUAX-"
# Where a conversation stands: at the start, after system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
ALLOWED = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
DELETE, INSERT, RELABEL, CUT_OFF = 3, 2, 2, 1
# What is still to pay at the end of a conversation, by where it stands.
FINAL = (0, 2 * INSERT, INSERT, 0)
BLOCK = 4
# Messages that are worked through together, a power of two.
STRETCH_BITS = 10
EDITED = (
    "conv_id string, place long, step int, turn string, given_role string, edit string, fault string, n long, role string, text string"
)
TOTALS = (
    "conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
EDIT_COLUMNS, TOTAL_COLUMNS = ([field.split()[0] for field in schema.split(", ")] for schema in (EDITED, TOTALS))


def options(kind: str, state: int, later: tuple) -> list[tuple[int, str, int]]:
    """(cost, edit, next state) of each way to keep, relabel or delete one
    message, given the costs after it."""
    if kind == "-":
        return [(DELETE + later[state], "D", state)]
    extra = CUT_OFF * kind.isupper()
    found = [(DELETE + later[state], "D", state), (RELABEL + extra + later[NEXT[state]], "R", NEXT[state])]
    kept = ALLOWED[kind.lower()].get(state)
    return found if kept is None else [*found, (extra + later[kept], "K", kept)]


def costs_before(kind: str, later: tuple) -> tuple:
    """Least cost from each state on, with one more message in front."""
    found = [min(o[0] for o in options(kind, state, later)) for state in range(4)]
    for _ in range(3):  # more insertions in a row than that never pay
        found = [min(cost, INSERT + found[NEXT[state]]) for state, cost in enumerate(found)]
    return tuple(found)


class BlockTables:
    """Numbers the cost vectors that can occur and tabulates every block."""

    def __init__(self):
        self.vectors, steps = [FINAL], []
        for vector in self.vectors:  # grows while it is read
            for kind in KINDS:
                found = costs_before(kind, vector)
                found = tuple(cost - min(found) for cost in found)
                if found not in self.vectors:
                    self.vectors.append(found)
                steps.append(self.vectors.index(found))
        self.step = np.array(steps).reshape(-1, len(KINDS)).T
        # before[block, vector]: the vector in front of the block.
        self.before = np.arange(len(self.vectors))[None]
        for _ in range(BLOCK):
            self.before = self.step[:, self.before].reshape(-1, len(self.vectors))
        self.expand = lru_cache(maxsize=1 << 18)(self._expand)

    def edits(self, kind: str, state: int, later: tuple) -> tuple[str, int]:
        """Alphabetically first of the cheapest edits for one message."""
        before, found = costs_before(kind, later), ""
        while found[-1:] in ("", "I"):
            inserted = (INSERT + before[NEXT[state]], "I", NEXT[state])
            _, edit, state = min([*options(kind, state, later), inserted])
            found += edit
        return found, state

    def _expand(self, block: int, vector: int, state: int) -> tuple[list[str], int]:
        """Edits of each message of a block and the state after it. The costs
        between its messages are found backward from the vector behind it."""
        kinds = [block // len(KINDS) ** k % len(KINDS) for k in range(BLOCK)][::-1]
        later = [vector]
        for kind in reversed(kinds[1:]):
            later.append(int(self.step[kind, later[-1]]))
        found = []
        for kind, behind in zip(kinds, reversed(later)):
            edit, state = self.edits(KINDS[kind], state, self.vectors[behind])
            found.append(edit)
        return found, state

    def blocks(self, kinds: str) -> list[int]:
        """Numbers of the blocks of a stretch; the first is filled up in front."""
        codes = [KINDS.index(k) for k in "-" * (-len(kinds) % BLOCK) + kinds]
        return (np.array(codes).reshape(-1, BLOCK) @ len(KINDS) ** np.arange(BLOCK)[::-1]).tolist()

    def trace(self, kinds: str, vector: int, state: int) -> tuple[list[str], int]:
        """Edits of each message of a stretch and the state after it, given the
        vector behind it and the state in front."""
        blocks, later, found = self.blocks(kinds), [vector], []
        for block in reversed(blocks[1:]):
            later.append(int(self.before[block, later[-1]]))
        for block, behind in zip(blocks, reversed(later)):
            edits, state = self.expand(block, behind, state)
            found += edits
        return found[-len(kinds) :], state

    def summary(self, kinds: str) -> tuple[list[int], list[int]]:
        """For each vector behind a stretch the one in front of it, and for each
        vector and state in front the state after it."""
        front = np.arange(len(self.vectors))
        for block in reversed(self.blocks(kinds)):
            front = self.before[block, front]
        return front.tolist(), [self.trace(kinds, v, s)[1] for v in range(len(self.vectors)) for s in range(4)]


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    """One set of tables for each Python worker."""
    return BlockTables()


def _placed(messages: DataFrame) -> DataFrame:
    """Messages with their place in the order of all conversations, their first
    fault and their kind; equal messages of one turn are one row of ``n``."""
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    copies = messages.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role, text).groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("n"))
    ordered = copies.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32)).sortWithinPartitions("conv_id", "turn", "role", "text")
    same = {"a": F.xxhash64("role", "text"), "b": F.xxhash64(F.lit(1), "role", "text")}
    placed = save(ordered.withColumn("place", F.monotonically_increasing_id()).withColumns(same), "messages")
    repeated = placed.groupBy(F.col("conv_id").alias("conv"), F.col("a").alias("x"), F.col("b").alias("y")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times"))
    repeated = save(repeated.where("times > 1").drop("times"), "repeated-messages")
    found = placed.join(repeated, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("a") == F.col("x")) & (F.col("b") == F.col("y")), "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    found = found.withColumn("fault", fault).withColumns({"kind": kind, "stretch": F.shiftright("place", STRETCH_BITS)})
    return found.select("conv_id", "stretch", "place", F.col("turn").cast("string"), "role", "text", "n", "fault", "kind")


def _joints(placed: DataFrame) -> DataFrame:
    """(conv, part, vector, state, last) of each stretch of the conversations
    that have several: the costs behind it and the state in front of it."""
    spans = placed.groupBy(F.col("conv_id").alias("conv")).agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("low < high")
    cut = placed.join(save(spans, "cut-conversations"), F.col("conv_id").eqNullSafe(F.col("conv")), "left_semi")
    kinds = F.array_join(F.sort_array(F.collect_list(F.struct("place", "kind")))["kind"], "")
    stretches = cut.groupBy(F.col("conv_id").alias("conv"), F.col("stretch").alias("part")).agg(kinds.alias("kinds"))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [block_tables().summary(k) for k in batch["kinds"]]
            yield batch[["conv", "part"]].assign(front=[f for f, _ in found], after=[a for _, a in found])

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        vectors, states = [0], [START]
        for front in reversed(rows["front"].tolist()[1:]):
            vectors.append(front[vectors[-1]])
        vectors.reverse()
        for after, vector in zip(rows["after"].tolist()[:-1], vectors):
            states.append(after[4 * vector + states[-1]])
        return rows[["conv", "part"]].assign(vector=vectors, state=states, last=rows["part"] == rows["part"].max())

    parts = stretches.mapInPandas(summaries, "conv string, part long, front array<int>, after array<int>")
    return save(parts.groupBy("conv").applyInPandas(joined, "conv string, part long, vector int, state int, last boolean"), "joints")


def _streamed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from batch.itertuples(index=False)


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Messages of each stretch with their edits, and the inserted ones."""
    tables, out = block_tables(), []
    for _, group in groupby(_streamed(batches), lambda r: (r.conv_id, r.stretch)):
        rows = list(group)
        first = rows[0]
        edits, end = tables.trace("".join(r.kind for r in rows), first.vector, first.state)
        state = first.state
        for row, edit in zip(rows, edits):
            step = 0
            for step, _ in enumerate(edit[:-1], 1):
                state = NEXT[state]
                out.append((row.conv_id, row.place, step, None, None, "I", None, 1, ROLES[state], ""))
            change, role = edit[-1], row.role
            if change == "K":
                state = ALLOWED[row.kind.lower()][state]
            elif change == "R":
                state = NEXT[state]
                role = ROLES[state]
            gone = row.kind == "-"
            out.append((row.conv_id, row.place, step + 1, row.turn, row.role, change, row.fault, row.n if gone else 1, role, row.text))
            if row.n > 1 and not gone:
                out.append((row.conv_id, row.place, step + 2, row.turn, row.role, "D", "duplicate", row.n - 1, role, row.text))
        for step in range(FINAL[end] // INSERT * first.last):
            state = NEXT[state]
            out.append((first.conv_id, rows[-1].place, 1000 + step, None, None, "I", None, 1, ROLES[state], ""))
        if len(out) >= 4096:
            yield pd.DataFrame(out, columns=EDIT_COLUMNS)
            out = []
    yield pd.DataFrame(out, columns=EDIT_COLUMNS)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Every message with the edit that the cheapest repair makes of it.

    Keeping (K) a message is free; giving it the role of a user or an assistant
    (R) costs RELABEL, deleting it (D) DELETE, inserting an empty one (I)
    INSERT, and a cut-off text that stays CUT_OFF. Blank messages and those that
    repeat an earlier one have to go. Among equally cheap repairs the one whose
    edits come first in the alphabet is taken.

    Returns conv_id, place and step (the order), turn, given_role, edit, fault
    (blank, duplicate or truncated), n (a row may stand for several deleted
    copies), and role and text as repaired. Messages are ordered by turn, nulls
    first, then by role and text. Null roles and texts count as one space, and
    messages without a conv_id form one conversation. Other columns are ignored.
    """
    ship_package(messages.sparkSession)
    placed = save(_placed(messages), "marked-messages")
    joints = _joints(placed)
    found = placed.join(joints, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("part")), "left")
    found = found.drop("conv", "part").fillna(0, ["vector", "state"]).fillna(True, ["last"])
    edited = found.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "place").mapInPandas(_edited, EDITED)
    return edited.select(F.col("conv_id").cast(messages.schema["conv_id"].dataType), *EDIT_COLUMNS[1:])


def _totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation; its messages pass by one at a time."""
    out = []
    for conv_id, rows in groupby(_streamed(batches), lambda r: r.conv_id):
        faults, turns, illegal, cost = {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0, 0
        audit, digest, before, separator = [], hashlib.sha256(), None, b""
        for r in rows:
            audit.append(r.edit * r.n)
            cost += r.n * {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[r.edit] + CUT_OFF * (r.edit != "D" and r.fault == "truncated")
            if r.edit != "D":
                digest.update(separator + f"{r.role}:{r.text}".encode())
                separator = b"\n"
            if r.edit == "I":
                continue
            if r.fault:
                faults[r.fault] += r.n
            now = r.given_role[:1]
            illegal += (before is not None and before + now not in ("su", "ua", "au")) + (r.n - 1) * (now + now not in ("su", "ua", "au"))
            before = now
            if r.turn is not None:
                turn = int(r.turn)
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        out.append((conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()))
        if len(out) >= 4096:
            yield pd.DataFrame(out, columns=TOTAL_COLUMNS)
            out = []
    yield pd.DataFrame(out, columns=TOTAL_COLUMNS)


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs.

    Per conv_id of ``conversations``: gaps (turn numbers missing between the
    first and the last), blank, duplicate and truncated messages, illegal
    (neighbours whose roles can't follow each other), cost, audit (the edits in
    order) and a digest of the repaired lines ``role:text``. A conversation
    without messages has zeros, no edits and the digest of nothing.
    """
    edited = repair_conversations(messages).withColumn("conv_id", F.col("conv_id").cast("string"))
    found = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInPandas(_totals, TOTALS)
    ids = conversations.select("conv_id").distinct()
    found = ids.join(found, ids["conv_id"].cast("string").eqNullSafe(found["conv"]), "left").drop("conv")
    return found.fillna(0, TOTAL_COLUMNS[1:-2]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
