"""Repair the order of turns in conversations with as few edits as possible.

A conversation should read: a system turn or none, then pairs of a user's and an
assistant's turn.  Turns may be kept, deleted, given another role or inserted,
each at a price.  The cheapest edits come from a table walk: what the rest of a
conversation costs from each state, less the least of these costs, is one of a
few dozen vectors, and a table holds the vector before every block of four turns
for each vector after it.  So a conversation is read backwards four turns at a
time.  The blocks are then opened from the front, each from the vector behind
it, and of equally cheap edits the first in the alphabet is taken.

Turns are reduced to one letter each before a conversation's letters come
together, so the longest conversation takes one byte a turn.  Texts are only
streamed, in order, into the repaired conversation.
"""

from __future__ import annotations

import hashlib
from functools import cache, lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
BLOCK = 4
DELETE, INSERT, REROLE = 3, 2, 2

# A turn's letter tells its role and its first fault.
ROLES = "sua?"                                      # system, user, assistant, any other
FAULTS = ("fine", "truncated", "duplicate", "blank")
LETTERS = [chr(65 + r + len(ROLES) * f) for f in range(len(FAULTS)) for r in range(len(ROLES))]

# States: nothing yet, after the system's turn, after a user's, after an assistant's.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ADDED = ("u", "u", "a", "u")                        # what may be inserted, or a turn be turned into
DONE = (0, 3)
FAR = 99


def _with_inserts(costs: list[int]) -> list[int]:
    """Costs from each state when turns may be inserted first; two are enough to reach any state."""
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s][ADDED[s]]]) for s, c in enumerate(costs)]
    return costs


def _edits(letter: int, state: int) -> list[tuple[str, int, int]]:
    """Name, price and next state of each edit that takes one turn, in alphabetical order."""
    fault, role = divmod(letter, len(ROLES))
    found = [("D", DELETE, state)]
    if fault < 2:
        if ROLES[role] in NEXT[state]:
            found.append(("K", fault, NEXT[state][ROLES[role]]))
        found.append(("R", REROLE + fault, NEXT[state][ADDED[state]]))
    return found


class Tables:
    """All vectors that occur, and the vector and cost before every letter and block."""

    def __init__(self):
        end = _with_inserts([0 if s in DONE else FAR for s in range(4)])
        self.vectors, number, before = [tuple(end)], {tuple(end): 0}, []
        for vector in self.vectors:                 # grows while new vectors turn up
            row = []
            for letter in range(len(LETTERS)):
                costs = _with_inserts([min(p + vector[t] for _, p, t in _edits(letter, s)) for s in range(4)])
                least = min(costs)
                rest = tuple(c - least for c in costs)
                if rest not in number:
                    number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                row.append((number[rest], least))
            before.append(row)
        self.letter = np.array(before, np.int64)    # [vector after, letter] -> vector before, cost
        # Blocks are numbered like numbers with the letters as digits.
        block = np.stack([np.arange(len(self.vectors)), np.zeros(len(self.vectors), np.int64)], -1)[:, None]
        for _ in range(BLOCK):
            later = self.letter[block[..., 0]] + [0, 1] * block[..., None, 1:]
            block = later.swapaxes(1, 2).reshape(len(self.vectors), -1, 2)
        self.block = block

    def plan(self, turns: np.ndarray) -> tuple[int, str]:
        """Least cost of a conversation's letters, given as numbers, and its edits."""
        odd = len(turns) % BLOCK
        blocks = turns[odd:].reshape(-1, BLOCK) @ len(LETTERS) ** np.arange(BLOCK)[::-1]
        behind, vector, cost = [], 0, 0
        for b in reversed(blocks.tolist()):
            behind.append(vector)
            vector, more = self.block[vector, b].tolist()
            cost += more
        parts = [turns[odd + i * BLOCK:odd + (i + 1) * BLOCK].tolist() for i in range(len(blocks))]
        if odd:
            behind.append(vector)
            parts.insert(0, turns[:odd].tolist())
            for letter in reversed(parts[0]):
                vector, more = self.letter[vector, letter].tolist()
                cost += more
        cost += self.vectors[vector][0]
        state, names = 0, []
        for part, after in zip(parts, reversed(behind)):
            state, text = self.opened(tuple(part), after, state)
            names.append(text)
        while state not in DONE:
            names.append("I")
            state = NEXT[state][ADDED[state]]
        return cost, "".join(names)

    @lru_cache(1 << 16)
    def opened(self, part: tuple, after: int, state: int) -> tuple[int, str]:
        """The alphabetically first of the cheapest edits of a block, and the state they lead to."""
        vectors = [after]
        for letter in reversed(part):
            vectors.append(int(self.letter[vectors[-1], letter, 0]))
        names = []
        for letter, before, behind in zip(part, reversed(vectors[1:]), reversed(vectors[:-1])):
            costs, rest, least = self.vectors[before], self.vectors[behind], int(self.letter[behind, letter, 1])
            name = "I"
            while name == "I":
                cheapest = [(n, to) for n, price, to in _edits(letter, state) if price + rest[to] == costs[state] + least]
                added = NEXT[state][ADDED[state]]
                if INSERT + costs[added] == costs[state]:
                    cheapest.append(("I", added))
                name, state = min(cheapest)
                names.append(name)
        return state, "".join(names)


@cache
def tables() -> Tables:
    """The tables of this process."""
    return Tables()


def judge_letters(letters: str) -> dict:
    """Faults of a conversation, least cost of its repair, and the initials of the edits in order."""
    turns = np.frombuffer(letters.encode(), np.uint8).astype(np.int64) - 65
    faults = np.bincount(turns // len(ROLES), minlength=len(FAULTS))
    roles = turns % len(ROLES)
    pairs = roles[:-1] * len(ROLES) + roles[1:]
    legal = [ROLES.index(a) * len(ROLES) + ROLES.index(b) for a, b in ("su", "ua", "au")]
    cost, audit = tables().plan(turns)
    return {"blank": int(faults[3]), "duplicate": int(faults[2]), "truncated": int(faults[1]),
            "illegal": int((~np.isin(pairs, legal)).sum()), "cost": cost, "audit": audit}


def _ordered(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``digest``, which tells texts and roles apart."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"))


ORDER = ("conv_id", "turn", "role", "digest")


def repair_plans(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``gaps``, the counts of faults, ``cost`` and ``audit`` of each conversation, stored.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken by number,
    null first, and those of equal number by role, then by a digest of the text.
    A turn's first fault counts: a blank text, a role and text seen earlier, or
    a text that doesn't end with ``.``, ``!`` or ``?``.  ``gaps`` counts the missing
    numbers.  Null texts are blank, and a null or other role must be changed.
    Rows without ``conv_id`` are one conversation.
    """
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", 3).when(~F.right(end, F.lit(1)).isin(*".!?"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    narrow = stored(_ordered(turns).select(*ORDER, fault.alias("fault"), role.alias("initial")), "turns")
    placed = stored(narrow.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
                    .withColumn("place", F.monotonically_increasing_id()).drop("role"), "turns-in-order")
    repeats = (placed.groupBy(F.col("conv_id").alias("_of"), F.col("digest").alias("_text"))
               .agg(F.min("place").alias("_first"), F.count("*").alias("_n")).filter("_n > 1"))
    again = (F.col("fault") != 3) & (F.col("place") > F.col("_first"))
    number = 65 + F.col("initial") + len(ROLES) * F.when(again, 2).otherwise(F.col("fault"))
    letters = (placed.join(repeats, F.col("conv_id").eqNullSafe(F.col("_of")) & (F.col("digest") == F.col("_text")), "left")
               .select("conv_id", F.shiftright("place", 10).alias("part"), "place", F.char(number).alias("letters")))
    # A conversation's letters are joined by parts of 1,024 turns first.
    for by, order in ((["conv_id", "part"], "place"), (["conv_id"], "part")):
        rows = F.sort_array(F.collect_list(F.struct(order, "letters")))
        letters = letters.groupBy(*by).agg(F.array_join(rows["letters"], "").alias("letters"))
    gaps = placed.groupBy(F.col("conv_id").alias("_of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("bigint").alias("gaps"))
    judged = F.udf(judge_letters, "struct<blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>",
                   useArrow=True)
    return stored(letters.join(gaps, F.col("conv_id").eqNullSafe(F.col("_of"))).withColumn("found", judged("letters"))
                  .select("conv_id", "gaps", "found.*"), "repair-plans")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``role`` and ``text`` of the repaired conversations, each in order within one partition.

    A conversation's edits come first in its rows and the texts follow, so that
    they are streamed and never gathered.
    """
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = _ordered(turns).withColumns({"kind": F.lit(1)})
    first = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"),
                         F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("kind"))
    order = ["conv_id", "kind", *ORDER[1:]]
    columns = ["conv_id", "role", "text"]
    streamed = rows.unionByName(first).repartition("conv_id").sortWithinPartitions(*order).select(*columns, "kind")

    def edit(batches):
        import pyarrow as pa

        conversation, edits, state, ids = None, iter(""), 0, None

        def upto_turn(out):
            """Write the turns to insert before the next one; the edit of that turn, or None at the end."""
            nonlocal state
            for name in edits:
                if name != "I":
                    return name
                out.append((conversation, names[ADDED[state]], ""))
                state = NEXT[state][ADDED[state]]
            return None

        def written(out):
            found = list(zip(*out)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(found[0], ids), *[pa.array(c, pa.string()) for c in found[1:]]], columns)

        for batch in batches:
            out, ids = [], batch.schema.field("conv_id").type
            for conv_id, role, text, kind in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    upto_turn(out)
                    conversation, edits, state = conv_id, iter(text), 0
                    continue
                name = upto_turn(out)
                if name == "D":
                    continue
                if name == "R":
                    role = names[ADDED[state]]
                state = NEXT[state][role[0]]
                out.append((conv_id, role, text))
            yield written(out)
        if ids is not None:
            out = []
            upto_turn(out)
            yield written(out)

    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    return streamed.mapInArrow(edit, f"conv_id {kinds['conv_id']}, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of the ``role:text`` lines of each conversation of ``repaired_turns``."""
    def digest(batches):
        import pyarrow as pa

        started, conversation, lines, ids = False, None, None, None

        def written(out):
            return pa.RecordBatch.from_arrays([pa.array([i for i, _ in out], ids), pa.array([d for _, d in out], pa.string())],
                                              ["conv_id", "repaired_sha256"])

        for batch in batches:
            out, ids = [], batch.schema.field("conv_id").type
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if started and conv_id == conversation:
                    lines.update(b"\n")
                else:
                    if started:
                        out.append((conversation, lines.hexdigest()))
                    started, conversation, lines = True, conv_id, hashlib.sha256()
                lines.update(f"{role}:{text}".encode())
            yield written(out)
        if started:
            yield written([(conversation, lines.hexdigest())])

    return repaired.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and repaired digest of every ``conv_id`` in ``conversations``.

    A conversation without turns has no faults and no edits.
    """
    plans = repair_plans(turns)
    digests = repaired_digests(repaired_turns(turns, plans))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    found = plans.join(digests.withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
