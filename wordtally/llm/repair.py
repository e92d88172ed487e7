"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant in turn.  The
cheapest edits that make one are found by iterative-deepening A*: a depth-first search that
tries edits in alphabetical order under a rising bound on the cost, and remembers from which
places it has failed with how much left to spend.  The first path that ends well is the
cheapest, and the first in the alphabet among equals.

A conversation is searched in blocks of turns, each from and to every state, and the blocks
are joined by their costs; so a very long one is spread over many tasks.  The search sees a
letter per turn, never the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtally.llm.tables import keep

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
BLOCK_TURNS = 32

# States: nothing yet, after system, after user, after assistant.  What may follow leads to the next.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
TURN_TO = {1: None, 2: "user", 3: "assistant"}
ENDS = (0, 3)
EDIT_LIST = "array<struct<at:int,role:string>>"


def _edits(turn: str | None, state: int) -> list[tuple[str, int, int, int]]:
    """``(edit, cost, turns used, next state)`` in alphabetical order.

    ``turn`` is ``d`` for one that must go, else the initial of its role (``x`` for roles
    that fit nowhere), as a capital if its text is cut off; None behind the last turn.
    """
    added = 3 if state == 2 else 2
    insert = ("I", INSERT, 0, added)
    if turn is None:
        return [insert]
    if turn == "d":
        return [("D", DELETE, 1, state), insert]
    extra = CUT_OFF if turn.isupper() else 0
    kept = FOLLOWING[state].get(turn.lower())
    keeps = [("K", extra, 1, kept)] if kept else []
    return [("D", DELETE, 1, state), insert, *keeps, ("R", REROLE + extra, 1, added)]


EDITS = {(turn, state): _edits(turn, state) for turn in [None, *"dsuaxSUAX"] for state in range(4)}


def cheapest_edits(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that lead from one state to any of ``ends``."""
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE if turn == "d" or turn.isupper() else 0))
    least.reverse()
    bound, failed = least[0], {}
    while True:
        path, open_edits = [], [iter([("", 0, 0, start)])]
        at, left = 0, bound
        while open_edits:
            step = next(open_edits[-1], None)
            if step is None:
                open_edits.pop()
                if path:
                    _, cost, used, state = path.pop()
                    failed[at, state] = left
                    at, left = at - used, left + cost
                continue
            _, cost, used, state = step
            place, rest = at + used, left - cost
            if rest < least[place] or failed.get((place, state), -1) >= rest:
                continue
            path.append(step)
            at, left = place, rest
            if at == len(turns) and state in ends:
                return bound - left, "".join(edit for edit, *_ in path)
            open_edits.append(iter(EDITS[turns[at] if at < len(turns) else None, state]))
        bound += 1


@lru_cache(maxsize=1 << 14)
def block_table(turns: str) -> list[dict]:
    """The cheapest edits of a block between any two states."""
    table = []
    for start in range(4):
        for end in range(4):
            # Nothing leads back to the first two states but deleting every turn or keeping a system turn.
            if end >= 2 or start == end or (start, end) == (0, 1) and "s" in turns.lower():
                cost, edits = cheapest_edits(turns, start, (end,))
                table.append({"start": start, "end": end, "cost": cost, "edits": edits})
    return table


def joined_blocks(tables: list[list[dict]]) -> tuple[int, list[str]]:
    """Cost and letters, block by block, of the cheapest edits of a whole conversation."""
    best = {end: (0, "", ()) for end in ENDS}
    for table in reversed(tables):
        ways: dict[int, tuple] = {}
        for way in table:
            if way["end"] in best:
                cost, edits, blocks = best[way["end"]]
                found = (way["cost"] + cost, way["edits"] + edits, (way["edits"], blocks))
                if way["start"] not in ways or found[:2] < ways[way["start"]][:2]:
                    ways[way["start"]] = found
        best = ways
    cost, _, blocks = best[0]
    letters = []
    while blocks:
        edits, blocks = blocks
        letters.append(edits)
    return cost, letters


def new_turns(blocks: list[str], edits: list[str]) -> list[list[dict]]:
    """For each block, the turns of the repaired conversation.

    ``at`` is the turn's number in its block, null for an inserted one; ``role`` is null
    where the old one stays.
    """
    state, found = 0, []
    for turns, letters in zip(blocks, edits):
        at, new = 0, []
        for edit in letters:
            if edit == "K":
                state = FOLLOWING[state][turns[at].lower()]
                new.append({"at": at, "role": None})
            elif edit != "D":
                state = 3 if state == 2 else 2
                new.append({"at": None if edit == "I" else at, "role": TURN_TO[state]})
            at += edit != "I"
        found.append(new)
    return found


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order, each with its first fault and its letter for the search.

    ``(conv_id, block, at, turn, role, text, fault, initial, letter)``: ``at`` numbers the
    turns of a block from 0.
    """
    blanks = F.lit(" \t\n\x0b\x0c\r")
    known = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS).cast("bigint"), F.lit(-(1 << 63)))
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.substring(F.rtrim("text", blanks), -1, 1)
    fault = F.when(last == "", "blank").when(F.row_number().over(said) > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    found = known.withColumns({"block": block, "fault": fault, "initial": initial}).withColumns({"letter": letter, "at": F.row_number().over(order) - 1})
    return found.select("conv_id", "block", "at", "turn", "role", "text", "fault", "initial", "letter")


def _tables(turns: pa.Array) -> pa.Array:
    kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    return pa.array([block_table(t) for t in turns.to_pylist()], pa.list_(kind))


def _repaired(blocks: pa.Array) -> pa.Array:
    found = []
    for parts in blocks.to_pylist():
        cost, edits = joined_blocks([p["table"] for p in parts])
        roles = "".join(p["initials"] for p in parts)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        found.append({"illegal": illegal, "cost": cost, "audit": "".join(edits), "turns": new_turns([p["letters"] for p in parts], edits)})
    new = pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))
    return pa.array(found, pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("turns", new)]))


def repair_plans(faults: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the turns they leave.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, blocks, turns)``
    """
    kinds = ("blank", "duplicate", "truncated")
    counts = [F.count_if(F.coalesce(F.col("fault") == k, F.lit(False))).alias(k) for k in kinds]
    listed = F.sort_array(F.collect_list(F.struct("at", "letter", "initial")))
    blocks = faults.groupBy("conv_id", "block").agg(
        listed.alias("listed"), F.min("turn").alias("first"), F.max("turn").alias("last"), F.size(F.collect_set("turn")).alias("n_turns"), *counts
    )
    letters, initials = (F.array_join(F.col(f"listed.{c}"), "") for c in ("letter", "initial"))
    searched = blocks.withColumns({"letters": letters, "initials": initials})
    searched = searched.withColumn("table", F.arrow_udf(_tables, "array<struct<start:int,end:int,cost:bigint,edits:string>>")("letters"))
    whole = searched.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", "letters", "initials", "table"))).alias("parts"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("n_turns"), F.lit(0)).alias("gaps"),
        *[F.sum(k).alias(k) for k in kinds],
    )
    kind = f"illegal bigint, cost bigint, audit string, turns array<{EDIT_LIST}>"
    repaired = whole.withColumn("found", F.arrow_udf(_repaired, kind)("parts"))
    return repaired.select("conv_id", "gaps", *kinds, "found.illegal", "found.cost", "found.audit", F.col("parts.block").alias("blocks"), "found.turns")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, block, place, role, text)``: the turns of the repaired conversations, in that order."""
    by_block = plans.select("conv_id", F.inline(F.arrays_zip("blocks", "turns"))).select(
        F.col("conv_id").alias("_conv_id"), F.col("blocks").alias("_block"), F.posexplode("turns").alias("place", "new")
    )
    same = F.col("_conv_id").eqNullSafe(F.col("conv_id")) & (F.col("_block") == F.col("block")) & (F.col("new.at") == F.col("at"))
    return by_block.join(faults, same, "left").select(
        F.col("_conv_id").alias("conv_id"), F.col("_block").alias("block"), "place", F.coalesce("new.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of the lines ``role:text`` of each conversation.

    The turns are hashed as they stream by, so no conversation is held in memory.
    """
    names = ["conv_id", "sha256"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, conv, digest = None, None, None
        for batch in batches:
            kind, found = batch.schema.field(0).type, []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if digest is None or conv_id != conv:
                    if digest:
                        found.append((conv, digest.hexdigest()))
                    conv, digest = conv_id, hashlib.sha256(line.as_py())
                else:
                    digest.update(b"\n" + line.as_py())
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), (kind, pa.string()))], names=names)
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], kind), pa.array([digest.hexdigest()])], names=names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "block", "place")
    lines = ordered.select("conv_id", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.mapInArrow(hashed, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation, and its repaired turns.

    ``turns`` has ``conv_id, turn, role, text``; turns are taken by ``turn``, nulls first,
    then by role and text.  A null role or text counts as one space.  Deleting a turn costs
    2, giving it another role 1, inserting an empty one 5, and leaving a cut-off text 5;
    blank and repeated turns have to go.

    The first result has ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit)``, where ``audit`` has a letter per edit: keep, rerole, delete or insert.  The
    second has ``(conv_id, block, place, role, text)``, in that order.  A null ``conv_id``
    is a conversation like any other.
    """
    faults = keep(with_faults(turns), "turn-faults")
    plans = keep(repair_plans(faults), "repair-plans")
    return plans.drop("blocks", "turns"), repaired_turns(faults, plans)


def audited_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every conversation in ``conversations``, with a digest of its repaired turns.

    ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256)``.
    One without turns has zeros, an empty audit and the digest of nothing.
    """
    audits, repaired = repair_conversations(turns)
    digests = conversation_digests(repaired)
    every = conversations.select(F.col("conv_id").alias("_conv_id")).distinct()
    found = every
    for part in (audits, digests):
        found = found.join(part, F.col("_conv_id").eqNullSafe(part["conv_id"]), "left").drop(part["conv_id"])
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select(
        F.col("_conv_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"),
    )
