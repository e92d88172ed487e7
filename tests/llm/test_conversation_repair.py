"""Repair of conversations against a plain search over all edits; all turns are made up."""

from __future__ import annotations

import hashlib
import random

from wordtally.llm import repair

BLANK = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id bigint, turn int, role string, text string, block string, at string, audit string"


def plain_repair(turns):
    """Everything the audit reports, by a search from the last turn back."""
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        kept = text.rstrip(BLANK)
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    # (cost, edits, roles and texts) of the cheapest way on from each last role.
    best = {"": (0, "", ()), "a": (0, "", ())}

    def insert(best):
        for _ in range(3):
            for last in follows:
                role = {"u": "assistant"}.get(last, "user")
                if role[0] in best:
                    cost, edits, rest = best[role[0]]
                    found = (cost + 5, "I" + edits, ((role, ""), *rest))
                    best[last] = min(best.get(last, found), found, key=lambda b: b[:2])
        return best

    insert(best)
    for (_, role, text), fault in reversed(list(zip(turns, faults))):
        now = {}
        for last in follows:
            ways = []
            if last in best:
                cost, edits, rest = best[last]
                ways.append((cost + 2, "D" + edits, rest))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                if role[:1] and role[:1] in follows[last] and role[:1] in best:
                    cost, edits, rest = best[role[:1]]
                    ways.append((cost + extra, "K" + edits, ((role, text), *rest)))
                new = {"u": "assistant"}.get(last, "user")
                if new[0] in best:
                    cost, edits, rest = best[new[0]]
                    ways.append((cost + extra + 1, "R" + edits, ((new, text), *rest)))
            if ways:
                now[last] = min(ways, key=lambda b: b[:2])
        best = insert(now)
    cost, edits, rest = best[""]
    known = [t for t, _, _ in turns if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rest).encode()).hexdigest()
    return (gaps, *(faults.count(k) for k in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)


def made_up_conversations():
    rng = random.Random(7)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "Why?", "", " \n", None, "cut off", "é。", "end. \t", "a?b"]
    found = {}
    for conv in range(150):
        size = rng.randint(1, 9)
        found[conv] = [(rng.choice([None, rng.randint(-3, 9)]) if rng.random() < 0.3 else i, rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"text {i}.") for i in range(size)]
    for conv, size in ((150, 70), (151, 200)):  # longer than a block
        found[conv] = [(i, rng.choice(roles[:6]) if rng.random() < 0.2 else roles[i % 2], f"text {i}." if rng.random() < 0.9 else "cut off") for i in range(size)]
    found[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    return found


def test_audits_and_repaired_turns(spark):
    made = made_up_conversations()
    rows = [(conv, *turn, "b", "a", "x") for conv, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    every = turns.select("conv_id").union(spark.range(999, 1000))
    found = {r.conv_id: tuple(r)[1:] for r in repair.audited_conversations(turns, every).collect()}
    expected = {conv: plain_repair(turns) for conv, turns in made.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert found == expected


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repair.audited_conversations(turns, turns).collect() == []


def test_search_finds_the_first_of_the_cheapest():
    # Two users in a row: deleting either costs 2, and so does no other way; "D" comes first.
    assert repair.cheapest_edits("uua", 0, repair.ENDS) == (2, "DKK")
    assert repair.cheapest_edits("", 0, repair.ENDS) == (0, "")
    assert repair.cheapest_edits("s", 0, repair.ENDS) == (2, "D")
    assert repair.cheapest_edits("sxa", 0, repair.ENDS) == (1, "KRK")
