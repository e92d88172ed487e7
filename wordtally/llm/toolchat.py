"""Chat transcripts with linked tool calls, as canonical JSON records.

Calls and results are joined by their identifier, calls follow the calls they depend on,
arguments are checked against the tools' parameters, and everything is written as JSON
with sorted keys and no blanks.  All of it is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordtally.llm.tables import keep

# JSON types of a parameter by the name that a tool's description uses.
JSON_TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DOUBLE", "DECIMAL"), "boolean": ("BOOLEAN",)}


# The place of a call without turn: before all others.
FIRST = -(1 << 63)
# The level of calls in a circle.
CIRCLE = 1 << 60


def distinct_calls(calls: DataFrame) -> DataFrame:
    """``calls`` with one row per identifier, and ``after`` as a list.

    Of calls that share an identifier the least by turn, name, arguments and ``after``
    stays.  Calls without one are kept apart, but repeated rows count once.
    """
    after = F.col("after") if isinstance(calls.schema["after"].dataType, ArrayType) else F.array("after")
    after = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(after, F.array().cast("array<string>")))))
    call = F.struct(F.col("turn").cast("bigint").alias("turn"), "name", "arguments", after.alias("after"))
    nameless = F.when(F.col("call_id").isNull(), call)
    return calls.groupBy("conv_id", "call_id", nameless.alias("_apart")).agg(F.min(call).alias("call")).select("conv_id", "call_id", "call.*")


def ordered_calls(calls: DataFrame) -> DataFrame:
    """Distinct ``calls`` with ``place`` and ``level``, which put each call behind those it builds on.

    ``after`` lists the calls whose results a call uses; names that no call has are
    ignored.  ``place`` is the call's turn, or a later one if it builds on a call from
    there, and ``level`` orders the calls of one place.  Calls in a circle, and those drawn
    to the same place behind one, have no level.  Calls in the order of their turns are
    settled in the first round; others take a round for each call between them and the
    latest one that they build on.
    """
    turn = F.coalesce("turn", F.lit(FIRST))
    own = F.struct(turn.alias("place"), F.lit(0).cast("bigint").alias("level"))
    state = keep(calls.where("call_id IS NOT NULL").select("conv_id", "call_id", "after", own.alias("own"), own.alias("at")), "call-order")
    while True:
        before = state.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), "at.*")
        links = state.select("conv_id", "call_id", F.explode("after").alias("before"))
        behind = links.join(before, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("before") == F.col("_call")))
        latest = behind.groupBy(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call")).agg(F.max(F.struct("place", (F.col("level") + 1).alias("level"))).alias("behind"))
        same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call"))
        moved = state.join(latest, same, "left").select("conv_id", "call_id", "after", "own", F.greatest("own", F.coalesce("behind", "own")).alias("at"), F.col("at").alias("was"))
        # A chain passes through a call of every level below its own, so no level can be
        # greater than the number of calls above level 0, unless the chain is a circle.
        drawn = moved.groupBy(F.col("conv_id").alias("_conv")).agg(F.count_if(F.col("at.level") > 0).alias("drawn"))
        level = F.when(F.col("at.level") > F.col("drawn"), F.lit(CIRCLE)).otherwise(F.col("at.level"))
        at = F.struct(F.col("at.place").alias("place"), level.alias("level"))
        state = keep(moved.join(drawn, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "call_id", "after", "own", at.alias("at"), "was"), "call-order")
        if state.where("at <> was").isEmpty():
            break
    sound = F.col("at.level") < CIRCLE
    found = state.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), *[F.when(sound, F.col(f"at.{c}")).alias(c) for c in ("place", "level")])
    joined = calls.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call")), "left")
    # A call without identifier builds on nothing and stays where it was made.
    nameless = F.col("call_id").isNull()
    place = F.when(nameless, F.col("turn")).otherwise(F.nullif("place", F.lit(FIRST)))
    return joined.drop("_conv", "_call").withColumns({"place": place, "level": F.when(nameless, F.lit(0).cast("bigint")).otherwise(F.col("level"))})


def value_problem(value: Column, kind: str | Mapping | list, name: str = "") -> Column:
    """What is wrong with a JSON value, or null.

    ``kind`` is a type's name, a mapping of an object's members to their kinds, or a list
    with the kind of every item.  A member is optional if its name, or the name of its
    type, ends in ``?``.
    """
    nothing = F.lit(None).cast("string")
    if isinstance(kind, str):
        fits = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0).isin(*JSON_TYPES[kind.rstrip("?")])
        return F.when(~fits, F.lit(f"{name} is no {kind.rstrip('?')}"))
    if isinstance(kind, list):
        items = F.try_variant_get(value, "$", "array<variant>")
        wrong = F.array_compact(F.transform(items, lambda item: value_problem(item, kind[0], f"an item of {name}")))
        return F.when(items.isNull(), F.lit(f"{name} is no list")).otherwise(F.get(wrong, F.lit(0)))
    members = F.try_variant_get(value, "$", "map<string,variant>")
    known = {key.rstrip("?"): of for key, of in kind.items()}
    others = F.array_except(F.map_keys(members), F.array(*[F.lit(k) for k in known]).cast("array<string>"))
    found = F.when(members.isNull(), F.lit(f"{name} is no object" if name else "not a JSON object"))
    found = found.when(F.size(others) > 0, F.lit(f"unknown parameter in {name}" if name else "unknown parameter"))
    checks = []
    for key, of in kind.items():
        plain = key.rstrip("?")
        path = f"{name}.{plain}" if name else plain
        member = F.try_element_at(members, F.lit(plain))
        absent = member.isNull() | F.is_variant_null(member)
        optional = key.endswith("?") or isinstance(of, str) and of.endswith("?")
        checks.append(F.when(absent, nothing if optional else F.lit(f"missing {path}")).otherwise(value_problem(member, of, path)))
    return found.otherwise(F.coalesce(*checks, nothing))


def argument_problem(arguments: Column, name: Column, tools: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments, or null.

    ``tools`` maps a tool to its parameters and their kinds (see ``value_problem``).
    """
    parsed = F.try_parse_json(arguments)
    unknown = F.lit("unknown tool")
    for tool, parameters in tools.items():
        unknown = F.when(name == tool, value_problem(parsed, parameters)).otherwise(unknown)
    no_object = F.try_variant_get(parsed, "$", "map<string,variant>").isNull()
    return F.when(no_object, F.lit("not a JSON object")).otherwise(unknown)


def format_tool_chats(
    messages: DataFrame, calls: DataFrame, results: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """One row per message, call and result: ``(conv_id, place, level, part, call_id, problem, record)``.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id, turn,
    call_id, after, name, arguments``, where ``after`` is the identifier of one call or a
    list of them; ``results`` has ``conv_id, call_id, content``.  Sorting a conversation by ``place, level, call_id,
    part`` gives the transcript: every result follows its call, and every call the
    calls it builds on.  ``record`` is the canonical JSON.  ``problem`` names what is
    wrong: a call without identifier, in a circle, with bad arguments or without result,
    or a result without call (whose place is null); it is null for sound rows.  Of several
    calls with one identifier the first counts (see ``distinct_calls``); repeated results
    are all kept.  No row gathers a conversation, however long.
    """
    columns = ["conv_id", "place", "level", "part", "call_id", "problem", "record"]
    nothing = F.lit(None).cast("string")

    def rows(df: DataFrame, part: int, problem: Column, record: Column) -> DataFrame:
        return df.withColumns({"part": F.lit(part), "problem": problem, "record": record}).select(*columns)

    said = messages.withColumns({"place": F.col("turn").cast("bigint"), "level": F.lit(-1).cast("bigint"), "call_id": nothing})
    said = rows(said, 0, nothing, F.to_json(F.struct(F.col("text").alias("content"), "role")))

    ordered = keep(ordered_calls(keep(distinct_calls(calls), "calls")), "ordered-calls")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("call_id") == F.col("_call"))
    answered = results.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), F.lit(True).alias("answered")).distinct()
    made = ordered.join(answered, same, "left")
    problem = F.coalesce(
        F.when(F.col("call_id").isNull(), F.lit("no identifier")),
        F.when(F.col("level").isNull(), F.lit("calls in a circle")),
        argument_problem(F.col("arguments"), F.col("name"), tools),
        F.when(F.col("answered").isNull(), F.lit("no result")),
    )
    parsed = F.try_parse_json("arguments")
    record = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role")))
    made = rows(made, 1, problem, record)

    # The calls are the hash table: one row per id, however many results it has.
    places = ordered.select(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), "place", "level", F.lit(True).alias("called"))
    given = results.select("conv_id", "call_id", "content").join(places.hint("shuffle_hash"), same, "left")
    record = F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role")))
    given = rows(given, 2, F.when(F.col("called").isNull(), F.lit("no call")), record)
    return said.unionByName(made).unionByName(given)
