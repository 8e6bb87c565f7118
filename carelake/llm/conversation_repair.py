"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of user
and assistant turns.  Turns are kept, given another role or deleted, and empty turns
inserted, at the least total cost.  The cost of finishing depends only on the turns ahead
and on the role written last, so it is a vector over four states, worked out backwards.
Only every square-root-th vector is stored; walking forward, each block between two of
them is worked out again, and the least letter among the tight edits is taken at each step.

Conversations may be of any length.  All turns are sorted over the cluster and cut into
segments of bounded size.  For a conversation that lies in several, each segment first
gives its costs from every state to every other; these few tables are joined up backwards,
then all segments are walked at once from every state they may begin in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf, isqrt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.common import written

# Bits of a turn's number inside its segment: 65,536 turns at most.
SEGMENT_BITS = 16

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3

# Written last: nothing (0), system (1), user (2), assistant (3).  A new or reroled turn
# leads to ANSWER; a kept one to KEPT, if its role may stand there.
ANSWER = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = (None, "system", "user", "assistant")

BLANKS = " \t\n\x0b\x0c\r"


def with_inserts(costs: tuple[float, ...]) -> tuple[float, ...]:
    """Costs when turns may be inserted first; two in a row lead to every role."""
    for _ in range(2):
        costs = tuple(min(own, INSERT + costs[ANSWER[s]]) for s, own in enumerate(costs))
    return costs


END = with_inserts((0, inf, inf, 0))


def edits(turn: tuple[str, str], state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn (role initial, fault) after `state`: letter, cost and
    the state it leads to, letters in ASCII order."""
    role, fault = turn
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        if (state, role) in KEPT:
            yield "K", KEEP + extra, KEPT[state, role]
        yield "R", REROLE + extra, ANSWER[state]


@lru_cache(maxsize=100_000)
def before(turn: tuple[str, str], after: tuple[float, ...]) -> tuple[float, ...]:
    """Costs of finishing from before a turn, given those after it."""
    return with_inserts(tuple(min(cost + after[to] for _, cost, to in edits(turn, s)) for s in range(4)))


def costs_before(turns: list[tuple[str, str]], end: tuple[float, ...]) -> list[tuple[float, ...]]:
    """The cost vector before each turn, then `end`.  Vectors are kept relative to their
    least entry: equal ones recur, and only differences decide which edits are tight."""
    costs = [end]
    for turn in reversed(turns):
        own = before(turn, costs[-1])
        least = min(own)
        costs.append(tuple(c - least for c in own))
    return costs[::-1]


def walk(turns: list[tuple[str, str]], state: int, end: tuple[float, ...], last: bool) -> Iterator[tuple[int | None, str, int, int]]:
    """The cheapest edits of a run of turns begun in `state`, ASCII-least among equals:
    the turn's number (None if inserted), the letter, its cost and the state after it."""
    block = isqrt(len(turns)) + 1
    starts = list(range(0, len(turns), block))
    checkpoints = [end]
    for start in reversed(starts):
        checkpoints.append(costs_before(turns[start:start + block], checkpoints[-1])[0])
    checkpoints.pop()
    for start in starts:
        here = turns[start:start + block]
        ahead = costs_before(here, checkpoints.pop())
        for k, turn in enumerate(here):
            after = ahead[k + 1]
            while True:
                options = {letter: (cost + after[to], cost, to) for letter, cost, to in edits(turn, state)}
                now = before(turn, after)
                options["I"] = (INSERT + now[ANSWER[state]], INSERT, ANSWER[state])
                letter = min(name for name, option in options.items() if option[0] == now[state])
                _, cost, state = options[letter]
                yield (None if letter == "I" else start + k), letter, cost, state
                if letter != "I":
                    break
    while last and state in (1, 2):
        state = ANSWER[state]
        yield None, "I", INSERT, state


def order_turns(turns: DataFrame) -> DataFrame:
    """All turns in order with their first fault, written under the shared folder.

    A conversation's turns go by `turn`, nulls first; equal ones by role, then by the MD5
    of the text.  Null roles and texts count as one space; turns without a conversation id
    take no part.  `place` rises in that order
    over the whole table, `segment` numbers runs of bounded size.  Faults, first one only:
    `blank` (no character but white space), `duplicate` (role and text seen earlier in the
    conversation), `truncated` (does not end in `.`, `!` or `?`)."""
    given = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = written(
        given.withColumn("digest", F.md5("text")).orderBy("conv_id", F.asc_nulls_first("turn"), "role", "digest")
        .withColumn("place", F.monotonically_increasing_id()), "turns")
    first = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    text = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(text == "", "blank").when(F.col("new").isNull(), "duplicate")
        .when(~F.right(text, F.lit(1)).isin(*".!?"), "truncated").otherwise(""))
    return written(ordered.join(first, "place", "left").select(
        "conv_id", "turn", "role", "text", "place", F.shiftright("place", SEGMENT_BITS).alias("segment"),
        F.left("role", F.lit(1)).alias("initial"), fault.alias("fault")), "faults")


def coded(rows: pd.DataFrame) -> list[tuple[str, str]]:
    return list(zip(rows["initial"], rows["fault"]))


def segment_costs(rows: pd.DataFrame) -> pd.DataFrame:
    """Costs of one segment of a conversation from every state (rows) to every other."""
    turns, table = coded(rows.sort_values("place")), []
    for state in range(4):
        costs = tuple(0 if s == state else inf for s in range(4))
        for turn in reversed(turns):
            costs = before(turn, costs)
        table.append(costs)
    return pd.DataFrame({"conv_id": rows["conv_id"].iloc[:1], "segment": rows["segment"].iloc[0], "costs": [[float(c) for t in zip(*table) for c in t]]})


def segment_ends(parts: pd.DataFrame) -> pd.DataFrame:
    """Costs of finishing a conversation from the end of each of its segments."""
    parts = parts.sort_values("segment", ascending=False)
    end, ends = END, []
    for costs in parts["costs"]:
        ends.append([float(c) for c in end])
        end = tuple(min(costs[4 * s + to] + end[to] for to in range(4)) for s in range(4))
    return parts.assign(costs=ends, last=[k == 0 for k in range(len(parts))]).rename(columns={"costs": "ends"})


def chosen_entries(exits: pd.DataFrame) -> pd.DataFrame:
    """The state in which each segment of a conversation really begins."""
    leads = exits.set_index(["segment", "entry"])["exit"].to_dict()
    state, found = 0, []
    for segment in sorted(exits["segment"].unique()):
        found.append((segment, state))
        state = leads[segment, state]
    return pd.DataFrame(found, columns=["segment", "entry"]).assign(conv_id=exits["conv_id"].iloc[0])


def repair_segment(rows: pd.DataFrame, ends: pd.DataFrame) -> pd.DataFrame:
    """Edits of all conversations in one segment; those that go on in others are walked
    from every state."""
    known = {conv: (tuple(end), last) for conv, end, last in zip(ends["conv_id"], ends["ends"], ends["last"])}
    found = []
    for conv, own in rows.sort_values("place").groupby("conv_id", sort=False):
        places, turns = own["place"].tolist(), coded(own)
        end, last = known.get(conv, (END, True))
        for entry in range(4 if conv in known else 1):
            found += [
                (conv, rows["segment"].iloc[0], entry, number, None if k is None else places[k], letter, cost, state)
                for number, (k, letter, cost, state) in enumerate(walk(turns, entry, end, last))]
    return pd.DataFrame(found, columns=["conv_id", "segment", "entry", "number", "place", "edit", "cost", "state"]).astype({"place": "Int64"})


def repair_edits(ordered: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row each: `conv_id`, `segment` and
    `number` (their order), `place` of the turn (null: inserted), `edit` (the initial of
    keep, rerole, delete or insert), `cost`, and `state`, the role written last."""
    kind = ordered.schema["conv_id"]
    turns = ordered.select("conv_id", "segment", "place", "initial", "fault")
    parts = turns.select("conv_id", "segment").distinct().groupBy("conv_id").count().where("count > 1").select("conv_id")
    part_type = lambda fields: StructType([kind, *StructType.fromDDL(fields)])
    costs = turns.join(parts, "conv_id", "left_semi").groupBy("conv_id", "segment").applyInPandas(
        segment_costs, part_type("segment long, costs array<double>"))
    ends = written(costs.groupBy("conv_id").applyInPandas(
        segment_ends, part_type("segment long, ends array<double>, last boolean")), "ends")
    found = written(turns.groupBy("segment").cogroup(ends.withColumnRenamed("segment", "part").groupBy("part")).applyInPandas(
        repair_segment, part_type("segment long, entry int, number int, place long, edit string, cost int, state int")), "edits")
    split = ends.select("conv_id").distinct()
    exits = found.join(split, "conv_id", "left_semi").groupBy("conv_id", "segment", "entry").agg(F.max_by("state", "number").alias("exit"))
    entries = exits.groupBy("conv_id").applyInPandas(chosen_entries, "segment long, entry int, conv_id " + kind.dataType.simpleString())
    whole = found.join(split, "conv_id", "left_anti")
    return whole.unionByName(found.join(entries, ["conv_id", "segment", "entry"], "left_semi")).drop("entry")


def repaired_turns(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """The conversations after their edits: `conv_id`, `segment`, `number`, `role`, `text`."""
    texts = ordered.select("place", F.col("role").alias("own"), "text")
    role = F.element_at(F.array(*(F.lit(r) for r in ROLES[1:])), F.col("state"))
    kept = edits.where("edit in ('K', 'R')").join(texts, "place").select(
        "conv_id", "segment", "number", F.when(F.col("edit") == "K", F.col("own")).otherwise(role).alias("role"), "text")
    return kept.unionByName(edits.where("edit = 'I'").select("conv_id", "segment", "number", role.alias("role"), F.lit("").alias("text")))


def digests(lines: DataFrame, key: str, order: list[str], line: Column) -> DataFrame:
    """SHA-256 of each key's lines, joined by line breaks in order.  Lines stream through
    the digest one by one, so a key may have any number of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            found = []
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or own != current:
                    if digest:
                        found.append((current, digest.hexdigest()))
                    current, digest = own, hashlib.sha256(text.encode())
                else:
                    digest.update(b"\n" + text.encode())
            yield packed(found, batch.schema)
        if digest:
            yield packed([(current, digest.hexdigest())], batch.schema)

    def packed(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in found], schema.field(0).type), pa.array([d for _, d in found], pa.string())], ["key", "digest"])

    ordered = lines.repartition(key).sortWithinPartitions(key, *order).select(F.col(key).alias("key"), line.alias("line"))
    return ordered.mapInArrow(run, StructType([ordered.schema["key"], *StructType.fromDDL("digest string")])).withColumnRenamed("key", key)


def structure_report(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per conversation: `gaps` (turn numbers missing between the first and last),
    `blank`, `duplicate` and `truncated` turns, `illegal` neighbours (other than system and
    user, user and assistant, assistant and user), the `cost` of its repair, the initials
    of its edits in order (`audit`), and the digest of its repaired `role:text` lines."""
    here, around = Window.partitionBy("segment", "conv_id").orderBy("place"), Window.partitionBy("conv_id").orderBy("segment")
    own = F.struct("initial", "turn")

    def compared(left: Column, right: Column) -> Column:
        illegal = left.isNotNull() & ~F.concat(left["initial"], right["initial"]).isin("su", "ua", "au")
        fresh = right["turn"].isNotNull() & (left["turn"].isNull() | (left["turn"] != right["turn"]))
        return F.struct(illegal.cast("int").alias("illegal"), fresh.cast("int").alias("fresh"))

    lines = ordered.withColumn("own", own).withColumn("previous", F.lag("own").over(here))
    inner = compared(F.col("previous"), F.col("own"))
    parts = lines.withColumn("pair", F.when(F.col("previous").isNotNull(), inner)).groupBy("conv_id", "segment").agg(
        F.min_by("own", "place").alias("first"), F.max_by("own", "place").alias("final"),
        F.min("turn").alias("least"), F.max("turn").alias("most"),
        *(F.coalesce(F.sum(f"pair.{c}"), F.lit(0)).alias(c) for c in ("illegal", "fresh")),
        *(F.count_if(F.col("fault") == c).alias(c) for c in ("blank", "duplicate", "truncated")))
    joint = compared(F.lag("final").over(around), F.col("first"))
    report = parts.withColumn("joint", joint).groupBy("conv_id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum(F.col("fresh") + F.col("joint.fresh")), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
        F.sum(F.col("illegal") + F.col("joint.illegal")).alias("illegal"))

    def joined(by: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, "edit"))), lambda e: e["edit"]), "")

    audits = (
        edits.groupBy("conv_id", "segment").agg(F.sum("cost").alias("cost"), joined("number").alias("edit"))
        .groupBy("conv_id").agg(F.sum("cost").alias("cost"), joined("segment").alias("audit")))
    repaired = digests(repaired_turns(ordered, edits), "conv_id", ["segment", "number"], F.concat_ws(":", "role", "text"))
    return (
        report.join(audits, "conv_id").join(repaired, "conv_id", "left")
        .withColumn("repaired_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256))).drop("digest"))
