"""Repairs against a search over all edits.  The conversations are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from carelake.llm import conversation_repair as repair

COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def cheapest(turns):
    """Uniform-cost search over whole edit strings: the first complete one is the cheapest,
    and the ASCII-least of its cost."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(lines)
        if (at, roles[-1:], bool(roles)) in seen:
            continue
        seen.add((at, roles[-1:], bool(roles)))
        options = [("I", 3, at, r, f"{r}:") for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            options.append(("D", 4, at + 1, "", None))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                options += [("K", extra, at + 1, role, f"{role}:{text}")] + [("R", 3 + extra, at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for letter, more, to, role, line in options:
            now = roles + role[:1]
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(queue, (cost + more, audit + letter, to, now, lines + ((line,) if line else ())))


def plain_report(turns):
    turns = sorted(
        ((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns),
        key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    seen, judged = set(), []
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""
        seen.add((role, text))
        judged.append((role, text, fault))
    numbers = [t[0] for t in turns if t[0] is not None]
    initials = [t[1][:1] for t in turns]
    cost, audit, text = cheapest(judged)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(sum(t[2] == fault for t in judged) for fault in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("bits", [1, 16])
def test_repairs_are_the_cheapest(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SEGMENT_BITS", bits)
    draw = random.Random(bits)
    roles, texts = ["user", "assistant", "user", "assistant", "system", None, "tool"], ["Yes.", "No!", "Why?", "and then", "", " \n", None, "é. ", "So."]
    talks = {
        conv: [(draw.choice([None, *range(8)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))]
        for conv in range(60)}
    talks[100] = [(k, ("assistant", "user")[k % 2], f"{k}.") for k in range(40)]
    rows = [(conv, *turn) for conv, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "2 as state")
    ordered = repair.order_turns(table.repartition(3))
    found = {r.conv_id: tuple(r[c] for c in COLUMNS) for r in repair.structure_report(ordered, repair.repair_edits(ordered)).collect()}
    assert found == {conv: plain_report(turns) for conv, turns in talks.items()}


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    report = lambda rows: repair.structure_report(ordered := repair.order_turns(spark.createDataFrame(rows, schema)), repair.repair_edits(ordered)).collect()
    assert report([]) == report([(None, 1, "user", "No id.")]) == []
    [row] = report([(7, None, None, None), (7, 1, "user", "x" * 1_000_000 + ".")])
    assert (row.conv_id, row.blank, row.audit, row.cost) == (7, 1, "DKI", 7)
