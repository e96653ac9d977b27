"""Repairs against a plain search over all edits.  All messages are made up for the tests."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tierline.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(rows):
    """rows: (turn, role, text) -> the report's columns, from the shortest path over (message, roles so far)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        solid = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "b" if not solid else "d" if (role, text) in seen else "t" if solid[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))

    @lru_cache(None)
    def best(i, said, inserts):
        """(cost, audit, lines) from message i on, where ``said`` are the initials so far without whole pairs."""
        found = [(0, "", ())] if i == len(rows) and said in ("", "P") else []

        def after(initial):
            if said in ("", "P") and initial == "u" or said == "s" and initial == "u":
                return "u"
            if said == "u" and initial == "a":
                return "P"
            return "s" if said == "" and initial == "s" else None

        def go(letter, cost, j, state, line, n):
            if state is not None and (rest := best(j, state, n)):
                found.append((cost + rest[0], letter + rest[1], (*line, *rest[2])))

        if i < len(rows):
            _, role, text = rows[i]
            more = 3 if faults[i] == "t" else 0
            go("D", 4, i + 1, said, (), 0)
            if faults[i] not in ("b", "d"):
                go("K", more, i + 1, after(role[:1]), (f"{role}:{text}",), 0)
                for new in ("user", "assistant"):
                    go("R", 3 + more, i + 1, after(new[0]), (f"{new}:{text}",), 0)
        if inserts < 3:
            for new in ("user", "assistant"):
                go("I", 3, i, after(new[0]), (f"{new}:",), inserts + 1)
        return min(found, default=None)

    cost, audit, lines = best(0, "", 0)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in "bdt"),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_equals_a_plain_search(spark):
    draw = random.Random(5)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!", "cut of", "", " \n", None, "naïve 日本?", "Well. \t", "a b c d e."]
    rows = {}
    for conv in range(150):
        rows[conv] = [
            (draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 12))
        ]
    rows[None] = [(1, "user", "Hello?"), (2, "assistant", "Hello.")]
    frame = spark.createDataFrame([(c, *r, "extra") for c, found in rows.items() for r in found], SCHEMA + ", cost string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r[0]: tuple(r)[1:] for r in repair_report(repair_conversations(frame.repartition(3))).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got.keys() == rows.keys()
    for conv, found in rows.items():
        assert got[conv] == plain_repair(found), found


def test_a_long_conversation_and_its_lines(spark):
    n = 20_000
    rows = [(1, t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(n) if t != 7777]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [r.step for r in edits] == list(range(n))
    assert "".join(r.edit for r in edits).count("K") == n - 1 and edits[7777].edit == "I"
    assert sum(r.cost for r in edits) == 3 and edits[100].text == "Line 100."


@pytest.mark.parametrize("kind", ["long", "string"])
def test_empty_tables(spark, kind):
    none = spark.createDataFrame([], f"conv_id {kind}, turn long, role string, text string")
    report = repair_report(repair_conversations(none))
    assert report.count() == 0 and report.schema["conv_id"].dataType.simpleString() in ("bigint", "string")
