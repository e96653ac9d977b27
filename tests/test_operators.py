"""Whole-frame operators on small hand-made inputs, several against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.operators.clean import dedup, parse_measures
from tierline.operators.combine import AmbiguousMerge, union_by_name, upsert
from tierline.operators.gaps import consecutive_gaps
from tierline.operators.latest import latest_per_key
from tierline.operators.quality import flag_missing, stamp
from tierline.plans.quality import row_digest


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_keys_exact_and_nulls_collapse(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("", 3), ("A", 4), ("A", 5), ("a", 6)], "name string, v int")
    out = dedup(df, ["name"]).collect()
    assert sorted((r.name is None, r.name or "") for r in out) == [(False, ""), (False, "A"), (False, "a"), (True, "")]


def test_dedup_keeps_whole_rows(spark):
    data = [("k", None, "x"), ("k", "y", None), ("k", "z", "w")]
    df = spark.createDataFrame(data, "name string, a string, b string")
    (row,) = dedup(df, ["name"]).collect()
    assert tuple(row) in {tuple(r) for r in data}


def test_dedup_with_order(spark):
    df = spark.createDataFrame([("k", 3), ("k", 1), ("j", 2)], "name string, v int")
    assert rows(dedup(df, ["name"], [F.col("v")])) == Counter({("k", 1): 1, ("j", 2): 1})


def test_flag_and_stamp_keep_rows(spark):
    df = spark.createDataFrame([("SUV", None), (None, None), ("", "x")], "type string, name string")
    out = stamp(flag_missing(df)).collect()
    assert len(out) == 3 and len({r._processing_timestamp for r in out}) == 1


def test_parse_measures_in_place(spark):
    df = spark.createDataFrame([("a", "4.5/5", "18 kmpl", "x")], "name string, rating string, mileage string, other string")
    out = parse_measures(df, ["rating", "mileage"])
    assert out.columns == ["name", "rating", "mileage", "other"]
    assert tuple(out.first()) == ("a", 4.5, 18.0, "x")


def test_union_text_meets_number(spark):
    bikes = spark.createDataFrame([(4.1,)], "rating float")
    cars = spark.createDataFrame([("4.2/5",)], "rating string")
    assert sorted(r[0] for r in union_by_name(bikes, cars).collect()) == ["4.1", "4.2/5"]


def test_union_widens_structs_and_keeps_repeats(spark):
    a = spark.createDataFrame([((1,), "x"), ((1,), "x")], "s struct<a:int>, k string")
    b = spark.createDataFrame([((2,), 9)], "s struct<b:int>, n int")
    out = union_by_name(a, b)
    assert out.columns == ["s", "k", "n"]
    assert [f.name for f in out.schema["s"].dataType.fields] == ["a", "b"]
    assert out.count() == 3


MERGE_CASES = [
    ([(1, "a"), (2, "b")], [(1, "x"), (3, "y")], [(1, "x"), (2, "b"), (3, "y")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(1, "a")], [(2, "x"), (2, "y")], [(1, "a"), (2, "x"), (2, "y")]),
]


@pytest.mark.parametrize("target,source,expected", MERGE_CASES)
def test_upsert_cases(spark, target, source, expected):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    assert rows(upsert(t, s, ["k"])) == Counter(expected)


def test_upsert_rejects_double_match(spark):
    t = spark.createDataFrame([(1, "a")], "k int, v string")
    s = spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string")
    with pytest.raises(AmbiguousMerge):
        upsert(t, s, ["k"])


def test_latest_per_key(spark):
    df = spark.createDataFrame([("a", 1, 5, "old"), ("a", 2, 1, "new"), ("a", 2, 0, "mid"), ("b", 1, 1, "only")], "k string, t int, r int, v string")
    out = latest_per_key(df, ["k"], ["t", "r"], ["t", "v"])
    assert rows(out) == Counter({("a", 2, "new"): 1, ("b", 1, "only"): 1})


def test_consecutive_gaps_matches_brute_force(spark):
    rng = random.Random(3)
    data = []
    for key in range(30):
        n = rng.choice([0, 1, 2, 5, 40])
        base = 1_700_000_000_000_000
        data += [(f"k{key}", base + rng.randrange(0, 90 * 86_400_000_000)) for _ in range(n)]
    data += [("dup", 10), ("dup", 10), ("dup", 86_400_000_000 * 3)]
    df = spark.createDataFrame(data, "k string, us long").withColumn("ts", F.timestamp_micros("us"))
    got = {r.k: (r.points, r.max_gap_micros) for r in consecutive_gaps(df, ["k"], "ts").collect()}
    expected = {}
    for k in {d[0] for d in data}:
        pts = sorted({u for kk, u in data if kk == k})
        gaps = [b - a for a, b in zip(pts, pts[1:])]
        expected[k] = (len(pts), max(gaps) if gaps else None)
    assert got == expected


def _lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_only_equal_rows_share_a_digest(spark):
    kinds = "a string, b string, c array<string>, d struct<x:long,y:long>, t timestamp"
    row = ["v", None, ["p", "q"], (1, None), dt.datetime(2024, 1, 1, microsecond=1)]
    others = [(0, None), (0, ""), (1, "v"), (2, ["p", None]), (2, ["p,q"]), (2, None), (3, None), (3, (None, 1))]
    others += [(4, dt.datetime(2024, 1, 1)), (4, None)]
    rows = [row, row, *([*row[:i], value, *row[i + 1 :]] for i, value in others), [None, "v", *row[2:]]]
    df = spark.createDataFrame([tuple(r) for r in rows], kinds)
    digests = [bytes(r[0]) for r in df.select(row_digest(df)).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == len(rows) - 1
