"""Property tests over generated small frames (few examples: each one runs Spark jobs)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tierline.operators.clean import dedup
from tierline.operators.combine import union_by_name, upsert
from tierline.operators.quality import flag_missing

TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "A", "a", "A ", " ", "é", "é"]))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(TEXT, TEXT), max_size=12))
def test_validation_keeps_every_row(spark, rows):
    df = spark.createDataFrame(rows, "type string, name string")
    out = flag_missing(df).collect()
    assert len(out) == len(rows)
    for r in out:
        missing = [c for c in ("type", "name") if r[c] in (None, "")]
        assert r._validation_details == ", ".join(f"{c}_is_missing" for c in missing)


@SETTINGS
@given(st.lists(st.tuples(TEXT, st.integers(0, 3)), max_size=15))
def test_dedup_returns_input_rows_one_per_key(spark, rows):
    df = spark.createDataFrame(rows, "name string, v int")
    out = [tuple(r) for r in dedup(df, ["name"]).collect()]
    assert len(out) == len({r[0] for r in rows})
    assert set(out) <= set(rows)


@SETTINGS
@given(st.lists(st.tuples(TEXT, st.integers(0, 3)), max_size=8), st.lists(st.tuples(TEXT, st.floats(0, 5, width=32)), max_size=8))
def test_union_counts_add_up(spark, left, right):
    a = spark.createDataFrame(left, "name string, k int")
    b = spark.createDataFrame(right, "name string, x float")
    assert union_by_name(a, b).count() == len(left) + len(right)


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None])), max_size=10),
    st.dictionaries(st.integers(0, 9), st.sampled_from(["x", "y", None]), max_size=6),
)
def test_merge_is_idempotent_for_unique_keys(spark, target, source):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(list(source.items()), "k int, v string")
    once = upsert(t, s, ["k"])
    twice = upsert(spark.createDataFrame(once.collect(), "k int, v string"), s, ["k"])
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
    assert once.count() == len(target) + sum(1 for k in source if k not in {r[0] for r in target})
