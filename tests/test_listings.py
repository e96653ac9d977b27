"""The star schema and the as-of join of listings against plain Python."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from tierline.operators.as_of import join_as_of
from tierline.plans import listings
from tierline.sources.files import read_table

TABLES = [f"refined_listings_test.{t}" for t in ("vehicles", "dates", "facts")]


def test_vehicles_keep_their_keys_when_records_are_added(spark, sf0001, sf001):
    def keys(path):
        listings.vehicle_star_schema(spark, path, *TABLES)
        return {(r.feed, r.folded_name): r.vehicle_key for r in read_table(spark, TABLES[0]).collect()}

    small, large = keys(sf0001), keys(sf001)
    shared = small.keys() & large.keys()
    assert len(shared) > 2 and all(small[v] == large[v] for v in shared)


def test_a_late_change_of_an_old_version_does_not_replace_a_newer_one(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 8)]
    changes = spark.createDataFrame(
        [("a", day[1], 0, 1.0), ("a", day[1], 0, None), ("a", day[3], 2, 5.0), ("a", day[5], 1, 9.0), (None, day[0], 7, 7.0)],
        "k string, at timestamp, version int, power double",
    )
    rows = spark.createDataFrame([(k, t) for k in ("a", "b", None) for t in (*day, None)], "k string, t timestamp")
    found = join_as_of(rows, changes, ["k"], "t", "at", ["version", "power"]).collect()
    assert len(found) == 24
    states = {r.t: r.state and tuple(r.state) for r in found if r.k == "a"}
    assert [states[t] for t in day] == [None, (0, 1.0), (0, 1.0), *[(2, 5.0)] * 4] and states[None] is None
    assert all(r.state is None for r in found if r.k != "a")
