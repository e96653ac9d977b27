"""Layers refreshed month by month equal the latest record per name, and repeats change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.reference import as_multiset
from tierline.plans import refresh
from tierline.sinks.storage import folder_bytes
from tierline.sources.feeds import read_feed

MARCH = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _latest(spark, data_dir):
    """Latest record and its month, per feed and exact name, in plain Python."""
    found = {}
    for feed in ("car", "bike"):
        for r in read_feed(spark, data_dir, feed).select("name", "ingested_at", "record_id").collect():
            now = (r.ingested_at, r.record_id)
            found[feed, r.name] = max(found.get((feed, r.name), now), now)
    return found


def test_month_by_month_equals_the_latest_records(spark, sf0001):
    out = refresh.refresh_changed_vehicles(spark, sf0001).collect()
    want = _latest(spark, sf0001)
    assert len(out) == len(want)
    assert {(r.feed, r.name): (r.ingested_at, r.record_id) for r in out} == want
    months = {}
    for r in out:
        months.setdefault(max("2024-12", f"{r.ingested_at:%Y-%m}"), set()).add(r._processing_timestamp)
    assert all(len(stamps) == 1 for stamps in months.values())
    assert sorted(months, key=lambda m: min(months[m])) == sorted(months)
    for feed in ("car", "bike"):
        raw = spark.table(refresh.CURRENT_TABLES[f"raw_{feed}"])
        rows = read_feed(spark, sf0001, feed)
        assert as_multiset(raw.select(*rows.columns).collect()) == as_multiset(rows.collect())


def test_repeats_and_other_cuts(spark, sf0001):
    tables = {layer: f"{name}_cut" for layer, name in refresh.CURRENT_TABLES.items()}
    feeds = {feed: read_feed(spark, sf0001, feed) for feed in ("car", "bike")}
    refresh.create_tables(spark, feeds, tables)
    early = {feed: rows.where(F.col("ingested_at") < F.lit(MARCH)) for feed, rows in feeds.items()}
    late = {feed: rows.where(F.col("ingested_at") >= F.lit(MARCH)) for feed, rows in feeds.items()}
    refresh.refresh(spark, early, 1, tables)
    refresh.refresh(spark, late, 2, tables)

    def state():
        return as_multiset(spark.table(tables["refined"]).collect()), spark.table(tables["raw_car"]).count()

    before = state()
    refresh.refresh(spark, late, 2, tables)
    refresh.refresh(spark, early, 1, tables)
    assert state() == before
    found = {(r.feed, r.name): (r.ingested_at, r.record_id) for r in spark.table(tables["refined"]).collect()}
    assert found == _latest(spark, sf0001) and len(found) == sum(before[0].values())


def test_a_refresh_writes_changed_names_only(spark, sf0001):
    tables = {layer: f"{name}_small" for layer, name in refresh.CURRENT_TABLES.items()}
    feeds = {feed: read_feed(spark, sf0001, feed) for feed in ("car", "bike")}
    refresh.create_tables(spark, feeds, tables)
    refresh.refresh(spark, feeds, 1, tables)

    def stored():
        return folder_bytes(spark, spark.conf.get("spark.sql.warehouse.dir"))

    before = stored()
    refresh.refresh(spark, {feed: rows.limit(1) for feed, rows in feeds.items()}, 2, tables)
    one = stored() - before
    refresh.refresh(spark, feeds, 3, tables)
    assert one < (stored() - before - one) / 2
