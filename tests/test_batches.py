"""Batch loads keep every feed row exactly once, also across stops."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.reference import as_multiset
from tierline.plans import batches
from tierline.plans.layers import build_raw
from tierline.sinks.storage import subfolders
from tierline.sinks.tables import expire_versions, replace_table, table_location, write_epoch
from tierline.sources.feeds import read_feed


def _feed_rows(spark, data_dir):
    return as_multiset(read_feed(spark, data_dir, "car").collect())


def _table_rows(df, columns):
    return as_multiset(df.select(*columns).collect())


def _few_batches(spark, data_dir):
    return read_feed(spark, data_dir, "car").withColumn("batch_id", F.floor(F.col("batch_id") / 60))


def _check_stamps(rows):
    stamps = rows.groupBy("batch_id").agg(
        F.countDistinct("_processing_timestamp").alias("n"), F.min("_processing_timestamp").alias("ts")
    )
    found = stamps.orderBy("batch_id").collect()
    assert {r.n for r in found} == {1}
    assert [r.ts for r in found] == sorted(r.ts for r in found)


def test_append_keeps_every_row_once(spark, sf0001):
    cols = read_feed(spark, sf0001, "car").columns
    appended = batches.append_raw_batches(spark, sf0001)
    assert _table_rows(appended, cols) == _feed_rows(spark, sf0001)
    _check_stamps(appended)
    assert batches.load_raw_batches(spark, read_feed(spark, sf0001, "car")) == []


def test_a_load_takes_few_jobs_however_many_batches_it_has(spark, sf0001):
    feed, table = read_feed(spark, sf0001, "car"), "raw_vehicles.cars_in_many_batches"
    batches.create_batch_table(spark, table)
    spark.sparkContext.setJobGroup("many-batches", "")
    written = batches.load_raw_batches(spark, feed, table)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert written == sorted(r[0] for r in feed.select("batch_id").distinct().collect()) and len(written) > 100
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-batches")) < 50


def test_a_stopped_load_keeps_what_it_had_appended(spark, sf0001):
    feed, table = _few_batches(spark, sf0001), "raw_vehicles.cars_stopped"
    last = feed.agg(F.max("batch_id")).first()[0]
    batches.create_batch_table(spark, table)

    def stopping(rows, at):
        broken = F.when(F.col("batch_id") == last, F.raise_error(F.lit("stopped"))).otherwise(F.col("name"))
        return build_raw(rows.withColumn("name", broken), at)

    with pytest.raises(Exception, match="stopped"):
        batches.load_raw_batches(spark, feed, table, stopping)
    kept = batches.loaded_batches(spark, table)
    assert kept and last not in kept
    assert not kept & set(batches.load_raw_batches(spark, feed, table))
    assert _table_rows(spark.table(table), feed.columns) == as_multiset(feed.collect())


def test_rows_streamed_into_the_table_make_no_batch_count_as_loaded(spark, sf0001):
    feed, table = _few_batches(spark, sf0001), "raw_vehicles.cars_streamed_and_loaded"
    batches.create_batch_table(spark, table)
    streamed = feed.where(F.col("record_id") % 7 == 0)
    write_epoch(build_raw(streamed), table, "stream", 0)
    batches.load_raw_batches(spark, feed, table)
    assert _table_rows(spark.table(table), feed.columns) == as_multiset(feed.collect()) + as_multiset(streamed.collect())


def test_maintenance_changes_no_row_and_later_loads_go_on(spark, sf0001):
    feed, table = _few_batches(spark, sf0001), "raw_vehicles.cars_maintained"
    middle = feed.agg(F.expr("percentile_disc(0.5) within group (order by batch_id)")).first()[0]
    batches.create_batch_table(spark, table)
    first = batches.load_raw_batches(spark, feed.where(F.col("batch_id") <= middle), table)
    before = as_multiset(spark.table(table).collect())
    assert len(first) > 2 and len(spark.table(table).inputFiles()) >= len(first)
    old = table_location(spark, table)
    for _ in range(2):
        assert batches.maintain_batch_table(spark, table) == []
        assert as_multiset(spark.table(table).collect()) == before
        assert len(spark.table(table).inputFiles()) == 1
    folder, _, _ = old.rpartition("/")
    assert subfolders(spark, folder) == [table_location(spark, table).rpartition("/")[2]]
    later = batches.load_raw_batches(spark, feed, table)
    assert min(later) > middle
    assert _table_rows(spark.table(table), feed.columns) == as_multiset(feed.collect())


def test_maintenance_keeps_versions_and_what_earlier_runs_left(spark, monkeypatch):
    table = "raw_vehicles.versions"
    for i in range(4):
        replace_table(spark.range(i + 1), table)
    folder, _, current = table_location(spark, table).rpartition("/")
    versions = subfolders(spark, folder)
    assert expire_versions(spark, table, keep=2) == [] and subfolders(spark, folder) == versions[1:]
    monkeypatch.setattr("tierline.sinks.tables._written", {})  # as after a restart
    assert expire_versions(spark, table) == [f"{folder}/{v}" for v in versions[1:] if v != current]
    assert subfolders(spark, folder) == versions[1:] and spark.table(table).count() == 4


def test_a_compaction_that_fails_changes_nothing(spark, sf0001, monkeypatch):
    table = "raw_vehicles.cars_half_maintained"
    batches.create_batch_table(spark, table)
    batches.load_raw_batches(spark, _few_batches(spark, sf0001), table)
    before = as_multiset(spark.table(table).collect())

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr("tierline.sinks.tables._name_version", stop)
    with pytest.raises(RuntimeError):
        batches.maintain_batch_table(spark, table)
    monkeypatch.undo()
    assert as_multiset(spark.table(table).collect()) == before
    assert batches.load_raw_batches(spark, _few_batches(spark, sf0001), table) == []


def test_a_month_loaded_again_only_changes_its_stamps(spark, sf0001):
    feed = read_feed(spark, sf0001, "car")
    out = batches.reprocess_raw_month(spark, sf0001)
    assert _table_rows(out, feed.columns) == _feed_rows(spark, sf0001)
    june = F.date_format("ingested_at", "yyyy-MM") == "2024-06"
    stamps = out.groupBy(june.alias("june")).agg(F.collect_set("_processing_timestamp").alias("ts")).collect()
    stamps = {r.june: r.ts for r in stamps}
    assert len(stamps[True]) == len(stamps[False]) == 1 and stamps[True] > stamps[False]
    before = as_multiset(out.collect())
    broken = feed.withColumn("cc", F.raise_error(F.lit("bad row")).cast("string"))
    with pytest.raises(Exception, match="bad row"):
        batches.reload_month(spark, broken, "2024-12")
    assert as_multiset(spark.table("raw_vehicles.cars").collect()) == before


def test_incremental_upsert_keeps_latest_batch_per_name(spark, sf0001):
    out = batches.incremental_trusted_upsert(spark, sf0001)
    feed = read_feed(spark, sf0001, "car")
    latest = feed.where(F.col("name").isNotNull()).groupBy("name").agg(F.max("batch_id").alias("b"))
    joined = out.where(F.col("name").isNotNull()).join(latest, "name")
    assert joined.where(F.col("batch_id") != F.col("b")).count() == 0
    assert out.where(F.col("name").isNotNull()).count() == latest.count()
    null_batches = feed.where(F.col("name").isNull()).select("batch_id").distinct().count()
    assert out.where(F.col("name").isNull()).count() == null_batches


def test_later_batches_merge_into_the_existing_trusted_table(spark, sf0001):
    feed = read_feed(spark, sf0001, "car")
    middle = feed.agg(F.expr("percentile_disc(0.5) within group (order by batch_id)")).first()[0]
    columns = ["name", "batch_id"]
    at_once = _table_rows(batches.incremental_trusted_upsert(spark, sf0001), columns)
    table = "trusted_vehicles.cars_in_two_steps"
    batches.merge_trusted_batches(feed.where(F.col("batch_id") <= middle), table)
    assert 0 < spark.table(table).count() < sum(at_once.values())
    batches.merge_trusted_batches(feed.where(F.col("batch_id") > middle), table)
    assert _table_rows(spark.table(table), columns) == at_once
