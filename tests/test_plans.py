"""Physical plan shape: no Python in the layer jobs, one shuffle in trusted, none in raw or the union,
and scans that read only the columns a report needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.plans import layers, quality
from tierline.sources.feeds import read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_layer_is_one_stage(spark, sf0001):
    raw = layers.build_raw(read_feed(spark, sf0001, "car"))
    text = plan_text(raw)
    assert "Exchange" not in text and "Python" not in text and "ArrowEval" not in text


def test_trusted_layer_shuffles_once(spark, sf0001):
    raw = layers.build_raw(read_feed(spark, sf0001, "car"))
    text = plan_text(layers.build_trusted(raw, layers.MEASURES["car"]))
    assert text.count("Exchange") == 1 and "Python" not in text


def test_refined_union_does_not_shuffle(spark, sf0001):
    bikes = read_feed(spark, sf0001, "bike")
    cars = read_feed(spark, sf0001, "car")
    text = plan_text(layers.build_refined(bikes, cars))
    assert "Exchange" not in text


def test_reports_prune_columns(spark, sf0001):
    text = plan_text(quality.late_arrivals(spark, sf0001))
    read_schemas = [part for part in text.split("ReadSchema: ")[1:]]
    assert read_schemas and all("description" not in s and "features" not in s for s in read_schemas)


def test_redelivered_rows_are_not_shuffled_whole(spark, sf0001):
    text = plan_text(quality.exact_redeliveries(spark, sf0001))
    sent = [line for line in text.splitlines() if "Exchange" in line]
    assert sent and all("hashpartitioning(record_id" in line for line in sent) and "Join" not in text


def test_filters_reach_the_scan(spark, sf0001):
    df = read_feed(spark, sf0001, "car").where(F.col("batch_id") == 3).select("record_id")
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,3)]" in plan_text(df)
