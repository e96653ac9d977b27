"""Layer jobs: row counts, column order, struct widening and the rating text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tierline.plans import feed_ops, layers
from tierline.sources.feeds import read_feed

REFINED_COLUMNS = [
    "record_id", "source_file", "batch_id", "name", "type", "brand", "mileage", "cc", "power", "rating",
    "kerb_weight", "top_speed", "fuel_type", "price", "features", "dimensions", "description", "scraped_at",
    "ingested_at", "_validation_details", "_validation_status", "_processing_timestamp", "seats", "transmission",
]


def test_run_all_layers(spark, sf0001):
    out = layers.run_all_layers(spark, sf0001)
    assert out.columns == REFINED_COLUMNS
    dims = [f.name for f in out.schema["dimensions"].dataType.fields]
    assert dims == ["length_mm", "width_mm", "seat_height_mm", "height_mm"]
    assert out.schema["rating"].dataType.typeName() == "string"
    total = sum(read_feed(spark, sf0001, f).select("name").distinct().count() for f in ("car", "bike"))
    assert out.count() == total
    # Raw rows keep every landing row; trusted has one row per exact name.
    assert spark.table("raw_vehicles.cars").count() == read_feed(spark, sf0001, "car").count()
    trusted = spark.table("trusted_vehicles.cars")
    assert trusted.count() == trusted.select("name").distinct().count()


def test_bike_rating_becomes_decimal_text(spark, sf0001):
    layers.trusted_bikes(spark, sf0001)
    bikes = spark.table("trusted_vehicles.bikes").where(F.col("rating").isNotNull()).select("record_id", "rating")
    layers.trusted_cars(spark, sf0001)
    refined = layers.run_refined(spark)
    joined = refined.join(bikes.withColumnRenamed("rating", "f"), "record_id").where(F.col("f").isNotNull())
    for r in joined.select("rating", "f").limit(50).collect():
        assert np.float32(r.rating) == np.float32(r.f) and "e" not in r.rating.lower()


def test_union_by_name_job(spark, sf0001):
    out = feed_ops.union_by_name(spark, sf0001)
    expected = [c for c in REFINED_COLUMNS if not c.startswith("_")]
    assert out.columns == expected
    assert out.count() == read_feed(spark, sf0001, "car").count() + read_feed(spark, sf0001, "bike").count()


def test_dedup_by_key_one_row_per_name(spark, sf0001):
    out = feed_ops.dedup_by_key(spark, sf0001)
    feed = read_feed(spark, sf0001, "car")
    assert out.count() == feed.select("name").distinct().count()
    # Every surviving row is a whole landing row (compared null-safely on scalar columns).
    scalar = [c for c in feed.columns if c not in ("features", "dimensions")]
    cond = None
    for c in scalar:
        e = out[c].eqNullSafe(feed[c])
        cond = e if cond is None else cond & e
    assert out.join(feed, cond, "left_anti").count() == 0
    stamped = feed_ops.stamp_processing_time(spark, sf0001)
    assert stamped.select("_processing_timestamp").distinct().count() == 1


def test_quarantined_rows_reach_no_later_layer(spark, sf0001):
    from tierline.plans.feed_ops import quarantine_invalid_rows

    bad = quarantine_invalid_rows(spark, sf0001)
    trusted = spark.table("trusted_vehicles.cars")
    assert bad.count() > 0 and trusted.count() > 0
    assert trusted.where("_validation_status <> 'VALID'").count() == 0
    assert trusted.join(bad, "record_id").count() == 0
