"""Learned jobs meet their quality bounds on held-out vehicles."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.plans import models


def test_mileage_imputation_beats_type_median(spark, sf001):
    preds = models.mileage_imputation(spark, sf001).cache()
    assert preds.where(F.col("predicted").isNull()).count() == 0
    assert preds.count() == preds.select("name").distinct().count()
    quality = models.mileage_imputation_quality(preds, models._car_vehicles(spark, sf001, ())).first()
    assert quality.model_mae <= 0.95 * quality.baseline_mae


def test_type_classifier_beats_majority(spark, sf001):
    out = models.type_classifier(spark, sf001).cache()
    n = out.count()
    assert n > 0 and out.where(F.col("record_id") % 5 != 0).count() == 0
    accuracy = out.where(F.col("actual") == F.col("predicted")).count() / n
    majority = out.groupBy("actual").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= majority + 0.15


def test_kmeans_segments_every_complete_vehicle(spark, sf001):
    out = models.kmeans_spec_clusters(spark, sf001)
    assert out.where(F.col("segment").isNull()).count() == 0
    assert out.select("segment").distinct().count() <= 6


def test_kmeans_assigns_nearest_centroid(spark, sf001):
    out = models.kmeans_spec_clusters(spark, sf001).cache()
    centers = {
        r.segment: (r.c, r.p, r.m)
        for r in out.groupBy("segment").agg(
            F.avg("cc_z").alias("c"), F.avg("power_z").alias("p"), F.avg("mileage_z").alias("m")
        ).collect()
    }
    rows = out.select("segment", "cc_z", "power_z", "mileage_z").collect()

    def nearest(r):
        return min(centers, key=lambda s: sum((a - b) ** 2 for a, b in zip((r.cc_z, r.power_z, r.mileage_z), centers[s])))

    agree = sum(1 for r in rows if nearest(r) == r.segment)
    assert agree >= 0.99 * len(rows)
