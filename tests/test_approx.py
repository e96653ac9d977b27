"""Approximate and sampled reports stay within their stated error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tierline.functions.measures import first_number
from tierline.functions.time import utc_date
from tierline.plans import approx
from tierline.sources.feeds import read_feeds


def test_distinct_names_within_five_percent(spark, sf001):
    est = approx.approx_distinct_names_per_day(spark, sf001)
    rows = read_feeds(spark, sf001, ["name", "scraped_at"]).where("name IS NOT NULL AND scraped_at IS NOT NULL")
    exact = rows.groupBy("feed", utc_date("scraped_at").alias("scrape_date")).agg(F.countDistinct("name").alias("n"))
    joined = exact.join(est, ["feed", "scrape_date"], "full_outer").collect()
    assert all(r.n is not None and r.est_names is not None for r in joined)
    assert all(abs(r.est_names - r.n) <= 0.05 * r.n for r in joined)


def test_power_quantiles_rank_error(spark, sf001):
    est = {(r.feed, r.type): r for r in approx.approx_power_quantiles(spark, sf001).collect()}
    rows = read_feeds(spark, sf001, ["record_id", "type", "power"]).dropDuplicates(["feed", "record_id"])
    values = rows.select("feed", "type", first_number("power").alias("p")).where("p IS NOT NULL AND type IS NOT NULL")
    groups = values.groupBy("feed", "type").agg(F.collect_list("p").alias("ps")).collect()
    assert len(groups) == len(est)
    for g in groups:
        ps = sorted(g.ps)
        n = len(ps)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(est[(g.feed, g.type)], name)
            assert v in ps
            # v holds ranks below..not_above (ties share a value); the target rank must be near that span.
            below = sum(1 for p in ps if p < v)
            not_above = sum(1 for p in ps if p <= v)
            target = math.ceil(q * n)
            assert below + 1 - 0.01 * n <= target <= not_above + 0.01 * n


def test_stratified_sample_bounds(spark, sf001):
    sample = approx.stratified_sample_by_type(spark, sf001)
    assert sample.count() == sample.select("feed", "record_id").distinct().count()
    records = read_feeds(spark, sf001, ["record_id", "type"]).dropDuplicates(["feed", "record_id"])
    n = {(r.feed, r.type): r[2] for r in records.groupBy("feed", "type").count().collect()}
    k = {(r.feed, r.type): r[2] for r in sample.groupBy("feed", "type").count().collect()}
    for stratum, total in n.items():
        kept = k.get(stratum, 0)
        assert abs(kept - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1


def test_heavy_hitters_thresholds(spark, sf001):
    got = {(r.feed, r.name): r.est_rows for r in approx.approx_heavy_hitter_names(spark, sf001).collect()}
    rows = read_feeds(spark, sf001, ["name"])
    totals = dict(rows.groupBy("feed").count().collect())
    counts = rows.where("name IS NOT NULL").groupBy("feed", "name").count().collect()
    for r in counts:
        share = r[2] / totals[r.feed]
        if share >= 0.005:
            assert (r.feed, r.name) in got
        if share < 0.004:
            assert (r.feed, r.name) not in got
