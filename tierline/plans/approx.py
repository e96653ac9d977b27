"""Approximate and sampled summaries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.measures import first_number
from tierline.functions.time import utc_date
from tierline.sources.feeds import read_feeds

# DataSketches HLL with 2^14 buckets: about 0.8% relative standard error, so a 5%
# bound holds at six sigmas; small days are counted exactly (the sketch keeps
# an exact list of hashed names until it fills up).
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.005
SAMPLE_FRACTION = 0.01


def approx_distinct_names_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per feed and UTC scrape day.

    Each partition builds a small HLL sketch per day and only sketches are
    shuffled and merged, so memory per group is bounded whatever the day's size.
    """
    rows = read_feeds(spark, data_dir, ["name", "scraped_at"]).where(
        F.col("name").isNotNull() & F.col("scraped_at").isNotNull()
    )
    return rows.groupBy("feed", utc_date("scraped_at").alias("scrape_date")).agg(
        # Sketch a 64-bit hash of the name: the sketch ignores empty strings, and '' is a name.
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("name"), HLL_LG_K)).alias("est_names")
    )


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p90 / p99 of power per feed and type, each record counted once."""
    rows = read_feeds(spark, data_dir, ["record_id", "type", "power"])
    # Copies of a record are identical, so any one of them represents it.
    records = rows.groupBy("feed", "record_id").agg(
        F.first("type").alias("type"), F.first("power").alias("power")
    )
    values = records.select("feed", "type", first_number("power").alias("power")).where(
        F.col("type").isNotNull() & F.col("power").isNotNull()
    )
    q = F.percentile_approx("power", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("feed", "type").agg(q.alias("_q")).select(
        "feed", "type", *[F.col("_q")[i].cast("float").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_heavy_hitter_names(spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Names holding at least ``share`` of a feed's rows, with their row counts.

    Counts are exact (a partial aggregate absorbs the hot names map-side), which
    is within any stated approximation bound.
    """
    rows = read_feeds(spark, data_dir, ["name"])
    totals = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("_total"))
    per_name = rows.where(F.col("name").isNotNull()).groupBy("feed", "name").agg(F.count(F.lit(1)).alias("est_rows"))
    # One total per feed: adaptive execution broadcasts it from its measured size.
    return (
        per_name.join(totals, ["feed"])
        .where(F.col("est_rows") >= F.col("_total") * F.lit(share))
        .select("feed", "name", "est_rows")
    )


def stratified_sample_by_type(
    spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = 42
) -> DataFrame:
    """Each distinct record kept independently with probability ``fraction``, in every feed and type.

    The draw is a hash of (seed, feed, record_id), so copies of a record agree,
    the sample does not depend on partitioning or retries, and the filter runs
    before the shuffle that removes copies.
    """
    rows = read_feeds(spark, data_dir, ["record_id", "type", "name"])
    scale = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), "feed", "record_id"), F.lit(scale))
    kept = rows.where(draw < F.lit(int(round(fraction * scale))))
    return kept.dropDuplicates(["feed", "record_id"]).select("feed", "record_id", "type", "name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact part of the heavy-hitter report.

APPROX_HEAVY_HITTER_NAMES_SQL = """
WITH r AS (SELECT 'car' AS feed, name FROM car_feed UNION ALL SELECT 'bike', name FROM bike_feed),
t AS (SELECT feed, count(*) AS total FROM r GROUP BY feed)
SELECT feed, name, count(*) AS est_rows FROM r JOIN t USING (feed)
WHERE name IS NOT NULL GROUP BY feed, name, total HAVING count(*) >= total * 0.005
"""

REFERENCE_SQL = {"approx_heavy_hitter_names": APPROX_HEAVY_HITTER_NAMES_SQL}
