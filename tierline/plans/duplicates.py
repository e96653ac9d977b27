"""Reports on repeated, conflicting and near-equal names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.measures import first_number
from tierline.functions.text import fold
from tierline.sources.feeds import read_feeds
from tierline.plans import reference_sql as _r


def duplicate_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by two or more rows of a feed: rows, distinct records, first and last scrape.

    Two partial aggregates (per record, then per name) instead of a distinct
    count, so a popular name is reduced map-side at both steps.
    """
    rows = read_feeds(spark, data_dir, ["name", "record_id", "scraped_at"]).where(F.col("name").isNotNull())
    per_record = rows.groupBy("feed", "name", "record_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("scraped_at").alias("_first"), F.max("scraped_at").alias("_last")
    )
    return (
        per_record.groupBy("feed", "name")
        .agg(
            F.sum("_rows").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.min("_first").alias("first_scraped"),
            F.max("_last").alias("last_scraped"),
        )
        .where(F.col("rows") >= 2)
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose rows disagree on a parsed measure or the type (distinct non-null values > 1)."""
    rows = read_feeds(spark, data_dir, ["name", "type", "mileage", "cc", "power"]).where(F.col("name").isNotNull())
    parsed = rows.select(
        "feed", "name", "type", *[first_number(m).alias(m) for m in ("mileage", "cc", "power")]
    )
    # Per name the distinct values are few, so small sets merged map-side beat
    # four distinct-count expansions of every row.
    counts = parsed.groupBy("feed", "name").agg(
        *[F.size(F.collect_set(m)).cast("bigint").alias(f"{m}_values") for m in ("mileage", "cc", "power", "type")]
    )
    cols = ["mileage_values", "cc_values", "power_values", "type_values"]
    return counts.where(F.greatest(*[F.col(c) for c in cols]) > 1).select("feed", "name", *cols)


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded names (NFC, case-folded, spaces collapsed) shared by two or more exact names."""
    rows = read_feeds(spark, data_dir, ["name"]).where(F.col("name").isNotNull())
    exact = rows.groupBy("feed", "name").agg(F.count(F.lit(1)).alias("_rows"))
    folded = exact.withColumn("folded_name", fold("name")).where(F.col("folded_name") != "")
    return (
        folded.groupBy("feed", "folded_name")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def cross_feed_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names present in both feeds, with their row counts in each."""
    rows = read_feeds(spark, data_dir, ["name"]).where(F.col("name").isNotNull())
    return (
        rows.groupBy("name")
        .agg(
            F.count_if(F.col("feed") == "car").alias("car_rows"),
            F.count_if(F.col("feed") == "bike").alias("bike_rows"),
        )
        .where((F.col("car_rows") > 0) & (F.col("bike_rows") > 0))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


DUPLICATE_NAMES_REPORT_SQL = f"""
SELECT feed, name, count(*) AS rows, count(DISTINCT record_id) AS records,
       min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM {_r.feeds('name, record_id, scraped_at')} WHERE name IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_DUPLICATES_SQL = f"""
SELECT * FROM (
  SELECT feed, name,
         count(DISTINCT {_r.first_number('mileage')}) AS mileage_values,
         count(DISTINCT {_r.first_number('cc')}) AS cc_values,
         count(DISTINCT {_r.first_number('power')}) AS power_values,
         count(DISTINCT type) AS type_values
  FROM {_r.feeds('name, type, mileage, cc, power')} WHERE name IS NOT NULL GROUP BY ALL)
WHERE greatest(mileage_values, cc_values, power_values, type_values) > 1
"""

CROSS_FEED_NAME_COLLISIONS_SQL = """
SELECT c.name, c.car_rows, b.bike_rows
FROM (SELECT name, count(*) AS car_rows FROM car_feed WHERE name IS NOT NULL GROUP BY name) c
JOIN (SELECT name, count(*) AS bike_rows FROM bike_feed WHERE name IS NOT NULL GROUP BY name) b USING (name)
"""

REFERENCE_SQL = {
    "duplicate_names_report": DUPLICATE_NAMES_REPORT_SQL,
    "conflicting_duplicates": CONFLICTING_DUPLICATES_SQL,
    "cross_feed_name_collisions": CROSS_FEED_NAME_COLLISIONS_SQL,
}
