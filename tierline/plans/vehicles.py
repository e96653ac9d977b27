"""Vehicle-level analytics over the latest record per feed and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.measures import PRICE_PATTERN, first_number, price_usd
from tierline.functions.text import fold
from tierline.operators.joins import join_small
from tierline.plans.common import vehicles
from tierline.sources.feeds import read_brands, read_feed, read_feeds
from tierline.plans import reference_sql as _r


def latest_record_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and exact name, the most recently arrived record with measures parsed."""
    return vehicles(spark, data_dir).select(
        "feed", "name", "record_id", "type", "mileage", "cc", "power", "ingested_at"
    )


def specs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average / min / max of the parsed measures per feed and body type."""
    v = vehicles(spark, data_dir)
    return v.groupBy("feed", "type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.avg(F.col("power").cast("double")).alias("avg_power"),
        F.min("power").alias("min_power"),
        F.max("power").alias("max_power"),
        F.avg(F.col("mileage").cast("double")).alias("avg_mileage"),
        F.avg(F.col("cc").cast("double")).alias("avg_cc"),
    )


def spec_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, the share of vehicles whose mileage, cc and power all parse."""
    v = vehicles(spark, data_dir)
    complete = F.col("mileage").isNotNull() & F.col("cc").isNotNull() & F.col("power").isNotNull()
    return (
        v.groupBy("feed")
        .agg(F.count(F.lit(1)).alias("vehicles"), F.count_if(complete).alias("complete"))
        .withColumn("share", F.col("complete") / F.col("vehicles"))
    )


def top_power_per_type(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` most powerful vehicles per feed and body type, ties included (rank <= top).

    Spark plans ``rank() <= k`` with a group limit before the shuffle, so each
    map partition forwards at most its own top ranks per type.
    """
    v = vehicles(spark, data_dir).where(F.col("type").isNotNull() & F.col("power").isNotNull())
    w = Window.partitionBy("feed", "type").orderBy(F.col("power").desc())
    return (
        v.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= top)
        .select("feed", "type", "name", "power", "rank")
    )


def power_percentile_in_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's power as a percentile rank within its feed and type.

    pct = (vehicles with strictly smaller power) / (n - 1), 0 when n = 1.
    Instead of a window over every vehicle of a type (one task per type,
    however big), the window runs over the distinct power values of each type,
    and the result is joined back: the heavy work is two aggregations.
    """
    v = vehicles(spark, data_dir).where(F.col("type").isNotNull() & F.col("power").isNotNull())
    per_value = v.groupBy("feed", "type", "power").agg(F.count(F.lit(1)).alias("_same"))
    w = Window.partitionBy("feed", "type").orderBy("power").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.withColumns(
        {
            "_smaller": F.coalesce(F.sum("_same").over(w), F.lit(0)),
            "_n": F.sum("_same").over(Window.partitionBy("feed", "type")),
        }
    )
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_smaller") / (F.col("_n") - 1))
    ranked = ranked.select("feed", "type", "power", pct.alias("pct"))
    return v.join(ranked, ["feed", "type", "power"]).select("feed", "name", "type", "power", "pct")


def spec_outliers(spark: SparkSession, data_dir: str, fence: float = 3.0) -> DataFrame:
    """Vehicles whose power lies beyond ``fence`` inter-quartile ranges of their feed and type.

    Quartiles are exact (linear interpolation at position q * (n - 1)).
    Spark's ``percentile`` keeps a value -> count map per group and merges it
    across partitions, so memory follows distinct powers, not rows.
    """
    v = vehicles(spark, data_dir).where(F.col("type").isNotNull() & F.col("power").isNotNull())
    quartiles = v.groupBy("feed", "type").agg(
        F.percentile(F.col("power").cast("double"), F.lit(0.25)).alias("q1"),
        F.percentile(F.col("power").cast("double"), F.lit(0.75)).alias("q3"),
    )
    p = F.col("power").cast("double")
    iqr = F.col("q3") - F.col("q1")
    # One quartile row per feed and type; adaptive execution broadcasts it from its measured size
    # (an explicit count would compute the quartiles twice).
    return (
        v.join(quartiles, ["feed", "type"])
        .where((p < F.col("q1") - fence * iqr) | (p > F.col("q3") + fence * iqr))
        .select("feed", "name", "type", "power", "q1", "q3")
    )


def _brand_lookup(spark: SparkSession, data_dir: str, texts: DataFrame) -> DataFrame:
    """Map distinct brand texts to the brands row whose folded name equals the folded text."""
    brands = read_brands(spark, data_dir).select(
        "brand_id", "brand_name", "country_code", fold("brand_name").alias("_folded")
    )
    folded = texts.where(F.col("brand").isNotNull()).distinct().withColumn("_folded", fold("brand"))
    return join_small(folded, brands, ["_folded"], "left", max_rows=100_000).drop("_folded")


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per feed and manufacturer (folded brand match), with average power.

    Unmatched and null brands form one group with null brand columns.  The
    Python folding runs once per distinct brand text, not per row.
    """
    v = vehicles(spark, data_dir, extra=("brand",))
    lookup = _brand_lookup(spark, data_dir, v.select("brand"))
    enriched = v.join(lookup, "brand", "left")
    return enriched.groupBy("feed", "brand_id", "brand_name", "country_code").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg(F.col("power").cast("double")).alias("avg_power")
    )


def unknown_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand texts (non-null) in the feeds that match no manufacturer even after folding, with row counts."""
    rows = read_feeds(spark, data_dir, ["brand"]).where(F.col("brand").isNotNull())
    counts = rows.groupBy("feed", "brand").agg(F.count(F.lit(1)).alias("rows"))
    lookup = _brand_lookup(spark, data_dir, counts.select("brand"))
    return (
        counts.join(lookup, "brand", "left")
        .where(F.col("brand_id").isNull())
        .select("feed", "brand", "rows")
    )


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and equipment feature: vehicles listing it and all its mentions."""
    v = vehicles(spark, data_dir, extra=("features",))
    per_vehicle = (
        v.select("feed", "name", F.explode("features").alias("feature"))
        .groupBy("feed", "name", "feature")
        .agg(F.count(F.lit(1)).alias("_mentions"))
    )
    return per_vehicle.groupBy("feed", "feature").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("_mentions").alias("mentions")
    )


def type_fuel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car vehicles by body type and fuel with per-type subtotals and a grand total.

    ``level`` is 'type_fuel' for (type, fuel) rows, 'type' for type subtotals
    and 'all' for the total; null types and fuels are values of their own.
    """
    v = vehicles(spark, data_dir, extra=("fuel_type",), feeds=("car",))
    gid = F.grouping_id()
    level = F.when(gid == 0, F.lit("type_fuel")).when(gid == 1, F.lit("type")).otherwise(F.lit("all"))
    return (
        v.rollup("type", "fuel_type")
        .agg(F.count(F.lit(1)).alias("vehicles"), level.alias("level"))
        .select("level", "type", "fuel_type", "vehicles")
    )


def price_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed prices per feed and body type: vehicles, priced vehicles, median and average price in USD.

    The price is the latest record's price text parsed by :func:`price_usd`;
    the median is exact (linear interpolation), computed from value counts.
    """
    v = vehicles(spark, data_dir, extra=("price",)).withColumn("price_usd", price_usd("price"))
    return v.groupBy("feed", "type").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count("price_usd").alias("priced"),
        F.percentile("price_usd", F.lit(0.5)).alias("median_price"),
        F.avg("price_usd").alias("avg_price"),
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike records (each record_id once) per half-point rating bucket; no number is the null bucket."""
    bikes = read_feed(spark, data_dir, "bike").select("record_id", "rating")
    value = first_number("rating").cast("double")
    bucket = F.floor(value * 2) / 2
    per_record = bikes.select(bucket.alias("bucket"), "record_id").distinct()
    return per_record.groupBy("bucket").agg(F.count(F.lit(1)).alias("records"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and name: number of distinct scrape times and the longest gap in days between consecutive ones."""
    from tierline.operators.gaps import consecutive_gaps

    rows = read_feeds(spark, data_dir, ["name", "scraped_at"]).where(F.col("name").isNotNull())
    names = rows.select("feed", "name").distinct()
    stats = consecutive_gaps(rows.where(F.col("scraped_at").isNotNull()), ["feed", "name"], "scraped_at")
    return (
        names.join(stats, ["feed", "name"], "left")
        .select(
            "feed",
            "name",
            F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("scrapes"),
            (F.col("max_gap_micros") / F.lit(86_400_000_000.0)).alias("max_gap_days"),
        )
    )


def catalog_feed_diff(spark: SparkSession, data_dir: str, tolerance: float = 0.05) -> DataFrame:
    """Catalog keys versus latest feed records: presence on each side and changed power."""
    from tierline.sources.feeds import read_catalog

    catalog = (
        read_catalog(spark, data_dir)
        .where(F.col("name").isNotNull())
        .groupBy("feed", "name")
        .agg(
            F.min(F.col("power").cast("double")).alias("_cmin"),
            F.max(F.col("power").cast("double")).alias("_cmax"),
        )
        .withColumn("_in_catalog", F.lit(True))
    )
    v = vehicles(spark, data_dir).select("feed", "name", F.col("power").cast("double").alias("_vp"), F.lit(True).alias("_in_feed"))
    both = catalog.join(v, ["feed", "name"], "full_outer")
    in_catalog = F.coalesce(F.col("_in_catalog"), F.lit(False))
    in_feed = F.coalesce(F.col("_in_feed"), F.lit(False))
    comparable = in_catalog & in_feed & F.col("_vp").isNotNull() & F.col("_cmin").isNotNull()
    changed = ((F.col("_cmax") - F.col("_vp")) > tolerance) | ((F.col("_vp") - F.col("_cmin")) > tolerance)
    return both.select(
        "feed",
        "name",
        in_catalog.alias("in_catalog"),
        in_feed.alias("in_feed"),
        F.when(comparable, changed).alias("power_changed"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


LATEST_RECORD_PER_NAME_SQL = f"""
WITH {_r.VEHICLES_CTE}
SELECT feed, name, record_id, type, mileage, cc, power, ingested_at FROM vehicles
"""

SPECS_BY_TYPE_SQL = f"""
WITH {_r.VEHICLES_CTE}
SELECT feed, type, count(*) AS vehicles, avg(CAST(power AS DOUBLE)) AS avg_power,
       min(power) AS min_power, max(power) AS max_power,
       avg(CAST(mileage AS DOUBLE)) AS avg_mileage, avg(CAST(cc AS DOUBLE)) AS avg_cc
FROM vehicles GROUP BY ALL
"""

SPEC_COMPLETENESS_SQL = f"""
WITH {_r.VEHICLES_CTE}
SELECT feed, count(*) AS vehicles,
       count(*) FILTER (WHERE mileage IS NOT NULL AND cc IS NOT NULL AND power IS NOT NULL) AS complete,
       count(*) FILTER (WHERE mileage IS NOT NULL AND cc IS NOT NULL AND power IS NOT NULL) / count(*) AS share
FROM vehicles GROUP BY feed
"""

TOP_POWER_PER_TYPE_SQL = f"""
WITH {_r.VEHICLES_CTE}
SELECT feed, type, name, power, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY feed, type ORDER BY power DESC) AS rank
  FROM vehicles WHERE type IS NOT NULL AND power IS NOT NULL) WHERE rank <= 3
"""

POWER_PERCENTILE_IN_TYPE_SQL = f"""
WITH {_r.VEHICLES_CTE}
SELECT feed, name, type, power, percent_rank() OVER (PARTITION BY feed, type ORDER BY power) AS pct
FROM vehicles WHERE type IS NOT NULL AND power IS NOT NULL
"""

SPEC_OUTLIERS_SQL = f"""
WITH {_r.VEHICLES_CTE},
v AS (SELECT * FROM vehicles WHERE type IS NOT NULL AND power IS NOT NULL),
q AS (SELECT feed, type, quantile_cont(CAST(power AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(power AS DOUBLE), 0.75) AS q3 FROM v GROUP BY ALL)
SELECT feed, name, type, power, q1, q3 FROM v JOIN q USING (feed, type)
WHERE power < q1 - 3 * (q3 - q1) OR power > q3 + 3 * (q3 - q1)
"""

FEATURE_POPULARITY_SQL = f"""
WITH {_r.VEHICLES_CTE},
f AS (SELECT feed, name, unnest(features) AS feature FROM vehicles)
SELECT feed, feature, count(DISTINCT name) AS vehicles, count(*) AS mentions FROM f GROUP BY ALL
"""

RATING_HISTOGRAM_SQL = f"""
SELECT floor(CAST({_r.first_number('rating')} AS DOUBLE) * 2) / 2 AS bucket, count(DISTINCT record_id) AS records
FROM bike_feed GROUP BY ALL
"""

SCRAPE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT feed, name, scraped_at FROM {_r.feeds('name, scraped_at')} WHERE name IS NOT NULL),
g AS (SELECT feed, name, scraped_at,
             {_r.micros('scraped_at')} - lag({_r.micros('scraped_at')}) OVER (PARTITION BY feed, name ORDER BY scraped_at) AS gap
      FROM t WHERE scraped_at IS NOT NULL)
SELECT n.feed, n.name, coalesce(s.scrapes, 0) AS scrapes, s.max_gap / 86400000000.0 AS max_gap_days
FROM (SELECT DISTINCT feed, name FROM t) n
LEFT JOIN (SELECT feed, name, count(*) AS scrapes, max(gap) AS max_gap FROM g GROUP BY ALL) s USING (feed, name)
"""

CATALOG_FEED_DIFF_SQL = f"""
WITH {_r.VEHICLES_CTE},
c AS (SELECT feed, name, min(CAST(power AS DOUBLE)) AS cmin, max(CAST(power AS DOUBLE)) AS cmax
      FROM vehicle_catalog WHERE name IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.feed, v.feed) AS feed, coalesce(c.name, v.name) AS name,
       c.name IS NOT NULL AS in_catalog, v.name IS NOT NULL AS in_feed,
       CASE WHEN c.name IS NOT NULL AND v.name IS NOT NULL AND v.power IS NOT NULL AND c.cmin IS NOT NULL
            THEN c.cmax - v.power > 0.05 OR v.power - c.cmin > 0.05 END AS power_changed
FROM c FULL OUTER JOIN vehicles v ON c.feed = v.feed AND c.name = v.name
"""

TYPE_FUEL_ROLLUP_SQL = f"""
WITH {_r.VEHICLES_CTE},
cars AS (SELECT v.*, l.fuel_type FROM vehicles v JOIN (SELECT DISTINCT record_id, fuel_type FROM car_feed) l USING (record_id)
         WHERE v.feed = 'car')
SELECT CASE grouping(type, fuel_type) WHEN 0 THEN 'type_fuel' WHEN 1 THEN 'type' ELSE 'all' END AS level,
       type, fuel_type, count(*) AS vehicles
FROM cars GROUP BY ROLLUP (type, fuel_type)
"""

PRICE_BY_TYPE_SQL = f"""
WITH {_r.VEHICLES_CTE},
p AS (SELECT v.feed, v.type, l.price FROM vehicles v
      JOIN (SELECT DISTINCT 'car' AS feed, record_id, price FROM car_feed
            UNION SELECT DISTINCT 'bike', record_id, price FROM bike_feed) l USING (feed, record_id)),
q AS (SELECT feed, type,
             regexp_extract(trim(price), '{PRICE_PATTERN}', 1) AS amount,
             regexp_extract(trim(price), '{PRICE_PATTERN}', 2) AS k FROM p),
r AS (SELECT feed, type, TRY_CAST(replace(amount, ',', '') AS DOUBLE) * CASE WHEN k <> '' THEN 1000 ELSE 1 END AS price_usd FROM q)
SELECT feed, type, count(*) AS vehicles, count(price_usd) AS priced,
       quantile_cont(price_usd, 0.5) AS median_price, avg(price_usd) AS avg_price
FROM r GROUP BY ALL
"""

REFERENCE_SQL = {
    "price_by_type": PRICE_BY_TYPE_SQL,
    "latest_record_per_name": LATEST_RECORD_PER_NAME_SQL,
    "specs_by_type": SPECS_BY_TYPE_SQL,
    "spec_completeness": SPEC_COMPLETENESS_SQL,
    "top_power_per_type": TOP_POWER_PER_TYPE_SQL,
    "power_percentile_in_type": POWER_PERCENTILE_IN_TYPE_SQL,
    "spec_outliers": SPEC_OUTLIERS_SQL,
    "feature_popularity": FEATURE_POPULARITY_SQL,
    "rating_histogram": RATING_HISTOGRAM_SQL,
    "scrape_gaps": SCRAPE_GAPS_SQL,
    "catalog_feed_diff": CATALOG_FEED_DIFF_SQL,
    "type_fuel_rollup": TYPE_FUEL_ROLLUP_SQL,
}
