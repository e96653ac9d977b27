"""Scraped listings for analysts: a star schema, and listings beside the published specifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.time import utc_date
from tierline.functions.units import price_value
from tierline.operators.as_of import join_as_of
from tierline.operators.joins import join_small
from tierline.plans.catalog import catalog_version_history
from tierline.plans.golden import STANDARD_MEASURES, consolidate, vehicle_records, with_standard_measures
from tierline.sinks.tables import write_table
from tierline.sources.feeds import FEED_TABLES, read_brands, read_feeds
from tierline.sources.files import read_table
from tierline.workspace import new_dir

VEHICLE_TABLE = "refined_analytics.dim_vehicle"
DATE_TABLE = "refined_analytics.dim_date"
LISTING_TABLE = "refined_analytics.fact_listing"


class KeyCollision(Exception):
    """Two vehicles would share a key."""


def vehicle_key() -> Column:
    """Key of a vehicle, from its feed and folded name alone, so it never changes; a null name is the unknown vehicle."""
    return F.xxhash64("feed", F.col("folded_name").isNull(), "folded_name")


def date_key(date: str) -> Column:
    """A date as a number like 20240131; 0 if unknown."""
    return F.coalesce(F.year(date) * 10000 + F.month(date) * 100 + F.day(date), F.lit(0))


def vehicle_dimension(records: DataFrame, brands: DataFrame) -> DataFrame:
    """Consolidated vehicles with their key and brand name, and one unknown vehicle per feed."""
    spark = records.sparkSession
    named = join_small(consolidate(records, brands), brands.select("brand_id", "brand_name"), ["brand_id"], "left")
    unknown = spark.createDataFrame([(feed,) for feed in FEED_TABLES], "feed string")
    path = new_dir(spark, "vehicle-dimension")
    everyone = named.unionByName(unknown, allowMissingColumns=True)
    everyone.select(vehicle_key().alias("vehicle_key"), *named.columns).write.parquet(path)
    dimension = spark.read.parquet(path)
    shared = dimension.groupBy("vehicle_key").count().where("count > 1").first()
    if shared:
        raise KeyCollision(f"{shared['count']} vehicles have the key {shared.vehicle_key}")
    return dimension


def date_dimension(records: DataFrame) -> DataFrame:
    """The UTC dates of ``scrape_date`` with their calendar parts, and one row for an unknown date."""
    unknown = records.sparkSession.range(1).select(F.lit(None).cast("date").alias("scrape_date"))
    dates = records.select("scrape_date").where("scrape_date is not null").distinct().unionByName(unknown)
    parts = {"year": F.year, "quarter": F.quarter, "month": F.month, "day": F.day, "iso_week": F.weekofyear, "weekday": F.weekday}
    return dates.select(date_key("scrape_date").alias("date_key"), "scrape_date", *(f("scrape_date").alias(n) for n, f in parts.items()))


def vehicle_star_schema(
    spark: SparkSession,
    data_dir: str,
    vehicle_table: str = VEHICLE_TABLE,
    date_table: str = DATE_TABLE,
    listing_table: str = LISTING_TABLE,
) -> DataFrame:
    """Publish one fact per scraped record with a vehicle and a date dimension; returns the facts joined with both.

    Facts get their keys by computing them, not by a join, so loading them needs one
    shuffle, which drops records delivered twice.
    """
    records = vehicle_records(spark, data_dir, ("price", "scraped_at")).withColumn("scrape_date", utc_date("scraped_at"))
    write_table(vehicle_dimension(records, read_brands(spark, data_dir)), vehicle_table)
    write_table(date_dimension(records), date_table)
    keys = {"vehicle_key": vehicle_key(), "date_key": date_key("scrape_date"), "price_usd": price_value("price")}
    write_table(records.withColumns(keys).select("feed", "record_id", *keys), listing_table)
    vehicles = read_table(spark, vehicle_table).select("vehicle_key", "folded_name", "brand_name")
    dates = read_table(spark, date_table).select("date_key", "scrape_date")
    facts = read_table(spark, listing_table).join(vehicles, "vehicle_key").join(dates, "date_key")
    return facts.select("feed", "record_id", "vehicle_key", "folded_name", "brand_name", "scrape_date", "price_usd")


def listings_with_published_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped record's measures beside those the catalog had published for its name by then.

    Published is the latest version dated no later than the scrape.  Records without a name
    or scrape time are left out; those scraped before the first version have no published values.
    """
    rows = read_feeds(spark, data_dir, ["record_id", "name", "scraped_at", "mileage", "cc", "power"])
    records = with_standard_measures(rows.dropna(subset=["name", "scraped_at"]).dropDuplicates(["feed", "record_id"]))
    records = records.select("feed", "name", "record_id", "scraped_at", *STANDARD_MEASURES)
    rank = ["version", "valid_from", "power", "cc", "mileage"]
    found = join_as_of(records, catalog_version_history(spark, data_dir), ["feed", "name"], "scraped_at", "valid_from", rank)
    published = [F.col(f"state.{m}").alias(f"published_{m}") for m in ("mileage", "cc", "power")]
    return found.select("feed", "record_id", *STANDARD_MEASURES, "state.version", *published)
