"""One consolidated record per vehicle, from all listings that were scraped of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import fold
from tierline.functions.units import ENGINE_UNITS, MILEAGE_UNITS, POWER_UNITS, standard_measure
from tierline.operators.joins import join_small
from tierline.operators.nearest import nearest_of_other_groups
from tierline.sinks.tables import write_table
from tierline.sources.feeds import read_brands, read_feeds
from tierline.sources.files import read_table

GOLDEN_TABLE = "refined_analytics.golden_vehicles"
#: Standard measure -> the text column it comes from, and its units.
STANDARD_MEASURES = {
    "mileage_kmpl": ("mileage", MILEAGE_UNITS),
    "engine_cc": ("cc", ENGINE_UNITS),
    "power_bhp": ("power", POWER_UNITS),
}


def with_standard_measures(records: DataFrame) -> DataFrame:
    """Add the three standard measures of the text columns ``mileage``, ``cc`` and ``power``."""
    return records.withColumns({name: standard_measure(*source) for name, source in STANDARD_MEASURES.items()})


def standard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mileage, engine size and power of every landing row in common units."""
    rows = read_feeds(spark, data_dir, ["record_id", "mileage", "cc", "power"])
    return with_standard_measures(rows).select("feed", "record_id", *STANDARD_MEASURES)


def known_brands(brands: DataFrame) -> DataFrame:
    """``brand_id`` and ``brand_name`` per folded name; the smallest id if several names fold alike."""
    folded = brands.groupBy(fold("brand_name").alias("folded_brand"))
    return folded.agg(F.min_by(F.struct("brand_id", "brand_name"), "brand_id").alias("b")).select("folded_brand", "b.*")


def vehicle_records(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each scraped record once per feed, with its vehicle's ``folded_name`` (null when it names none)."""
    columns = ["record_id", "name", "type", "brand", "mileage", "cc", "power", *extra]
    records = read_feeds(spark, data_dir, columns).dropDuplicates(["feed", "record_id"])
    folded = {"folded_name": fold("name"), "folded_type": fold("type"), "folded_brand": fold("brand")}
    return records.withColumns(folded).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in folded})


def consolidate(records: DataFrame, brands: DataFrame) -> DataFrame:
    """One row per feed and folded name from ``vehicle_records``.

    Every attribute is the most frequent value, every measure the exact median; ties go to
    the smallest value.  Spark merges counts per distinct value before the shuffle, so a
    vehicle with a tenth of all records is no heavier than another.
    """
    rows = join_small(records.where(F.col("folded_name").isNotNull()), known_brands(brands), ["folded_brand"], "left")
    return (
        with_standard_measures(rows)
        .groupBy("feed", "folded_name")
        .agg(
            F.mode("name", True).alias("name"),
            F.mode("folded_type", True).alias("type"),
            F.mode("brand_id", True).alias("brand_id"),
            *[F.median(m).alias(m) for m in STANDARD_MEASURES],
            F.count("*").alias("records"),
        )
    )


def golden_vehicle_records(spark: SparkSession, data_dir: str, table: str = GOLDEN_TABLE) -> DataFrame:
    """Build the consolidated records from both feeds and publish them as ``table``."""
    golden = consolidate(vehicle_records(spark, data_dir), read_brands(spark, data_dir))
    return read_table(spark, write_table(golden, table))


def competing_vehicles(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """For each vehicle, the ``count`` most similar ones of other brands with the same type.

    Vehicles are alike by mileage, engine size and power, each in standard deviations of
    the feed.  Those without a type, brand or measure take no part.
    """
    measures = list(STANDARD_MEASURES)
    vehicles = golden_vehicle_records(spark, data_dir).dropna(subset=["type", "brand_id", *measures])
    spread = vehicles.groupBy("feed").agg(*[F.stddev_pop(m).alias(f"_{m}") for m in measures])  # a row per feed
    scaled = vehicles.join(spread, "feed").withColumns(
        {m: F.when(F.col(f"_{m}") > 0, F.col(m) / F.col(f"_{m}")).otherwise(0.0) for m in measures}
    )
    found = nearest_of_other_groups(scaled, ["feed", "type"], "folded_name", "brand_id", measures, count)
    return found.select("feed", "folded_name", "rank", F.col("neighbour").alias("competitor"), "distance")
