"""The five layer jobs: raw cars, raw bikes, trusted cars, trusted bikes, refined vehicles.

::

    car feed  -> flag, stamp -> raw_vehicles.cars  -> dedup, parse -> trusted_vehicles.cars  -+
                                                                                               +-> refined_analytics.vehicles
    bike feed -> flag, stamp -> raw_vehicles.bikes -> dedup, parse -> trusted_vehicles.bikes -+

Each job reads the table the previous one wrote, so the layers communicate
only through tables (lineage is cut at every layer, and a failed job can be
rerun alone).  Raw is a single projection (no shuffle); trusted shuffles once
on ``name``; refined is a union (no shuffle).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierline import schemas
from tierline.operators.clean import dedup, parse_measures
from tierline.operators.combine import union_by_name
from tierline.operators.quality import flag_missing, run_start, stamp
from tierline.sinks.tables import write_table
from tierline.sources.feeds import FEED_SCHEMAS, FEED_TABLES, table_path
from tierline.sources.files import read_files, read_landing_folder, read_table

RAW_TABLES = {"car": "raw_vehicles.cars", "bike": "raw_vehicles.bikes"}
TRUSTED_TABLES = {"car": "trusted_vehicles.cars", "bike": "trusted_vehicles.bikes"}
REFINED_TABLE = "refined_analytics.vehicles"
MEASURES = {"car": schemas.CAR_MEASURES, "bike": schemas.BIKE_MEASURES}


def build_raw(landing: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Landing records, every one kept, flagged for missing type or name and stamped."""
    return stamp(flag_missing(landing, schemas.REQUIRED_FIELDS), at)


def build_trusted(raw: DataFrame, measures: Sequence[str], at: dt.datetime | None = None) -> DataFrame:
    """One row per exact name (any one, whatever its verdict), measures parsed, new stamp."""
    return stamp(parse_measures(dedup(raw, ["name"]), measures), at)


def build_refined(trusted_bikes: DataFrame, trusted_cars: DataFrame) -> DataFrame:
    """Trusted bikes, then trusted cars, stacked by column name; no dedup, no origin column."""
    return union_by_name(trusted_bikes, trusted_cars)


def run_raw(
    spark: SparkSession,
    landing_path: str,
    feed: str,
    at: dt.datetime | None = None,
    table: str | None = None,
    landing_format: str = "parquet",
) -> DataFrame:
    """Raw job for one feed: landing files to ``table`` (by default ``raw_vehicles.<feed>s``).

    Parquet is read with the feed's declared schema, ``json`` as a folder of whole-file
    documents with an inferred one.  The table may lie in a catalog of its own
    (``catalog.namespace.table``).
    """
    if landing_format == "json":
        landing = read_landing_folder(spark, landing_path)
    else:
        landing = read_files(spark, landing_path, format=landing_format, schema=FEED_SCHEMAS[feed])
    return read_table(spark, write_table(build_raw(landing, at or run_start()), table or RAW_TABLES[feed]))


def run_trusted(
    spark: SparkSession,
    feed: str,
    at: dt.datetime | None = None,
    source: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Trusted job for one feed: raw table ``source`` to ``table`` (by default those of the feed)."""
    raw = read_table(spark, source or RAW_TABLES[feed])
    trusted = build_trusted(raw, MEASURES[feed], at or run_start())
    return read_table(spark, write_table(trusted, table or TRUSTED_TABLES[feed]))


def run_refined(
    spark: SparkSession,
    bikes: str = TRUSTED_TABLES["bike"],
    cars: str = TRUSTED_TABLES["car"],
    table: str = REFINED_TABLE,
) -> DataFrame:
    """Refined job: both trusted tables to ``table``."""
    return read_table(spark, write_table(build_refined(read_table(spark, bikes), read_table(spark, cars)), table))


def raw_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the car feed as ``raw_vehicles.cars``."""
    return run_raw(spark, table_path(data_dir, FEED_TABLES["car"]), "car")


def raw_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bike feed as ``raw_vehicles.bikes``."""
    return run_raw(spark, table_path(data_dir, FEED_TABLES["bike"]), "bike")


def trusted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw cars (landed from ``data_dir``) to ``trusted_vehicles.cars``."""
    raw_cars(spark, data_dir)
    return run_trusted(spark, "car")


def trusted_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bikes (landed from ``data_dir``) to ``trusted_vehicles.bikes``."""
    raw_bikes(spark, data_dir)
    return run_trusted(spark, "bike")


def refined_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trusted tables (built from ``data_dir``) to ``refined_analytics.vehicles``."""
    trusted_bikes(spark, data_dir)
    trusted_cars(spark, data_dir)
    return run_refined(spark)


def run_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five jobs in order, each from its own entry point, then the refined table through SQL.

    A job runs only after the previous one returned, so a failure stops the
    sequence before any later layer is touched.
    """
    raw_cars(spark, data_dir)
    raw_bikes(spark, data_dir)
    run_trusted(spark, "car")
    run_trusted(spark, "bike")
    run_refined(spark)
    return spark.sql(f"SELECT * FROM {REFINED_TABLE}")
