"""The project's input tables, read by folder with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.sources.files import read_files

FEED_SCHEMAS = {"car": schemas.CAR_FEED, "bike": schemas.BIKE_FEED}
FEED_TABLES = {"car": "car_feed", "bike": "bike_feed"}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """One landing feed ('car' or 'bike') with its declared schema."""
    return read_files(spark, table_path(data_dir, FEED_TABLES[feed]), schema=FEED_SCHEMAS[feed])


def read_feeds(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """Both feeds stacked, with a leading ``feed`` column ('car' / 'bike').

    Only the named columns are read, so the scans prune everything else.
    """
    parts = [
        read_feed(spark, data_dir, feed).select(F.lit(feed).alias("feed"), *columns)
        for feed in ("car", "bike")
    ]
    return parts[0].unionByName(parts[1])


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "landing_files"), schema=schemas.LANDING_FILES)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "vehicle_catalog"), schema=schemas.VEHICLE_CATALOG)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "spec_corrections"), schema=schemas.SPEC_CORRECTIONS)


def read_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_files(spark, table_path(data_dir, "brands"), schema=schemas.BRANDS)
