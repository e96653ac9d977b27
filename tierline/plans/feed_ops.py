"""Single-operator jobs over the landing feeds: the building blocks of the layers, one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.functions.measures import first_number
from tierline.functions.quality import DETAILS_COLUMN, STAMP_COLUMN, STATUS_COLUMN
from tierline.operators.clean import dedup, parse_measures as parse_measure_columns
from tierline.operators.combine import union_by_name as stack_by_name
from tierline.operators.quality import flag_missing, run_start, stamp
from tierline.plans import reference_sql as _r
from tierline.plans.layers import raw_cars, run_trusted
from tierline.sinks.tables import write_table
from tierline.sources.feeds import read_feed


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike record, which required fields (type, name) are missing."""
    bikes = flag_missing(read_feed(spark, data_dir, "bike"), schemas.REQUIRED_FIELDS)
    return bikes.select("record_id", "name", "type", DETAILS_COLUMN)


def validation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car record, the VALID / INVALID verdict next to its details."""
    cars = flag_missing(read_feed(spark, data_dir, "car"), schemas.REQUIRED_FIELDS)
    return cars.select("record_id", DETAILS_COLUMN, STATUS_COLUMN)


def extract_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per car record, the cc text and its first number."""
    cars = read_feed(spark, data_dir, "car")
    return cars.select("record_id", "cc", first_number("cc").alias("cc_value"))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bike row with rating, mileage, cc and power replaced by their numbers, in place."""
    return parse_measure_columns(read_feed(spark, data_dir, "bike"), schemas.BIKE_MEASURES)


def stamp_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car record stamped with this run's start time."""
    cars = read_feed(spark, data_dir, "car").select("record_id")
    return stamp(cars, run_start()).select("record_id", STAMP_COLUMN)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole car row per exact name (null names collapse to one row)."""
    return dedup(read_feed(spark, data_dir, "car"), ["name"])


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bike rows, then car rows, aligned by column name."""
    return stack_by_name(read_feed(spark, data_dir, "bike"), read_feed(spark, data_dir, "car"))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw car rows by verdict; INVALID rows go to ``raw_vehicles.cars_quarantine``.

    The raw frame is computed once and split by two filters over the same
    written table, so each row lands in exactly one side.  The VALID side is
    written to ``raw_vehicles.cars_valid``, from which the trusted cars are built.
    Returns the quarantine.
    """
    raw = raw_cars(spark, data_dir)
    invalid = raw.where(F.col(STATUS_COLUMN) == "INVALID")
    valid = raw.where(F.col(STATUS_COLUMN) == "VALID")
    run_trusted(spark, "car", source=write_table(valid, "raw_vehicles.cars_valid"))
    table = write_table(
        invalid.select("record_id", "name", "type", DETAILS_COLUMN), "raw_vehicles.cars_quarantine"
    )
    return spark.table(table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

VALIDATE_REQUIRED_SQL = f"SELECT record_id, name, type, {_r.MISSING_DETAILS} AS _validation_details FROM bike_feed"

VALIDATION_STATUS_SQL = f"""
SELECT record_id, d AS _validation_details, CASE WHEN d = '' THEN 'VALID' ELSE 'INVALID' END AS _validation_status
FROM (SELECT record_id, {_r.MISSING_DETAILS} AS d FROM car_feed)
"""

EXTRACT_NUMBER_SQL = f"SELECT record_id, cc, {_r.first_number('cc')} AS cc_value FROM car_feed"

PARSE_MEASURES_SQL = f"""
SELECT * REPLACE ({_r.first_number('mileage')} AS mileage, {_r.first_number('cc')} AS cc,
                  {_r.first_number('power')} AS power, {_r.first_number('rating')} AS rating)
FROM bike_feed
"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT record_id, name, type, d AS _validation_details
FROM (SELECT *, {_r.MISSING_DETAILS} AS d FROM car_feed) WHERE d <> ''
"""

REFERENCE_SQL = {
    "validate_required": VALIDATE_REQUIRED_SQL,
    "validation_status": VALIDATION_STATUS_SQL,
    "extract_number": EXTRACT_NUMBER_SQL,
    "parse_measures": PARSE_MEASURES_SQL,
    "quarantine_invalid_rows": QUARANTINE_INVALID_ROWS_SQL,
}
