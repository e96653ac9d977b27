"""Source and sink jobs: round trips through files and catalog tables.

Intermediate files go to a fresh folder under the shared work location (see
:mod:`tierline.workspace`), never to a machine-local temporary folder, and are
left in place: the returned DataFrames read them lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.operators.combine import union_by_name
from tierline.sinks.files import write_files
from tierline.sinks.tables import append_table, replace_table, write_table
from tierline.sources.feeds import read_catalog, read_corrections, read_feed, table_path
from tierline.sources.files import read_files, read_table
from tierline.steps import resolve_destination
from tierline.workspace import new_dir

# Delimited text that round-trips every value: a null marker distinct from the
# empty string (written quoted), quotes escaped by doubling, white space kept,
# multi-line values allowed, microsecond timestamps with offset.
CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}
# JSON Lines keeps microseconds only with an explicit timestamp format.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car feed read by path with no format named (Parquet is the default)."""
    return read_files(spark, table_path(data_dir, "car_feed"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car feed's flat columns written as delimited text with a header and read back unchanged."""
    flat = read_feed(spark, data_dir, "car").drop("features", "dimensions")
    path = write_files(flat, new_dir(spark, "csv") , format="csv", options=CSV_OPTIONS)
    return read_files(spark, path, format="csv", options=CSV_OPTIONS, schema=flat.schema)


def scan_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car feed round-tripped through ORC and JSON Lines, read back by format name, stacked."""
    cars = read_feed(spark, data_dir, "car")
    base = new_dir(spark, "formats")
    parts = []
    for fmt, options in (("orc", {}), ("json", JSON_OPTIONS)):
        path = write_files(cars, f"{base}/{fmt}", format=fmt, options=options)
        back = read_files(spark, path, format=fmt, options=options, schema=schemas.CAR_FEED)
        parts.append(back.withColumn("format", F.lit(fmt)))
    return parts[0].unionByName(parts[1])


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The car feed saved as ``raw_vehicles.cars`` and read back by its qualified name."""
    table = write_table(read_feed(spark, data_dir, "car"), "raw_vehicles.cars")
    return read_table(spark, table)


def sink_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog written to a new folder, then corrections written over it in overwrite mode.

    A second write in the default mode must fail and leave the folder as it was.
    """
    path = new_dir(spark, "files")
    write_files(read_catalog(spark, data_dir), path, format="parquet")
    corrections = read_corrections(spark, data_dir).drop("correction_id", "batch_no")
    write_files(corrections, path, format="parquet", mode="overwrite", options={"compression": "zstd"})
    try:
        write_files(corrections, path, format="parquet")
    except Exception as err:
        if "already exists" not in str(err).lower() and "PATH_ALREADY_EXISTS" not in str(err):
            raise
    else:
        raise RuntimeError(f"default-mode write to existing {path} did not fail")
    return read_files(spark, path)


def sink_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car feed written to ``raw_vehicles.feed``, then replaced by the bike feed (data and schema)."""
    name = "raw_vehicles.feed"
    replace_table(read_feed(spark, data_dir, "car"), name)
    replace_table(read_feed(spark, data_dir, "bike"), name)
    return read_table(spark, name)


def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections (columns reversed) appended by name to a table of the catalog."""
    name = "refined_analytics.catalog_appended"
    replace_table(read_catalog(spark, data_dir), name)
    cols = list(reversed(schemas.CATALOG_COLUMNS))
    append_table(read_corrections(spark, data_dir).select(*cols), name)
    return read_table(spark, name)


def sink_templated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed written through the template ``raw_vehicles.{feed}``; rows read back per destination."""
    template = "raw_vehicles.{feed}"
    counts = []
    for feed, table_feed in (("car", "cars"), ("bike", "bikes")):
        destination = resolve_destination(template, {"feed": table_feed})
        write_table(read_feed(spark, data_dir, feed), destination)
        counts.append(read_table(spark, destination).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(destination).alias("destination"), "rows"
        ))
    return counts[0].unionByName(counts[1])


# Partition folder values: null is Spark's default partition and '' would be
# too, so '' is stored as '%' and values starting with '%' get one more '%'.
# Every other value (all real body types) is stored verbatim, so readers prune
# with plain equality on the partition column.
def encode_partition_value(c):
    return F.when(c == "", F.lit("%")).when(c.startswith("%"), F.concat(F.lit("%"), c)).otherwise(c)


def decode_partition_value(c):
    return F.when(c == "%", F.lit("")).when(c.startswith("%"), F.substring(c, 2, 1 << 30)).otherwise(c)


def export_partitioned_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds, stacked by name with a feed column, written one folder per feed and type, read back.

    The write is sorted by the partition columns within each task (Spark does
    this for partitioned writes), so each task keeps one open file at a time.
    """
    stacked = union_by_name(
        read_feed(spark, data_dir, "bike").withColumn("feed", F.lit("bike")),
        read_feed(spark, data_dir, "car").withColumn("feed", F.lit("car")),
    )
    encoded = stacked.withColumn("type", encode_partition_value(F.col("type")))
    path = write_files(encoded, new_dir(spark, "export"), format="parquet", partition_by=["feed", "type"])
    back_schema = encoded.schema
    back = read_files(spark, path, format="parquet", schema=back_schema)
    back = back.withColumn("type", decode_partition_value(F.col("type")))
    return back.groupBy("feed", "type").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every round trip returns its input unchanged.

SCAN_PARQUET_SQL = "SELECT * FROM car_feed"
SCAN_CSV_SQL = "SELECT * EXCLUDE (features, dimensions) FROM car_feed"
SCAN_ANY_FORMAT_SQL = "SELECT *, 'orc' AS format FROM car_feed UNION ALL SELECT *, 'json' AS format FROM car_feed"
SCAN_TABLE_SQL = "SELECT * FROM car_feed"
SINK_FILES_SQL = "SELECT * EXCLUDE (correction_id, batch_no) FROM spec_corrections"
SINK_TABLE_REPLACE_SQL = "SELECT * FROM bike_feed"
SINK_TABLE_APPEND_SQL = """
SELECT * FROM vehicle_catalog
UNION ALL
SELECT feed, name, type, CAST(mileage AS FLOAT), CAST(cc AS FLOAT), CAST(power AS FLOAT),
       CAST(rating AS FLOAT), seats, updated_at
FROM spec_corrections
"""
SINK_TEMPLATED_SQL = """
SELECT 'raw_vehicles.cars' AS destination, count(*) AS rows FROM car_feed
UNION ALL SELECT 'raw_vehicles.bikes', count(*) FROM bike_feed
"""
EXPORT_PARTITIONED_BY_TYPE_SQL = """
SELECT feed, type, count(*) AS rows
FROM (SELECT 'car' AS feed, type FROM car_feed UNION ALL SELECT 'bike', type FROM bike_feed)
GROUP BY ALL
"""

REFERENCE_SQL = {
    "scan_parquet": SCAN_PARQUET_SQL,
    "scan_csv": SCAN_CSV_SQL,
    "scan_any_format": SCAN_ANY_FORMAT_SQL,
    "scan_table": SCAN_TABLE_SQL,
    "sink_files": SINK_FILES_SQL,
    "sink_table_replace": SINK_TABLE_REPLACE_SQL,
    "sink_table_append": SINK_TABLE_APPEND_SQL,
    "sink_templated": SINK_TEMPLATED_SQL,
    "export_partitioned_by_type": EXPORT_PARTITIONED_BY_TYPE_SQL,
}
