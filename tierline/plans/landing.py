"""Reports over the raw landing documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sinks.tables import write_table
from tierline.sources.feeds import read_landing_files
from tierline.sources.landing import explode_records, record_array, record_fields, with_documents

QUARANTINE_TABLE = "raw_vehicles.landing_quarantine"


def corrupt_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that are not valid JSON, written to the quarantine table and returned."""
    docs = with_documents(read_landing_files(spark, data_dir))
    corrupt = docs.where(F.col("_corrupt")).select(
        "file_path", "feed", "batch_id", "arrived_at", F.char_length("body").cast("bigint").alias("chars")
    )
    return spark.table(write_table(corrupt, QUARANTINE_TABLE))


def json_field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, top-level field and JSON type: files and records using it."""
    docs = with_documents(read_landing_files(spark, data_dir))
    records = explode_records(docs, ["feed", "file_path"])
    fields = record_fields(records, ["feed", "file_path"])
    per_file = fields.groupBy("feed", "field", "json_type", "file_path").agg(F.count(F.lit(1)).alias("_records"))
    return per_file.groupBy("feed", "field", "json_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_records").alias("records")
    )


def landing_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and batch: files, corrupt files, records of the readable files and UTF-8 bytes."""
    docs = with_documents(read_landing_files(spark, data_dir))
    return docs.groupBy("feed", "batch_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("_corrupt")).alias("corrupt_files"),
        F.sum(F.size(record_array()).cast("bigint")).alias("records"),
        F.sum(F.octet_length("body").cast("bigint")).alias("bytes"),
    )
