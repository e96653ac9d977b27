"""Whole-file JSON landing documents held as text rows (path, feed, batch, arrival, body).

A body is read as the first JSON value it begins with; a body that does not
begin with a complete value is corrupt.  A record is the value itself when it
is an object, or each object element when it is an array (``[]`` has none).
Parsing runs in the JVM on Spark's VARIANT type; nothing leaves Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.json import json_type, parse_document


def with_documents(files: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (VARIANT, null when corrupt) and ``_corrupt`` (boolean)."""
    return files.withColumn("_doc", parse_document(body)).withColumn("_corrupt", F.col("_doc").isNull())


def record_array(doc: str = "_doc"):
    """Array of the records (VARIANT objects) of a parsed document; empty when corrupt."""
    d = F.col(doc)
    kind = F.schema_of_variant(d)
    elements = F.try_variant_get(d, "$", "array<variant>")
    objects = F.filter(elements, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    return (
        F.when(d.isNull(), F.array().cast("array<variant>"))
        .when(kind.startswith("OBJECT"), F.array(d))
        .when(kind.startswith("ARRAY"), objects)
        .otherwise(F.array().cast("array<variant>"))
    )


def explode_records(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record: the ``keep`` columns plus ``record`` (VARIANT object)."""
    return docs.select(*keep, F.explode(record_array()).alias("record"))


def record_fields(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record and top-level key: ``keep`` columns, ``field`` and ``json_type``."""
    as_map = F.try_variant_get(F.col("record"), "$", "map<string,variant>")
    exploded = records.select(*keep, F.explode(as_map).alias("field", "_value"))
    return exploded.select(*keep, "field", json_type(F.col("_value")).alias("json_type"))
