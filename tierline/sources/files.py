"""File and table readers."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_files(
    spark: SparkSession,
    path: str | list[str],
    format: str | None = None,
    options: Mapping[str, object] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a file or folder.  Without a format the session default (Parquet) is used.

    The format name and options are handed to Spark unchanged, so any source
    Spark knows works (parquet, orc, json, csv, text, xml, ...).  Passing a
    schema skips inference, which otherwise costs a pass over the input.
    """
    reader = spark.read
    if format is not None:
        reader = reader.format(format)
    if options:
        reader = reader.options(**{k: _option(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.load(paths if len(paths) > 1 else paths[0])


def _option(value: object) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The whole current state of a catalog table, by qualified name."""
    return spark.table(name)


# Whole-file JSON: one document per file (object or array), schema inferred over
# all files, unparseable files kept as one row with the file text in _corrupt_record.
LANDING_JSON_OPTIONS = {
    "multiLine": True,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "recursiveFileLookup": True,
}


def landing_schema(spark: SparkSession, folder: str | list[str]) -> T.StructType:
    """The schema that fits every JSON document under ``folder`` (recursively).

    The documents are read as many files a task, which takes a small part of the time that
    inference straight from thousands of small files does.
    """
    texts = read_files(spark, folder, format="text", options={"wholetext": True, "recursiveFileLookup": True})
    # A document may be in any encoding that JSON allows; its first bytes tell which.
    documents = texts.select(F.col("value").cast("binary")).rdd.map(
        lambda row: bytes(row[0]).decode(json.detect_encoding(row[0]), "replace")
    )
    return spark.read.options(**{k: _option(v) for k, v in LANDING_JSON_OPTIONS.items()}).json(documents).schema


def read_landing_folder(spark: SparkSession, folder: str | list[str], schema=None) -> DataFrame:
    """Rows of every JSON document under ``folder`` (recursively).

    Without a schema, inference reads every file once more; a multi-line file
    cannot be split, so many moderate files parallelise best.
    """
    schema = landing_schema(spark, folder) if schema is None else schema
    df = read_files(spark, folder, format="json", options=LANDING_JSON_OPTIONS, schema=schema)
    data = [c for c in df.columns if c != "_corrupt_record"]
    if "_corrupt_record" not in df.columns:  # inference leaves it out when no file is corrupt
        df = df.withColumn("_corrupt_record", F.lit(None).cast("string"))
    # Record fields first (inferred in name order), the corrupt-record column last.
    return df.select(*data, "_corrupt_record")
