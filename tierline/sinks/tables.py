"""Catalog table writes: replace, append and keyed merge (upsert).

Table names are ``namespace.table`` (a layer such as ``raw_vehicles``).  On the
session catalog a table is a Parquet table whose data lives in a versioned
folder under the namespace location:

* **replace** writes the new data as a uniquely named staging table, then swaps
  it in by catalog renames.  A failed write never touches the live table, a
  plan may read the table it replaces, and DataFrames opened on the previous
  version keep reading it.  Previous versions stay on storage (like table
  snapshots) until :func:`expire_versions` removes them.  The swap assumes one
  writer per table and is not atomic; use a transactional catalog for
  concurrent writers.
* **append** requires the table to exist and matches columns by name.
* **merge** is :func:`tierline.operators.combine.upsert` followed by replace.

When a V2 catalog is configured for the first name part
(``spark.sql.catalog.<name>``), the native ``writeTo`` / ``mergeInto`` calls are
used instead, which are atomic on table formats such as Iceberg.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.operators.combine import align_to_schema, check_single_match, union_by_name, upsert
from tierline.sinks.storage import folder_bytes, remove_folder, subfolders

TABLE_MODES = ("overwrite", "append", "merge")
EPOCH_FOLDER = "_epoch"
FILE_BYTES = 128 << 20
CHANGES = "_changes"

#: Version folders that this process has written, oldest first, per table.
_written: dict[str, list[str]] = {}


class TableNotFound(Exception):
    """Append or merge into a table that does not exist."""


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def split_name(name: str) -> tuple[str, str]:
    parts = name.lower().split(".")
    if len(parts) < 2:
        raise ValueError(f"table name {name!r} must be qualified as namespace.table")
    return ".".join(parts[:-1]), parts[-1]


def _quoted(name: str) -> str:
    return ".".join(quote(p) for p in name.lower().split("."))


def uses_own_catalog(spark: SparkSession, name: str) -> bool:
    """Whether the first part of ``name`` is a configured catalog of its own."""
    first = name.split(".")[0]
    return bool(spark.conf.get(f"spark.sql.catalog.{first}", None)) and first != "spark_catalog"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name.lower())


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quoted(namespace)}")


def _namespace_location(spark: SparkSession, namespace: str) -> str:
    rows = spark.sql(f"DESCRIBE NAMESPACE {_quoted(namespace)}").collect()
    info = {r[0]: r[1] for r in rows}
    return info["Location"].rstrip("/")


def write_table(
    df: DataFrame,
    name: str,
    mode: str = "overwrite",
    keys: Sequence[str] = (),
    bucket_by: tuple[int, Sequence[str]] | None = None,
) -> str:
    """Write ``df`` to table ``name``; returns the lower-cased table name.

    ``mode`` is case-insensitive: ``overwrite`` (create or replace data and
    schema, creating the namespace if absent), ``append`` or ``merge`` (upsert
    on ``keys``).  ``bucket_by=(n, cols)`` stores a replaced table bucketed, so
    later joins and merges on those columns read it without a shuffle.
    """
    name = name.lower()
    mode = mode.lower()
    if mode == "overwrite":
        replace_table(df, name, bucket_by=bucket_by)
    elif mode == "append":
        append_table(df, name)
    elif mode == "merge":
        merge_table(df, name, keys)
    else:
        raise ValueError(f"unknown table write mode {mode!r}; expected one of {TABLE_MODES}")
    return name


def replace_table(
    df: DataFrame,
    name: str,
    bucket_by: tuple[int, Sequence[str]] | None = None,
    options: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Create ``name`` or replace its data and schema; the old table survives a failed write.

    ``options`` are stored with the table and used by every read of it.
    ``properties`` are set on the new version before it goes live, so they
    change together with the data.
    """
    spark = df.sparkSession
    name = name.lower()
    namespace, table = split_name(name)
    if uses_own_catalog(spark, name):
        if namespace != name.split(".")[0]:  # a catalog's own root always exists
            ensure_namespace(spark, namespace)
        writer = df.writeTo(name)
        for key, value in (properties or {}).items():
            writer = writer.tableProperty(key, str(value))
        writer.createOrReplace()
        return
    ensure_namespace(spark, namespace)
    token = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}_{uuid.uuid4().hex[:12]}"
    location = f"{_namespace_location(spark, namespace)}/{table}/v{token}"
    staging = f"{namespace}.{table}__staging_{token}"
    _written.setdefault(name, []).append(location)
    writer = df.write.format("parquet").option("path", location)
    if options:
        writer = writer.options(**options)
    if bucket_by is not None:
        buckets, columns = bucket_by
        writer = writer.bucketBy(buckets, *columns).sortBy(*columns)
    try:
        writer.saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(staging)}")
        raise
    if properties:
        assignments = ", ".join(
            "'{}' = '{}'".format(k.replace("'", "\\'"), str(v).replace("'", "\\'")) for k, v in properties.items()
        )
        spark.sql(f"ALTER TABLE {_quoted(staging)} SET TBLPROPERTIES ({assignments})")
    _name_version(spark, staging, name, token)


def _name_version(spark: SparkSession, staging: str, name: str, token: str) -> None:
    """Give the staged version the table's name; what had it before stays as files only."""
    if table_exists(spark, name):
        retired = f"{name}__retired_{token}"
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(retired)}")
        spark.sql(f"ALTER TABLE {_quoted(staging)} RENAME TO {_quoted(name)}")
        # External table: dropping it forgets the old version without deleting its files.
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(retired)}")
    else:
        spark.sql(f"ALTER TABLE {_quoted(staging)} RENAME TO {_quoted(name)}")
    spark.catalog.refreshTable(name)


def create_empty_table(spark: SparkSession, name: str, schema, options: dict[str, str] | None = None) -> None:
    """Create (or replace) ``name`` as an empty table with ``schema``."""
    replace_table(spark.createDataFrame([], schema), name, options=options)


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str]] | None:
    """(number of buckets, bucket columns) of a session-catalog table, or None when not bucketed."""
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()}
    if not info.get("Num Buckets"):
        return None
    columns = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
    return int(info["Num Buckets"]), columns


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a session-catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    raise ValueError(f"table {name} has no location")


def table_options(spark: SparkSession, name: str) -> dict[str, str]:
    """Reader options stored with a session-catalog table."""
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()}
    pairs = (info.get("Storage Properties") or "[]").strip("[]").split(", ")
    return {k: v for k, _, v in (p.partition("=") for p in pairs) if v and k not in ("path", "serialization.format")}


def table_property(spark: SparkSession, name: str, key: str) -> str | None:
    """One property of a table, or None if it is not set."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()
    return next((r[1] for r in rows if r[0] == key), None)


def compact_table(
    spark: SparkSession, name: str, file_bytes: int = FILE_BYTES, properties: dict[str, str] | None = None
) -> None:
    """Merge the files of ``name`` into ones of about ``file_bytes``; its rows stay the same.

    The merged files are a new version, so a run that stops part way changes nothing.
    """
    name = name.lower()
    if uses_own_catalog(spark, name):
        raise ValueError(f"{name} has a catalog of its own; use that catalog's compaction")
    spark.catalog.refreshTable(name)
    files = max(1, -(-folder_bytes(spark, table_location(spark, name)) // file_bytes))
    merged = spark.table(name).coalesce(files)
    replace_table(merged, name, bucket_spec(spark, name), table_options(spark, name), properties)


def expire_versions(spark: SparkSession, name: str, keep: int = 0) -> list[str]:
    """Remove versions of ``name`` that were replaced, and what failed writes left, but for the last ``keep``.

    Only folders that this process has written are removed.  Those of earlier runs are
    returned, for the operator to remove when no reader needs them.
    """
    name = name.lower()
    current = table_location(spark, name)
    versions_folder, _, now = current.rpartition("/")
    names = [v for v in subfolders(spark, versions_folder) if v.startswith("v") and v != now]
    own = {path.rpartition("/")[2]: path for path in _written.get(name, [])}
    old = names[: len(names) - keep] if keep else names
    for version in old:
        if version in own:
            remove_folder(spark, own[version])
            _written[name].remove(own[version])
    return [f"{versions_folder}/{v}" for v in old if v not in own]


def replace_rows(df: DataFrame, name: str, condition: Column) -> None:
    """Put the rows of ``df`` in place of those rows of ``name`` that meet ``condition``, all or nothing."""
    spark = df.sparkSession
    name = name.lower()
    if uses_own_catalog(spark, name):
        df.writeTo(name).overwrite(condition)
        return
    table = spark.table(name)
    others = table.where(~F.coalesce(condition, F.lit(False)))
    new = align_to_schema(df, table.schema, allow_extra=False)
    replace_table(others.unionByName(new), name, bucket_by=bucket_spec(spark, name), options=table_options(spark, name))


def create_latest_table(spark: SparkSession, name: str, schema: T.StructType, keys: Sequence[str], order: Sequence[str]) -> None:
    """Create (or replace) ``name`` empty, to show one row per ``keys``: of those brought in, the one greatest in ``order``.

    On the session catalog it is a view of ``<name>_changes``, where :func:`renew_latest` appends, so
    keeping it current costs what the new rows cost, however many there are already.  Null keys are equal.
    """
    name = name.lower()
    if uses_own_catalog(spark, name):
        create_empty_table(spark, name, schema)
        return
    create_empty_table(spark, f"{name}{CHANGES}", schema)
    if table_exists(spark, name) and not _is_view(spark, name):
        spark.sql(f"DROP TABLE {_quoted(name)}")  # an external table: its files stay
    columns, latest = ", ".join(quote(f.name) for f in schema), ", ".join(order)
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quoted(name)} AS SELECT latest.* FROM ("
        f"SELECT max_by(struct({columns}), struct({latest})) AS latest FROM {_quoted(name + CHANGES)} "
        f"GROUP BY {', '.join(quote(k) for k in keys)})"
    )


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.getTable(name).tableType == "VIEW"


def read_changes(spark: SparkSession, name: str) -> DataFrame:
    """All rows that a table of :func:`create_latest_table` still holds, to look for those of one write without sorting out the latest."""
    name = name.lower()
    return spark.table(name if uses_own_catalog(spark, name) else f"{name}{CHANGES}")


def renew_latest(df: DataFrame, name: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Bring rows, one per key, into a table of :func:`create_latest_table`; a row that is not later changes nothing."""
    spark = df.sparkSession
    name = name.lower()
    if not uses_own_catalog(spark, name):
        append_table(df, f"{name}{CHANGES}")
        return
    same = reduce(lambda a, b: a & b, [F.col(f"{name}.{k}").eqNullSafe(F.col(f"source.{k}")) for k in keys])
    old, new = (F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in (name, "source"))
    align_to_schema(df, spark.table(name).schema, allow_extra=False).alias("source").mergeInto(name, same).whenMatched(
        new > old
    ).updateAll().whenNotMatched().insertAll().merge()


def _same_fields(a: T.DataType, b: T.DataType) -> bool:
    """Whether two types agree but for the order of fields."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        there = {f.name.lower(): f.dataType for f in b}
        return len(a) == len(b) and all(_same_fields(f.dataType, there.get(f.name.lower())) for f in a)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_fields(a.elementType, b.elementType)
    return a == b


def append_evolving(df: DataFrame, name: str) -> None:
    """Append rows whose columns may differ from those of ``name`` (see :func:`evolve_table`)."""
    append_table(evolve_table(df, name), name)


def evolve_table(df: DataFrame, name: str, beside: Sequence[str] = ()) -> DataFrame:
    """Make room in ``name`` for rows whose columns may differ; returns those rows with the table's columns.

    Columns ``beside`` stay in the returned rows and do not come into the table.

    * A new column is added to the table, null in earlier rows; one that ``df`` lacks is null in its rows.
    * A column that is a number on one side and text on the other becomes text; whole
      numbers are written without a fraction.
    * A column without any value, on either side, takes the type of the other side.

    New columns only change the catalog.  Other changes of type rewrite the table once.
    """
    spark = df.sparkSession
    name = name.lower()
    if not table_exists(spark, name):
        raise TableNotFound(f"cannot append to {name}: table does not exist")
    table = spark.table(name)
    frames = {"table": table, "new": df}
    here = {f.name.lower(): f for f in df.schema}
    for field in table.schema:
        other = here.get(field.name.lower())
        if other is None or _same_fields(field.dataType, other.dataType):
            continue
        for side, column, kind in (("new", other.name, field.dataType), ("table", field.name, other.dataType)):
            if frames[side].where(F.col(column).isNotNull()).isEmpty():
                frames[side] = frames[side].withColumn(column, F.lit(None).cast(kind))
                break
        else:
            for side, column, own, theirs in (
                ("new", other.name, other.dataType, field.dataType),
                ("table", field.name, field.dataType, other.dataType),
            ):
                if isinstance(theirs, T.StringType) and isinstance(own, (T.DoubleType, T.FloatType)):
                    whole = F.col(column).try_cast("long")
                    text = F.when(whole == F.col(column), whole.cast("string")).otherwise(F.col(column).cast("string"))
                    frames[side] = frames[side].withColumn(column, text)
    merged = union_by_name(frames["table"], frames["new"])
    kinds = {f.name.lower(): f.dataType for f in merged.schema}
    if all(_same_fields(f.dataType, kinds[f.name.lower()]) for f in table.schema):
        added = [f for f in merged.schema if f.name.lower() not in {c.lower() for c in [*table.columns, *beside]}]
        if added:
            columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in added)
            spark.sql(f"ALTER TABLE {_quoted(name)} ADD COLUMNS ({columns})")
    else:
        widened = union_by_name(frames["table"], frames["new"].drop(*beside).limit(0))
        replace_table(widened, name, options=table_options(spark, name))
    return union_by_name(spark.createDataFrame([], spark.table(name).schema), frames["new"])


def write_epoch(df: DataFrame, name: str, writer: str, epoch: int) -> None:
    """Append one numbered piece of a repeatable load to a session-catalog table, exactly once.

    The rows go to a folder of their own, named after ``writer`` and ``epoch``, beside the
    table's other files.  Writing the same epoch again replaces just that folder.
    """
    spark = df.sparkSession
    name = name.lower()
    aligned = align_to_schema(df, spark.table(name).schema, allow_extra=False)
    spark.sql(f"ALTER TABLE {_quoted(name)} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")
    (
        aligned.withColumn(EPOCH_FOLDER, F.lit(f"{writer}-{epoch}"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH_FOLDER)
        .parquet(table_location(spark, name))
    )
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, matching columns by name (case-insensitive).

    Missing tables are an error, never silently created.  Source values are
    cast to the table's types; a missing or extra column is an error.
    """
    spark = df.sparkSession
    name = name.lower()
    if uses_own_catalog(spark, name):
        df.writeTo(name).append()
        return
    if not table_exists(spark, name):
        raise TableNotFound(f"cannot append to {name}: table does not exist")
    target = spark.table(name)
    aligned = align_to_schema(df, target.schema, allow_extra=False)
    aligned.write.mode("append").saveAsTable(name)
    spark.catalog.refreshTable(name)


def merge_table(source: DataFrame, name: str, keys: Sequence[str]) -> None:
    """Upsert ``source`` into table ``name`` on ``keys`` (SQL MERGE semantics).

    Matched target rows (each duplicate included) take every source value,
    nulls included; unmatched source rows are inserted; nothing is deleted.
    Raises before writing when two source rows match one target row.
    """
    spark = source.sparkSession
    name = name.lower()
    if not keys:
        raise ValueError("merge needs at least one key column")
    if not table_exists(spark, name):
        raise TableNotFound(f"cannot merge into {name}: table does not exist")
    if uses_own_catalog(spark, name):
        target = spark.table(name)
        check_single_match(target, source, keys)
        cond = F.lit(True)
        for k in keys:
            cond = cond & (F.col(f"{name}.{k}") == F.col(f"source.{k}"))
        (
            source.alias("source")
            .mergeInto(name, cond)
            .whenMatched()
            .updateAll()
            .whenNotMatched()
            .insertAll()
            .merge()
        )
        return
    target = spark.table(name)
    # A target stored bucketed on the keys is joined without shuffling it; the
    # merged version keeps the same buckets for the next merge.
    replace_table(upsert(target, source, keys), name, bucket_by=bucket_spec(spark, name))
