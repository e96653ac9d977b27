"""Batch-by-batch loads of the raw and trusted car tables.

**Appending raw batches.**  Ingest batches are appended to ``raw_vehicles.cars``
in ascending ``batch_id``, each stamped with the time its write started.  A write
job takes many neighbouring batches and gives each a folder of its own, so a load
costs what its rows cost, however many batches they came in.  The finished folders
lie in a hidden place until they are renamed to ``batch=<id>`` under the
table, one by one and in batch order.  That one step both shows a batch's rows and
records it as loaded, so a run that stopped at any point is simply started again.
Rows that came into the table in other ways, such as a stream, count for no batch.

**Maintenance.**  Many small batches leave many small files.
:func:`maintain_batch_table` merges them into a new version of the table, which
carries the record of loaded batches as a property.

**Incremental trusted upsert.**  Merging batch after batch into trusted cars
by name is last-writer-wins per name: a name ends with a row from the largest
batch holding it, and a null name never matches, so each batch with null names
adds one row.  The outcome for all batches at hand is computed in one pass and
merged into the trusted table once, instead of rewriting the table once per
batch.  Batches that arrive later are merged the same way into what is there.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline import schemas
from tierline.operators.clean import parse_measures
from tierline.operators.latest import latest_per_key
from tierline.operators.quality import run_start, stamp
from tierline.plans.layers import RAW_TABLES, TRUSTED_TABLES, build_raw, raw_cars
from tierline.sinks.storage import move_folder, remove_folder, subfolders
from tierline.sinks.tables import (
    TableNotFound,
    compact_table,
    create_empty_table,
    expire_versions,
    merge_table,
    replace_rows,
    table_exists,
    table_location,
    table_property,
)
from tierline.sources.feeds import read_feed
from tierline.workspace import new_dir

BATCH_FOLDER = "batch"
LOADED_BATCHES = "tierline.loaded_batches"
#: Write jobs that a load is divided into; a stop loses only the work of the one under way.
WRITE_JOBS = 4


def raw_schema(spark: SparkSession):
    """Schema of the raw cars table (feed columns plus the three audit columns)."""
    return build_raw(spark.createDataFrame([], schemas.CAR_FEED)).schema


def create_batch_table(spark: SparkSession, table: str) -> None:
    """Create (or replace) ``table`` empty with the raw schema, laid out for per-batch folders."""
    create_empty_table(spark, table, raw_schema(spark), options={"recursiveFileLookup": "true"})


def loaded_batches(spark: SparkSession, table: str) -> set[int]:
    """Ids of the batches that batch loads have committed to ``table``."""
    ranges = json.loads(table_property(spark, table, LOADED_BATCHES) or "[]")
    folders = subfolders(spark, table_location(spark, table))
    ids = {int(f.partition("=")[2]) for f in folders if f.startswith(f"{BATCH_FOLDER}=")}
    return ids.union(*(range(first, last + 1) for first, last in ranges))


def neighbours(batches: Sequence) -> Iterator[Sequence]:
    """``batches`` in order, divided among the write jobs of a load."""
    size = max(1, -(-len(batches) // WRITE_JOBS))
    return (batches[i : i + size] for i in range(0, len(batches), size))


def append_each(rows: DataFrame, by: str, batches: Sequence, table: str) -> None:
    """Write the rows of some batches with one job, then append each batch to ``table`` by itself, in order.

    Column ``by`` tells a row's batch and names its folder; it is not stored.  A batch without rows adds nothing.
    """
    spark = rows.sparkSession
    location = table_location(spark, table)
    hidden = f"{location}/_writing-{uuid.uuid4().hex}"
    try:
        # The rows are dealt out by batch; Spark divides a batch that is too large for one task.
        rows.hint("rebalance", by).write.mode("append").partitionBy(by).parquet(hidden)
        filled, names = set(subfolders(spark, hidden)), [f"{by}={batch}" for batch in batches]
        if not filled <= set(names):
            raise ValueError(f"rows of other batches: {sorted(filled - set(names))}")
        for name in names:
            if name in filled:
                move_folder(spark, f"{hidden}/{name}", f"{location}/{name}")
    finally:
        remove_folder(spark, hidden)
        spark.catalog.refreshTable(table)


def load_raw_batches(
    spark: SparkSession,
    landing: DataFrame,
    table: str = RAW_TABLES["car"],
    build: Callable[[DataFrame, dt.datetime], DataFrame] = build_raw,
) -> list[int]:
    """Append the pending batches of ``landing`` to ``table`` in ascending batch_id.

    Requires the table (see :func:`create_batch_table`).  Batches already loaded
    are skipped, so the call can be repeated after any stop.  ``build`` makes the
    table's rows from those of some batches and the start of their write.  Returns the
    batch ids written.
    """
    if not table_exists(spark, table):
        raise TableNotFound(f"cannot append to {table}: table does not exist")
    done = loaded_batches(spark, table)
    pending = sorted({row[0] for row in landing.select("batch_id").distinct().collect()} - done)
    written: list[int] = []
    for ids in neighbours(pending):
        rows = landing.where(F.col("batch_id").between(ids[0], ids[-1]) & F.col("batch_id").isin(ids))
        append_each(build(rows, run_start()).withColumn(BATCH_FOLDER, F.col("batch_id")), BATCH_FOLDER, ids, table)
        written += ids
    return written


def append_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the empty raw cars table, then append every ingest batch in order."""
    table = RAW_TABLES["car"]
    create_batch_table(spark, table)
    load_raw_batches(spark, read_feed(spark, data_dir, "car"), table)
    return spark.table(table)


def maintain_batch_table(spark: SparkSession, table: str = RAW_TABLES["car"], keep: int = 0) -> list[str]:
    """Merge the table's small files, then remove replaced versions but for the last ``keep``.

    No row changes, and later batch loads go on where the last one ended.  Returns the
    folders that earlier runs left (see :func:`tierline.sinks.tables.expire_versions`).
    """
    ranges: list[list[int]] = []
    for batch_id in sorted(loaded_batches(spark, table)):
        if ranges and ranges[-1][1] == batch_id - 1:
            ranges[-1][1] = batch_id
        else:
            ranges.append([batch_id, batch_id])
    compact_table(spark, table, properties={LOADED_BATCHES: json.dumps(ranges)})
    return expire_versions(spark, table, keep)


def maintain_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw cars table batch by batch, then merge its files and drop what nobody reads."""
    append_raw_batches(spark, data_dir)
    maintain_batch_table(spark)
    return spark.table(RAW_TABLES["car"])


def reload_month(spark: SparkSession, landing: DataFrame, month: str, table: str = RAW_TABLES["car"]) -> None:
    """Flag the landing rows that arrived in ``month`` (``YYYY-MM``, UTC) again and put them in place of that month's rows.

    All other rows keep their values and stamps.  A load that fails leaves the table as it was.
    """
    first = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    inside = (F.col("ingested_at") >= F.lit(first)) & (F.col("ingested_at") < F.lit(after))
    replace_rows(build_raw(landing.where(inside), run_start()), table, inside)


def reprocess_raw_month(spark: SparkSession, data_dir: str, month: str = "2024-06") -> DataFrame:
    """Fill the raw cars table, then load one month of it again."""
    raw_cars(spark, data_dir)
    reload_month(spark, read_feed(spark, data_dir, "car"), month)
    return spark.table(RAW_TABLES["car"])


def merge_trusted_batches(landing: DataFrame, table: str = TRUSTED_TABLES["car"]) -> None:
    """Merge the ingest batches of ``landing`` by name into the trusted ``table``, as if one after another.

    The table is created when missing.  ``landing`` holds batches newer than those merged
    before: their rows replace all values of an equal name, and a null name is always inserted.
    """
    at = run_start()
    raw = build_raw(landing, at)
    keyed = latest_per_key(
        raw.where(F.col("name").isNotNull()), ["name"], ["batch_id"], [c for c in raw.columns if c != "name"]
    ).select(*raw.columns)
    nameless = raw.where(F.col("name").isNull()).dropDuplicates(["batch_id"])
    folded = stamp(parse_measures(keyed.unionByName(nameless), schemas.CAR_MEASURES), at)
    spark = landing.sparkSession
    if not table_exists(spark, table):
        create_empty_table(spark, table, folded.schema)
    merge_table(folded, table, ["name"])


def incremental_trusted_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted cars built by merging every ingest batch of the feed by name, in batch order."""
    table = TRUSTED_TABLES["car"]
    landing = read_feed(spark, data_dir, "car")
    schema = parse_measures(build_raw(landing), schemas.CAR_MEASURES).schema
    create_empty_table(spark, table, schema)
    merge_trusted_batches(landing, table)
    return spark.table(table)
