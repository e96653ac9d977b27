"""Exact copies among documents, found by merging sorted runs of digests along a tree.

Every partition of the input reduces its texts to a run: their SHA-256 digests in
order.  The runs then meet in rounds.  In each round a run trades digests with the
runs whose numbers differ from its own in one digit only, and merges what it gets
with what it keeps.  After the last round a digest lies in one run alone, with the
identifier that stays and the number of its copies.

A text that fills a third of the corpus is one row per run from the start, and each
round merges a few of those, so no task ever meets all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.workspace import new_dir

#: Runs that meet in one round.
WAYS = 8


def _merge(batches: Iterator[pa.RecordBatch], best: str) -> Iterator[pa.RecordBatch]:
    """Merge neighbours with equal ``at`` and ``digest``; the last row waits for the next batch."""
    waiting = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        rows = pa.Table.from_batches([batch])
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows])
        merged = rows.group_by(["at", "digest"], use_threads=False).aggregate([("id", best), ("copies", "sum")])
        merged = merged.select(["at", "digest", f"id_{best}", "copies_sum"]).rename_columns(rows.column_names).cast(rows.schema)
        waiting = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if waiting is not None:
        yield from waiting.combine_chunks().to_batches()


def merge_runs(runs: DataFrame, rounds: int, ways: int = WAYS, largest: bool = True) -> DataFrame:
    """One row per digest from the runs ``at`` (0 to ways ** rounds - 1), each row with ``id`` and ``copies``.

    Round r changes digit r of a run's number to that of the digest's own number, so
    ``ways`` runs share out their digests among themselves.
    """
    best = "max" if largest else "min"
    home = F.pmod(F.xxhash64("digest"), F.lit(ways**rounds))
    for r in range(rounds):
        unit = F.lit(ways**r)

        def digit(number):
            return F.pmod(F.floor(number / unit), F.lit(ways)) * unit

        runs = (
            runs.withColumn("at", (F.col("at") - digit(F.col("at")) + digit(home)).cast("long"))
            .repartition("at")
            .sortWithinPartitions("at", "digest")
        )
        runs = runs.mapInArrow(lambda batches: _merge(batches, best), runs.schema)
    return runs.drop("at")


def exact_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", largest: bool = True, ways: int = WAYS
) -> DataFrame:
    """The class of equal texts of every row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest ``key`` stays, or the smallest without
    ``largest``.  A null text counts as empty.  A null ``key`` never stays for others; a
    class without any other has a null ``keep_id`` and all its rows are kept.  Rows that
    repeat the staying key and text are all kept.  An empty table gives an empty result,
    and further columns are ignored.
    """
    spark = docs.sparkSession
    path = new_dir(spark, "text-digests")
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    (
        docs.select(F.col(key).alias("id"), digest.alias("digest"), F.spark_partition_id().cast("long").alias("run"))
        .sortWithinPartitions("digest")
        .write.parquet(path)
    )
    rows = spark.read.parquet(path)
    rounds = 1  # as many runs as Spark shuffles to, or a few more
    while ways**rounds < int(spark.conf.get("spark.sql.shuffle.partitions")):
        rounds += 1
    runs = rows.groupBy("run", "digest").agg((F.max if largest else F.min)("id").alias("id"), F.count("*").alias("copies"))
    at = F.pmod("run", F.lit(ways**rounds)).alias("at")
    classes = merge_runs(runs.select(at, "digest", "id", "copies"), rounds, ways, largest).where("copies > 1")
    # The answer goes back to each run that holds the digest, then to the rows of that run.
    answers = runs.select("run", "digest").join(classes, "digest").withColumnRenamed("id", "best")
    size = F.coalesce("copies", F.lit(1)).cast("long")
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("best"))
    return rows.join(answers, ["run", "digest"], "left").select(
        F.col("id").alias(key),
        keep.alias("keep_id"),
        size.alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def copied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
