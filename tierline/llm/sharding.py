"""Shards by weighted rendezvous hashing.

Every record draws one score per shard from a hash of its key and the shard's
number, and goes to the shard with the best score.  A new shard can only win
records, never move them between old ones, so growing from n to n + 1 equal shards
moves about one record in n + 1.  Everything is a row expression; the only shuffle
is the one that numbers the records of each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard that ``key`` belongs to, from 0; null keys share one shard.

    Shard i holds a share of all keys in proportion to ``weights[i]``.  A shard with
    weight 0 stays empty, which retires it without moving other records.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("weights must be non-negative, with at least one above 0")
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number inside (0, 1); -ln(u) / weight is the time of an exponential race.
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
            scores.append(F.struct((-F.log(u) / F.lit(float(weight))).alias("time"), F.lit(shard).alias("shard")))
    return (F.least(*scores) if len(scores) > 1 else scores[0])["shard"]


def number_in_shard(rows: DataFrame, shard: str, key: str, parts: int = 64) -> DataFrame:
    """Adds ``slot``: numbers without gaps from 0 inside each shard, in a fixed order.

    A shard may hold more rows than one task should sort, so its rows are numbered in
    ``parts`` hashed parts, each shifted by the sizes of the parts before it.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(shard, "_part")
        .agg(F.count("*").alias("_n"))
        .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    )
    order = Window.partitionBy(shard, "_part").orderBy(key)
    # At most shards x parts rows, whatever the input.
    return (
        dealt.withColumn("_row", F.row_number().over(order))
        .join(F.broadcast(shifts), [shard, "_part"])
        .withColumn("slot", F.col("_shift") + F.col("_row") - 1)
        .drop("_part", "_row", "_shift")
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and next shard (with one shard more) of every document.

    ``size`` is the text's UTF-8 length plus 16 bytes for the record; a null text has
    no bytes.  Documents are placed by ``doc_id`` alone.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return number_in_shard(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
