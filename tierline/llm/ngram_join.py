"""Similarity join on word n-grams: MinHash banding finds candidates, full n-gram sets decide.

1. Every text becomes its set of n-grams.  Texts with equal sets form a class, so
   thousands of copies are one item from here on.
2. Classes that share a band of MinHash values are candidates.  They are tied to the
   smallest class of their band (one row each, never all pairs) and followed to groups.
3. Inside each group every pair of classes is compared on full n-gram sets, by array
   operations over blocks of bounded size.

The outcome is one row per text, however many links a group has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.blocks import component_labels, linked_in_unit, spread_to_rows, with_units
from tierline.llm.text import mix, word_batches
from tierline.workspace import new_dir

#: n-grams in a block of texts that one task compares with another block.
BLOCK_GRAMS = 1_000_000
#: A short text counts as so many n-grams, which bounds the texts of a block too.
LEAST_GRAMS = 500


def choose_bands(threshold: float, recall: float, hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band that find pairs of similarity ``threshold`` with probability ``recall``.

    The most selective choice (most rows) that needs at most ``hashes`` MinHash values.
    """
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, hashes):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= hashes:
            best = (bands, rows)
    return best


def gram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit n-gram hashes of each text.

    Words are parted by white space and A-Z is lower-cased.  A text of fewer than ``n``
    words has one n-gram, all of its words; one without words has none.
    """
    with np.errstate(over="ignore"):
        places = mix(np.arange(101, 101 + n, dtype=np.uint64)) | np.uint64(1)
        for i, j, found in word_batches(column):
            keys = found.key
            grams = np.zeros(max(0, len(keys) - n + 1), np.uint64)
            for k in range(n):
                grams += keys[k : k + len(grams)] * places[k]
            grams = mix(grams)
            for a, b in zip(found.first[: j - i].tolist(), found.first[1:].tolist(), strict=True):
                if b - a >= n:
                    yield np.unique(grams[a : b - n + 1])
                else:
                    yield mix(np.sum(keys[a:b] * places[: b - a], keepdims=True)) if b > a else grams[:0]


def min_hashes(grams: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of a non-empty n-gram set."""
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64))
    flips, factors = seeds.astype(np.uint32), (seeds >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    low = np.full(count, 0xFFFFFFFF, np.uint32)
    values = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(low, ((values[at : at + 1024, None] ^ flips) * factors).min(axis=0), out=low)
    return low


def _describe(docs: DataFrame, key: str, text: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per text: ``same`` (a digest of its n-gram set) and ``bands`` (hashes of its MinHash bands)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for batch in batches:
            same, marks = [], []
            for grams in gram_sets(batch.column(1), n):
                same.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                if len(grams):
                    values = min_hashes(grams, bands * rows).astype(np.uint64).reshape(bands, rows)
                    marks.append(mix((values * weights).sum(axis=1)).view(np.int64))
                else:
                    marks.append(np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(same, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
                names=[key, "same", "bands"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(describe, f"`{key}` {kind}, same binary, bands array<long>")


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each set of ``left`` shares with each of ``right`` (numbers of ``sets``)."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1  # what only one set holds is shared with none
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        shared += held[left] @ held[right].T
    return shared


def ngram_links(
    docs: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Near-equal texts: one row per row of ``docs`` with ``key``, ``n_links`` and ``component_id``.

    Two texts link if the Jaccard similarity of their word n-gram sets is at least
    ``threshold``.  ``n_links`` counts the other rows that a row links with, copies
    included, and ``component_id`` is the smallest key that its links lead to, its own
    included.  Texts with equal sets always link, those without words (null, empty, blank)
    too.  Rows with a null or repeated key are compared like any other.
    """
    spark = docs.sparkSession
    bands, rows = choose_bands(threshold, recall)

    def written(frame: DataFrame, name: str) -> DataFrame:
        path = new_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    described = written(_describe(docs, "key", "text", n, bands, rows), "ngram-bands")
    classes = described.groupBy("same").agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")
    )
    marks = classes.select("same", F.explode("bands").alias("band"))
    lowest = marks.groupBy("band").agg(F.min("same").alias("low"), F.count("*").alias("_n")).where("_n > 1")
    ties = marks.join(lowest, "band").select("same", "low").where("same != low").distinct()
    groups = component_labels(ties, "same", "low")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(gram_sets(batch.column(3), n))
            fits = [
                hashlib.blake2b(s.tobytes(), digest_size=16).digest() == same.as_py()
                for s, same in zip(sets, batch.column(0), strict=True)
            ]
            full = pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(map(len, sets), pa.int64())],
                names=["same", "group", "copies", "grams", "size"],
            )
            yield full.filter(pa.array(fits, pa.bool_()))  # a repeated key also brings texts of other classes

    chosen = classes.select("same", "key", "copies").join(groups.withColumnsRenamed({"node": "same", "component": "group"}), "same")
    texts = docs.withColumnRenamed("key", "_key").join(chosen, F.col("_key").eqNullSafe(F.col("key")))
    sets = written(
        texts.select("same", "group", "copies", "text")
        .mapInArrow(with_sets, "same binary, group binary, copies long, grams binary, size long")
        .dropDuplicates(["same"]),
        "ngram-sets",
    )

    def alike(group: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        members = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        size = group["size"].to_numpy()
        shared = shared_counts(members, left, right)
        return shared >= threshold * (size[left][:, None] + size[right] - shared) - 1e-6

    found = written(
        with_units(sets, ["group"], "same", F.greatest("size", F.lit(LEAST_GRAMS)), BLOCK_GRAMS)
        .groupBy("unit", "block_a", "block_b")
        .applyInPandas(lambda unit: linked_in_unit(unit, alike), "same binary, links long, peer binary"),
        "ngram-links",
    )
    return spread_to_rows(described.select("key", "same"), found).withColumnRenamed("key", key)


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of documents that share at least 0.8 of their five-word sequences.

    ``kept`` marks the one document of each group that a deduplicated corpus keeps.
    """
    linked = ngram_links(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
