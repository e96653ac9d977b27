"""Near-equal vectors by collision counting on many one-dimensional projections.

The difference of two unit vectors, projected on a random direction, is normally
distributed with their distance as its spread.  So near vectors fall into each other's
window on most projections, and others on few.  Members of a group are sorted along every
projection, the members in the window around each of them are counted, and pairs with
enough collisions are verified by their cosine (Gan et al., 2012).  Window and count
follow from the recall wanted at the threshold.

So that windows are not searched over whole labels, vectors are first dealt into cells of
a few quantised projections, several times over.  How many depends on the size of the
largest label: the work grows far less than with its square.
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

from tierline.llm.blocks import linked_in_unit, spread_to_rows, with_units
from tierline.workspace import new_dir

PROJECTIONS = 32
#: Vectors in a block that one task compares with another block; also the size of a cell aimed at.
BLOCK_VECTORS = 2000
#: Width of a cell, in spreads of the projected difference at the threshold.
CELL_WIDTH = 4.3


def collision_rule(threshold: float, recall: float, projections: int = PROJECTIONS) -> tuple[float, int]:
    """Half the width of a window, and the collisions that a pair at ``threshold`` reaches with chance ``recall``."""
    window = 2 * math.sqrt(2 - 2 * threshold)
    hit = math.erf(2 / math.sqrt(2))
    chance, count = 0.0, projections + 1
    while chance < recall and count:
        count -= 1
        chance += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
    return window, count


def cell_plan(largest: int, recall: float) -> tuple[int, int]:
    """Projections that make a cell, and tables of cells, for a label of ``largest`` vectors.

    A vector meets the others of its cell in every table, and to carry it there costs about
    as much as to meet a block of others.  The plan with the least of both is taken.
    """
    # Chances that projections of a pair at the threshold, and of unrelated vectors, fall into one cell.
    near, far = 1 - math.sqrt(2 / math.pi) / CELL_WIDTH, 1 / 2.2
    plans = [(0, 1)]
    while largest * far ** plans[-1][0] > BLOCK_VECTORS:
        depth = plans[-1][0] + 1
        plans.append((depth, math.ceil(math.log(1 - recall) / math.log(1 - near**depth))))
    return min(plans, key=lambda plan: plan[1] * (BLOCK_VECTORS + largest * far ** plan[0]))


def _directions(dims: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dims]).normal(size=(dims, count))


def count_collisions(left: np.ndarray, right: np.ndarray, window: float) -> np.ndarray:
    """On how many projections (columns) each of ``right`` lies in the window around each of ``left``.

    In the sorted order of a projection a window is a run of ranks, so a member lies in it if
    its rank, less the first one, is below the length of the run (unsigned, so lower ranks fail).
    """
    kind = np.uint16 if len(right) < 1 << 16 else np.uint32
    ranks, firsts, lengths = [], [], []
    for centre, others in zip(left.T, right.T, strict=True):
        order = np.argsort(others)
        rank = np.empty(len(others), kind)
        rank[order] = np.arange(len(others), dtype=kind)
        first = np.searchsorted(others, centre - window, sorter=order)
        last = np.searchsorted(others, centre + window, side="right", sorter=order)
        ranks.append(rank)
        firsts.append(first.astype(kind)[:, None])
        lengths.append((last - first).astype(kind)[:, None])
    counts = np.zeros((len(left), len(right)), np.uint8)
    for i in range(0, len(left), 32):  # few rows at a time stay in the processor's cache
        some = slice(i, i + 32)
        for rank, first, length in zip(ranks, firsts, lengths, strict=True):
            counts[some] += rank - first[some] < length[some]
    return counts


def verify(candidates: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float) -> None:
    """Clear the candidates whose cosine is below ``threshold``; no other pair's cosine is computed."""
    for i in np.flatnonzero(candidates.any(axis=1)):
        some = np.flatnonzero(candidates[i])
        # einsum adds up in one order for every pair, so both directions of a pair agree.
        candidates[i, some] = np.einsum("ij,j->i", right[some], left[i]) >= threshold


def vector_links(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    threshold: float = 0.93,
    recall: float = 0.9999,
) -> DataFrame:
    """Near-equal vectors of one label: one row per row of ``vectors`` with ``key``, ``n_links`` and ``component_id``.

    Two vectors link if their cosine, in double precision, is at least ``threshold``.
    ``n_links`` counts the other rows that a row links with, equal vectors included, and
    ``component_id`` is the smallest key that links lead to.  Rows with a null label, and
    vectors that are null, empty, zero or hold null or non-finite parts, link with nothing.
    Vectors of different length never link.
    """
    spark = vectors.sparkSession
    parts = F.transform(vector, lambda x: x.cast("double"))
    rows = vectors.select(F.col(key).alias("key"), F.col(label).cast("string").alias("label"), parts.alias("vector"))
    sound = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    usable = rows.where(sound)
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth, tables = cell_plan(largest, recall)
    window, least = collision_rule(threshold, recall)
    width = CELL_WIDTH * math.sqrt(2 - 2 * threshold)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, packed, cells = [], [], []
            for name, parts in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                v = np.asarray(parts.values, np.float64)
                v = v / np.abs(v).max()
                v = v / np.linalg.norm(v)
                same.append(hashlib.blake2b(v.tobytes() + name.encode(), digest_size=16).digest())
                packed.append(v.tobytes())
                at = v @ _directions(len(v), depth * tables, 1) / width + _directions(1, depth * tables, 2)[0] * 10
                at = np.floor(at).astype(np.int64).reshape(tables, depth)
                places = [f"{name}/{len(v)}/{t}/".encode() + cell.tobytes() for t, cell in enumerate(at)]
                digests = (hashlib.blake2b(p, digest_size=8).digest() for p in places)
                cells.append(np.frombuffer(b"".join(digests), np.int64))
            arrays = [pa.array(same, pa.binary()), pa.array(packed, pa.binary()), pa.array(cells, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["key", "same", "vector", "cells"])

    kind = rows.schema["key"].dataType.simpleString()
    path = new_dir(spark, "vectors")
    usable.mapInArrow(describe, f"key {kind}, same binary, vector binary, cells array<long>").write.parquet(path)
    described = spark.read.parquet(path)
    classes = described.groupBy("same").agg(
        F.count("*").alias("copies"), F.any_value("vector").alias("vector"), F.any_value("cells").alias("cells")
    )
    members = classes.select("*", F.posexplode("cells").alias("table", "group"))

    def near(group: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        v = np.stack([np.frombuffer(x, np.float64) for x in group["vector"]])
        along = v @ _directions(v.shape[1], PROJECTIONS, 3)
        linked = count_collisions(along[left], along[right], window) >= least
        cells = np.stack(group["cells"].to_numpy())
        for earlier in range(int(group["table"].iloc[0])):  # a pair counts in the first table that has it in one cell
            linked &= cells[left, earlier][:, None] != cells[right, earlier]
        verify(linked, v[left], v[right], threshold)
        return linked

    path = new_dir(spark, "vector-links")
    with_units(members, ["group"], "same", F.lit(1), BLOCK_VECTORS).groupBy(
        "unit", "block_a", "block_b"
    ).applyInPandas(lambda unit: linked_in_unit(unit, near), "same binary, links long, peer binary").write.parquet(path)
    linked = spread_to_rows(described.select("key", "same"), spark.read.parquet(path))
    alone = rows.where(~sound).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)


def near_equal_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.93 or more; ``kept`` marks one of each group."""
    linked = vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
