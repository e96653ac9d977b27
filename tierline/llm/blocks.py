"""Comparison of all members inside groups of any size, in blocks of bounded size.

A group with more members than one task should hold is dealt into blocks, and each
pair of blocks becomes a unit of work of its own.  Small groups share units, so that
thousands of them cost no more than one.  Nothing is left out, and no pair is a row:
a unit returns what its comparison adds up to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.workspace import new_dir


def with_units(rows: DataFrame, group: Sequence[str], member: str, weight: Column, capacity: int) -> DataFrame:
    """Adds ``unit``, ``block_a``, ``block_b`` and ``block``; rows of divided groups repeat once per block pair.

    ``weight`` is the size of a row in the measure of ``capacity``, which bounds the rows
    of a block on average.  All members of a group that is not divided are in one unit.
    """
    sizes = rows.groupBy(*group).agg(F.sum(weight).alias("_size"))
    name = F.xxhash64(*group)
    blocks = F.ceil(F.col("_size") / F.lit(capacity)).cast("int")
    sizes = sizes.select(*group, F.greatest(blocks, F.lit(1)).alias("_blocks"), "_size")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    shared = max(1, -(-int(total) // capacity))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("_blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("_blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("block_a"), F.greatest("block", other).alias("block_b")),
    )
    return (
        rows.join(sizes, list(group))
        .withColumn("block", own)
        .withColumn("_pair", F.explode(pairs))
        .withColumn("unit", F.when(F.col("_blocks") > 1, name).otherwise(F.pmod(name, F.lit(shared))))
        .select(*rows.columns, "unit", "block", "_pair.*")
    )


def component_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from each node over undirected edges: columns ``node`` and ``component``.

    Each round gives every node the smallest label among its neighbours and itself, then
    follows labels to their own labels, so long chains shrink quickly.
    Rounds are written to the shared checkpoint folder, which survives lost executors.
    """
    spark = edges.sparkSession

    def written(frame: DataFrame) -> DataFrame:
        path = new_dir(spark, "components")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    links = written(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where(F.col(a) != F.col(b)).distinct())
    # Nodes with one label become one node, until no link is left between different labels.
    tree = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        parents = written(
            both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("parent"))
        )
        up = parents.select(F.col("u").alias("parent"), F.col("parent").alias("grand"))
        jumped = written(parents.join(up, "parent").select("u", F.col("grand").alias("parent")))
        if tree is None:
            tree = jumped.select(F.col("u").alias("node"), F.col("parent").alias("component"))
        else:
            moved = jumped.select(F.col("u").alias("component"), F.col("parent").alias("_to"))
            tree = tree.join(moved, "component", "left").select(
                "node", F.coalesce("_to", "component").alias("component")
            )
        tree = written(tree)
        at = jumped.select(F.col("u"), F.col("parent").alias("pu"))
        links = written(
            links.join(at, "u")
            .join(at.select(F.col("u").alias("v"), F.col("pu").alias("pv")), "v")
            .where(F.col("pu") != F.col("pv"))
            .select(F.least("pu", "pv").alias("u"), F.greatest("pu", "pv").alias("v"))
            .distinct()
        )
    if tree is None:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return tree


def linked_in_unit(members: pd.DataFrame, links: Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Links of each row with the rest of its group, and a row it is tied to (``same`` and ``peer``).

    ``links(group, left, right)`` says which rows of ``left`` link with which of ``right``.
    One peer a row is enough to keep everything together that links hold together.
    """
    out = []
    for _, group in members.groupby("group", sort=False):
        group = group.reset_index(drop=True)
        within = group["block_a"].iloc[0] == group["block_b"].iloc[0]
        first = (group["block"] == group["block_a"]).to_numpy()
        left = np.flatnonzero(first)
        right = left if within else np.flatnonzero(~first)
        if len(left) == 0 or len(right) == 0 or len(group) < 2:
            continue
        linked = links(group, left, right)
        if within:
            np.fill_diagonal(linked, False)
        some_left, some_right = linked.any(axis=1), linked.any(axis=0)
        if not some_left.any():
            continue
        linked, left, right = linked[some_left][:, some_right], left[some_left], right[some_right]
        copies = group["copies"].to_numpy()
        count = np.zeros(len(group), np.int64)
        count[left] += linked @ copies[right]
        if not within:
            count[right] += linked.T @ copies[left]
        label = np.arange(len(group))
        while True:  # the smallest label in reach, by steps over the links
            before = label.copy()
            far = len(group)
            label[left] = np.minimum(label[left], np.where(linked, label[right], far).min(axis=1))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], far).min(axis=0))
            label = label[label]
            if (label == before).all():
                break
        some = count > 0
        same = group["same"].to_numpy()
        out.append(pd.DataFrame({"same": same[some], "links": count[some], "peer": same[label[some]]}))
    return pd.concat(out) if out else pd.DataFrame({"same": [], "links": [], "peer": []})


def spread_to_rows(rows: DataFrame, found: DataFrame) -> DataFrame:
    """From links between classes (same, links, peer) to ``n_links`` and ``component_id`` of every row (key, same)."""
    components = component_labels(found, "same", "peer").withColumnsRenamed({"node": "same", "component": "top"})
    links = found.groupBy("same").agg(F.sum("links").alias("links"))
    classes = (
        rows.groupBy("same")
        .agg(F.min("key").alias("low"), F.count("*").alias("copies"))
        .join(links, "same", "left")
        .join(components, "same", "left")
        .withColumn("top", F.coalesce("top", "same"))
    )
    lowest = classes.groupBy("top").agg(F.min("low").alias("component_id"))
    classes = classes.join(lowest, "top").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.join(classes, "same").select("key", "n_links", "component_id")
