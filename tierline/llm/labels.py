"""Bounded samples of labelled documents, and the fold that models must not see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most; more change its quality little.
LABELLED_ROWS = 20_000


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the part of the corpus that models must not learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, folds: int, fold: int, rows: int = LABELLED_ROWS
) -> DataFrame:
    """Columns ``text`` and ``label`` of at most ``rows`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the key.  It is small enough to broadcast, so the
    documents are read once and not shuffled.
    """
    chosen = (
        labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
        .where(F.col("_key").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("_key"), folds, fold))
        .orderBy(F.xxhash64("_key"), "_key", "label")
        .limit(rows)
    )
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), "_key").select("text", "label")


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``frame`` has a column of that name."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
