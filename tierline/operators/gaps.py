"""Consecutive gaps within groups, split so that no task holds a whole hot group.

The longest gap between consecutive time points of a group is the largest of

* the gaps inside each (group, day) slice, computed with a window per slice, and
* the gaps across slice boundaries: the first point of a slice minus the last
  point of the previous non-empty slice, computed over one summary row per slice.

A group holding a third of all rows is thus spread over as many tasks as it
has days, and the second window only sees one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_MICROS = 86_400_000_000  # one day


def consecutive_gaps(df: DataFrame, keys: Sequence[str], ts: str, slice_micros: int = SLICE_MICROS) -> DataFrame:
    """Per group: ``points`` (distinct non-null times) and ``max_gap_micros`` (null below two points)."""
    keys = list(keys)
    points = (
        df.select(*keys, F.unix_micros(F.col(ts)).alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
        .withColumn("_slice", F.floor(F.col("_t") / F.lit(slice_micros)))
    )
    inner_w = Window.partitionBy(*keys, "_slice").orderBy("_t")
    slices = (
        points.withColumn("_gap", F.col("_t") - F.lag("_t").over(inner_w))
        .groupBy(*keys, "_slice")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("_t").alias("_first"),
            F.max("_t").alias("_last"),
            F.max("_gap").alias("_inner_gap"),
        )
    )
    outer_w = Window.partitionBy(*keys).orderBy("_slice")
    slices = slices.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(outer_w))
    return slices.groupBy(*keys).agg(
        F.sum("_n").alias("points"),
        F.greatest(F.max("_inner_gap"), F.max("_cross_gap")).alias("max_gap_micros"),
    )
