"""As-of join: each row beside the state that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(changes: DataFrame, keys: Sequence[str], at: str, rank: Sequence[str]) -> DataFrame:
    """The change in force in each period of a key: ``keys``, ``since``, ``until`` (null while open) and ``state``.

    Of the changes up to a moment, the one with the greatest ``rank`` tuple is in force
    (null counts as smallest).  ``state`` is a struct of the ``rank`` columns.  Changes
    without a key or a time are never in force.
    """
    known = changes.dropna(subset=[*keys, at])
    best = known.groupBy(*keys, F.col(at).alias("since")).agg(F.max(F.struct(*rank)).alias("state"))
    order = Window.partitionBy(*keys).orderBy("since")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return best.withColumns({"until": F.lead("since").over(order), "state": F.max("state").over(so_far)})


def join_as_of(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], row_time: str, change_time: str, rank: Sequence[str]
) -> DataFrame:
    """Every row of ``rows`` once, with ``state`` as :func:`periods` has it at ``row_time``; null before the first change.

    Only the periods of a key repeat per row, never rows: a key with a third of all rows
    is divided by adaptive execution, and each part meets the key's few periods.
    """
    known = periods(changes, keys, change_time, rank).select(*[F.col(k).alias(f"_{k}") for k in keys], "since", "until", "state")
    in_force = (F.col(row_time) >= F.col("since")) & (F.col("until").isNull() | (F.col(row_time) < F.col("until")))
    for k in keys:
        in_force &= F.col(k) == F.col(f"_{k}")
    return rows.join(known, in_force, "left").select(*rows.columns, "state")
