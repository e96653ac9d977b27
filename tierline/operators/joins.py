"""Join helpers with an explicit size guard on broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = 100_000
) -> DataFrame:
    """Join, broadcasting ``right`` only when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of ``right``, so it suits
    stored reference tables.  For a side derived by an aggregation, join
    plainly instead: adaptive execution measures the side at runtime and
    broadcasts it when small, without computing it twice.  Beyond the bound
    the join is left to the planner.
    """
    small = right.limit(max_rows + 1).count() <= max_rows
    return left.join(F.broadcast(right) if small else right, list(on), how)
