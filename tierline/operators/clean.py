"""Trusted-layer cleaning: measure parsing and dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.measures import first_number


def parse_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each named text column with its first number (FloatType), in place.

    Column order and every other column are kept.  One projection, so Catalyst
    folds it into the surrounding stage.
    """
    return df.withColumns({c: first_number(c) for c in columns})


def dedup(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per key.

    Keys compare exactly; all null keys form one group.  Without ``order_by``
    the surviving row is unspecified (``dropDuplicates``: a partial aggregate
    before the shuffle, so a hot key is reduced map-side).  With ``order_by``
    the first row in that order survives; Spark plans the rank filter with a
    map-side group limit, so hot keys are again cut down before the shuffle.
    """
    if order_by is None:
        return df.dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
