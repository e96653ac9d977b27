"""Latest row per key, as an aggregate rather than a window.

``max_by(struct(values), struct(order))`` is a declarative aggregate, so Spark
computes it partially on each map partition before the shuffle: a key that
holds a third of all rows sends one row per map partition, not all its rows,
and no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row with the greatest ``order`` tuple.

    Output columns: keys, then ``values`` (order columns may be among them).
    Ties on the whole order tuple pick any one of the tied rows, whole.
    """
    picked = F.max_by(F.struct(*values), F.struct(*order)).alias("__latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "__latest.*")
