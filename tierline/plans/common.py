"""Shared building blocks of the report queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.measures import first_number
from tierline.operators.latest import latest_per_key
from tierline.sources.feeds import read_feed, read_feeds

VEHICLE_MEASURES = ("mileage", "cc", "power")


def vehicles(spark: SparkSession, data_dir: str, extra: Sequence[str] = (), feeds: Sequence[str] = ("car", "bike")) -> DataFrame:
    """Latest record per feed and exact non-null name, measures parsed.

    The latest row has the greatest ``ingested_at``, then the greatest
    ``record_id``.  Columns: feed, name, record_id, type, ingested_at, then
    mileage, cc and power as 32-bit floats, then ``extra`` columns of that row.
    Reduced with a partial aggregate (see :mod:`tierline.operators.latest`), and
    measures are parsed after the reduction, once per vehicle.
    """
    values = ["record_id", "type", "ingested_at", *VEHICLE_MEASURES, *extra]
    columns = ["name", *values]
    if tuple(feeds) == ("car", "bike"):
        rows = read_feeds(spark, data_dir, columns)
    else:
        parts = [read_feed(spark, data_dir, f).select(F.lit(f).alias("feed"), *columns) for f in feeds]
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
    latest = latest_per_key(rows.where(F.col("name").isNotNull()), ["feed", "name"], ["ingested_at", "record_id"], values)
    return latest.withColumns({m: first_number(m) for m in VEHICLE_MEASURES})
