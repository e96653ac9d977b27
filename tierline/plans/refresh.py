"""Keeps all layers current by passing only the names that changed from one to the next.

A refresh takes the landing rows that arrived since the last one.  It appends them to the
raw tables, renews their names in the trusted tables with the latest record of each, and
then those names in the refined table.  Names without new rows keep theirs, stamp included.

The trusted and refined tables show the latest of the rows brought in for a name, so a
refresh writes the changed names only and reads none of the others.

Every step can be repeated: a period's raw rows lie in a folder of their own, and a
trusted row only gives way to a later record.  So a refresh that stopped is run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.clean import parse_measures
from tierline.operators.latest import latest_per_key
from tierline.operators.quality import run_start
from tierline.plans.layers import MEASURES, build_raw, build_refined
from tierline.sinks.tables import create_empty_table, create_latest_table, read_changes, renew_latest, write_epoch
from tierline.sources.feeds import read_feed
from tierline.sources.files import read_table

CURRENT_TABLES = {
    "raw_car": "raw_vehicles.current_cars",
    "raw_bike": "raw_vehicles.current_bikes",
    "trusted_car": "trusted_vehicles.current_cars",
    "trusted_bike": "trusted_vehicles.current_bikes",
    "refined": "refined_analytics.current_vehicles",
}
LATEST = ["ingested_at", "record_id"]
#: Of equal records the one written first stays, stamp included.
FIRST_LATEST = [*LATEST, "-unix_micros(_processing_timestamp)"]


def _latest(rows: DataFrame) -> DataFrame:
    """The latest record of every exact name; all null names are one."""
    return latest_per_key(rows, ["name"], LATEST, [c for c in rows.columns if c != "name"]).select(*rows.columns)


def _published(trusted: Mapping[str, DataFrame]) -> DataFrame:
    rows = {feed: frame.withColumn("feed", F.lit(feed)) for feed, frame in trusted.items()}
    both = build_refined(rows["bike"], rows["car"])
    return both.select(*[c for c in both.columns if c != "feed"], "feed")


def create_tables(spark: SparkSession, landing: Mapping[str, DataFrame], tables: Mapping[str, str]) -> None:
    """Create (or replace) the five tables, empty, for the landing rows of both feeds."""
    trusted = {}
    for feed, rows in landing.items():
        raw = build_raw(rows.limit(0))
        trusted[feed] = parse_measures(raw, MEASURES[feed])
        create_empty_table(spark, tables[f"raw_{feed}"], raw.schema)
        create_latest_table(spark, tables[f"trusted_{feed}"], trusted[feed].schema, ["name"], FIRST_LATEST)
    create_latest_table(spark, tables["refined"], _published(trusted).schema, ["feed", "name"], FIRST_LATEST)


def refresh(spark: SparkSession, landing: Mapping[str, DataFrame], period: int, tables: Mapping[str, str]) -> None:
    """Bring all layers up to date with the landing rows of one ``period``.

    The number of a period names its rows: the same one again replaces them in the raw
    tables instead of adding to them.
    """
    at = run_start()
    changed = {}
    for feed, rows in landing.items():
        write_epoch(build_raw(rows, at), tables[f"raw_{feed}"], "period", period)
        trusted = tables[f"trusted_{feed}"]
        renew_latest(parse_measures(_latest(build_raw(rows, at)), MEASURES[feed]), trusted, ["name"], LATEST)
        changed[feed] = read_changes(spark, trusted).where(F.col("_processing_timestamp") == F.lit(at).cast("timestamp"))
    renew_latest(_published(changed), tables["refined"], ["feed", "name"], LATEST)


def refresh_changed_vehicles(spark: SparkSession, data_dir: str, start: str = "2025-01") -> DataFrame:
    """Build all layers from what arrived before the month ``start`` (UTC), then refresh them month by month."""
    feeds = {feed: read_feed(spark, data_dir, feed) for feed in ("car", "bike")}
    first = dt.datetime.strptime(start, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    last = max(filter(None, (f.agg(F.max(F.unix_micros("ingested_at"))).first()[0] for f in feeds.values())), default=0)
    create_tables(spark, feeds, CURRENT_TABLES)
    since, until = dt.datetime(1, 1, 1, tzinfo=dt.timezone.utc), first
    while True:
        inside = F.col("ingested_at") < F.lit(until)
        if since.year > 1:
            inside &= F.col("ingested_at") >= F.lit(since)
        refresh(spark, {feed: rows.where(inside) for feed, rows in feeds.items()}, until.year * 12 + until.month, CURRENT_TABLES)
        if until.timestamp() * 1e6 > last:
            return read_table(spark, CURRENT_TABLES["refined"])
        since, until = until, (until + dt.timedelta(days=31)).replace(day=1)
