"""Data-quality reports over the landing feeds (all rows, exact repeats included)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline import schemas
from tierline.functions.measures import digit_pattern, first_number
from tierline.functions.quality import DETAILS_COLUMN, STATUS_COLUMN, is_missing
from tierline.functions.time import hours_between, utc_date
from tierline.operators.quality import flag_missing
from tierline.sources.feeds import read_feeds
from tierline.plans import reference_sql as _r

TEXT_FIELDS = ("name", "type", "brand", "mileage", "cc", "power", "rating", "price")
MEASURE_FIELDS = ("mileage", "cc", "power", "rating")
LATE_AFTER_HOURS = 48.0
# Unicode White_Space (no-break spaces included); a text of only these is blank.
BLANK_PATTERN = r"^\p{IsWhite_Space}+$"


def _unpivot_row(df: DataFrame, ids: list[str], fields: list[str], stats: list[str]) -> DataFrame:
    """Turn columns ``<field>__<stat>`` into one row per field with one column per stat."""
    parts = [
        df.select(*ids, F.lit(f).alias("field"), *[F.col(f"{f}__{s}").alias(s) for s in stats]) for f in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and text field: nulls, empty strings, blanks (white space only) and present values.

    One pass with one aggregate row per feed; the per-field rows are made from
    that tiny result, so the input is never multiplied.
    """
    rows = read_feeds(spark, data_dir, list(TEXT_FIELDS))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in TEXT_FIELDS:
        c = F.col(f)
        aggs += [
            F.count_if(c.isNull()).alias(f"{f}__nulls"),
            F.count_if(c == "").alias(f"{f}__empties"),
            F.count_if((c != "") & c.rlike(BLANK_PATTERN)).alias(f"{f}__blanks"),
        ]
    per_feed = rows.groupBy("feed").agg(*aggs)
    long = _unpivot_row(per_feed, ["feed", "rows"], list(TEXT_FIELDS), ["nulls", "empties", "blanks"])
    return long.withColumn("present", F.col("rows") - F.col("nulls") - F.col("empties") - F.col("blanks")).select(
        "feed", "field", "rows", "nulls", "empties", "blanks", "present"
    )


def _measure_texts(spark: SparkSession, data_dir: str, car_rating: bool = True) -> DataFrame:
    """(feed, measure, text, rows): distinct measure texts with their row counts.

    Without ``car_rating`` the car feed's rating (not a parsed measure of cars) is left out.
    """
    rows = read_feeds(spark, data_dir, list(MEASURE_FIELDS))
    if not car_rating:
        rows = rows.withColumn("rating", F.when(F.col("feed") == "bike", F.col("rating")))
    stacked = rows.select(
        "feed",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("text")) for m in MEASURE_FIELDS])
        ).alias("m"),
    ).select("feed", "m.measure", "m.text")
    if not car_rating:
        stacked = stacked.where((F.col("feed") == "bike") | (F.col("measure") != "rating"))
    return stacked.groupBy("feed", "measure", "text").agg(F.count(F.lit(1)).alias("rows"))


def measure_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and measure, the shapes of the texts (digit runs masked as '#') with row counts.

    Texts are first reduced to distinct values (a partial aggregate), so the
    regex runs once per distinct text.
    """
    texts = _measure_texts(spark, data_dir)
    return (
        texts.withColumn("pattern", digit_pattern("text"))
        .groupBy("feed", "measure", "pattern")
        .agg(F.sum("rows").alias("rows"))
    )


def unparseable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure texts (neither null nor '') without a number: mileage, cc, power, and bike ratings."""
    texts = _measure_texts(spark, data_dir, car_rating=False)
    present = F.col("text").isNotNull() & (F.col("text") != "")
    return texts.where(present & first_number("text").isNull()).select("feed", "measure", "text", "rows")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows per feed, verdict and list of missing required fields."""
    rows = flag_missing(read_feeds(spark, data_dir, list(schemas.REQUIRED_FIELDS)), schemas.REQUIRED_FIELDS)
    return rows.groupBy("feed", DETAILS_COLUMN, STATUS_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def clock_anomalies(spark: SparkSession, data_dir: str, max_age_days: int = 366) -> DataFrame:
    """Records whose scrape time is missing, after arrival, or more than ``max_age_days`` before arrival."""
    rows = read_feeds(spark, data_dir, ["record_id", "scraped_at", "ingested_at"])
    scraped, ingested = F.col("scraped_at"), F.col("ingested_at")
    anomaly = (
        F.when(scraped.isNull(), F.lit("missing"))
        .when(scraped > ingested, F.lit("after_arrival"))
        .when(hours_between(ingested, scraped) > F.lit(max_age_days * 24.0), F.lit("too_old"))
    )
    flagged = rows.withColumn("anomaly", anomaly).where(F.col("anomaly").isNotNull())
    # Rows sharing a record_id are copies; keep one per record.
    return flagged.dropDuplicates(["feed", "record_id"]).select(
        "feed", "record_id", "anomaly", "scraped_at", "ingested_at"
    )


def _late(scraped: str = "scraped_at", ingested: str = "ingested_at"):
    return F.col(scraped).isNotNull() & (hours_between(ingested, scraped) > F.lit(LATE_AFTER_HOURS))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC arrival day: all rows and rows landing more than 48 hours after their scrape."""
    rows = read_feeds(spark, data_dir, ["scraped_at", "ingested_at"])
    return rows.groupBy("feed", utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_late()).alias("late_rows")
    )


def daily_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and UTC arrival day: rows, distinct records, distinct names, invalid rows."""
    rows = read_feeds(spark, data_dir, ["record_id", "name", "type", "ingested_at"])
    invalid = is_missing("type") | is_missing("name")
    return rows.groupBy("feed", utc_date("ingested_at").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("record_id").alias("records"),
        F.count_distinct("name").alias("names"),
        F.count_if(invalid).alias("invalid_rows"),
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row; only rows that are equal in every column, nulls included, share it."""
    exact = [F.unix_micros(f.name).alias(f.name) if f.dataType == T.TimestampType() else F.col(f.name) for f in df.schema]
    return F.unhex(F.sha2(F.to_json(F.struct(*exact), {"ignoreNullFields": "false"}), 256))


def exact_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered two or more times, and whether all copies are equal in every column.

    Rows are compared by a digest of all their columns, so only ids and digests cross
    the network, and equal copies are counted before they do.
    """
    from tierline.sources.feeds import read_feed

    parts = []
    for feed in ("car", "bike"):
        df = read_feed(spark, data_dir, feed)
        rows = df.select("record_id", row_digest(df).alias("_digest"))
        per_record = rows.groupBy("record_id").agg(
            F.count(F.lit(1)).alias("copies"), (F.count_distinct("_digest") == 1).alias("identical")
        )
        parts.append(per_record.where(F.col("copies") >= 2).select(F.lit(feed).alias("feed"), "record_id", "copies", "identical"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the reports return.


VALIDATION_SUMMARY_SQL = f"""
SELECT feed, d AS _validation_details, CASE WHEN d = '' THEN 'VALID' ELSE 'INVALID' END AS _validation_status,
       count(*) AS rows
FROM (SELECT feed, {_r.MISSING_DETAILS} AS d FROM {_r.feeds('name, type')})
GROUP BY ALL
"""

MISSING_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT feed, '{f}' AS field, count(*) AS rows,
       count(*) FILTER (WHERE {f} IS NULL) AS nulls,
       count(*) FILTER (WHERE {f} = '') AS empties,
       count(*) FILTER (WHERE {f} <> '' AND regexp_full_match({f}, '{_r.WHITE_SPACE_CLASS}+')) AS blanks,
       count(*) FILTER (WHERE {f} <> '' AND NOT regexp_full_match({f}, '{_r.WHITE_SPACE_CLASS}+')) AS present
    FROM {_r.feeds(', '.join(TEXT_FIELDS))} GROUP BY feed"""
    for f in TEXT_FIELDS
)

_MEASURE_TEXTS = " UNION ALL ".join(
    f"SELECT feed, '{m}' AS measure, {m} AS text FROM {_r.feeds(m)}" for m in MEASURE_FIELDS
)

MEASURE_PATTERN_PROFILE_SQL = f"""
SELECT feed, measure, regexp_replace(text, '[0-9]+', '#', 'g') AS pattern, count(*) AS rows
FROM ({_MEASURE_TEXTS}) GROUP BY ALL
"""

UNPARSEABLE_MEASURES_SQL = f"""
SELECT feed, measure, text, count(*) AS rows
FROM ({_MEASURE_TEXTS})
WHERE text IS NOT NULL AND text <> '' AND {_r.first_number('text')} IS NULL
  AND (feed = 'bike' OR measure <> 'rating')
GROUP BY ALL
"""

CLOCK_ANOMALIES_SQL = f"""
SELECT DISTINCT feed, record_id,
  CASE WHEN scraped_at IS NULL THEN 'missing'
       WHEN scraped_at > ingested_at THEN 'after_arrival'
       ELSE 'too_old' END AS anomaly,
  scraped_at, ingested_at
FROM {_r.feeds('record_id, scraped_at, ingested_at')}
WHERE scraped_at IS NULL OR scraped_at > ingested_at
   OR {_r.micros('ingested_at')} - {_r.micros('scraped_at')} > 366 * 86400000000
"""

LATE_ARRIVALS_SQL = f"""
SELECT feed, {_r.utc_date('ingested_at')} AS ingest_date, count(*) AS rows,
       count(*) FILTER (WHERE scraped_at IS NOT NULL
                        AND {_r.micros('ingested_at')} - {_r.micros('scraped_at')} > 48 * 3600000000) AS late_rows
FROM {_r.feeds('scraped_at, ingested_at')} GROUP BY ALL
"""

DAILY_INGEST_COUNTS_SQL = f"""
SELECT feed, {_r.utc_date('ingested_at')} AS ingest_date, count(*) AS rows,
       count(DISTINCT record_id) AS records, count(DISTINCT name) AS names,
       count(*) FILTER (WHERE coalesce(type, '') = '' OR coalesce(name, '') = '') AS invalid_rows
FROM {_r.feeds('record_id, name, type, ingested_at')} GROUP BY ALL
"""

_ROW_TEXT = {
    feed: f"CAST(row({', '.join(cols)}) AS VARCHAR)"
    for feed, cols in (
        ("car", [f.name for f in schemas.CAR_FEED.fields]),
        ("bike", [f.name for f in schemas.BIKE_FEED.fields]),
    )
}

EXACT_REDELIVERIES_SQL = f"""
SELECT 'car' AS feed, record_id, count(*) AS copies, count(DISTINCT {_ROW_TEXT['car']}) = 1 AS identical
FROM car_feed GROUP BY record_id HAVING count(*) >= 2
UNION ALL
SELECT 'bike' AS feed, record_id, count(*) AS copies, count(DISTINCT {_ROW_TEXT['bike']}) = 1 AS identical
FROM bike_feed GROUP BY record_id HAVING count(*) >= 2
"""

REFERENCE_SQL = {
    "validation_summary": VALIDATION_SUMMARY_SQL,
    "missing_field_profile": MISSING_FIELD_PROFILE_SQL,
    "measure_pattern_profile": MEASURE_PATTERN_PROFILE_SQL,
    "unparseable_measures": UNPARSEABLE_MEASURES_SQL,
    "clock_anomalies": CLOCK_ANOMALIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "daily_ingest_counts": DAILY_INGEST_COUNTS_SQL,
    "exact_redeliveries": EXACT_REDELIVERIES_SQL,
}
