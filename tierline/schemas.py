"""Declared schemas of the landing feeds and published tables.

Landing reads use these instead of inference: inference is an extra pass over
the input and its result drifts with the data.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


_FEED_HEAD = [
    T.StructField("record_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    *_strings("name", "type", "brand", "mileage", "cc", "power", "rating"),
]
_FEED_TAIL = [
    T.StructField("description", T.StringType()),
    T.StructField("scraped_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
]
_FEATURES = T.StructField("features", T.ArrayType(T.StringType()))


def _dimensions(*fields: str) -> T.StructField:
    return T.StructField("dimensions", T.StructType([T.StructField(f, T.LongType()) for f in fields]))


CAR_FEED = T.StructType(
    _FEED_HEAD
    + [T.StructField("seats", T.LongType())]
    + _strings("fuel_type", "transmission", "price")
    + [_FEATURES, _dimensions("length_mm", "width_mm", "height_mm")]
    + _FEED_TAIL
)

BIKE_FEED = T.StructType(
    _FEED_HEAD
    + _strings("kerb_weight", "top_speed", "fuel_type", "price")
    + [_FEATURES, _dimensions("length_mm", "width_mm", "seat_height_mm")]
    + _FEED_TAIL
)

# Records of whole-file JSON documents.  Fields that are numbers in some files and text in others are text.
CAR_DOCUMENT = T.StructType(
    _strings("brand", "cc")
    + [_dimensions("height_mm", "length_mm", "width_mm")]
    + _strings("emission_norm")
    + [_FEATURES]
    + _strings("mileage", "name", "power", "seats", "type", "_corrupt_record")
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_CATALOG_VALUES = [
    T.StructField("feed", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
]

VEHICLE_CATALOG = T.StructType(
    _CATALOG_VALUES
    + [T.StructField(m, T.FloatType()) for m in ("mileage", "cc", "power", "rating")]
    + [T.StructField("seats", T.LongType()), T.StructField("updated_at", T.TimestampType())]
)

SPEC_CORRECTIONS = T.StructType(
    [T.StructField("correction_id", T.LongType()), T.StructField("batch_no", T.LongType())]
    + _CATALOG_VALUES
    + [T.StructField(m, T.DoubleType()) for m in ("mileage", "cc", "power", "rating")]
    + [T.StructField("seats", T.LongType()), T.StructField("updated_at", T.TimestampType())]
)

BRANDS = T.StructType(
    [
        T.StructField("brand_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("parent_group", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

CATALOG_COLUMNS = [f.name for f in VEHICLE_CATALOG.fields]

# Measures parsed by the trusted layer, per feed, in the order the jobs parse them.
CAR_MEASURES = ("mileage", "cc", "power")
BIKE_MEASURES = ("rating", "mileage", "cc", "power")
REQUIRED_FIELDS = ("type", "name")
