"""Column functions on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tierline.functions.measures import digit_pattern, first_number
from tierline.functions.quality import validation_details, validation_status
from tierline.functions.time import utc_date

FIRST_NUMBER_CASES = [
    ("18.5 kmpl", 18.5),
    ("1197 cc", 1197.0),
    ("1,197 cc", 1.0),
    ("17-22 kmpl", 17.0),
    ("-5 C", 5.0),
    (".5 l", 5.0),
    ("12. bhp", 12.0),
    ("1e3", 1.0),
    ("", None),
    (None, None),
    ("4.5/5", 4.5),
    ("88.5bhp@6000rpm", 88.5),
    ("V8 450 hp", 8.0),
    ("V6 2179 cc", 6.0),
    ("18,5", 18.0),
    ("1.2.3", 1.2),
    ("16777217", 16777216.0),
    ("١٢", None),  # Arabic-Indic digits
    ("１２ kmpl", None),  # full-width digits
    ("N/A", None),
    ("8/10", 8.0),
    ("2.2 L", 2.2),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_first_number_edge_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(FIRST_NUMBER_CASES)], "i int, t string")
        got = dict(df.select("i", first_number("t").alias("v")).collect())
        assert df.select(first_number("t")).schema.fields[0].dataType.typeName() == "float"
        for i, (text, expected) in enumerate(FIRST_NUMBER_CASES):
            if expected is None:
                assert got[i] is None, text
            else:
                assert got[i] == pytest.approx(expected, rel=1e-7), text
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_validation_labels(spark):
    rows = [("SUV", "A"), (None, "A"), ("", "A"), ("SUV", None), ("SUV", ""), (None, ""), (" ", " "), (" ", "x")]
    df = spark.createDataFrame(rows, "type string, name string")
    out = df.select(
        validation_details(["type", "name"]).alias("d")
    ).withColumn("s", validation_status("d")).collect()
    assert [tuple(r) for r in out] == [
        ("", "VALID"),
        ("type_is_missing", "INVALID"),
        ("type_is_missing", "INVALID"),
        ("name_is_missing", "INVALID"),
        ("name_is_missing", "INVALID"),
        ("type_is_missing, name_is_missing", "INVALID"),
        ("", "VALID"),
        ("", "VALID"),
    ]


def test_validation_on_numeric_column_under_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    try:
        df = spark.createDataFrame([(1, "a"), (None, "b")], "type long, name string")
        assert [r[0] for r in df.select(validation_details(["type", "name"])).collect()] == ["", "type_is_missing"]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_digit_pattern(spark):
    df = spark.createDataFrame([("18.5 kmpl",), ("1,197 cc",), ("88.5bhp@6000rpm",), ("١٢",), (None,)], "t string")
    assert [r[0] for r in df.select(digit_pattern("t")).collect()] == ["#.# kmpl", "#,# cc", "#.#bhp@#rpm", "١٢", None]


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_price_usd(spark):
    from tierline.functions.measures import price_usd

    cases = [("USD 23,450", 23450.0), ("$21.9k", 21900.0), ("6400", 6400.0), ("USD 860", 860.0), (" $4.3K ", 4300.0),
             ("Price on request", None), ("", None), (None, None), ("USD", None), ("EUR 5,000", None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = dict(df.select("i", price_usd("t")).collect())
    for i, (text, expected) in enumerate(cases):
        assert got[i] == (pytest.approx(expected) if expected is not None else None), text
