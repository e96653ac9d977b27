"""Standard measures and consolidated vehicles against plain Python."""

from __future__ import annotations

import os
import statistics
import unicodedata

import pytest
from tierline.functions.units import ENGINE_UNITS, MILEAGE_UNITS, POWER_UNITS, price_value, standard_measure


def plain_number(text, i):
    """Value of the number that starts at ``i``, and where it ends; reads character by character."""
    def digits(j):
        while j < len(text) and unicodedata.category(text[j]) == "Nd":
            j += 1
        return j

    def value(a, b):
        return "".join(str(unicodedata.digit(c)) for c in text[a:b])

    end = digits(i)
    number = value(i, end)
    while text[end : end + 1] == "," and digits(end + 1) == end + 4:
        number += value(end + 1, end + 4)
        end += 4
    if text[end : end + 1] in (".", ",") and digits(end + 1) > end + 1:
        number += "." + value(end + 1, digits(end + 1))
        end = digits(end + 1)
    if text[end : end + 1] in ("e", "E"):
        sign = end + 1 + (text[end + 1 : end + 2] in ("+", "-"))
        if digits(sign) > sign:
            number += "e" + text[end + 1 : sign] + value(sign, digits(sign))
            end = digits(sign)
    return float(number), end


def plain_measure(text, units):
    if text is None:
        return None
    starts = [i for i in range(len(text)) if unicodedata.category(text[i]) == "Nd"]
    i, alone = 0, None
    while starts := [s for s in starts if s >= i]:
        first = starts[0]
        number, i = plain_number(text, first)
        if text[i : i + 1] == "-" and i + 1 in starts:
            _, i = plain_number(text, i + 1)
        if not text[:first].strip() and not text[i:].strip():
            alone = number
        rest = text[i:].lstrip().lower()
        for unit, factor in units.items():
            if rest.startswith(unit) and not rest[len(unit) : len(unit) + 1].isalpha():
                return number * factor
    return alone


CASES = [
    (ENGINE_UNITS, "2,499 cc", 2499), (ENGINE_UNITS, "2.5 L", 2500), (ENGINE_UNITS, "V4 2499 cc", 2499),
    (ENGINE_UNITS, "199 cc, 49 cc x 4", 199), (ENGINE_UNITS, "１,１９７CC", 1197), (ENGINE_UNITS, "1,234,567.5 cc", 1234567.5),
    (ENGINE_UNITS, "1,2345 cc", 1.2345), (ENGINE_UNITS, "2.5 litres", None), (ENGINE_UNITS, "", None), (ENGINE_UNITS, None, None),
    (MILEAGE_UNITS, "26,9 kmpl", 26.9), (MILEAGE_UNITS, "17-22 kmpl", 17), (MILEAGE_UNITS, "18.5 km/kg", None),
    (MILEAGE_UNITS, " 17.2-22 ", 17.2), (MILEAGE_UNITS, "٢٥ km/L", 25), (MILEAGE_UNITS, "40 MPG", 17.00576),
    (MILEAGE_UNITS, "N/A", None), (MILEAGE_UNITS, "approx. 9.9 kmpl", 9.9), (MILEAGE_UNITS, "18.5 kmplx", None),
    (POWER_UNITS, "88.5bhp@6000rpm", 88.5), (POWER_UNITS, "88.5e0 bhp", 88.5), (POWER_UNITS, "66 kW", 88.507452),
    (POWER_UNITS, "5e-1hp", 0.5), (POWER_UNITS, "6000rpm 90 PS", 88.7688), (POWER_UNITS, "-", None),
]


def test_measure_texts(spark):
    for units in (MILEAGE_UNITS, ENGINE_UNITS, POWER_UNITS):
        cases = [(text, want) for u, text, want in CASES if u is units]
        rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
        got = [r.v for r in rows.select("i", standard_measure("t", units).alias("v")).orderBy("i").collect()]
        assert got == pytest.approx([want for _, want in cases])
        assert [plain_measure(t, units) for t, _ in cases] == pytest.approx([want for _, want in cases])


def test_prices(spark):
    cases = {"USD 23,450": 23450, "$21.9k": 21900, "6400": 6400, "Price on request": None, "9 k": 9, "": None, "٥K": 5000}
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    assert {r.t: r.v for r in rows.select("t", price_value("t").alias("v")).collect()} == pytest.approx(cases)
