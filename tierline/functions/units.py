"""Numbers with units in free text, converted to one unit per measure.

A number is a run of decimal digits of any script.  A comma before exactly three digits
groups thousands; any other comma or dot between digits is the decimal mark; an exponent
may follow.  A text's value is its first number, or the start of its first range, that a
known unit follows.  A text that is nothing but a number or a range is in the common unit
already.  Everything else has no value.

Everything runs on the JVM.  :mod:`tierline.functions.measures` keeps the simpler reading
that the trusted layer publishes.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Factors to km per litre, cubic centimetres and brake horsepower; case is ignored.
MILEAGE_UNITS = {"kmpl": 1.0, "km/l": 1.0, "mpg": 0.425144}
ENGINE_UNITS = {"cc": 1.0, "l": 1000.0}
POWER_UNITS = {"bhp": 1.0, "hp": 1.0, "ps": 0.98632, "kw": 1.341022}

# Atomic, so that a number is never cut short to make the rest of a pattern fit.
NUMBER = r"(?>[0-9]+(?:,[0-9]{3}(?![0-9]))*(?:[.,][0-9]+)?(?:[eE][+-]?[0-9]+)?)"
GROUPING_COMMA = r",(?=[0-9]{3}(?![0-9]))"
SPACE = r"[\s\h]*"


@cache
def _digits() -> tuple[str, str]:
    """All decimal digits outside ASCII, and the ASCII digit of each."""
    digits = [c for c in map(chr, range(0x80, 0x110000)) if unicodedata.category(c) == "Nd"]
    return "".join(digits), "".join(str(unicodedata.digit(c)) for c in digits)


def ascii_digits(text: Column) -> Column:
    """The text with decimal digits of any script written as 0-9."""
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, *_digits())).otherwise(text)


def number_value(number: Column) -> Column:
    """The value of a text that ``NUMBER`` matches; null for an empty one."""
    return F.replace(F.regexp_replace(number, GROUPING_COMMA, ""), F.lit(","), F.lit(".")).try_cast("double")


def standard_measure(text: str | Column, units: Mapping[str, float]) -> Column:
    """Value of a measure text in the common unit of ``units`` (lower-case name to factor), as double."""
    text = ascii_digits(F.col(text) if isinstance(text, str) else text)
    names = "|".join(sorted(units, key=len, reverse=True))
    pattern = rf"(?i)({NUMBER})(?:-{NUMBER})?{SPACE}(?:({names})(?!\p{{L}}))?"
    numbers = F.regexp_extract_all(text, F.lit(pattern), 1)
    found = F.regexp_extract_all(text, F.lit(pattern), 2)
    first = F.array_position(F.transform(found, lambda unit: unit != ""), True).cast("int")
    factors = F.create_map(*[F.lit(v) for pair in units.items() for v in pair])
    alone = F.regexp_extract(text, rf"^{SPACE}({NUMBER})(?:-{NUMBER})?{SPACE}$", 1)
    return F.when(first > 0, number_value(F.get(numbers, first - 1)) * F.element_at(factors, F.lower(F.get(found, first - 1)))).otherwise(
        number_value(alone)
    )


def price_value(text: str | Column) -> Column:
    """First number of a price text as double, times 1000 if 'k' follows directly; null without a number."""
    text = ascii_digits(F.col(text) if isinstance(text, str) else text)
    pattern = rf"({NUMBER})([kK]?)"
    value = number_value(F.regexp_extract(text, pattern, 1))
    return F.when(F.regexp_extract(text, pattern, 2) != "", value * 1000).otherwise(value)
