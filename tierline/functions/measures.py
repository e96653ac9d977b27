"""Number extraction from free-text measures.

A measure such as ``"18.5 kmpl"``, ``"1,197 cc"`` or ``"88.5bhp@6000rpm"`` is
reduced to the first run of ASCII digits, optionally followed by ``.`` and the
digits right after it, read as a 32-bit float.  Signs, exponents, thousands
separators, units and non-ASCII digits are deliberately not understood, so
``"1,197 cc"`` is 1 and ``"V8 450 hp"`` is 8.  This is the published behaviour of
the trusted layer and downstream tables depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First unsigned decimal number: ASCII digits, optional '.', optional digits.
FIRST_NUMBER_PATTERN = r"([0-9]+[.]?[0-9]*)"

# A maximal run of ASCII digits, masked by digit_pattern().
DIGIT_RUN_PATTERN = r"[0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(c: str | Column) -> Column:
    """First unsigned decimal number of a text as FloatType; null when there is none.

    ``regexp_extract`` yields ``""`` when nothing matches, and ``try_cast``
    turns that into null, so the expression behaves the same with ANSI mode on
    or off.
    """
    text = _col(c)
    return F.regexp_extract(text, FIRST_NUMBER_PATTERN, 1).try_cast("float")


def digit_pattern(c: str | Column) -> Column:
    """The shape of a text: every maximal run of ASCII digits replaced by ``#``."""
    return F.regexp_replace(_col(c), DIGIT_RUN_PATTERN, "#")


# A listed price: optional "USD" or "$", digits with optional thousands commas
# and decimals, optional "k" for thousands; anything else has no price.
PRICE_PATTERN = r"^(?:USD\s*|\$)?([0-9][0-9,]*(?:[.][0-9]+)?)\s*([kK]?)$"


def price_usd(c: str | Column) -> Column:
    """A price text in US dollars as double: 'USD 23,450' -> 23450, '$21.9k' -> 21900, '6400' -> 6400.

    Texts of any other shape ('Price on request', '', null) give null.
    """
    text = F.trim(_col(c))
    amount = F.regexp_replace(F.regexp_extract(text, PRICE_PATTERN, 1), ",", "").try_cast("double")
    thousands = F.regexp_extract(text, PRICE_PATTERN, 2) != F.lit("")
    return F.when(thousands, amount * 1000).otherwise(amount)
