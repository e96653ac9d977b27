"""Required-field checks for the raw layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "VALID"
INVALID = "INVALID"
DETAILS_COLUMN = "_validation_details"
STATUS_COLUMN = "_validation_status"
STAMP_COLUMN = "_processing_timestamp"


def is_missing(name: str) -> Column:
    """True when a column is null or exactly the empty string.

    The value is compared as stored: a single space or a no-break space counts
    as present.  Casting to string first keeps the comparison valid for
    numeric columns under ANSI mode.
    """
    return F.coalesce(F.col(name).cast("string"), F.lit("")) == F.lit("")


def validation_details(required: Sequence[str]) -> Column:
    """``"<col>_is_missing"`` labels for the missing required columns, in the
    given order, joined by ``", "``; ``""`` (never null) when none is missing."""
    labels = [F.when(is_missing(c), F.lit(f"{c}_is_missing")) for c in required]
    return F.concat_ws(", ", *labels)


def validation_status(details: str | Column = DETAILS_COLUMN) -> Column:
    """``VALID`` when the details are empty, ``INVALID`` otherwise."""
    d = F.col(details) if isinstance(details, str) else details
    return F.when(d == F.lit(""), F.lit(VALID)).otherwise(F.lit(INVALID))
