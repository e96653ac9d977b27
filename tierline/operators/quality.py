"""Raw-layer audit columns."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.quality import (
    DETAILS_COLUMN,
    STAMP_COLUMN,
    STATUS_COLUMN,
    validation_details,
    validation_status,
)
from tierline.schemas import REQUIRED_FIELDS


def flag_missing(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Add ``_validation_details`` and ``_validation_status``; rows are labelled, never dropped."""
    return df.withColumns(
        {
            DETAILS_COLUMN: validation_details(required),
        }
    ).withColumn(STATUS_COLUMN, validation_status(DETAILS_COLUMN))


def stamp(df: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Add or overwrite ``_processing_timestamp``: one value for every row of the write.

    Without ``at`` the query's own start time is used (``current_timestamp`` is
    fixed once per query); jobs pass the start of their run.
    """
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(STAMP_COLUMN, value)


def run_start() -> dt.datetime:
    """The current time, UTC, to stamp every write of one run."""
    return dt.datetime.now(dt.timezone.utc)
