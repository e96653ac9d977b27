"""Shared fragments of the DuckDB reference SQL used to test the jobs.

The reference queries run in DuckDB over the input tables registered as views
under their own names (``car_feed``, ``bike_feed``, ...).  They state what a
job must return, independently of how Spark computes it.
"""

from __future__ import annotations


def first_number(expr: str) -> str:
    """First unsigned decimal number of a text as FLOAT (null when none)."""
    return f"TRY_CAST(regexp_extract({expr}, '[0-9]+[.]?[0-9]*') AS FLOAT)"


def utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def micros(expr: str) -> str:
    return f"epoch_us({expr})"


def feeds(columns: str) -> str:
    """Both feeds stacked with a leading feed column."""
    return f"(SELECT 'car' AS feed, {columns} FROM car_feed UNION ALL SELECT 'bike' AS feed, {columns} FROM bike_feed)"


VEHICLES_CTE = f"""
vehicles AS (
  SELECT feed, name, record_id, type, ingested_at,
         {first_number('mileage')} AS mileage, {first_number('cc')} AS cc, {first_number('power')} AS power,
         brand, features
  FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, name ORDER BY ingested_at DESC, record_id DESC) AS rn
    FROM {feeds('name, record_id, type, ingested_at, mileage, cc, power, brand, features')}
    WHERE name IS NOT NULL
  ) WHERE rn = 1
)"""

MISSING_DETAILS = (
    "concat_ws(', ', CASE WHEN coalesce(type, '') = '' THEN 'type_is_missing' END, "
    "CASE WHEN coalesce(name, '') = '' THEN 'name_is_missing' END)"
)

# Unicode White_Space, the characters a blank text consists of.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
