"""Combining frames: union by column name and keyed upsert (merge)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def union_by_name(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` aligned by column name (case-insensitive), in argument order.

    Columns of the first frame come first, then columns only later frames
    have; a frame's missing columns (and missing struct fields) are null.  When
    one frame holds a column as text and another as a number, both sides are
    cast to text first, so a rating of 4.1 meets ``"4.2/5"`` as ``"4.1"``.
    No shuffle: the frames are simply concatenated.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    kinds: dict[str, set[str]] = {}
    for frame in frames:
        for field in frame.schema.fields:
            kind = "string" if isinstance(field.dataType, T.StringType) else (
                "number" if isinstance(field.dataType, _NUMERIC) else "other"
            )
            kinds.setdefault(field.name.lower(), set()).add(kind)
    to_text = {n for n, k in kinds.items() if {"string", "number"} <= k}

    def prepare(frame: DataFrame) -> DataFrame:
        casts = {
            f.name: F.col(f.name).cast("string")
            for f in frame.schema.fields
            if f.name.lower() in to_text and not isinstance(f.dataType, T.StringType)
        }
        return frame.withColumns(casts) if casts else frame

    prepared = [prepare(f) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), prepared)


def align_to_schema(df: DataFrame, schema: T.StructType, allow_extra: bool = True) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name (case-insensitive), cast to its types.

    Every target column must exist in ``df``; extra columns are dropped when
    ``allow_extra`` and are an error otherwise.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"source lacks target columns {missing}")
    if not allow_extra:
        wanted = {f.name.lower() for f in schema.fields}
        extra = [c for c in df.columns if c.lower() not in wanted]
        if extra:
            raise ValueError(f"source has columns the target lacks: {extra}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


class AmbiguousMerge(Exception):
    """Two or more source rows match the same target row."""


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def duplicate_source_matches(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source keys held by two or more source rows that also match a target row, with their counts."""
    dup = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    for k in keys:
        dup = dup.where(F.col(k).isNotNull())
    return dup.join(target.select(*keys), list(keys), "left_semi")


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`AmbiguousMerge` when two source rows would update one target row."""
    offending = duplicate_source_matches(target, source, keys)
    if not offending.isEmpty():
        sample = [tuple(r) for r in offending.limit(5).collect()]
        raise AmbiguousMerge(f"several source rows match one target row for keys {list(keys)}, e.g. {sample}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """SQL ``MERGE`` of ``source`` into ``target`` on ``keys``, as a DataFrame.

    * Keys compare with ``=``: a null key never matches and its source row is inserted.
    * A matched target row takes every source value, nulls included; duplicate
      target rows are each updated and all remain.
    * Unmatched source rows are inserted; other target rows stay; nothing is deleted.
    * Source columns are matched by name and cast to the target's types;
      extra source columns are ignored.

    One full outer join on the keys (both sides shuffle on the keys unless the
    target is stored bucketed on them).  Rows with a null key cannot match and
    are added beside the join, where many of them would meet in one task.  With
    ``check`` the merge first fails when two source rows match one target row.
    """
    if not keys:
        raise ValueError("upsert needs at least one key column")
    src = align_to_schema(source, target.schema)
    if check:
        check_single_match(target, src, keys)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    t = target.where(keyed).alias("t")
    s = src.where(keyed).withColumn("__from_source", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    take_source = F.col("s.__from_source").isNotNull()
    merged = joined.select(
        *[
            F.when(take_source, F.col(f"s.{f.name}")).otherwise(F.col(f"t.{f.name}")).alias(f.name)
            for f in target.schema.fields
        ]
    )
    return merged.unionByName(target.where(~keyed)).unionByName(src.where(~keyed))
