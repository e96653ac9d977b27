"""Exact nearest neighbours from other groups, without comparing all pairs.

Points are dealt into boxes of about ``BOX_POINTS`` places, cut at quantiles of one measure
after the other, so dense regions have small boxes and sparse ones large boxes.  A point's
k-th neighbour in its own box bounds how far it has to look.  It then visits just the boxes
within that reach, mostly one to three, and the best of what they hold are its neighbours.

Points of one group at one place have the same neighbours and are asked about once.  As
neighbours, k of them are enough.  So a place that many points share costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.workspace import new_dir

BOX_POINTS = 2048
#: Most pieces that one measure is cut into within a box of the measure before.
PIECES = 64
#: Distances that a task holds at a time.
DISTANCES = 1 << 21


def with_boxes(places: DataFrame, block: Sequence[str], measures: Sequence[str], box_points: int = BOX_POINTS) -> DataFrame:
    """Add ``_box``, the number of a place's box in its block."""
    places = places.withColumn("_box", F.lit(0).cast("long"))
    grid = [i / PIECES for i in range(1, PIECES)]
    for done, measure in enumerate(measures):
        box = [*block, "_box"]
        pieces = F.ceil(F.pow(F.count("*") / box_points, F.lit(1 / (len(measures) - done))))
        cuts = places.groupBy(*box).agg(
            F.least(pieces, F.lit(PIECES)).cast("int").alias("_pieces"), F.percentile_approx(measure, grid).alias("_grid")
        )
        at = F.expr(f"filter(_grid, (q, i) -> (i + 1) * _pieces div {PIECES} > i * _pieces div {PIECES})")
        cuts = cuts.select(*box, at.alias("_cuts"))
        below = F.size(F.filter("_cuts", lambda cut: cut < F.col(measure)))
        places = places.join(F.broadcast(cuts), box).withColumn("_box", F.col("_box") * PIECES + below).drop("_cuts")
    return places


def _codes(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The same number for equal values, in all columns."""
    chunks = [chunk for column in columns for chunk in column.cast(columns[0].type).chunks]
    codes = pa.chunked_array(chunks, columns[0].type).combine_chunks().dictionary_encode().indices.to_numpy()
    return np.split(codes, np.cumsum([len(c) for c in columns])[:-1])


def _places(table: pa.Table, measures: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[m].to_numpy() for m in measures])


def _compare(asked: np.ndarray, own: np.ndarray, there: np.ndarray, groups: np.ndarray, k: int):
    """For some asked places at a time: their slice, squared distances to all of other groups, and the ``k``-th of them."""
    step = max(1, DISTANCES // len(there))
    for start in range(0, len(asked), step):
        part = slice(start, start + step)
        squares = sum((asked[part, i, None] - there[None, :, i]) ** 2 for i in range(there.shape[1]))
        squares[own[part, None] == groups[None, :]] = np.inf
        enough = len(there) >= k
        yield part, squares, np.partition(squares, k - 1, axis=1)[:, k - 1] if enough else np.full(len(squares), np.inf)


def nearest_of_other_groups(
    points: DataFrame,
    block: Sequence[str],
    key: str,
    group: str,
    measures: Sequence[str],
    k: int = 5,
    box_points: int = BOX_POINTS,
) -> DataFrame:
    """The ``k`` nearest points of other groups in the same block: ``block``, ``key``, ``rank``, ``neighbour``, ``distance``.

    ``key`` is unique in a block, and no column is null.  A point gets fewer rows only if
    its block has fewer points of other groups.  Distances are exact; of equally near points
    those with the smallest keys count.  The outlines of the boxes, one row for each, pass
    through the Spark driver.
    """
    spark = points.sparkSession

    def written(frame: DataFrame, purpose: str) -> DataFrame:
        path = new_dir(spark, f"nearest-{purpose}")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    block, measures = list(block), list(measures)
    place = [*block, group, *measures]
    points = written(points.select(key, *place).withColumns({m: F.col(m).cast("double") for m in measures}), "points")
    few = points.withColumn("_n", F.row_number().over(Window.partitionBy(*place).orderBy(key))).where(F.col("_n") <= k)
    places = written(few.groupBy(*place).agg(F.collect_list(key).alias("_keys")), "places")
    places = written(with_boxes(places, block, measures, box_points), "boxes")

    box = [*block, "_box"]
    of_group = places.groupBy(*box, group).agg(
        F.sum(F.size("_keys")).alias("n"),
        *[F.min(m).alias(f"low{i}") for i, m in enumerate(measures)],
        *[F.max(m).alias(f"high{i}") for i, m in enumerate(measures)],
    )
    ends = [f"{end}{i}" for end in ("low", "high") for i in range(len(measures))]
    outlines = of_group.groupBy(*box).agg(
        F.sum("n").alias("n"),
        F.max("n").alias("most"),
        F.max_by(group, "n").alias("of"),
        *[(F.min if e.startswith("low") else F.max)(e).alias(e) for e in ends],
    )
    outlines = outlines.toArrow()
    rows_of: dict[tuple, list[int]] = {}
    for i, name in enumerate(zip(*[outlines[b].to_pylist() for b in block], strict=True)):
        rows_of.setdefault(name, []).append(i)

    def visits(name: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Every place of a box with each box that it has to visit."""
        boxes = outlines.take(rows_of[tuple(v.as_py() for v in name[:-1])])
        n, most = boxes["n"].to_numpy(), boxes["most"].to_numpy()
        low, high = (np.column_stack([boxes[f"{e}{i}"].to_numpy() for i in range(len(measures))]) for e in ("low", "high"))
        asked = _places(table, measures)
        own, largest = _codes(table[group], boxes["of"])
        rows, targets, reaches = [], [], []
        for part, _, last_square in _compare(asked, own, asked, own, k):
            reach = np.sqrt(last_square)
            for start in range(0, len(reach), 256):
                some = slice(start, start + 256)
                at, mine = asked[part][some, None], own[part][some, None] == largest
                others = np.where(mine, n - most, most)  # at least so many points of other groups
                far = np.sqrt((np.maximum(np.abs(at - low), np.abs(at - high)) ** 2).sum(axis=2))
                order = np.argsort(far, axis=1)
                enough = np.take_along_axis(others, order, axis=1).cumsum(axis=1) >= k
                last = np.take_along_axis(far, np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1), axis=1)[:, 0]
                bound = np.minimum(reach[some], np.where(enough.any(axis=1), last, np.inf)) * (1 + 1e-9)
                near = np.sqrt((np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=2))
                row, target = np.nonzero((near <= bound[:, None]) & ~(mine & (n == most)))
                rows.append(row + part.start + start)
                targets.append(target)
                reaches.append(bound[row])
        found = table.select(place).take(np.concatenate(rows))
        to = boxes["_box"].take(np.concatenate(targets))
        return found.append_column("_box", to).append_column("_reach", pa.array(np.concatenate(reaches)))

    def meet(asking: pa.Table, there: pa.Table) -> pa.Table:
        """The nearest places of one box for all that visit it."""
        rows, found, distances = [np.empty(0, "int64")], [np.empty(0, "int64")], [np.empty(0)]
        if len(asking) and len(there):
            own, groups = _codes(asking[group], there[group])
            reach = asking["_reach"].to_numpy()
            for part, squares, last in _compare(_places(asking, measures), own, _places(there, measures), groups, k):
                near = squares <= np.minimum(last, reach[part] ** 2)[:, None]  # equal distances at the end included
                row, column = np.nonzero(near & np.isfinite(squares))
                rows.append(row + part.start)
                found.append(column)
                distances.append(np.sqrt(squares[row, column]))
        answers = asking.select(place).take(np.concatenate(rows))
        answers = answers.append_column("distance", pa.array(np.concatenate(distances)))
        return answers.append_column("_keys", there["_keys"].take(np.concatenate(found)))

    kinds = {f.name: f.dataType.simpleString() for f in places.schema}
    columns = ", ".join(f"`{c}` {kinds[c]}" for c in place)
    asking = places.groupBy(*box).applyInArrow(visits, f"{columns}, _box long, _reach double")
    met = asking.groupBy(*box).cogroup(places.groupBy(*box)).applyInArrow(meet, f"{columns}, distance double, _keys {kinds['_keys']}")
    each = met.select(*place, "distance", F.explode("_keys").alias("neighbour"))
    best = each.groupBy(*place).agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))), 1, k).alias("found"))
    ranked = points.join(best, place).select(*block, key, F.posexplode("found").alias("_at", "f"))
    return ranked.select(*block, key, (F.col("_at") + 1).alias("rank"), "f.neighbour", "f.distance")
