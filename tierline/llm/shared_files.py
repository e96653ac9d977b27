"""Arrays that tasks write to the shared folder and other tasks map into memory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.workspace import new_dir


def new_shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared base, as a full URI that workers can resolve without Spark."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_dir(spark, purpose))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    return fs.FileSystem.from_uri(uri)


def write_array(uri: str, array: np.ndarray) -> None:
    """Write an array's bytes; a file appears whole or not at all, so repeated tasks do no harm."""
    store, path = _resolve(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(partial) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    store.move(partial, path)


def map_array(uri: str, dtype: np.dtype) -> np.ndarray:
    """Map an array of ``write_array``; one from a remote store is first copied to an unnamed local file."""
    store, path = _resolve(uri)
    info = store.get_file_info(path)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(uri)
    if info.size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryFile() as local, store.open_input_stream(path) as remote:
        while block := remote.read(1 << 24):
            local.write(block)
        local.flush()
        return np.memmap(local, dtype, "r")


def range_starts(parts: int) -> np.ndarray:
    """First key of each of ``parts`` equal ranges of 64-bit keys; bounds fall between high halves."""
    return np.array([-(-(p << 32) // parts) << 32 for p in range(parts)], np.uint64)


def range_of(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Number of the range of ``range_starts`` that each key lies in."""
    return np.searchsorted(starts, keys, side="right") - 1


def write_sorted(rows: DataFrame, folder: str, parts: int, keys: str, values: str, dtype: type) -> None:
    """Write ``rows`` (a distinct 64-bit key, a value) as the arrays of a ``SortedTable``, one task a range of keys."""

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy().view(np.uint64)
            part = range_of(key, range_starts(parts))
            columns = [pa.array(part.astype(np.int32)), batch.column(0), batch.column(1).cast(pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "key", "value"])

    def write(group: pd.DataFrame) -> pd.DataFrame:
        key = group["key"].to_numpy().view(np.uint64)
        order = np.argsort(key)
        write_array(f"{folder}/{keys}-{group['part'].iloc[0]}", key[order])
        write_array(f"{folder}/{values}-{group['part'].iloc[0]}", group["value"].to_numpy().astype(dtype)[order])
        return pd.DataFrame({"rows": [len(group)]})

    ranges = rows.mapInArrow(ranged, "part int, key long, value double").groupBy("part")
    ranges.applyInPandas(write, "rows long").agg(F.sum("rows")).collect()


class SortedTable:
    """A hash table of sorted keys and their values, written range by range and mapped into memory."""

    def __init__(self, folder: str, parts: int, keys: str, values: str, dtype: type, width: int = 1):
        self.folder, self.names, self.dtype, self.width = folder, (keys, values), dtype, width
        self.starts = range_starts(parts)
        self._maps: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _part(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        if part not in self._maps:
            keys, values = (f"{self.folder}/{name}-{part}" for name in self.names)
            try:
                self._maps[part] = map_array(keys, np.uint64), map_array(values, self.dtype).reshape(-1, self.width)
            except FileNotFoundError:  # no key fell into this range
                self._maps[part] = np.zeros(0, np.uint64), np.zeros((0, self.width), self.dtype)
        return self._maps[part]

    def find(self, keys: np.ndarray, ranged_by: np.ndarray | None = None) -> np.ndarray:
        """One row of values for each key, zeros for unknown keys.

        ``ranged_by`` are other keys that decided the ranges when the table was written.
        """
        if ranged_by is None:
            order = np.argsort(keys)
            bounds = [*np.searchsorted(keys[order], self.starts).tolist(), len(keys)]
        else:
            part = range_of(ranged_by, self.starts)
            order = np.lexsort((keys, part))
            bounds = np.searchsorted(part[order], np.arange(len(self.starts) + 1)).tolist()
        keys = keys[order]
        found = np.zeros((len(keys), self.width), self.dtype)
        for part, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if b > a:
                known, values = self._part(part)
                if len(known):
                    at = np.minimum(np.searchsorted(known, keys[a:b]), len(known) - 1)
                    hit = known[at] == keys[a:b]
                    found[a:b][hit] = values[at[hit]]
        out = np.empty_like(found)
        out[order] = found
        return out
