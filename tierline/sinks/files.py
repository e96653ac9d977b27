"""File writer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tierline.sources.files import _option

WRITE_MODES = {"errorifexists", "error", "overwrite", "append", "ignore"}


def write_files(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    mode: str = "errorifexists",
    options: Mapping[str, object] | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as files; returns the path.

    The default mode refuses an existing path (and leaves it untouched);
    ``overwrite`` replaces the folder's data.  Mode and writer options are
    honoured as given.
    """
    mode = mode.lower()
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {sorted(WRITE_MODES)}")
    writer = df.write.format(format).mode(mode)
    if options:
        writer = writer.options(**{k: _option(v) for k, v in options.items()})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
