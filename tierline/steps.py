"""User-defined steps: a function over named inputs and run parameters, written to a destination.

A step is how the layer jobs are extended without touching the library::

    def enrich(cars, brands, *, run_label):
        return cars.join(brands, "brand").withColumn("run_label", F.lit(run_label))

    run_step(spark, enrich,
             inputs={"cars": "trusted_vehicles.cars", "brands": brands_df},
             destination="refined_analytics.cars_{run_label}",
             params={"run_label": "backfill"})

An input is a table name, a :class:`FileInput`, or a DataFrame supplied by the
caller (which replaces the declared input, e.g. in a backfill or a test).
The destination is filled from the run parameters once per run; a name with a
``/`` is a folder, anything else a table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierline.sinks.files import write_files
from tierline.sinks.tables import write_table
from tierline.sources.files import read_files, read_table


@dataclass(frozen=True)
class FileInput:
    path: str
    format: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)


def resolve_destination(template: str, params: Mapping[str, object]) -> str:
    """Fill ``{placeholders}`` from the run parameters; table names are lower-cased, paths kept."""
    filled = template.format_map(dict(params))
    return filled if "/" in filled else filled.lower()


def _resolve_input(spark: SparkSession, spec) -> DataFrame:
    if isinstance(spec, DataFrame):
        return spec
    if isinstance(spec, FileInput):
        return read_files(spark, spec.path, spec.format, spec.options)
    if isinstance(spec, str):
        return read_table(spark, spec)
    raise TypeError(f"unsupported input {spec!r}: expected a table name, FileInput or DataFrame")


def run_step(
    spark: SparkSession,
    fn: Callable[..., DataFrame],
    inputs: Mapping[str, object],
    destination: str,
    params: Mapping[str, object] | None = None,
    mode: str = "overwrite",
    keys=(),
    format: str = "parquet",
) -> DataFrame:
    """Apply ``fn(**inputs, **params)``, write the result to ``destination`` and return it.

    A result that is not a DataFrame raises ``TypeError`` before anything is written.
    """
    params = dict(params or {})
    frames = {name: _resolve_input(spark, spec) for name, spec in inputs.items()}
    result = fn(**frames, **params)
    if not isinstance(result, DataFrame):
        raise TypeError(f"step {getattr(fn, '__name__', fn)!r} returned {type(result).__name__}, not a DataFrame")
    target = resolve_destination(destination, params)
    if "/" in target:
        write_files(result, target, format=format, mode=mode)
        return read_files(spark, target, format=format)
    write_table(result, target, mode=mode, keys=keys)
    return read_table(spark, target)
