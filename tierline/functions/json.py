"""JSON document helpers built on Spark's VARIANT type.

``try_parse_json`` reads the first JSON value a text begins with (leading white
space allowed) and ignores anything after it, which is how whole-file landing
documents are read: a JSON Lines file yields its first record only.  A text
that does not begin with a complete JSON value gives SQL null and is corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_document(c: str | Column) -> Column:
    """VARIANT of the first JSON value of a text; null when the text is corrupt."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def json_type(variant: Column) -> Column:
    """JSON type name of a VARIANT value: string, number, boolean, null, object or array."""
    schema = F.schema_of_variant(variant)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .otherwise(F.lit("number"))
    )
