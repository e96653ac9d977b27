"""tierline: layered batch and streaming ETL for semi-structured vehicle feeds on Spark.

Data moves through three table layers:

* raw      - landing records kept as they arrived, flagged for missing required
             fields and stamped with the processing time;
* trusted  - one row per business key, free-text measures parsed to numbers;
* refined  - the feeds stacked by column name into one table for SQL users.

Everything is a function over DataFrames.  Reads and writes sit at the edges
(``tierline.sources`` and ``tierline.sinks``), column logic lives in
``tierline.functions``, whole-frame operators in ``tierline.operators``, the
named jobs and reports in ``tierline.plans`` and the continuous variants in
``tierline.streaming``.  The library never creates a SparkSession and never
changes session settings; callers pass the session in.
"""

from tierline.functions.measures import first_number, digit_pattern
from tierline.functions.quality import is_missing, validation_details, validation_status
from tierline.operators.quality import flag_missing, stamp
from tierline.operators.clean import parse_measures, dedup
from tierline.operators.combine import union_by_name, upsert
from tierline.sources.files import read_files, read_table
from tierline.sinks.files import write_files
from tierline.sinks.tables import write_table

__all__ = [
    "first_number",
    "digit_pattern",
    "is_missing",
    "validation_details",
    "validation_status",
    "flag_missing",
    "stamp",
    "parse_measures",
    "dedup",
    "union_by_name",
    "upsert",
    "read_files",
    "read_table",
    "write_files",
    "write_table",
]
