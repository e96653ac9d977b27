"""Column expressions.  All are built-in Spark expressions (JVM side, codegen),
except the Unicode text folding in :mod:`tierline.functions.text`, which needs
Python's Unicode tables and runs as an Arrow-batched pandas UDF."""
