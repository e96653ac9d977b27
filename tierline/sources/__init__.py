"""Readers: files of any Spark format, catalog tables, the landing feeds."""
