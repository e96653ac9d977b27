"""Whole-DataFrame operators: quality flags, parsing, dedup, latest-per-key,
union by name, keyed upsert, similarity joins and connected components."""
