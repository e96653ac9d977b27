"""Structured Streaming versions of the raw ingest, dedup, counts and upserts.

Every query takes a streaming DataFrame (usually :func:`file_stream` over a
landing folder), writes to a catalog table and keeps its progress in a
checkpoint folder, so it can be stopped at any moment and restarted.  Append
outputs use Spark's file sink, whose metadata log makes each micro-batch
visible exactly once (readers of the table ignore files of unfinished
batches); stateful outputs keep their state in the checkpoint.  Because readers
of such a table list its files through the sink's log, a table filled by a
stream should only be appended to by that stream.
"""
