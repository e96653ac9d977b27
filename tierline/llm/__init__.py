"""Preparation of language-model training data: scoring, fingerprints, sharding, packing, filtering, deduplication.

Each module holds one operator with its own general interface (frames in, frames
out) and, at its end, the job that applies it to the ``documents`` or
``embeddings`` table of a data folder.  Nothing outside this package imports it.
"""
