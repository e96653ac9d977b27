"""Training sequences packed by first-fit decreasing in randomised groups.

Documents become token ids, are cut every ``length`` ids, and the remainders are
packed whole: longest first, each into the first open sequence with room.  A
tournament tree over the free room of all sequences finds that one in O(log n)
steps.  Groups of documents are drawn by a hash, so they are alike in their mix of
lengths, and each is packed on its own in one task of bounded size.

Only lengths are packed; the token ids of each piece join their place afterwards.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.workspace import new_dir

#: Remainders packed together, on average: enough for near-full sequences, few enough for one task.
GROUP_PIECES = 20_000
#: How GPT-2 style byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> np.ndarray:
    """Bin of each item, from 0: largest items first, each into the first bin with room.

    Equal sizes keep their order.  Sizes must lie between 0 and ``capacity``.
    """
    sizes = np.asarray(sizes, np.int64)
    if len(sizes) == 0:
        return np.zeros(0, np.int64)
    if sizes.min() < 0 or sizes.max() > capacity:
        raise ValueError("an item is larger than a bin")
    leaves = 1 << max(0, math.ceil(math.log2(len(sizes))))
    room = [capacity] * (2 * leaves)  # room[1] is the winner over all bins, room[leaves + b] that of bin b
    bins = np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            left, right = room[2 * node], room[2 * node + 1]
            room[node] = left if left > right else right
    return bins


@cache  # one per worker: a vocabulary takes long to load
def byte_level_encoder(folder: str, name: str = "byte_bpe_50k") -> Callable[[str], np.ndarray]:
    """Encoder of the byte-level vocabulary ``name``; its end-of-text mark in a text becomes that token."""
    import base64

    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    marks = {"<|endoftext|>": len(ranks)}
    encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)

    def encode(text: str) -> np.ndarray:
        special = "all" if "<|endoftext|>" in text else set()
        return np.asarray(encoding.encode(text, allowed_special=special, disallowed_special=()), np.uint32)

    return encode


def cut_documents(docs: DataFrame, key: str, text: str, length: int, end_id: int, tokenizer_dir: str) -> DataFrame:
    """Pieces of at most ``length`` ids of every document, ``end_id`` included as its last id.

    Columns: ``key``, start, length, ids and doc_tokens.  A null or empty text is the end
    id alone, so every document has a piece.
    """
    kind = docs.schema[key].dataType
    schema = f"`{key}` {kind.simpleString()}, start long, length long, ids array<int>, doc_tokens long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(tokenizer_dir)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tokens = [np.append(encode(value.as_py() or ""), np.uint32(end_id)) for value in batch.column(1)]
            total = np.array(list(map(len, tokens)))
            count = -(-total // length)
            row = np.repeat(np.arange(len(tokens)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * length
            size = np.minimum(total[row] - start, length)
            bounds = pa.array(np.append(0, np.cumsum(size)), pa.int32())
            ids = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(tokens).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(size), ids, pa.array(total[row])],
                names=[key, "start", "length", "ids", "doc_tokens"],
            )

    return docs.select(key, text).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, key: str, length: int, seed: int = 0) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (place in the sequence, without gaps from 0) to pieces.

    Full pieces are sequences of their own.  Others are packed by ``first_fit_decreasing``
    in groups drawn by a hash of the document's key; the number of groups follows the
    number of pieces.  ``pieces`` must be stored, with a column ``piece`` that tells its rows apart.
    """
    groups = max(1, math.ceil(pieces.where(F.col("length") < length).count() / GROUP_PIECES))
    draw = F.pmod(F.xxhash64(F.lit(seed), key, "start"), F.lit(groups))
    sizes = pieces.where(F.col("length") < length).select("piece", key, "start", "length")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number = int(group["_group"].iloc[0])
        group = group.sort_values([key, "start", "piece"], ignore_index=True)
        group["sequence_id"] = first_fit_decreasing(group["length"].to_numpy(), length) * groups + number
        group = group.sort_values(["sequence_id", key, "start", "piece"], ignore_index=True)
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group[["piece", "sequence_id", "offset"]]

    places = sizes.withColumn("_group", draw).groupBy("_group").applyInPandas(pack, "piece long, sequence_id long, offset long")
    packed = pieces.where(F.col("length") < length).join(places, "piece").select(*pieces.columns, "sequence_id", "offset")
    # Negative numbers keep the full sequences apart from the packed ones.
    full = (
        pieces.where(F.col("length") >= length)
        .withColumn("sequence_id", -1 - F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )
    return packed.unionByName(full)


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece of a document: where it starts there, its token ids, and its place in a sequence.

    The ids of a ``sequence_id``, in order of ``offset``, are one training sequence.
    Repeated keys are packed as the separate rows they are, except that their pieces cannot
    be told apart afterwards.  An empty table gives no pieces.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = cut_documents(docs, key, text, length, end_id, folder)
    path = new_dir(docs.sparkSession, "pieces")  # tokenised once: packing reads the pieces several times
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), key, length).drop("piece")


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ids_crc32, the CRC-32 of little-endian unsigned 32-bit ids, in place of ``ids``."""
    names = ["ids_crc32" if c == "ids" else c for c in packed.columns]
    kinds = ["bigint" if f.name == "ids" else f.dataType.simpleString() for f in packed.schema]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = names.index("ids_crc32")
            lists = batch.column(at)
            bounds, ids = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
            columns = [*batch.columns[:at], pa.array(crc, pa.int64()), *batch.columns[at + 1 :]]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return packed.mapInArrow(check, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens, the end id 1 after each document."""
    return with_checksums(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
