"""Quality classifier: random-indexing word vectors, pooled per document, and a two-layer network.

1. Every word has a fixed sparse random index vector, drawn from its hash.  The vector of
   a word is the sum of the index vectors of its neighbours over the whole corpus
   (Kanerva et al., 2000).  Words share a fixed number of rows by hash, so the table has
   the same size for any corpus and no word is left out.
2. A document is the mean of its word vectors, and that mean's length.
3. A two-layer network learns the label from a bounded sample.  A temperature fitted on
   rows that it did not train on makes its scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.llm.labels import held_out, labelled_sample
from tierline.llm.text import MARKS_APART, Words, mix, word_batches

ROWS, DIMS, REACH = 1 << 14, 32, 2
_CHUNKS = 16


def _neighbour_sums(found: Words) -> np.ndarray:
    """Sums of neighbours' index vectors for each row of the table; the last column counts neighbours."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    row = (found.key & np.uint64(ROWS - 1)).astype(np.int64) * (DIMS + 1)
    draw = mix(found.key)
    places = [((draw >> np.uint64(8 * i)) % np.uint64(DIMS)).astype(np.int64) for i in range(4)]
    plus, minus, count = [], [], []
    for step in range(1, REACH + 1):
        same = text[step:] == text[:-step]
        a, b = np.flatnonzero(same), np.flatnonzero(same) + step
        for word, other in ((a, b), (b, a)):
            plus += [row[word] + places[0][other], row[word] + places[1][other]]
            minus += [row[word] + places[2][other], row[word] + places[3][other]]
            count.append(row[word] + DIMS)
    size = ROWS * (DIMS + 1)
    return np.bincount(np.concatenate(plus + count), minlength=size) - np.bincount(np.concatenate(minus), minlength=size)


def word_vectors(docs: DataFrame, text: str) -> np.ndarray:
    """Vectors of unit length for all rows of the word table, from all words of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(ROWS * (DIMS + 1), np.int64)
        for batch in batches:
            for _, _, found in word_batches(batch.column(0), MARKS_APART):
                if len(found.key):
                    sums += _neighbour_sums(found)
        parts = [part.tobytes() for part in np.split(sums, _CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_CHUNKS), pa.int32()), pa.array(parts)], names=["chunk", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["sums"])
        return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "sums": [total.tobytes()]})

    schema = "chunk int, sums binary"
    # The table has a fixed size of a few megabytes.
    chunks = docs.select(text).mapInArrow(count, schema).groupBy("chunk").applyInPandas(add, schema).collect()
    if not chunks:
        return np.zeros((ROWS, DIMS), np.float32)
    sums = np.concatenate([np.frombuffer(r.sums, np.int64) for r in sorted(chunks)]).reshape(ROWS, DIMS + 1)
    near = sums[:, DIMS:].astype(np.float64)
    # Less what any word's neighbours add up to, else common neighbours make all vectors alike.
    vectors = sums[:, :DIMS] - near * (sums[:, :DIMS].sum(axis=0) / max(1, near.sum()))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text and its length; zeros for a text without words."""
    out = np.zeros((len(column), DIMS + 1), np.float32)
    for i, j, found in word_batches(column, MARKS_APART):
        some = np.flatnonzero(np.diff(found.first))
        if len(some):
            sums = np.add.reduceat(vectors[(found.key & np.uint64(ROWS - 1)).astype(np.int64)], found.first[some], axis=0)
            out[i:j][some, :DIMS] = sums / np.diff(found.first)[some, None]
    out[:, DIMS] = np.linalg.norm(out[:, :DIMS], axis=1)
    return out


class Network(NamedTuple):
    """Inputs are standardised, then a layer of rectified units and a logistic output with a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2[0]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 3000, seed: int = 7) -> Network:
    """Train on four fifths of the rows by Adam and fit the temperature on the rest.

    With fewer than two classes the score is the share of label 1, or a half without rows.
    """
    width = x.shape[1]
    if len(set(y.tolist())) < 2:
        share = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
        zero = np.zeros((width, 1))
        return Network(zero[:, 0], zero[:, 0] + 1, zero, zero[0], np.zeros(1), np.array([np.log(share / (1 - share))]), 1.0)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(y))
    rest, own = order[: len(y) // 5], order[len(y) // 5 :]
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / scale
    weights = [
        draw.normal(0, (2 / width) ** 0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(1),
    ]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = own[draw.integers(0, len(own), 256)]
        a = z[rows] @ weights[0] + weights[1]
        h = np.maximum(a, 0)
        error = (1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3][0], -50, 50))) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (a > 0)
        slopes = [z[rows].T @ back + 1e-4 * weights[0], back.sum(axis=0), h.T @ error, error.sum(keepdims=True)]
        rate = 0.01 * (1 - step / (steps + 1))
        for w, g, m, v in zip(weights, slopes, speed, size, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights, 1.0)
    if len(rest) < 20:
        return network
    logits = network.logits(x[rest])
    return network._replace(temperature=float(min(np.geomspace(0.25, 8, 60), key=lambda t: _loss(logits / t, y[rest]))))


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    folds: int = 5,
    fold: int = 0,
    out: str = "quality_score",
) -> DataFrame:
    """Adds ``out``, the probability that ``labels.quality`` is 1, to all columns of ``docs``.

    Word vectors come from all texts, the labels of one fold are never looked at.  A null or
    empty text is scored like any other: its vector is zero.

    Equal texts have equal scores; a column of ``docs`` named ``out`` is replaced.
    """
    if out not in (key, text):
        docs = docs.drop(out)
    vectors = word_vectors(docs, text)
    sample = labelled_sample(docs, labels, key, text, "quality", folds, fold)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in pooled(batch.column(0), vectors)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["x", "label"])

    known = sorted(sample.mapInArrow(features, "x binary, label int").collect())  # bounded by the sample
    x = np.array([np.frombuffer(r.x, np.float32) for r in known], np.float64).reshape(-1, DIMS + 1)
    network = fit(x, np.array([r.label for r in known], np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            score = pa.array(network(pooled(column, vectors).astype(np.float64)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, out])

    schema = StructType([*docs.schema.fields]).add(out, "double")
    return docs.mapInArrow(scored, schema)


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; 0.3 and more counts as good."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 5, 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
