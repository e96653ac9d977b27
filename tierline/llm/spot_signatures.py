"""Document fingerprints from spots: short chains of content words that follow common words.

Common words are spread evenly over running text but rare in menus and lists, so the
chains behind them mark what a text says (SpotSigs; Theobald et al., 2008).  Here one
word in eight, drawn by hash, also starts a chain, so texts without common words have
a fingerprint too.  Fingerprints are sets of chain hashes and are compared by Jaccard
similarity.  Sets of very different length cannot be alike, so the join first deals them
into partitions by length, and compares only sets that share one of their lowest hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import MARKS_APART, mix, word_batches, words

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their "
    "they this to was we were which with you der die das den dem des ein eine einer und ist im in mit von zu auf für "
    "nicht sich als auch es an er sie le la les un une des du de et est en que qui dans pour pas sur avec au ce il "
    "elle par plus el los las y o es del al con por una su se lo como más pero"
)
CHAIN = 2


def _hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(words(data, np.array([0, len(data)]), MARKS_APART).key)


_COMMON = _hashed(COMMON_WORDS)


def spot_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 32-bit spot hashes of each text; a text with few words is one spot, one without words none."""
    for i, j, found in word_batches(column, MARKS_APART):
        common = _COMMON[np.minimum(np.searchsorted(_COMMON, found.key), len(_COMMON) - 1)] == found.key
        content = np.flatnonzero(~common)
        anchor = np.flatnonzero(common | (found.key >> np.uint64(61) == 0))
        follows = np.searchsorted(content, anchor, side="right")
        whole = follows + CHAIN <= len(content)
        anchor, follows = anchor[whole], follows[whole]
        spot, last = found.key[anchor], anchor
        for k in range(CHAIN):
            last = content[follows + k]
            spot = mix(spot + found.key[last])
        owner = np.searchsorted(found.first, anchor, side="right")
        inside = last < found.first[np.minimum(owner, j - i)]
        spot, anchor = (spot[inside] >> np.uint64(32)).astype(np.uint32), anchor[inside]
        bounds = np.searchsorted(anchor, found.first).tolist()
        for text, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            keys = found.key[found.first[text] : found.first[text + 1]] if a == b else ()
            if len(keys):
                whole_text = mix(keys + np.arange(len(keys), dtype=np.uint64)).sum(keepdims=True)
                yield (mix(whole_text) >> np.uint64(32)).astype(np.uint32)
            else:
                yield np.unique(spot[a:b])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two spot sets, from 0 to 1; two empty sets are alike."""
    if len(a) == len(b) == 0:
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def as_text(spots: np.ndarray) -> str:
    """A fingerprint as text: eight hexadecimal digits for each spot, in ascending order."""
    return spots.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``spots`` (sorted distinct hashes, empty for texts without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spots = pa.array([s.astype(np.int64) for s in spot_sets(batch.column(1))], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), spots], names=[key, "spots"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, spots array<long>")


def alike_pairs(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8) -> DataFrame:
    """Pairs of different fingerprints with a likeness of at least ``threshold``: key_a < key_b and likeness.

    Documents with equal fingerprints are represented by their smallest key, so copies
    never multiply into pairs.  Exact: a pair this alike differs in length by the threshold
    at most, and shares one of the lowest hashes of either set.
    """
    sets = fingerprints(docs, key, text).where(F.size("spots") > 0).groupBy("spots").agg(F.min(key).alias("key"))
    size = F.size("spots")
    prefix = F.slice("spots", F.lit(1), size - F.ceil(size * threshold - 1e-9).cast("int") + 1)
    length = F.floor(F.log(size.cast("double")) / -math.log(threshold)).cast("int")
    probes = sets.select("key", "spots", length.alias("length"), F.explode(prefix).alias("spot"))
    near = F.explode(F.array(F.col("length") - 1, F.col("length"), F.col("length") + 1)).alias("length")
    a = probes.select(F.col("key").alias("key_a"), F.col("spots").alias("spots_a"), "length", "spot")
    b = probes.select(F.col("key").alias("key_b"), F.col("spots").alias("spots_b"), near, "spot")
    shared = F.size(F.array_intersect("spots_a", "spots_b"))
    alike = shared / (F.size("spots_a") + F.size("spots_b") - shared)
    short, long = F.least(F.size("spots_a"), F.size("spots_b")), F.greatest(F.size("spots_a"), F.size("spots_b"))
    return (
        a.join(b, ["length", "spot"])
        .where((F.col("key_a") < F.col("key_b")) & (short >= long * threshold - 1e-9))
        .dropDuplicates(["key_a", "key_b"])
        .select("key_a", "key_b", alike.alias("likeness"))
        .where(F.col("likeness") >= threshold - 1e-9)
    )


def with_followers(docs: DataFrame, key: str) -> DataFrame:
    """Rows dealt into ranges of ``key``, in descending order, each range closed by the row that follows it.

    Adds ``_range`` and ``_closing``; the lowest range is closed by the highest row of all.
    Rows move once, and no task holds more than a range at a time.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    bounds = F.array(*(F.lit(b) for b in sorted(set(bounds)))) if bounds else F.array().cast("array<double>")
    dealt = docs.withColumn("_range", F.size(F.filter(bounds, lambda b: b < F.col(key))))
    highest = sorted(dealt.groupBy("_range").agg(F.max(key).alias("top")).collect())  # one row per range
    if not highest:
        return dealt.withColumn("_closing", F.lit(False))
    above = [r["_range"] for r in highest[1:]] + [highest[0]["_range"]]
    closes = F.create_map(*(F.lit(x) for row, up in zip(highest, above, strict=True) for x in (row.top, up)))
    places = F.array(
        F.struct(F.col("_range"), F.lit(False).alias("_closing")),
        F.struct(F.try_element_at(closes, F.col(key)).alias("_range"), F.lit(True).alias("_closing")),
    )
    return (
        dealt.withColumn("_place", F.explode(places))
        .select(*docs.columns, "_place.*")
        .where(F.col("_range").isNotNull())
        .repartition(ranges, "_range")
        .sortWithinPartitions("_range", "_closing", F.desc(key))
    )


def edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints tell an edited document from a different one, for every document.

    The edited text has its second half replaced by the beginning of the next document, in
    descending order of ``doc_id`` (after the last, the first).  ``near_edited`` and
    ``near_next`` are the likeness of a document's fingerprint to both.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row seen: id, text, spots, range
        for batch in batches:
            rows, edited, following = [], [], []
            for doc, text, spots, at, closing in zip(
                batch.column(0).to_pylist(),
                batch.column(1).to_pylist(),
                spot_sets(batch.column(1)),
                batch.column(2).to_pylist(),
                batch.column(3).to_pylist(),
                strict=True,
            ):
                text = text or ""
                if waiting and waiting[3] == at:
                    own = waiting[1]
                    rows.append(waiting)
                    edited.append(own[: len(own) - len(own) // 2] + text[: len(own) // 2])
                    following.append(spots)
                waiting = None if closing else (doc, text, spots, at)
            changed = pa.array(edited, pa.string())
            near = list(spot_sets(changed))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([len(r[1]) for r in rows], pa.int64()),
                    changed,
                    pa.array([as_text(r[2]) for r in rows], pa.string()),
                    pa.array(map(as_text, near), pa.string()),
                    pa.array([likeness(r[2], s) for r, s in zip(rows, near, strict=True)], pa.float64()),
                    pa.array([likeness(r[2], s) for r, s in zip(rows, following, strict=True)], pa.float64()),
                ],
                names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )

    schema = (
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return with_followers(docs, "doc_id").mapInArrow(compare, schema).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )
