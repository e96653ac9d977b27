"""How filters of a corpus interact: what each removes, in every order they could run in.

Five filters have 32 subsets.  A document that fails some of them survives the subsets
that hold none of those, and one 32-bit word says which.  Counting the words bit by bit
gives the survivors of every subset, and these few numbers answer all questions about
orders: what a filter removes at its turn, what only it would have caught, what is lost
to it on average.  No filter runs twice, and the corpus is read once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.workspace import new_dir

SPACE = r"[\x20\x09-\x0D]+"


def survival_words(filters: int) -> np.ndarray:
    """The word of each set of failed filters: bit s is set if subset s holds none of them."""
    sets = range(1 << filters)
    return np.array([sum(1 << s for s in sets if not s & failed) for failed in sets], np.uint32)


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set.

    Full adders turn three words of one weight into their sum and a carry of twice that
    weight, 32 positions at a time, until two words or fewer of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            n = len(words) // 3
            a, b, c = words[: 3 * n].reshape(3, n)
            half = a ^ b
            carries.append((a & b) | (half & c))
            words = np.concatenate([half ^ c, words[3 * n :]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(rows: DataFrame, part: str, filters: Sequence[str], classes: Sequence[str] = ()) -> DataFrame:
    """Rows that survive each subset of ``filters``: ``part``, ``subset`` (a bit per filter), ``rows``, then ``classes``.

    ``filters`` (at most five) and ``classes`` are boolean columns: whether a row fails a
    filter, and whether it belongs to a class that is counted apart.  Null counts as false.
    """
    if not 1 <= len(filters) <= 5:
        raise ValueError("between one and five filters fit into a word")
    table = survival_words(len(filters))
    subsets = 1 << len(filters)

    def code(flags: Sequence[str]) -> Column:
        return sum((F.coalesce(F.col(c).cast("int"), F.lit(0)) * (1 << i) for i, c in enumerate(flags)), F.lit(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            parts = batch.column(0).dictionary_encode(null_encoding="encode")
            group = parts.indices.to_numpy(zero_copy_only=False).astype(np.int64) << len(classes)
            group += batch.column(1).to_numpy()
            order = np.argsort(group, kind="stable")
            words = table[batch.column(2).to_numpy()[order]]
            groups, starts = np.unique(group[order], return_index=True)
            counts = [bit_counts(w)[:subsets] for w in np.split(words, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    parts.dictionary.take(pa.array(groups >> len(classes))),
                    pa.array(groups & ((1 << len(classes)) - 1)),
                    pa.array(counts, pa.list_(pa.int64())),
                ],
                names=["part", "class", "survivors"],
            )

    coded = rows.select(F.col(part).cast("string").alias("part"), code(classes).alias("class"), code(filters).alias("failed"))
    counted = coded.mapInArrow(count, "part string, class long, survivors array<long>")
    inside = [F.when(F.col("class").bitwiseAND(1 << i) != 0, F.col("n")).otherwise(0) for i in range(len(classes))]
    return (
        counted.select("part", "class", F.posexplode("survivors").alias("subset", "n"))
        .groupBy("part", "subset")
        .agg(F.sum("n").alias("rows"), *[F.sum(n).alias(c) for n, c in zip(inside, classes, strict=True)])
        .withColumnRenamed("part", part)
    )


def audit_orders(survivors: DataFrame, part: str, filters: Sequence[str], classes: Sequence[str] = ()) -> DataFrame:
    """Every step of every order of the filters, from the result of ``subset_survivors``.

    ``filter_order`` joins the names of the filters; ``step`` counts from 1.  Of the rows of a part,

    * ``kept`` are left after the step and ``removed`` go in it;
    * ``redundant`` fail its filter but went before;
    * ``unique_fails`` fail no other filter;
    * ``<class>_lost`` are the removed ones of a class;
    * ``shapley`` is what the filter removes, summed over all orders.
    """
    k = len(filters)
    everything = (1 << k) - 1
    steps = [
        {"filter_order": "".join(filters[i] for i in order), "step": at + 1, "filter": order[at],
         "before": sum(1 << i for i in order[:at]), "after": sum(1 << i for i in order[: at + 1])}
        for order in permutations(range(k))
        for at in range(k)
    ]
    shape = "array<struct<filter_order string, step int, filter int, before int, after int>>"

    def left(name: str, subset: Column | int) -> Column:
        return F.get(f"_{name}", F.lit(subset) if isinstance(subset, int) else subset)

    def over_all_orders(i: int) -> Column:
        own = 1 << i
        rest = [s for s in range(1 << k) if not s & own]
        orders = [math.factorial(s.bit_count()) * math.factorial(k - 1 - s.bit_count()) for s in rest]
        return sum((left("rows", s) - left("rows", s | own)) * n for s, n in zip(rest, orders, strict=True))

    names = ["rows", *classes]
    # A part has one row per subset, 32 at most.
    by_subset = survivors.groupBy(part).agg(
        *[F.sort_array(F.collect_list(F.struct("subset", F.col(n).alias("n"))))["n"].alias(f"_{n}") for n in names]
    )
    fails = F.array(*[left("rows", 0) - left("rows", 1 << i) for i in range(k)])
    alone = F.array(*[left("rows", everything - (1 << i)) - left("rows", everything) for i in range(k)])
    shapley = F.array(*[over_all_orders(i) for i in range(k)])
    before, after, own = F.col("s.before"), F.col("s.after"), F.col("s.filter")
    removed = left("rows", before) - left("rows", after)
    return (
        by_subset.withColumns({"_fails": fails, "_alone": alone, "_shapley": shapley})
        .withColumn("s", F.explode(F.from_json(F.lit(json.dumps(steps)), shape)))
        .select(
            part,
            "s.filter_order",
            "s.step",
            left("rows", after).alias("kept"),
            removed.alias("removed"),
            (F.get("_fails", own) - removed).alias("redundant"),
            F.get("_alone", own).alias("unique_fails"),
            *[(left(c, before) - left(c, after)).alias(f"{c}_lost") for c in classes],
            F.get("_shapley", own).alias("shapley"),
        )
    )


def text_faults(text: Column) -> dict[str, Column]:
    """Signs of poor text by name: A few words, B repeated words, C many capitals, D markup symbols."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What four text filters (``text_faults``) and the removal of copies (E) do to each source, in any order.

    A copy is a document whose text a smaller ``doc_id`` has too; one without an id is
    none.  A null text counts as empty and a null source as ``''``.  ``good`` and ``toxic``
    documents are those that any of their rows in ``labels`` marks so.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    path = new_dir(spark, "filter-marks")
    docs.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
        *[fails.alias(name) for name, fails in text_faults(text).items()],
    ).write.parquet(path)
    marks = spark.read.parquet(path)
    # Joined by the ids of first copies, so that a very common text meets no single task.
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = marks.join(firsts, ["doc_id", "digest"], "left").join(labels, "doc_id", "left")
    marked = marked.withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull())
    survivors = subset_survivors(marked, "part", "ABCDE", ["good", "toxic"])
    return audit_orders(survivors, "part", "ABCDE", ["good", "toxic"])
