"""Toxicity score: a learned, weighted lexicon matched in one pass over folded text.

Texts are folded first: lower case, look-alike letters of other scripts and digits that
stand for letters become plain letters, everything else becomes one space.  Terms are
beginnings of words or whole words.  They are chosen from labelled documents one by one:
the next term is the one that marks most toxic documents that no earlier term marks, and
rarely occurs in clean ones.  An Aho-Corasick automaton finds all terms at once, and a
phrase of the exception list hides the terms inside it.  The summed weight, also taken
per thousand words, gives the score by a logistic curve.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.llm.labels import held_out, labelled_sample

#: Letters of other scripts that look like these Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g",
}
#: Digits and signs that stand for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Everyday phrases whose words are harmless together.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser", "stupid question")
#: Lengths of the word beginnings that may become terms, besides whole words.
STEMS = range(3, 9)
#: Toxic documents that a term must mark on its own, and how much likelier than clean ones it must mark them.
LEAST_DOCUMENTS, LEAST_ODDS = 3, 5.0


class _Folding(dict):
    """Translation table that finds each character's folded form when it first meets it."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        plain = SUBSTITUTES.get(char) or LOOKALIKES.get(char)
        if plain is None:
            kind = unicodedata.category(char)
            if kind in ("Cf", "Mn"):  # zero-width and combining characters hide inside words
                plain = ""
            else:
                wide = unicodedata.normalize("NFKC", char)
                plain = wide if kind[0] == "L" and wide.isalpha() else " "
        self[point] = plain
        return plain


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Folded text with a space before and after each word."""
    return f" {unicodedata.normalize('NFC', (text or '').lower()).translate(_FOLDING)} "


def candidate_terms(folded: str) -> set[str]:
    """All beginnings of the words of a folded text, each after a space, and the whole words."""
    found = set()
    for word in set(folded.split()):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEMS if n <= len(word))
    return found


class Lexicon(NamedTuple):
    """Weight of each term, phrases that hide terms, and the curve that turns sums into a score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float]

    def matcher(self) -> ahocorasick.Automaton | None:
        """The automaton of all terms (with their weights) and exceptions (with no weight)."""
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 for rows of ``match`` results."""
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + features @ np.array(self.curve[1:]), -50, 50)))


def match(text: str | None, matcher: ahocorasick.Automaton | None) -> tuple[float, float]:
    """Summed weight of the terms in a text, and the same per thousand words, both as log(1 + x)."""
    folded = fold(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in matcher.iter(folded)] if matcher else []
    if not hits:
        return 0.0, 0.0
    hidden = [(start, end) for start, end, weight in hits if weight == 0]
    total = sum(w for start, end, w in hits if w and not any(a <= start and end <= b for a, b in hidden))
    words = max(1, len(folded.split()))
    return math.log1p(total), math.log1p(1000 * total / words)


def choose_terms(marked: dict[int, list[str]], odds: dict[str, float]) -> dict[str, float]:
    """Terms that together mark the toxic documents ``marked`` (their candidate terms), with log-odds weights."""
    holders: dict[str, set[int]] = defaultdict(set)
    for doc, terms in marked.items():
        for term in terms:
            holders[term].add(doc)
    chosen: dict[str, float] = {}
    while holders:
        # Of terms that are equally good, the longest is the most specific.
        best = max(holders, key=lambda t: (round(len(holders[t]) * math.log(odds[t]), 6), len(t), t))
        chosen[best] = math.log(odds[best])
        done = holders.pop(best)
        holders = {t: left for t, docs in holders.items() if len(left := docs - done) >= LEAST_DOCUMENTS}
    return chosen


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly regularised."""
    share = float(np.clip(y.mean() if len(y) else 0.0, 1e-3, 1 - 1e-3))
    if len(set(y.tolist())) < 2:
        return math.log(share / (1 - share)), 0.0, 0.0
    inputs = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ w, -50, 50)))
        slope = inputs.T @ (p - y) + 0.1 * w
        w -= np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(3), slope)
    return tuple(w.tolist())


def learn_lexicon(sample: DataFrame, exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn terms and score curve from a bounded frame of ``text`` and ``label`` (1: toxic).

    Without toxic documents the lexicon is empty and every score is low.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                found[label].update(candidate_terms(fold(text.as_py())))
            terms = list(found[0].keys() | found[1].keys())
            sides = [pa.array([found[label][t] for t in terms], pa.int64()) for label in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *sides], names=["term", "toxic", "clean"])

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    ratio = (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1)
    odds = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ratio
    useful = {
        r.term: r.odds
        for r in sample.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (odds >= LEAST_ODDS))
        .select("term", odds.alias("odds"))
        .collect()  # bounded by the sample
    }

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [sorted(candidate_terms(fold(text.as_py())) & useful.keys()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.list_(pa.string()))], names=["terms"])

    toxic = sample.where("label = 1").select("text").mapInArrow(mark, "terms array<string>").collect()
    lexicon = Lexicon(choose_terms(dict(enumerate(r.terms for r in toxic)), useful), tuple(exceptions), (0.0, 0.0, 0.0))
    known = sample.mapInArrow(_matches(lexicon), "sum double, rate double, label int").collect()
    rows = np.array([(r["sum"], r["rate"], r.label) for r in known], np.float64).reshape(-1, 3)
    return lexicon._replace(curve=_fit_curve(rows[:, :2], rows[:, 2]))


def _matches(lexicon: Lexicon) -> callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            found = np.array([match(t.as_py(), matcher) for t in batch.column(0)]).reshape(-1, 2)
            sides = [pa.array(found[:, i], pa.float64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*sides, batch.column(1)], names=["sum", "rate", "label"])

    return run


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    folds: int = 4,
    fold: int = 2,
    out: str = "toxicity_score",
) -> DataFrame:
    """Adds ``out``, the probability that ``labels.toxic`` is 1, to all columns of ``docs``.

    The labels of one fold are never looked at.  A null or empty text has no matches and a low score.

    Equal texts have equal scores; a column of ``docs`` named ``out`` is replaced.
    """
    if out not in (key, text):
        docs = docs.drop(out)
    lexicon = learn_lexicon(labelled_sample(docs, labels, key, text, "toxic", folds, fold))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = lexicon.matcher()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            found = np.array([match(t.as_py(), matcher) for t in column]).reshape(-1, 2)
            score = pa.array(lexicon.score(found), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, out])

    schema = StructType([*docs.schema.fields]).add(out, "double")
    return docs.mapInArrow(scored, schema)


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; 0.3 and more counts as toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = with_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id"), 4, 2).alias("held_out"),
        F.col("toxicity_score").alias("score"),
        (F.col("toxicity_score") >= 0.3).cast("int").alias("predicted"),
    )
