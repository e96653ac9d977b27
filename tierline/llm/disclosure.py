"""Personal data, and the terms that give it away.

Addresses and numbers are found by their form.  A text can still reveal them by the words
beside them, such as a name that always stands near one phone number.  The corpus tells
which: a term near an entity discloses as much of it as their pointwise mutual
information, and the entity's whole information content is what it discloses at most
(Sanchez & Batet, 2013).  Texts are what is counted: a text that repeats its own number is
one meeting, and near copies of a text share the weight of one.  Each meeting is judged by
all the others, so a word that stands beside a number in one text tells nothing.  A term
must also lead to the entity more often than not: ordinary words that happen to stand
beside a number a few times stay.  A term counts by the entity it discloses most, and
wherever it stands: a name leads to a number also in texts that leave the number out.
Terms above a threshold are generalised to a placeholder, those that nearly identify the
entity are removed.

What terms disclose is kept as sorted hash arrays in the shared folder, so no task holds
the whole table and texts are never shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tierline.llm.shared_files import SortedTable, new_shared_dir, write_sorted
from tierline.llm.text import MARKS_APART, Words, mix, utf8, word_batches, words
from tierline.workspace import new_dir

KINDS = ("email", "ip", "card", "phone")
#: Words before and after an entity that count as near it.
NEAR = 8
#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.6, 0.9
#: Share of a term's texts that must hold the entity near it.
LIKELY = 0.5
#: Words in a shingle; marks of a text, and smallest shingle hashes that make a mark.  Texts that have four
#: fifths of their shingles in common share a mark with chance 0.985, those with a tenth with 0.0008.
SHINGLE, MARKS, ROWS = 5, 8, 4
_FACTORS = mix(np.arange(1, MARKS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile("[0-9]")
# A run of digits that fails from its start fails from within, too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of addresses and numbers, by kind and then by place; ends are exclusive.

    Within a kind, matches are taken from the left and do not overlap; one that fails its
    check (parts up to 255, number of digits, check digit) is dropped as a whole.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(_DIGIT.findall(m[0]))
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _identity(kind: str, text: str) -> np.uint64:
    """Hash of an entity, the same however it is written."""
    if kind == "email":
        text = text.lower()
    elif kind == "ip":
        text = ".".join(part.lstrip("0") for part in text.split("."))
    else:
        text = "".join(_DIGIT.findall(text))
    text = f"{kind} {text}"
    return np.frombuffer(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), np.uint64)[0]


def terms_nearby(text: str, found: list[tuple[str, int, int]]) -> np.ndarray:
    """Distinct pairs (columns) of entity and term within ``NEAR`` words of it, entities themselves left out."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    chars = np.flatnonzero((data & 0xC0) != 0x80)  # where each code point starts
    bounds = np.append(chars, len(data))
    w = words(data, np.array([0, len(data)]), MARKS_APART)
    term = MARKS_APART[data[w.start]] == 1
    spans = [(int(bounds[a]), int(bounds[b])) for _, a, b in found]
    for a, b in spans:
        term[np.searchsorted(w.end, a, side="right") : np.searchsorted(w.start, b)] = False
    out = []
    for (kind, a, b), (first, last) in zip(found, spans, strict=True):
        i, j = np.searchsorted(w.end, first, side="right"), np.searchsorted(w.start, last)
        near = np.arange(max(0, i - NEAR), min(len(w.key), j + NEAR))
        near = w.key[near[term[near]]]
        out.append(np.stack([np.full(len(near), _identity(kind, text[a:b])), near]))
    return np.unique(np.concatenate(out, axis=1), axis=1)


def text_marks(found: Words) -> np.ndarray:
    """``MARKS`` hashes for each text (row); near copies share at least one (MinHash in bands)."""
    n = len(found.key)
    left = np.repeat(found.first[1:], np.diff(found.first)) - np.arange(n)  # words to the end of the text
    shingle = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        following = np.zeros(n, np.uint64)
        following[: max(0, n - k)] = found.key[k:]
        shingle = mix(shingle + np.where(left > k, following, np.uint64(k + 1)))
    marks = np.zeros((len(found.first) - 1, MARKS), np.uint64)
    some = np.diff(found.first) > 0
    if n:
        for j, factor in enumerate(_FACTORS):
            least = np.minimum.reduceat(shingle * factor, found.first[:-1][some])
            marks[some, j // ROWS] = mix(marks[some, j // ROWS] + least + factor)
    return marks


def _weights(found: Words, copies: SortedTable) -> np.ndarray:
    """Weight of each text, so that near copies have about that of one text together."""
    marks = text_marks(found)
    return 1 / np.maximum(copies.find(marks.ravel()).reshape(marks.shape).max(axis=1, initial=1), 1)


def learn_disclosure(docs: DataFrame, text: str) -> tuple[str, int]:
    """Write the highest share of an entity's information that each term discloses; the folder and its number of parts."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_shared_dir(spark, "disclosure")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, w in word_batches(batch.column(0), MARKS_APART):
                yield pa.RecordBatch.from_arrays([pa.array(text_marks(w).ravel().view(np.int64))], names=["mark"])

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies = SortedTable(folder, parts, "marks", "copies", np.int64)
        for batch in batches:
            column = batch.column(0)
            for first, last, w in word_batches(column, MARKS_APART):
                weight = _weights(w, copies)
                owner = np.repeat(np.arange(last - first), np.diff(w.first))
                _, once = np.unique(mix(w.key + mix(owner.astype(np.uint64))), return_index=True)
                terms, at = np.unique(w.key[once], return_inverse=True)
                yield _observed(None, terms, np.bincount(at, weight[owner[once]], len(terms)))
                for row in range(first, last):
                    raw = column[row].as_py() or ""
                    if found := entities(raw):
                        own = np.unique([_identity(kind, raw[a:b]) for kind, a, b in found])
                        pairs = terms_nearby(raw, found)
                        yield _observed(own, None, np.full(len(own), weight[row - first]))
                        yield _observed(*pairs, np.full(pairs.shape[1], weight[row - first]))

    marks = docs.select(text).mapInArrow(mark, "mark long").groupBy("mark").count()
    write_sorted(marks.where("count > 1"), folder, parts, "marks", "copies", np.int64)
    path = new_dir(spark, "disclosure-counts")
    seen = docs.select(text).mapInArrow(observe, "entity long, term long, texts double")
    seen.groupBy("entity", "term").agg(F.sum("texts").alias("texts")).write.parquet(path)
    seen = spark.read.parquet(path)
    terms = seen.where("entity is null").select("term", "texts")
    known = seen.where("term is null").select("entity", F.col("texts").alias("entities"))
    pairs = seen.where("entity is not null and term is not null").withColumnRenamed("texts", "both")
    total = F.lit(float(max(2, docs.count())))
    information = F.log(total / F.col("entities"))
    # How likely the entity is beside the term, from all texts but the one judged and one more at the
    # entity's usual rate.  A single text thus gives 0 at most, and such pairs need no join.
    usual = F.col("entities") / total
    likely = (F.col("both") - 1 + usual) / F.greatest("texts", "both")
    share = F.when(information > 0, F.least(F.log(likely / usual) / information, F.lit(1.0)))
    met = pairs.where("both > 1.5").join(known, "entity").join(terms, "term").where(likely >= LIKELY)
    risky = met.groupBy("term").agg(F.max(share).alias("share")).where(F.col("share") >= GENERALISE)
    write_sorted(risky, folder, parts, "terms", "shares", np.float32)
    return folder, parts


def _observed(entity: np.ndarray | None, term: np.ndarray | None, texts: np.ndarray) -> pa.RecordBatch:
    keys = [pa.nulls(len(texts), pa.int64()) if k is None else pa.array(k.view(np.int64)) for k in (entity, term)]
    return pa.RecordBatch.from_arrays([*keys, pa.array(texts, pa.float64())], names=["entity", "term", "texts"])


def revealing_terms(
    text: str, found: list[tuple[str, int, int]], start: np.ndarray, end: np.ndarray, share: np.ndarray
) -> list[tuple[str, int, int]]:
    """Spans of the terms at the given bytes, generalised ones first, without those inside an entity."""
    data = np.frombuffer(text.encode(), np.uint8)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # code points before each byte
    inside = np.zeros(len(text) + 1, np.int64)
    for _, a, b in found:
        inside[a + 1 : b + 1] = 1
    inside = np.cumsum(inside)
    start, end = chars[start], chars[end]
    apart = inside[start] == inside[end]
    terms = zip(share[apart] >= REMOVE, start[apart].tolist(), end[apart].tolist(), strict=True)
    return [("removed" if gone else "term", a, b) for gone, a, b in sorted(terms)]


def sanitise(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap are replaced as one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], "" if kind == "removed" else f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def with_personal_data(
    docs: DataFrame, text: str = "text", spans_out: str = "spans", text_out: str = "sanitised"
) -> DataFrame:
    """Adds ``spans_out`` (kind, start, end in code points) and the sanitised text to all columns of ``docs``.

    Kinds are email, ip, card and phone, then ``term`` (generalised) and ``removed`` for
    terms that disclose one of them, in whatever text they stand.  A null text has no spans and stays null.
    Repeated rows each get the same result.  Columns of ``docs`` with the names of the new ones are replaced.
    """
    docs = docs.drop(*{spans_out, text_out} - {text})
    folder, parts = learn_disclosure(docs, text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SortedTable(folder, parts, "terms", "shares", np.float32)
        for batch in batches:
            all_spans, clean = [], []
            column = batch.column(batch.schema.get_field_index(text))
            offsets = utf8(column)[1]
            for first, last, w in word_batches(column, MARKS_APART):
                share = table.find(w.key)[:, 0]
                hits = np.flatnonzero(share >= GENERALISE)
                bounds = np.searchsorted(hits, w.first)
                for row in range(first, last):
                    raw = column[row].as_py()
                    spans = entities(raw) if raw else []
                    here = hits[bounds[row - first] : bounds[row - first + 1]]
                    if len(here):
                        before = offsets[row] - offsets[first]
                        spans += revealing_terms(raw, spans, w.start[here] - before, w.end[here] - before, share[here])
                    all_spans.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
                    clean.append(sanitise(raw, spans) if spans else raw)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(all_spans, kind), pa.array(clean, pa.string())],
                names=[*batch.schema.names, spans_out, text_out],
            )

    span = StructType().add("kind", "string").add("start", "long").add("end", "long")
    schema = StructType([*docs.schema.fields]).add(spans_out, ArrayType(span)).add(text_out, "string")
    return docs.mapInArrow(find, schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def listed(spans: str) -> Column:
        return F.expr(f"concat_ws(',', transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)))")

    base = f"filter(spans, s -> s.kind in {KINDS})"
    return with_personal_data(docs).select(
        "doc_id",
        *(F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
