"""The n-gram join against a comparison of all pairs."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.conftest import prose, table
from tierline.llm import ngram_join
from tierline.llm.blocks import component_labels
from tierline.llm.ngram_join import choose_bands, gram_sets, ngram_links


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, threshold=0.8):
    sets = [grams(t) for t in texts]
    near = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or len(a & b) >= threshold * len(a | b):
                near[i].add(j)
                near[j].add(i)
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, others in near.items():
            low = min([label[i], *(label[j] for j in others)])
            changed |= low != label[i]
            label[i] = low
    return {i: (len(near[i]), label[i]) for i in near}


def edited(text, seed, share):
    draw = random.Random(seed)
    words = text.split()
    for _ in range(int(len(words) * share)):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def corpus():
    texts = [prose(i, 20 + 9 * i) for i in range(40)]
    base = prose(99, 400)
    texts += [edited(base, s, 0.01 * (s % 4)) for s in range(60)]  # one large group of near copies
    texts += [texts[3]] * 30 + [None, "", " ", "a b", "A  b", "a b c"]
    return texts


def result(frame):
    return {r.doc_id: (r.n_links, r.component_id) for r in frame.collect()}


def test_links_equal_brute_force(spark):
    texts = corpus()
    assert result(ngram_links(table(spark, texts))) == brute_force(texts)


def test_divided_groups_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 5000)
    texts = corpus()
    assert result(ngram_links(table(spark, texts))) == brute_force(texts)


def test_odd_rows_and_extra_columns(spark, odd_docs, no_docs):
    clashing = odd_docs.withColumn("key", F.lit(1)).withColumn("same", F.lit("x"))
    got = result(ngram_links(clashing))
    assert got[9] == (1, 9) and got[10] == (1, 9)
    assert got[0] == got[1] == got[2] == (2, 0)
    assert len(got) == odd_docs.count()
    assert result(ngram_links(no_docs)) == {}


def test_band_choice_reaches_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert bands * rows <= 160 and 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_gram_sets_follow_the_words():
    texts = ["a b c d e f", "A B C D E F", "a b c d e", "x", None]
    sets = [set(s.tolist()) for s in gram_sets(pa.array(texts), 5)]
    assert sets[0] == sets[1] and sets[2] < sets[0]
    assert [len(s) for s in sets] == [2, 2, 1, 1, 0]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = component_labels(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(51)} | {100 + i: 100 for i in range(30)}
