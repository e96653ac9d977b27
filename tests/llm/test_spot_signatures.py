"""Likeness of fingerprints, the order of followers, and the join against all pairs."""

import hashlib
from itertools import combinations

import pyarrow as pa

from tests.llm.conftest import ODD_TEXTS, prose, table
from tierline.llm.spot_signatures import alike_pairs, edited_documents, likeness, spot_sets


def running_text(seed, words):
    return " ".join(w if i % 4 else f"the {w}" for i, w in enumerate(prose(seed, words, 5000).split()))


def test_equal_and_edited_texts():
    a, b = running_text(1, 400), running_text(2, 400)
    same, other, half = (next(spot_sets(pa.array([t]))) for t in (a, b, a[: len(a) // 2] + b[: len(a) // 2]))
    assert likeness(same, next(spot_sets(pa.array([a])))) == 1
    assert likeness(same, other) < 0.2 < likeness(same, half) < 0.6


def test_documents_follow_each_other_in_descending_order(spark, tmp_path):
    texts = [*ODD_TEXTS, *(running_text(s, 30 + s) for s in range(40))]
    table(spark, texts).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in edited_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for doc, row in rows.items():
        own, following = texts[doc] or "", texts[doc - 1] or ""
        edited = own[: len(own) - len(own) // 2] + following[: len(own) // 2]
        assert row.n_chars == len(own)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1


def test_join_finds_all_alike_pairs(spark, odd_docs, no_docs):
    texts = [running_text(s, 120) for s in range(12)]
    for base in texts[:6]:
        words = base.split()
        texts += [" ".join([*words[: 3 * k], "changed", *words[3 * k + 1 :]]) for k in range(4)]
    sets = list(spot_sets(pa.array(texts)))
    smallest = {}
    for i, s in enumerate(sets):
        smallest.setdefault(s.tobytes(), i)
    wanted = {(a, b) for a, b in combinations(sorted(smallest.values()), 2) if likeness(sets[a], sets[b]) >= 0.8}
    assert {(r.key_a, r.key_b) for r in alike_pairs(table(spark, texts)).collect()} == wanted and wanted
    assert alike_pairs(odd_docs).count() == 0 and alike_pairs(no_docs).count() == 0


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert edited_documents(spark, str(tmp_path)).count() == 0
