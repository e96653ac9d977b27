"""Filter interactions against running all filters in all orders, one document at a time."""

import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from tests.llm.conftest import ODD_TEXTS, prose, table
from tierline.llm.filter_audit import audit_orders, bit_counts, filter_interactions, subset_survivors


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 100, 12345])
def test_bit_counts(n):
    words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint32)
    plain = [int(((words >> np.uint32(i)) & 1).sum()) for i in range(32)]
    assert bit_counts(words).tolist() == plain


def plain_audit(docs, labels):
    """docs: (doc_id, text, source); labels: doc_id -> (quality, toxic)."""
    seen, failed = {}, {}
    for key, text, _ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        failed[key] = {
            f for f, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                "D": bool(re.search(r"[#$%&*|]", text)),
                "E": text in seen,
            }.items() if fails
        }
        seen[text] = key
    rows, totals = {}, defaultdict(int)
    for part in {s or "" for _, _, s in docs}:
        ids = [k for k, _, s in docs if (s or "") == part]
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                left = [k for k in left if f not in failed[k]]
                totals[part, f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in failed[k] for k in ids) - len(gone),
                    sum(failed[k] == {f} for k in ids),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone),
                ]
    return sorted((*key, *row, totals[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def test_equals_all_orders_run_one_by_one(spark, tmp_path):
    long = [prose(i, 150 + 20 * i, 60 * (i + 1)) for i in range(12)]
    texts = [*ODD_TEXTS, *long, *long[:5], *(t.title() for t in long[:4]), *(t + " 5%" for t in long[3:8]), long[0]]
    sources = [None, "", "web", "books"]
    docs = [(i, t, sources[i % 4]) for i, t in enumerate(texts)]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, len(texts), 2)}
    frame = spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, source string, part string")
    frame.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(k, q, int(t)) for k, (q, t) in labels.items()] + [(4, None, None), (999, 1, 1)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(map(tuple, filter_interactions(spark, str(tmp_path)).collect())) == plain_audit(docs, labels)


def test_empty_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert filter_interactions(spark, str(tmp_path)).count() == 0


def test_other_filters_and_null_marks(spark):
    rows = spark.createDataFrame([("x", True, None), ("x", True, True), (None, False, False)], "p string, f boolean, g boolean")
    found = audit_orders(subset_survivors(rows, "p", ["f", "g"]), "p", ["f", "g"])
    got = {(r.p, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley) for r in found.collect()}
    assert got["x", "fg", 1] == (0, 2, 0, 1, 3) and got["x", "gf", 1] == (1, 1, 0, 0, 1)
    assert got[None, "gf", 2] == (1, 0, 0, 0, 0)
    with pytest.raises(ValueError):
        subset_survivors(rows, "p", ["f"] * 6)
