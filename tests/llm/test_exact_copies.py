"""Classes of equal texts against a plain dictionary, over odd rows and one very common text."""

import hashlib
from collections import defaultdict

import pytest

from tests.llm.conftest import ODD_TEXTS, table
from tierline.llm.exact_copies import copied_documents, exact_copies


def expected(rows, best=max):
    classes = defaultdict(list)
    for key, text in rows:
        classes[text or ""].append(key)
    out = []
    for key, text in rows:
        same = classes[text or ""]
        keep = best((k for k in same if k is not None), default=None)
        out.append((key, keep, len(same), key == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


@pytest.mark.parametrize("largest", [True, False])
@pytest.mark.parametrize("ways", [2, 8])
def test_equals_a_dictionary(spark, largest, ways):
    texts = [*ODD_TEXTS, *["a very common text"] * 400, *[f"text {i % 150}" for i in range(400)], "Text 1", "text 1 "]
    docs = table(spark, texts).repartition(7)
    got = exact_copies(docs, largest=largest, ways=ways)
    assert found(got) == expected(list(enumerate(texts)), max if largest else min)


def test_copies_meet_across_small_batches(spark):
    texts = [f"text {i % 40}" for i in range(300)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert found(exact_copies(table(spark, texts).repartition(5))) == expected(list(enumerate(texts)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_and_repeated_keys(spark):
    rows = [(None, "a"), (None, "a"), (None, "b"), (1, "b"), (2, "b"), (2, "b"), (3, None), (4, "")]
    docs = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id long, text string, keep_id string, copies int")
    assert found(exact_copies(docs)) == expected(rows)


def test_text_keys(spark):
    docs = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "name string, body string")
    assert [r[:3] for r in found(exact_copies(docs, "name", "body"))] == [("a", "b", 2), ("b", "b", 2), ("c", "c", 1)]


def test_documents_of_a_folder(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert found(copied_documents(spark, f"{tmp_path}/full")) == expected(list(enumerate(ODD_TEXTS)))
    assert copied_documents(spark, f"{tmp_path}/none").count() == 0
