"""Quality and toxicity: accuracy on documents whose labels were held out."""

import os

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS
from tierline.llm.quality import scored_quality, with_quality
from tierline.llm.toxicity import Lexicon, fold, match, scored_toxicity, with_toxicity

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def accuracy(spark, scored, folder, label):
    """Share of right verdicts on held-out documents with label 0, and with label 1."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    right = F.avg((F.col("predicted") == F.col("label")).cast("int"))
    rows = scored.join(labels, "doc_id").where("held_out").groupBy("label").agg(right.alias("right")).collect()
    return {r.label: r.right for r in rows}


def test_quality_of_held_out_documents(spark, large):
    found = accuracy(spark, scored_quality(spark, large), large, "quality")
    assert found[0] > 0.8 and found[1] > 0.98


def test_toxicity_of_held_out_documents(spark, large):
    found = accuracy(spark, scored_toxicity(spark, large), large, "toxic")
    assert found[0] > 0.98 and found[1] > 0.9


@pytest.mark.parametrize(("score", "out"), [(with_quality, "quality_score"), (with_toxicity, "toxicity_score")])
def test_odd_rows(spark, odd_docs, no_docs, score, out):
    none = spark.createDataFrame([], LABELS)
    some = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(len(ODD_TEXTS))] + [(3, None, None)], LABELS)
    for labels in (none, some):
        rows = score(odd_docs.withColumn("label", F.lit("extra")), labels).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r[out] <= 1 for r in rows)
        assert score(no_docs, labels).count() == 0
    again = score(odd_docs.withColumn(out, F.lit("old")), none).collect()
    assert len(again[0]) == len(odd_docs.columns) + 1 and all(0 <= r[out] <= 1 for r in again)


def test_folding_and_exceptions():
    assert fold("Tr4ѕh, TRΑSH!") == " trash  trash  "
    matcher = Lexicon({" trash": 2.0, " mean ": 1.0}, ("trash can",), (0, 0, 0)).matcher()
    assert match("the trash can is full", matcher) == (0, 0)
    assert match("tr4shy words in the trash can", matcher)[0] > 0
    assert match("meaning", matcher) == match(None, matcher) == (0, 0)
    assert match("so mean", matcher)[1] > match("so mean" + " word" * 50, matcher)[1]
