"""The pipeline stage by stage; all texts, labels and addresses are made up for the test."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_TEXTS, prose, table


def corpus(spark, folder):
    good = [prose(s, 80 + s) for s in range(120)]
    junk = [" ".join(f"{w}%%%" for w in prose(500 + s, 60).split()) for s in range(40)]
    toxic = [f"{prose(700 + s, 50)} idiot {prose(800 + s, 50)}" for s in range(40)]
    copies = [good[0], good[1] + " more", "write to ann@example.org " + good[2]]
    texts = [*good, *junk, *toxic, *copies, *ODD_TEXTS]
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 120 <= i < 160), int(160 <= i < 200)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages(spark, tmp_path):
    corpus(spark, tmp_path)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs = docs.withColumn("quality_score", F.lit(1)).withColumn("spans", F.lit("x")).withColumn("text_hash", F.lit(2))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert len(kept["quality"].keys() & range(120)) >= 118
    assert len(kept["quality"].keys() & range(120, 160)) <= 3
    assert len(kept["toxicity"].keys() & range(160, 200)) <= 2
    assert {200, 201}.isdisjoint(kept["near duplicates"]) and {0, 1} <= kept["near duplicates"].keys()
    assert not any("ann@example.org" in (t or "") for t in kept["personal data"].values())
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept["personal data"].keys()


def test_rows_with_one_id_or_none_are_told_apart(spark):
    a, b, c = (prose(s, 200) for s in range(3))
    rows = [(1, a), (7, a + " more"), (7, b), (7, b), (None, c), (None, c + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert len(kept) == 3 and {(1, a), (7, b)} < set(kept)


def test_no_documents(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
