"""Shares, gapless slots and stability of rendezvous sharding."""

from collections import Counter

from pyspark.sql import functions as F

from tierline.llm.sharding import number_in_shard, shard_documents, shard_of


def shards(spark, weights, n=20_000):
    return [r.s for r in spark.range(n).select(shard_of(F.col("id"), weights).alias("s")).collect()]


def test_shares_follow_the_weights(spark):
    count = Counter(shards(spark, [1, 2, 0, 5]))
    assert count[2] == 0
    assert all(abs(count[s] / 20_000 - w / 8) < 0.02 for s, w in enumerate([1, 2, 0, 5]))


def test_a_new_shard_only_takes_records(spark):
    before, after = shards(spark, [1.0] * 10), shards(spark, [1.0] * 11)
    moved = [b for a, b in zip(before, after, strict=True) if a != b]
    assert set(moved) == {10} and abs(len(moved) / 20_000 - 1 / 11) < 0.01


def test_slots_have_no_gaps(spark, odd_docs, no_docs):
    keyed = odd_docs.select("doc_id", F.lit(0).alias("shard"))
    many = spark.range(5000).select(F.col("id").alias("doc_id"), shard_of(F.col("id"), [1.0] * 3).alias("shard"))
    for rows in (keyed, many, keyed.unionByName(keyed), keyed.where("false")):
        found = number_in_shard(rows, "shard", "doc_id").collect()
        for shard in {r.shard for r in found}:
            slots = sorted(r.slot for r in found if r.shard == shard)
            assert slots == list(range(len(slots)))


def test_documents_of_a_folder(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in shard_documents(spark, str(tmp_path)).collect()}
    assert len(rows) == odd_docs.count()
    assert rows[0].size == rows[1].size == 16 and rows[3].size == 19 and rows[0].text_crc32 == 0
    assert all(r.grown_shard in (r.shard, 40) for r in rows.values())
