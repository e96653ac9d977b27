"""Table and file writes: replace, append, merge and their failure cases."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierline.sinks.files import write_files
from tierline.sinks.tables import TableNotFound, append_table, merge_table, replace_table, table_exists, write_table
from tierline.steps import run_step


def test_replace_twice_and_with_new_schema(spark):
    name = "t_sinks.replaced"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    assert spark.table(name).count() == 1
    replace_table(spark.createDataFrame([(2.5,)], "x double"), name)
    assert spark.table(name).columns == ["x"] and spark.table(name).first()[0] == 2.5


def test_replace_reading_itself(spark):
    name = "t_sinks.self_read"
    replace_table(spark.createDataFrame([(1,)], "k int"), name)
    replace_table(spark.table(name).withColumn("k", F.col("k") + 1), name)
    assert spark.table(name).first()[0] == 2


def test_failed_replace_keeps_old_table(spark):
    name = "t_sinks.kept"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    failing = spark.range(10).withColumn("v", F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")))
    with pytest.raises(Exception):
        replace_table(failing, name)
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a")]


def test_append_matches_by_name_and_refuses_missing_table(spark):
    name = "t_sinks.appended"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    append_table(spark.createDataFrame([("b", 2), ("b", 2)], "v string, k int"), name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b"), (2, "b")]
    with pytest.raises(TableNotFound):
        append_table(spark.createDataFrame([(1,)], "k int"), "t_sinks.never_created")
    assert not table_exists(spark, "t_sinks.never_created")


def test_merge_requires_table_and_keys(spark):
    src = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(TableNotFound):
        merge_table(src, "t_sinks.no_target", ["k"])
    with pytest.raises(ValueError):
        write_table(src, "t_sinks.x", mode="upsert")


def test_merge_failure_leaves_table(spark):
    name = "t_sinks.merged"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), name)
    with pytest.raises(Exception):
        merge_table(spark.createDataFrame([(1, "x"), (1, "y")], "k int, v string"), name, ["k"])
    assert [tuple(r) for r in spark.table(name).collect()] == [(1, "a")]
    merge_table(spark.createDataFrame([(1, "x"), (3, "z")], "k int, v string"), name, ["k"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "x"), (3, "z")]


def test_file_sink_modes(spark):
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_files(spark.createDataFrame([(1,)], "k int"), path)
    with pytest.raises(Exception):
        write_files(spark.createDataFrame([(2,)], "k int"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [1]
    write_files(spark.createDataFrame([(3,)], "k int"), path, mode="overwrite")
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]


def test_step_rejects_non_frame_and_writes_nothing(spark):
    with pytest.raises(TypeError):
        run_step(spark, lambda x: 42, {"x": spark.range(1)}, "t_sinks.step_{label}", {"label": "never"})
    assert not table_exists(spark, "t_sinks.step_never")


def test_step_fills_destination(spark):
    out = run_step(
        spark,
        lambda x, *, label: x.withColumn("label", F.lit(label)),
        {"x": spark.range(2)},
        "t_sinks.Step_{label}",
        {"label": "ok"},
    )
    assert table_exists(spark, "t_sinks.step_ok") and out.count() == 2


def test_partition_values_round_trip(spark):
    from tierline.plans.io import decode_partition_value, encode_partition_value

    # Made-up type values: empty, null, a leading percent sign, trailing space, case variants.
    values = ["", None, "%", "%x", "SUV ", "suv", "SUV", "a/b"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    path = os.path.join(tempfile.mkdtemp(), "parts")
    df.withColumn("p", encode_partition_value(F.col("t"))).write.partitionBy("p").parquet(path)
    folders = [f for f in os.listdir(path) if f.startswith("p=")]
    assert len(folders) == len(values)
    back = spark.read.schema("t string, p string").parquet(path).select("t", decode_partition_value(F.col("p")).alias("d"))
    assert all((r.t == r.d) or (r.t is None and r.d is None) for r in back.collect())


def test_any_format_round_trip_xml_and_text(spark):
    from tierline.sources.files import read_files

    df = spark.createDataFrame([(1, 'a, "b"'), (2, None), (3, "")], "k int, v string")
    base = tempfile.mkdtemp()
    write_files(df, os.path.join(base, "x"), format="xml", options={"rowTag": "vehicle"})
    back = read_files(spark, os.path.join(base, "x"), format="xml", options={"rowTag": "vehicle"}, schema=df.schema)
    assert sorted((r.k, r.v) for r in back.collect() if r.k != 3) == [(1, 'a, "b"'), (2, None)]
    write_files(df.select("v").where("v IS NOT NULL"), os.path.join(base, "t"), format="text")
    assert sorted(r[0] for r in read_files(spark, os.path.join(base, "t"), format="text").collect()) == ["", 'a, "b"']


def test_merge_keeps_buckets(spark):
    from tierline.sinks.tables import bucket_spec

    name = "t_sinks.bucketed"
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), name, bucket_by=(4, ["k"]))
    merge_table(spark.createDataFrame([(2, "x"), (5, "y")], "k int, v string"), name, ["k"])
    assert bucket_spec(spark, name) == (4, ["k"])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "x"), (5, "y")]
