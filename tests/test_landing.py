"""Landing documents: first JSON value only, corrupt detection, records and field types."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tierline.sources.files import landing_schema, read_landing_folder
from tierline.sources.landing import explode_records, record_array, record_fields, with_documents

# Made-up landing bodies covering each document shape.
BODIES = [
    ("obj", '{"name": "A", "cc": 1197, "seats": "5"}'),
    ("arr", '  [{"name": "B", "cc": "998 cc"}, 7, {"name": null, "features": ["x"]}]'),
    ("empty", "[]"),
    ("lines", '{"name": "C"}\n{"name": "D"}'),
    ("cut", '{"name": "E", "cc": '),
    ("junk", "not json"),
]


def test_documents_records_and_types(spark):
    files = spark.createDataFrame(BODIES, "file_path string, body string")
    docs = with_documents(files)
    corrupt = {r.file_path for r in docs.where("_corrupt").collect()}
    assert corrupt == {"cut", "junk"}
    counts = dict(docs.select("file_path", F.size(record_array()).alias("n")).collect())
    assert counts == {"obj": 1, "arr": 2, "empty": 0, "lines": 1, "cut": 0, "junk": 0}
    fields = record_fields(explode_records(docs, ["file_path"]), ["file_path"])
    got = {(r.file_path, r.field, r.json_type) for r in fields.collect()}
    assert ("obj", "cc", "number") in got and ("arr", "cc", "string") in got
    assert ("arr", "name", "null") in got and ("arr", "features", "array") in got
    assert ("lines", "name", "string") in got and not any(f == "cut" for f, _, _ in got)


def test_one_schema_for_many_small_documents(spark, tmp_path):
    # Made-up documents: one in UTF-16, one cut off, and a field that is a number or text.
    for i in range(400):
        (tmp_path / f"day-{i % 20}").mkdir(exist_ok=True)
        (tmp_path / f"day-{i % 20}" / f"{i}.json").write_text(f'[{{"name": "N{i}", "cc": {i}}}]')
    (tmp_path / "wide.json").write_bytes('{"name": "W", "colour": "röd", "cc": "1 L"}'.encode("utf-16"))
    (tmp_path / "cut.json").write_text('{"name": "E", "only_here": ')
    folder = str(tmp_path)

    def seconds(job):
        job()  # the first run also loads classes
        start = time.perf_counter()
        job()
        return time.perf_counter() - start

    schema = landing_schema(spark, folder)
    assert schema.simpleString() == "struct<_corrupt_record:string,cc:string,colour:string,name:string>"
    rows = read_landing_folder(spark, folder)
    assert rows.count() == 402 and rows.where("colour = 'röd' AND cc = '1 L'").count() == 1
    scan = seconds(lambda: read_landing_folder(spark, folder, schema).write.format("noop").mode("overwrite").save())
    assert seconds(lambda: read_landing_folder(spark, folder)) < 4 * scan
