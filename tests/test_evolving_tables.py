"""Appends whose columns differ from the table's.  All rows are made up for the tests."""

from __future__ import annotations

import json
from tierline.sinks.tables import append_evolving, replace_table


def test_columns_come_go_and_widen(spark):
    table = "raw_vehicles.evolving"
    replace_table(spark.createDataFrame([("a", 1998, None)], "name string, cc long, note string"), table)
    steps = [
        ([("b", 7)], "NAME string, seats long"),
        ([("c", "1,197 cc")], "name string, cc string"),
        ([("d", 2.0), ("e", 2.5)], "name string, cc double"),
        ([("f", 3)], "name string, note long"),  # the text column has held no value yet
        ([("g", None)], "name string, seats string"),  # and this one brings none
        ([("h", (1, "x"))], "name string, size struct<w: long, unit: string>"),
        ([("i", ("y", 2, 3))], "name string, size struct<unit: string, w: long, h: long>"),
    ]
    for rows, schema in steps:
        append_evolving(spark.createDataFrame(rows, schema), table)
    found = spark.table(table)
    kinds = {f.name: f.dataType.simpleString() for f in found.schema}
    assert kinds == {"name": "string", "cc": "string", "note": "bigint", "seats": "bigint", "size": "struct<w:bigint,unit:string,h:bigint>"}
    got = {r.name: (r.cc, r.note, r.seats, r["size"] and tuple(r["size"])) for r in found.collect()}
    assert got == {
        "a": ("1998", None, None, None), "b": (None, None, 7, None), "c": ("1,197 cc", None, None, None),
        "d": ("2", None, None, None), "e": ("2.5", None, None, None), "f": (None, 3, None, None),
        "g": (None, None, None, None), "h": (None, None, None, (1, "x", None)), "i": (None, None, None, (2, "y", 3)),
    }


DOCUMENTS = [
    [{"name": "A", "type": "SUV", "cc": 1998, "mileage": "18 kmpl", "power": None, "features": []}],
    [{"name": "B", "type": None, "cc": None}, {"name": "", "cc": "1,197 cc", "seats": 5}],
    "{\"name\": \"cut o",
    [],
    [{"name": "A", "type": "SUV", "cc": 99, "features": ["abs"], "dimensions": {"length_mm": 3}}],
]


def _write(folder, documents):
    folder.mkdir(parents=True)
    for i, body in enumerate(documents):
        (folder / f"{i}.json").write_text(body if isinstance(body, str) else json.dumps(body))
