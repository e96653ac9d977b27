"""Jobs without reference SQL, checked against plain-Python versions over the same tables."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tierline.plans import duplicates, landing, vehicles

FOLDERS = ["sf0.01", "odd"]


def _table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pylist()


def _fold(text):
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


def _parse_first(body: str):
    """The first JSON value of a text, or None when it does not begin with a complete one."""
    try:
        value, _ = json.JSONDecoder().raw_decode(body.lstrip())
        return value
    except ValueError:
        return None


def _json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.exists(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_reports(spark, folder):
    path = _folder(folder)
    files = _table(folder, "landing_files")
    corrupt, summary, profile = set(), defaultdict(lambda: [0, 0, 0, 0]), defaultdict(lambda: [set(), 0])
    for f in files:
        value = _parse_first(f["body"])
        s = summary[(f["feed"], f["batch_id"])]
        s[0] += 1
        s[3] += len(f["body"].encode("utf-8"))
        if value is None:
            corrupt.add(f["file_path"])
            s[1] += 1
            continue
        records = [value] if isinstance(value, dict) else [r for r in value if isinstance(r, dict)] if isinstance(value, list) else []
        s[2] += len(records)
        for r in records:
            for k, v in r.items():
                p = profile[(f["feed"], k, _json_type(v))]
                p[0].add(f["file_path"])
                p[1] += 1
    got_corrupt = {r.file_path for r in landing.corrupt_landing_files(spark, path).collect()}
    assert got_corrupt == corrupt
    got_summary = {(r.feed, r.batch_id): [r.files, r.corrupt_files, r.records, r.bytes] for r in landing.landing_batch_summary(spark, path).collect()}
    assert got_summary == dict(summary)
    got_profile = {(r.feed, r.field, r.json_type): (r.files, r.records) for r in landing.json_field_type_profile(spark, path).collect()}
    assert got_profile == {k: (len(v[0]), v[1]) for k, v in profile.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_names(spark, folder):
    path = _folder(folder)
    per_fold = defaultdict(lambda: [set(), 0])
    for feed, table in (("car", "car_feed"), ("bike", "bike_feed")):
        for r in _table(folder, table):
            if r["name"] is None:
                continue
            f = _fold(r["name"])
            if f:
                per_fold[(feed, f)][0].add(r["name"])
                per_fold[(feed, f)][1] += 1
    expected = {k: (len(v[0]), v[1]) for k, v in per_fold.items() if len(v[0]) >= 2}
    got = {(r.feed, r.folded_name): (r.variants, r.rows) for r in duplicates.near_duplicate_names(spark, path).collect()}
    assert got == expected


def _latest(folder):
    latest = {}
    for feed, table in (("car", "car_feed"), ("bike", "bike_feed")):
        for r in _table(folder, table):
            if r["name"] is None:
                continue
            key = (feed, r["name"])
            if key not in latest or (r["ingested_at"], r["record_id"]) > (latest[key]["ingested_at"], latest[key]["record_id"]):
                latest[key] = r
    return latest


def _first_number(text):
    if text is None:
        return None
    m = re.search(r"[0-9]+[.]?[0-9]*", text)
    if not m:
        return None
    import numpy as np

    return float(np.float32(m.group(0)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_brand_summary_and_unknown_brands(spark, folder):
    path = _folder(folder)
    brands = {_fold(b["brand_name"]): b for b in _table(folder, "brands")}
    groups = defaultdict(list)
    for (feed, _), r in _latest(folder).items():
        b = brands.get(_fold(r["brand"])) if r["brand"] is not None else None
        groups[(feed, b["brand_id"] if b else None)].append(_first_number(r["power"]))
    expected = {k: (len(v), round(sum(p for p in v if p is not None) / len([p for p in v if p is not None]), 6) if any(p is not None for p in v) else None) for k, v in groups.items()}
    got = {(r.feed, r.brand_id): (r.vehicles, round(r.avg_power, 6) if r.avg_power is not None else None) for r in vehicles.brand_summary(spark, path).collect()}
    assert got == expected
    unknown = Counter()
    for feed, table in (("car", "car_feed"), ("bike", "bike_feed")):
        for r in _table(folder, table):
            if r["brand"] is not None and _fold(r["brand"]) not in brands:
                unknown[(feed, r["brand"])] += 1
    assert {(r.feed, r.brand): r.rows for r in vehicles.unknown_brands(spark, path).collect()} == dict(unknown)
