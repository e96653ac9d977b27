"""The command-line entry point, and invariants of the catalog version history."""

from __future__ import annotations

import os
import tempfile

import pytest

from tierline.__main__ import main


def test_cli_report_writes_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(), "late")
    main(["report", "late_arrivals", "--data-dir", sf0001, "--out", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["report", "late_arrivals", "--data-dir", sf0001, "--out", out])


def test_cli_layer_jobs(spark, sf0001):
    main(["raw", "--feed", "bike", "--landing", os.path.join(sf0001, "bike_feed.parquet")])
    main(["trusted", "--feed", "bike"])
    assert spark.table("trusted_vehicles.bikes").count() > 0
