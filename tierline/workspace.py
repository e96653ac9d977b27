"""Shared working folders for intermediate files, checkpoints and stream state.

The base folder is the session's ``spark.checkpoint.dir`` (the cluster's shared
checkpoint location), else the SparkContext checkpoint folder, else a folder
under the session warehouse.  Never a machine-local temporary folder: every
executor must see what another one wrote.  Each call gets a fresh, uniquely
named sub-folder so concurrent and repeated runs never collide.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def base_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_tierline_work"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """``DataFrame.checkpoint()`` needs a checkpoint folder; set one only when none is set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base_dir(spark) + "/rdd")


def new_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path (not created) under the shared base for one run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{base_dir(spark)}/tierline/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"
