"""Stored results of the batch jobs: one place for each job and input.

Every run writes a new version there and becomes the current result once its
write is committed.  Readers thus go from the old rows to the new ones at once, a
run that breaks off changes nothing, and results outlive the session.  Earlier
versions stay until whoever keeps the working folder removes them.
"""

from __future__ import annotations

import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from matchflow.session import work_root
from matchflow.sources import storage

VERSION = "version-"


def results_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Where the results of ``job`` over the input tables in ``folder`` are kept."""
    return f"{work_root(spark)}/results/{job}-{sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def next_version(spark: SparkSession, job: str, folder: str) -> str:
    """The path to which a new run writes its result; no other run has used it."""
    place = results_folder(spark, job, folder)
    numbers = [int(name.split("-")[1]) for name in storage.names(spark, place) if name.startswith(VERSION)]
    return f"{place}/{VERSION}{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:6]}"


def current_result(spark: SparkSession, job: str, folder: str) -> DataFrame:
    """The rows that the latest finished run of ``job`` over ``folder`` stored."""
    place = results_folder(spark, job, folder)
    path = storage.latest_whole(spark, place, VERSION)
    if path is None:
        raise FileNotFoundError(f"no finished run of {job} over {folder} in {place}")
    return spark.read.parquet(path)
