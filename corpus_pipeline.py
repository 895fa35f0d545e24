"""Prepare a training corpus from the table ``documents``, stage by stage.

Toxic documents go, of equal and of similar texts one stays, sources are mixed
towards even weights, and the documents are packed into batches. Each stage
takes ``(spark, docs, folder)``, where ``docs`` is what the stage before kept,
and returns a DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm import jobs
from clickwise.workspace import new_run_dir

STAGES = [
    ("drop toxic documents", jobs.without_toxic),
    ("drop exact duplicates", jobs.without_exact_duplicates),
    ("drop near duplicates", jobs.without_near_duplicates),
    ("mix sources", jobs.with_mixed_sources),
    ("pack into batches", jobs.in_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
