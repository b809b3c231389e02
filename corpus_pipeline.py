"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where
``docs`` has the columns of the ``documents`` table, and all but the last return
such rows again.  ``run`` applies them all and keeps each step's result as Parquet
in the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import line_spread, quality_rules, simhash
from matchflow.llm.jobs import pack_documents
from matchflow.session import new_work_folder
from matchflow.sources.tables import read_table


def _with_text(rows: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` only, their text replaced and its length counted again."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove menus, sign runs and notices line by line; drop documents that fail."""
    return _with_text(quality_rules.judge(docs).filter("kept"), "cleaned", docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that stand on many sources."""
    return _with_text(line_spread.drop_spread_lines(docs), "text", docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens a place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
