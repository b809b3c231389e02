"""Jobs that bring history, stored pages, the topic and fixture requests together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import extract as ex
from matchflow.operators import messages as msg
from matchflow.operators.merge import club_names, main_spellings, merge_results
from matchflow.plans.history import prepared_history
from matchflow.sources import tables
from matchflow.sources.results import next_version
from matchflow.sources.topic import stored_topic


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return msg.decode(stored_topic(folder, tables.MATCH_MESSAGES).read(spark))


def build_match_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every result once, with the number of rows that report it in each source.

    Matches whose sources disagree about the scores are marked.  Returns the stored table.
    """
    store = merge_results(history=prepared_history(spark, folder),
                          page=ex.extract(tables.result_pages(spark, folder)),
                          message=msg.to_prepared(_decoded(spark, folder)))
    out = next_version(spark, "build_match_store", folder)
    store.write.parquet(out)
    return spark.read.parquet(out)


def club_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a club's name in use, and the main one, to join sources by club."""
    named = (prepared_history(spark, folder), _decoded(spark, folder), tables.fixture_requests(spark, folder))
    history, topic, fixtures = map(club_names, named)
    return main_spellings(history.unionByName(topic).unionByName(fixtures))
