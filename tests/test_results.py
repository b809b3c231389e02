import pytest
from pyspark.sql import functions as F

from matchflow.plans.history import prepare_history
from matchflow.sources.results import current_result, next_version


def test_a_new_run_replaces_the_result_of_the_one_before(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/match_history.parquet")
    first, second = raw.filter("season is not null"), raw.filter("season is null").limit(5)
    with pytest.raises(FileNotFoundError):
        current_result(spark, "prepare_history", str(tmp_path))
    first.write.parquet(f"{tmp_path}/match_history.parquet")
    old = prepare_history(spark, str(tmp_path))
    rows = old.count()
    assert rows and current_result(spark, "prepare_history", f"{tmp_path}/").count() == rows
    second.write.mode("overwrite").parquet(f"{tmp_path}/match_history.parquet")
    new = prepare_history(spark, str(tmp_path))
    assert current_result(spark, "prepare_history", str(tmp_path)).inputFiles() == new.inputFiles()
    assert old.count() == rows  # a reader of the old rows keeps them


def test_a_run_that_breaks_off_changes_nothing(spark):
    rows = spark.range(3)
    rows.write.parquet(next_version(spark, "job", "/in"))
    fails = rows.select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("bigint")).otherwise(7).alias("id"))
    with pytest.raises(Exception, match="stop"):
        fails.write.parquet(next_version(spark, "job", "/in"))
    assert sorted(r.id for r in current_result(spark, "job", "/in").collect()) == [0, 1, 2]
