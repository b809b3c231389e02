"""Inputs made up to be awkward: open blocks, wide spaces, broken payloads, repeated
publishing, and the same rows stored in different ways."""

from pyspark.sql import functions as F

from matchflow.functions.html_blocks import page_blocks
from matchflow.functions.readers import day_month_date
from matchflow.operators import messages
from matchflow.operators.model import ForestSettings, fit_outcome_model
from matchflow.session import new_work_folder
from matchflow.sources.topic import Topic


def test_blocks_inside_an_open_block_count():
    block = '<a class="game_link"><div class="status">{}.9, 17:00</div>'
    html = block.format(1) + block.format(2) + "</a>" + block.format(3) + "</a>"
    assert [b["status"] for b in page_blocks(html)] == ["1.9, 17:00", "2.9, 17:00", "3.9, 17:00"]


def test_wide_space_before_the_comma(spark):
    row = spark.range(1).select(day_month_date(F.lit("7.9\u00a0, 17:00"), F.lit(2024)).cast("string")).first()
    assert row[0] == "2024-09-07"


def test_only_json_objects_are_messages(spark):
    good = '{"home_team": "A", "home_goals": 1, "date": "2025-08-01"}'
    payloads = [good, good + " trailing", good + good, f"{good},{good}", "{'home_team': 'A'}", "null", "[]", "", "OK", None]
    records = spark.createDataFrame([(k, p) for k, p in enumerate(payloads)], "k int, value string")
    found = {r.k: r.home_team for r in messages.decode(records, keep=["k"]).collect()}
    assert found == {k: "A" if k == 0 else None for k in range(len(payloads))}


def test_a_second_publish_gives_new_offsets(spark):
    topic = Topic(folder=f"{new_work_folder(spark, 'test-topic')}/topic")
    rows = spark.range(20).select(F.col("id").cast("string").alias("value"))
    assert topic.publish(rows) == topic.publish(rows) == 20
    assert spark.read.parquet(topic.folder).select("partition", "offset").distinct().count() == 40


def test_the_model_does_not_depend_on_partitions(spark):
    rows = spark.range(400).select(
        F.concat(F.lit("T"), F.col("id") % 7).alias("home_team"), F.concat(F.lit("T"), F.col("id") % 5).alias("away_team"),
        F.element_at(F.array(F.lit("home_win"), F.lit("draw"), F.lit("away_win")),
                     (F.xxhash64("id") % 3 + 3).cast("int") % 3 + 1).alias("result")).cache()
    settings = ForestSettings(num_trees=5)
    forests = [fit_outcome_model(rows.repartition(n), settings).stages[-1].toDebugString.split("\n", 1)[1]
               for n in (3, 11)]
    assert forests[0] == forests[1]
