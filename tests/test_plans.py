"""Physical plan shapes: no shuffle where none is needed, pruned scans, one
JSON parse per payload, and Python only in the page parse."""

from matchflow.operators import messages as msg
from matchflow.plans import history, learning, messages, pages, streams
from matchflow.sources.topic import stored_topic


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preparation_is_one_narrow_stage(spark, sf0001):
    plan = physical(history.prepared_history(spark, sf0001))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_preparation_pushes_null_checks_to_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = physical(history.prepared_history(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for column in ["date", "home_team", "away_team", "home_goals", "away_goals"]:
        assert f"IsNotNull({column})" in plan


def test_scan_reads_only_the_needed_columns(spark, sf0001):
    plan = physical(history.match_summary(spark, sf0001))
    assert "ReadSchema: struct<date:string,home_team:string,away_team:string,home_goals:string,away_goals:string>" in plan
    plan = physical(messages.decode_messages(spark, sf0001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_payload_is_parsed_once_even_under_filters(spark, sf0001):
    records = stored_topic(sf0001, "match_messages").read(spark)
    prepared = msg.to_prepared(msg.decode(records, keep=["partition", "offset"]))
    assert physical(prepared).count("from_json(") == 1


def test_python_runs_only_in_the_page_parse(spark, sf0001):
    for df in [history.prepared_history(spark, sf0001), messages.decode_messages(spark, sf0001),
               streams.stream_late_drops(spark, sf0001), learning.team_index(spark, sf0001)]:
        assert "Python" not in physical(df)
    page_plan = physical(pages.page_block_fields(spark, sf0001))
    assert page_plan.count("ArrowEvalPython") == 1


def test_per_page_counts_need_no_shuffle_after_the_parse(spark, sf0001):
    plan = physical(pages.page_extract_counts(spark, sf0001))
    above_parse = plan.split("ArrowEvalPython")[0]
    assert "Exchange" not in above_parse


def test_window_totals_aggregate_partially_before_the_shuffle(spark, sf0001):
    from matchflow.operators.windows import goal_events, team_goals_by_window
    records = stored_topic(sf0001, "match_messages").read(spark)
    plan = physical(team_goals_by_window(goal_events(msg.decode(records))))
    assert plan.count("HashAggregate") >= 2 and "Exchange hashpartitioning" in plan
