"""Encoding, decoding and quarantining match messages."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchflow.operators import messages as msg
from matchflow.plans import messages
from matchflow.plans.oracle import reference_sql
from matchflow.schemas import RAW_MATCH
from matchflow.sources.topic import Topic
from tests.conftest import assert_same

CASES = [
    (messages.publish_match_messages, "coerced_messages"),
    (messages.message_roundtrip, "roundtrip_messages"),
    (messages.decode_messages, "decoded_messages"),
    (messages.undecodable_messages, "undecodable_messages"),
    (messages.messages_to_prepared, "prepared_messages"),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_message_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), reference_sql(sql), folder)


def test_publishing_coerces_bad_scores_to_zero(spark):
    # Made-up raw rows with a junk, a missing, a fractional and a padded score.
    rows = spark.createDataFrame([("f", None, "2021-01-01", "A", None, "abc", None),
                                  ("f", "s", None, "B", "C", "2.7", " 3 ")], RAW_MATCH)
    out = msg.encode(rows).collect()
    assert [(r.home_goals, r.away_goals) for r in out] == [(0, 0), (2, 3)]
    assert out[0].value == ('{"date":"2021-01-01","season":null,"home_team":"A","away_team":null,'
                            '"home_goals":0,"away_goals":0}')


def test_decoding_tolerates_broken_payloads(spark):
    # Made-up payloads: broken JSON, non-objects and mistyped fields.
    payloads = [
        '{"date": "2025-08-01 12:00:00", "season": "x", "home_team": "A", "away_team": "B", '
        '"home_goals": 1, "away_goals": 2, "minute": 90}',
        '{"date": "2025-08-01", "home_team": "A", "away_team": "B", "home_goals": "2", "away_goals": 1}',
        '{"date": "2025-08-01", "home_team": "A", "away_team": "B", "home_goals": 2.5, "away_goals": 1}',
        '{"date": "2025-08-01", "home_team": "A", "away_team": "B", "away_goals": 1}',
        '{"Date": "2025-08-01", "home_team": "A"}',
        '{"date": "2025-', "null", "[]", "", "OK", "{}",
        '{"home_team": "A"}]', '{"home_team": "A"}] tail', '{"home_team": "A"} tail', '{"home_team": "A"}, {}',
        '[{"home_team": "A"}]', '{"home_team": "A"}}',
    ]
    records = spark.createDataFrame([(i, bytearray(p.encode())) for i, p in enumerate(payloads)],
                                    "offset long, value binary")
    got = {r.offset: r for r in msg.decode(records, keep=["offset"]).collect()}
    assert (got[0].home_goals, got[0].away_goals, got[0].season) == (1, 2, "x")
    assert got[0].event_time is not None
    for i in (1, 2, 3):
        assert got[i].home_goals is None and got[i].away_goals == 1 and got[i].home_team == "A"
    assert got[4].date is None and got[4].home_team == "A"
    for i in range(5, len(payloads)):
        assert all(got[i][f] is None for f in msg.MESSAGE_FIELDS)
    quarantined = {r.offset for r in msg.undecodable(records.withColumns({
        "partition": F.lit(0), "timestamp": F.current_timestamp()})).collect()}
    assert quarantined == set(range(4, len(payloads)))


texts = st.one_of(st.none(), st.text(max_size=30))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, texts, texts, texts, texts, texts), min_size=1, max_size=20))
def test_encode_then_decode_returns_the_published_values(spark, rows):
    # Made-up match rows with arbitrary text, quotes, escapes and Unicode.
    raw = spark.createDataFrame([("f", *r) for r in rows], RAW_MATCH)
    encoded = msg.encode(raw)
    decoded = msg.decode(encoded).drop("event_time")
    expected = encoded.drop("value")
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0
    assert decoded.filter(F.col("home_goals").isNull() | F.col("away_goals").isNull()).count() == 0


def test_folder_topic_publish_counts_and_reads_back(spark, tmp_path):
    # Made-up match row, published three times.
    rows = spark.createDataFrame([("f", "s", "2021-01-01", "A", "B", "1", "2")] * 3, RAW_MATCH)
    topic = Topic(folder=str(tmp_path / "topic"))
    assert topic.publish(msg.encode(rows)) == 3
    back = msg.decode(topic.read(spark)).collect()
    assert len(back) == 3 and {(r.home_team, r.home_goals, r.away_goals) for r in back} == {("A", 1, 2)}
    with pytest.raises(ValueError):
        Topic()
