"""The outcome model: indexes against reference SQL, and invariants of the
fitted forest (it has no SQL statement of its own)."""

import pytest
from pyspark.sql import functions as F

from matchflow.operators import model as om
from matchflow.plans import learning
from matchflow.plans.oracle import reference_sql
from tests.conftest import assert_same, data_folder

CASES = [
    (learning.team_index, "team_indexes"),
    (learning.training_features, "training_feature_rows"),
    (learning.fixture_features, "fixture_feature_rows"),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_index_jobs_match_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), reference_sql(sql), folder)


def test_index_table_is_the_fitted_indexers_order(spark, sf001):
    training = learning.training_rows(spark, sf001)
    fitted = om.fit_team_indexes(training)
    table = learning.team_index(spark, sf001)
    for side, labels in zip(["home", "away"], fitted.labelsArray):
        ordered = [r.team for r in table.filter(F.col("side") == side).orderBy("team_index").collect()]
        assert ordered == list(labels)


def test_indexer_order_ties_and_unseen_names(spark):
    # Made-up names: "c" twice, a tie between "a" and "b", and a NULL.
    rows = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "x"), ("c", "x"), (None, "x")],
                                 "home_team string, away_team string")
    fitted = om.fit_team_indexes(rows)
    assert list(fitted.labelsArray[0]) == ["c", "a", "b"]
    probe = spark.createDataFrame([("c",), ("a",), ("b",), ("zz",), (None,)], "home_team string") \
        .withColumn("away_team", F.lit("x"))
    assert [r.home_team_index for r in om.team_features(fitted, probe).collect()] == [0.0, 1.0, 2.0, 3.0, 3.0]


def test_many_teams_raise_the_bin_count(spark):
    # Made-up league of 60 clubs, more than the default 50 bins allow.
    data = [(f"T{i % 60:02d}", f"T{(i * 7 + 1) % 60:02d}", "home_win" if i % 3 else "draw")
            for i in range(600)]
    rows = spark.createDataFrame(data, "home_team string, away_team string, result string")
    model = om.fit_outcome_model(rows, om.ForestSettings(num_trees=3))
    assert model.stages[-1].getOrDefault("maxBins") == 61
    assert model.transform(rows).count() == 600


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return learning.score_current_season(spark, sf001).toPandas()


def test_probabilities_are_a_distribution_and_pick_the_prediction(scored):
    assert len(scored) > 0
    for probs, prediction in zip(scored.probability, scored.prediction):
        probs = list(probs)
        assert len(probs) == 3 and all(0.0 <= p <= 1.0 for p in probs)
        assert abs(sum(probs) - 1.0) < 1e-9
        assert prediction == float(probs.index(max(probs)))


def test_same_pair_same_probabilities(scored):
    keyed = scored.assign(p=scored.probability.map(lambda v: tuple(round(x, 12) for x in v)))
    assert keyed.groupby(["home_team", "away_team"]).p.nunique().max() == 1


def test_reloaded_model_predicts_the_same(spark, sf001):
    out = learning.model_reload_predictions(spark, sf001)
    assert out.count() > 0
    assert out.filter(F.col("prediction") != F.col("reloaded_prediction")).count() == 0


def test_fixture_predictions(spark, sf001):
    out = learning.predict_fixtures(spark, sf001).toPandas()
    fixtures = spark.read.parquet(f"{sf001}/fixture_requests.parquet").toPandas()
    assert sorted(out.fixture_id) == sorted(fixtures.fixture_id)
    assert set(out.predicted_result) <= {"Home Win", "Draw", "Away Win"}
    assert out.groupby(["home_team", "away_team"], dropna=False).predicted_result.nunique().max() == 1
    training = learning.training_rows(spark, sf001).toPandas()
    unseen = out[~out.home_team.isin(set(training.home_team)) & ~out.away_team.isin(set(training.away_team))]
    assert unseen.predicted_result.nunique() <= 1


def test_saving_over_an_existing_model_needs_overwrite(spark, sf001, tmp_path):
    trained = learning.trained_model(spark, sf001)
    model = om.load(trained.model)
    with pytest.raises(Exception):
        om.save(model, trained.model)
    om.save(model, str(tmp_path / "copy"))
    om.save(model, str(tmp_path / "copy"), overwrite=True)


def test_accuracy_beats_the_majority_class_on_a_large_holdout(spark):
    folder = data_folder("sf0.1")
    row = learning.holdout_accuracy(spark, folder).first()
    assert row.rows >= 1000
    assert 0.0 <= row.majority_share <= 1.0 and 0.0 <= row.accuracy <= 1.0
    assert row.accuracy > row.majority_share


def test_labels_come_from_result_else_scores_else_fail(spark):
    # Made-up one-row tables.
    with_result = spark.createDataFrame([("away_win",)], "result string")
    with_scores = spark.createDataFrame([(0, 2)], "home_goals int, away_goals int")
    assert om.labelled(with_result).first().label == 2.0
    assert om.labelled(with_scores).first().label == 2.0
    with pytest.raises(ValueError):
        om.labelled(spark.createDataFrame([("a",)], "home_team string"))


def test_accuracy_of_an_empty_holdout_has_zero_rows(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = om.accuracy_summary(empty).first()
    assert row.rows == 0 and row.accuracy is None and row.majority_share is None


def test_learning_needs_matches_and_deals_a_frequent_pairing_out(spark):
    from matchflow.operators.model import ForestSettings, fit_outcome_model

    rows = spark.range(4000).selectExpr("'A' as home_team", "'B' as away_team", "cast(id % 3 as int) as home_goals",
                                        "1 as away_goals", "id as day")
    with pytest.raises(ValueError, match="no matches to learn from"):
        fit_outcome_model(rows.limit(0))
    settings = ForestSettings(num_trees=3, rows_per_partition=100)
    trees = {fit_outcome_model(rows.repartition(n), settings).stages[-1].toDebugString.split("\n", 1)[1]
             for n in (1, 7)}
    assert len(trees) == 1
