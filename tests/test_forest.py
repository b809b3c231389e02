"""The forest over two features with many categories: its splits, its size and what it learns."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.functions import trees
from matchflow.operators import forest
from matchflow.operators import model as om


def _impurity(counts):
    return counts.sum() - (counts ** 2).sum() / counts.sum()


def test_a_split_is_the_best_of_all_divisions_into_two():
    # For two classes the best cut of the ordered categories is the best of all subsets.
    counts = np.random.default_rng(4).integers(1, 30, (7, 2)).astype(float)
    _, go_right, low, high = trees.best_split(counts)
    assert (counts[go_right].sum(axis=0) == high).all() and (counts[~go_right].sum(axis=0) == low).all()
    least = min(_impurity(counts[list(part)].sum(axis=0)) + _impurity(np.delete(counts, part, axis=0).sum(axis=0))
                for size in range(1, 7) for part in combinations(range(7), size))
    assert _impurity(low) + _impurity(high) == pytest.approx(least)


def test_categories_without_rows_go_with_the_larger_part():
    counts = np.array([[90, 0, 0], [0, 0, 0], [0, 0, 5]], float)
    assert trees.best_split(counts)[1].tolist() == [False, False, True]


def test_bootstrap_samples_are_as_large_as_the_rows_and_differ_between_trees():
    picks = np.random.default_rng(5).integers(0, 2 ** 63, 100_000).astype(np.uint64)
    first, second = (trees.bootstrap(picks, tree).astype(float) for tree in (0, 1))
    assert first.mean() == pytest.approx(1, abs=0.02) and first.var() == pytest.approx(1, abs=0.03)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_equal_rows_are_drawn_together_as_often_as_apart():
    picks = np.random.default_rng(6).integers(0, 2 ** 63, 100_000).astype(np.uint64)
    for number in (1, 3, trees.MOST_ALIKE):
        drawn = trees.bootstrap(picks, 0, np.full(len(picks), number)).astype(float)
        assert drawn.mean() == pytest.approx(number, rel=0.02) and drawn.var() == pytest.approx(number, rel=0.03)


def test_a_pairing_that_meets_often_takes_few_rows(spark):
    rows = spark.range(4000).selectExpr("1 as a", "2 as b", "int(id % 10 = 0) as label")
    found = forest.alike(rows, seed=1).toPandas()
    assert found.groupby("label")["alike"].sum().to_dict() == {0: 3600, 1: 400}
    assert len(found) == 4000 / trees.MOST_ALIKE and found["pick"].is_unique


def test_thousands_of_clubs_take_a_few_bytes_a_tree(spark, tmp_path):
    # Made-up league: clubs with an even number win at home, the others lose.
    rows = spark.range(12_000).select(
        F.concat(F.lit("H"), F.col("id") % 3000).alias("home_team"), F.concat(F.lit("A"), F.col("id") % 7).alias("away_team"),
        F.when(F.col("id") % 2 == 0, "home_win").otherwise("away_win").alias("result"))
    model = om.fit_outcome_model(rows, om.ForestSettings(num_trees=20))
    right = om.holdout_predictions(model, rows).filter("prediction = label").count()
    assert right > 0.99 * 12_000
    om.save(model, str(tmp_path / "model"))
    stored = sum(f.stat().st_size for f in (tmp_path / "model" / "stages").glob("*Forest*/**/*") if f.is_file())
    assert 0 < stored < 2 * 4 * 20 * 3001 + 50_000
    again = om.load(str(tmp_path / "model"))
    assert again.stages[-1].toDebugString == model.stages[-1].toDebugString


def test_the_forest_gets_each_pairing_once_with_its_number(spark, monkeypatch):
    # Made-up league: 12 pairings, each met 50 times.
    rows = spark.range(600).select(
        F.concat(F.lit("H"), F.col("id") % 4).alias("home_team"), F.concat(F.lit("A"), F.col("id") % 3).alias("away_team"),
        F.when(F.col("id") % 4 < 2, "home_win").otherwise("draw").alias("result"))
    fit, seen = forest.CategoryForest._fit, []

    def watched(self, dataset):
        seen.append(dataset.agg(F.count("*"), F.sum("matches")).first())
        return fit(self, dataset)

    monkeypatch.setattr(forest.CategoryForest, "_fit", watched)
    om.fit_outcome_model(rows, om.ForestSettings(num_trees=2))
    assert [tuple(row) for row in seen] == [(12, 600)]


def test_numbered_rows_are_drawn_like_repeated_ones(spark):
    once = spark.createDataFrame([(0, 1, 0, 20), (0, 1, 0, 3), (2, 1, 1, 5)], "a int, b int, label int, n int")
    repeated = once.select("a", "b", "label", F.explode(F.sequence(F.lit(1), "n"))).drop("col")
    assert sorted(forest.alike(once, 1, F.col("n")).collect()) == sorted(forest.alike(repeated, 1).collect())
