"""The outcome model: predicts a home win, draw or away win from the two team names.

Home and away names are indexed separately (most frequent first, ties by
name; unseen or NULL names share the extra index ``n``), packed into a
two-feature vector whose features are both categorical, and fed to a
three-class random forest, all as one MLlib pipeline.  The forest is
:class:`matchflow.operators.forest.CategoryForest`, since names grow with the history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.functions.outcomes import label_decode, label_encode, match_result
from matchflow.operators.forest import CategoryForest
from matchflow.operators.partitioning import dense_index

TEAMS = ["home_team", "away_team"]
INDEXES = ["home_team_index", "away_team_index"]
FEATURES = "features"


@dataclass(frozen=True)
class ForestSettings:
    """Settings of the outcome forest, which splits by Gini impurity and draws a bootstrap
    sample as large as the training rows for each tree.

    ``min_bins`` is raised to one more than the number of known names of the
    larger side, so every name (and the shared unseen index) gets its own bin.
    """

    num_trees: int = 100
    max_depth: int = 5
    min_bins: int = 50
    seed: int = 42
    rows_per_partition: int = 25_000
    least_partitions: int = 8


def labelled(matches: DataFrame) -> DataFrame:
    """Add ``label``: home_win 0.0, draw 1.0, away_win 2.0.

    The label comes from ``result`` when the table has it, otherwise from the
    two scores; a table with neither cannot be labelled and is an error
    (rather than silently labelling every match a draw).
    """
    if "result" in matches.columns:
        return matches.withColumn("label", label_encode("result"))
    if {"home_goals", "away_goals"} <= set(matches.columns):
        return matches.withColumn("label", label_encode(match_result("home_goals", "away_goals")))
    raise ValueError("matches need a result column or both scores to be labelled")


def team_indexer() -> StringIndexer:
    """Indexes home and away names independently; unseen and NULL names get ``n``."""
    return StringIndexer(inputCols=TEAMS, outputCols=INDEXES, handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def fit_team_indexes(training: DataFrame) -> StringIndexerModel:
    """Fit the home and away name indexers on training rows."""
    return team_indexer().fit(training.select(*TEAMS))


def max_bins(indexes: StringIndexerModel, settings: ForestSettings) -> int:
    """Bins for the forest: at least one per known name on either side, plus one."""
    known = max(len(labels) for labels in indexes.labelsArray)
    return max(settings.min_bins, known + 1)


def fit_outcome_model(training: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit indexers, assembler and forest as one pipeline model on labelled training rows.

    Matches of the same two clubs with the same outcome are counted first, so that what is indexed,
    kept and dealt out grows with the pairings, not with the seasons they were played
    in.  The same rows give the same model on any cluster.
    """
    matches = labelled(training).select(*TEAMS, "label")
    if matches.isEmpty():
        raise ValueError("there are no matches to learn from")
    indexes = fit_team_indexes(matches)
    counted = matches.groupBy(*TEAMS, "label").agg(F.count(F.lit(1)).alias("matches")).persist()
    forest = CategoryForest(featuresCol=FEATURES, labelCol="label", weightCol="matches", numTrees=settings.num_trees,
                            maxDepth=settings.max_depth, maxBins=max_bins(indexes, settings), seed=settings.seed)
    assembler = VectorAssembler(inputCols=INDEXES, outputCol=FEATURES)
    try:
        partitions = max(settings.least_partitions, -(-counted.count() // settings.rows_per_partition))
        pairings = counted.repartition(partitions, *TEAMS, "label")
        return Pipeline(stages=[indexes, assembler, forest]).fit(pairings)
    finally:
        counted.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` (plus the features)."""
    return model.transform(rows)


def holdout_predictions(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Holdout rows with their label and predicted class."""
    return score(model, labelled(holdout)).select(*TEAMS, "label", "prediction")


def class_probabilities(model: PipelineModel, holdout: DataFrame) -> DataFrame:
    """Holdout rows with the probabilities of classes 0, 1, 2 and the predicted class."""
    return score(model, labelled(holdout)).select(
        *TEAMS, "label", "probability", "prediction")


def accuracy_summary(predictions: DataFrame) -> DataFrame:
    """One row: holdout rows, accuracy, and the share of the most frequent label.

    Aggregates per label first (three rows), then combines, so the data is
    scanned once.
    """
    per_label = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
    return per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        (F.sum("correct") / F.sum("n")).alias("accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"))


def daily_accuracy(model: PipelineModel, matches: DataFrame) -> DataFrame:
    """Per date: the matches, those with a name unknown on its side, and those whose
    predicted class was right.  Works on streams, as a complete-mode aggregate."""
    home, away = (len(labels) for labels in model.stages[0].labelsArray)
    unknown = (F.col(INDEXES[0]) == home) | (F.col(INDEXES[1]) == away)
    days = score(model, labelled(matches)).groupBy("date").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(unknown).alias("unknown"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    return days.withColumn("accuracy", F.col("correct") / F.col("matches"))


def predict(model: PipelineModel, fixtures: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Predicted result text for each fixture; names are used exactly as given."""
    keep = keep or []
    return score(model, fixtures).select(*keep, *TEAMS,
                                          label_decode("prediction").alias("predicted_result"))


def team_features(indexes: StringIndexerModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The two team indexes each row receives from fitted indexes."""
    keep = keep or []
    return indexes.transform(rows).select(*keep, *TEAMS, *INDEXES)


def name_counts(training: DataFrame) -> DataFrame:
    """Training rows per (side, name): ``home`` counts home_team, ``away`` away_team."""
    sides = training.select(F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team")))))
    return sides.filter(F.col("team").isNotNull()).groupBy("side", "team") \
        .agg(F.count(F.lit(1)).alias("matches"))


def team_index_table(training: DataFrame) -> DataFrame:
    """Each known home and away name with its training frequency and index.

    Indexes run from 0 by descending frequency, ties by ascending name, per
    side: the order the fitted indexers use.  The numbering is distributed
    (see :func:`matchflow.operators.partitioning.dense_index`), so the number
    of clubs is not limited by what one task can sort.
    """
    return dense_index(name_counts(training), "side",
                       [F.col("matches").desc(), F.col("team").asc()], name="team_index") \
        .select("side", "team", "matches", "team_index")


def index_features(rows: DataFrame, index_table: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Both team indexes of each row, looked up in an index table by exact name.

    An unseen or NULL name gets the number of names known on its side.  Spark
    broadcasts the lookups if they are small; otherwise adaptive execution splits
    a hot club's partition.
    """
    keep = keep or []
    known = {r["side"]: r["n"] for r in index_table.groupBy("side").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = rows
    for side, team_col, index_col in (("home", "home_team", "home_team_index"),
                                      ("away", "away_team", "away_team_index")):
        lookup = index_table.filter(F.col("side") == side).select(
            F.col("team").alias(team_col), F.col("team_index").alias(index_col))
        out = out.join(lookup, team_col, "left") \
            .withColumn(index_col, F.coalesce(F.col(index_col), F.lit(float(known.get(side, 0)))))
    return out.select(*keep, *TEAMS, *INDEXES)


def save(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Save the fitted model; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load(path: str, session=None) -> PipelineModel:
    """Load a saved model, optionally through a given session."""
    reader = PipelineModel.read()
    if session is not None:
        reader = reader.session(session)
    return reader.load(path)
