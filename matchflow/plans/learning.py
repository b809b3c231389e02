"""Learning jobs: train, evaluate, save and reload the outcome model, and
predict requested fixtures.

Training reads the prepared Parquet table written by the preparation job and
splits it by date: matches before the current season train, the current
season is the holdout.  One trained model per input folder is kept for the
life of the session's working root, so the jobs that need it (evaluation,
scoring, monitoring, prediction) load the saved model instead of refitting.
Changed history files lead to a new fit.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators import messages as msg
from matchflow.operators import model as om
from matchflow.operators.prepare import split_by_date
from matchflow.plans.history import HOLDOUT_FROM, prepared_history, run_prepare
from matchflow.plans.reports import JobReport, timed
from matchflow.session import new_work_folder, work_root
from matchflow.sources import storage, tables
from matchflow.sources.topic import stored_topic
from matchflow.streaming.jobs import await_all, read_snapshot, start_complete


@dataclass(frozen=True)
class TrainedModel:
    """Where a trained model and the prepared table it learned from are stored, and
    the model as it was before saving."""

    prepared: str
    model: str
    accuracy: float
    fitted: PipelineModel


_trained: dict[tuple, TrainedModel] = {}
_lock = threading.Lock()


def _version(table: DataFrame) -> tuple:
    """Changes whenever a file of ``table`` is added, removed or written again."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(table.select(F.xxhash64(file).alias("file")).distinct()
                 .agg(F.count(F.lit(1)), F.sum(F.col("file").cast("decimal(38,0)"))).first())


def run_training(spark: SparkSession, prepared_path: str, model_path: str,
                 settings: om.ForestSettings = om.ForestSettings(),
                 overwrite: bool = False) -> TrainedModel:
    """Learning job: fit on the prepared table, report holdout accuracy, save.

    An existing ``model_path`` is an error before anything is fitted, unless ``overwrite``.
    """
    if not overwrite and storage.exists(spark, model_path):
        raise FileExistsError(f"a model is already saved at {model_path}")
    prepared = spark.read.parquet(prepared_path)
    training, holdout = split_by_date(prepared, HOLDOUT_FROM)
    with timed() as elapsed:
        fitted = om.fit_outcome_model(training, settings)
        summary = om.accuracy_summary(om.holdout_predictions(fitted, holdout)).first()
        om.save(fitted, model_path, overwrite=overwrite)
    accuracy = float(summary["accuracy"] or 0.0)
    JobReport("train_outcome_model", model_path,
              {"holdout_rows": int(summary["rows"] or 0), "holdout_accuracy": round(accuracy, 4),
               "majority_share": round(float(summary["majority_share"] or 0.0), 4)},
              elapsed[0]).emit()
    return TrainedModel(prepared_path, model_path, accuracy, fitted)


def trained_model(spark: SparkSession, folder: str) -> TrainedModel:
    """The model trained on ``folder``'s history, training it on first use."""
    key = (work_root(spark), folder.rstrip("/"), _version(tables.match_history(spark, folder)))
    with _lock:
        if key not in _trained:
            base = new_work_folder(spark, "outcome-model")
            run_prepare(tables.match_history(spark, folder), f"{base}/prepared", job="prepare_history")
            _trained[key] = run_training(spark, f"{base}/prepared", f"{base}/model")
        return _trained[key]


def holdout_rows(spark: SparkSession, trained: TrainedModel) -> DataFrame:
    """The current-season rows of the prepared table the model was trained from."""
    return split_by_date(spark.read.parquet(trained.prepared), HOLDOUT_FROM)[1]


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared history dated before the current season."""
    return split_by_date(prepared_history(spark, folder), HOLDOUT_FROM)[0]


def train_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Learning job; returns each holdout row with its label and prediction."""
    trained = trained_model(spark, folder)
    return om.holdout_predictions(om.load(trained.model), holdout_rows(spark, trained))


def holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout rows, accuracy, and the majority-class share it must beat."""
    trained = trained_model(spark, folder)
    return om.accuracy_summary(om.holdout_predictions(om.load(trained.model), holdout_rows(spark, trained)))


def score_current_season(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities and predicted class for every holdout match."""
    trained = trained_model(spark, folder)
    return om.class_probabilities(om.load(trained.model), holdout_rows(spark, trained))


def model_reload_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions before saving next to those of the model loaded in a new session."""
    trained = trained_model(spark, folder)
    before = om.holdout_predictions(trained.fitted, holdout_rows(spark, trained)) \
        .select(*om.TEAMS, F.col("prediction").alias("before"))
    reloaded = om.load(trained.model, session=spark.newSession())
    return om.score(reloaded, before).select(
        *om.TEAMS, F.col("before").alias("prediction"), F.col("prediction").alias("reloaded_prediction"))


def monitor_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring job: score the topic's results as they arrive with the saved model.

    Keeps one row per match day: how many results came, how many named a team that the
    model does not know, and how often it was right.  No result is too late to count.
    """
    model = om.load(trained_model(spark, folder).model)
    records = stored_topic(folder, tables.MATCH_MESSAGES).read_stream(spark)
    days = om.daily_accuracy(model, msg.to_prepared(msg.decode(records)))
    base = new_work_folder(spark, "model-monitor")
    await_all(start_complete(days, f"{base}/checkpoint", f"{base}/days", available_now=True))
    return read_snapshot(spark, f"{base}/days", days.schema)


def predict_fixtures(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction job: load the saved model and predict every requested fixture."""
    trained = trained_model(spark, folder)
    fixtures = tables.fixture_requests(spark, folder)
    return om.predict(om.load(trained.model), fixtures.select("fixture_id", *om.TEAMS),
                      keep=["fixture_id"])


def team_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each known home and away name with its training frequency and index."""
    return om.team_index_table(training_rows(spark, folder))


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each training match with its label and both team indexes."""
    training = training_rows(spark, folder)
    index = om.team_index_table(training)
    return om.index_features(om.labelled(training), index, keep=["label"]) \
        .select(*om.TEAMS, "label", *om.INDEXES)


def fixture_features(spark: SparkSession, folder: str) -> DataFrame:
    """The team indexes each requested fixture receives from the training indexes."""
    index = om.team_index_table(training_rows(spark, folder))
    fixtures = tables.fixture_requests(spark, folder).select("fixture_id", *om.TEAMS)
    return om.index_features(fixtures, index, keep=["fixture_id"])
