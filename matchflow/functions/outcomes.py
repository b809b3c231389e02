"""Match outcomes and the numeric class codes the outcome model uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = "home_win", "draw", "away_win"

# Class codes of the outcome model: result name -> label, and the text shown
# for each predicted label.
LABELS = {HOME_WIN: 0.0, DRAW: 1.0, AWAY_WIN: 2.0}
PREDICTION_TEXT = {0.0: "Home Win", 1.0: "Draw", 2.0: "Away Win"}
UNKNOWN_PREDICTION = "Unknown"
# Label given to a result that is none of the three names.
DEFAULT_LABEL = 1.0


def match_result(home_goals: Column | str, away_goals: Column | str) -> Column:
    """``home_win``, ``away_win`` or ``draw`` by comparing the scores (NULL if one is NULL)."""
    h = F.col(home_goals) if isinstance(home_goals, str) else home_goals
    a = F.col(away_goals) if isinstance(away_goals, str) else away_goals
    return (F.when(h > a, HOME_WIN).when(h < a, AWAY_WIN)
            .when(h == a, DRAW))


def label_encode(result: Column | str, default: float = DEFAULT_LABEL) -> Column:
    """Result name to class label; any other value, NULL included, is ``default``."""
    r = F.col(result) if isinstance(result, str) else result
    expr = None
    for name, code in LABELS.items():
        expr = (F.when(r == name, F.lit(code)) if expr is None
                else expr.when(r == name, F.lit(code)))
    return expr.otherwise(F.lit(default))


def label_decode(prediction: Column | str) -> Column:
    """Predicted class to ``Home Win``, ``Draw``, ``Away Win`` or ``Unknown``."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    expr = None
    for code, text in PREDICTION_TEXT.items():
        expr = (F.when(p == code, F.lit(text)) if expr is None
                else expr.when(p == code, F.lit(text)))
    return expr.otherwise(F.lit(UNKNOWN_PREDICTION))
