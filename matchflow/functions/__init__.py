"""Column expressions shared by the batch, stream, extraction and model jobs."""

from matchflow.functions.outcomes import label_decode, label_encode, match_result
from matchflow.functions.readers import (
    coerce_score,
    day_month_date,
    read_date,
    read_event_time,
    read_score,
    strip_space,
)

__all__ = [
    "coerce_score", "day_month_date", "label_decode", "label_encode", "match_result",
    "read_date", "read_event_time", "read_score", "strip_space",
]
