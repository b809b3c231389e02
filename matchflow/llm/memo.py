"""Results remembered inside a Python worker, and Arrow batches as rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


class Memo(dict):
    """Remembers ``compute(key)``; natural text repeats most of its words.

    ``trim()`` empties it when it holds more than ``limit`` entries, so a
    worker's memory stays flat however many different words it meets.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def map_batches(df: DataFrame, fn: Callable[[dict[str, list]], dict], schema: str, rows: int = 2000) -> DataFrame:
    """``mapInArrow`` with each batch as a dict of Python columns.

    ``fn`` returns the output columns in the order of ``schema``.  Batches are
    cut to at most ``rows`` rows so that long texts do not pile up.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                part = whole.slice(start, rows)
                out = fn(part.to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)
