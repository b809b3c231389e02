"""Small run reports that jobs log and return; counts come from Spark
observations taken during the job's own write, so they cost no extra pass."""

from __future__ import annotations

import logging
import time
from contextlib import contextmanager
from dataclasses import dataclass, field

log = logging.getLogger("matchflow")


@dataclass
class JobReport:
    """What a job wrote and the counts it observed while writing."""

    job: str
    output: str
    counts: dict[str, int | float] = field(default_factory=dict)
    seconds: float | None = None

    def emit(self) -> "JobReport":
        detail = ", ".join(f"{k}={v}" for k, v in self.counts.items())
        took = f" in {self.seconds:.1f} s" if self.seconds is not None else ""
        log.info("%s wrote %s (%s)%s", self.job, self.output, detail, took)
        return self


@contextmanager
def timed():
    """Measure a block; the yielded list receives the elapsed seconds."""
    elapsed: list[float] = []
    start = time.perf_counter()
    try:
        yield elapsed
    finally:
        elapsed.append(time.perf_counter() - start)


def observed(observation) -> dict[str, int]:
    """Metrics of a finished observation as plain ints (0 where nothing was seen)."""
    return {k: int(v or 0) for k, v in observation.get.items()}
