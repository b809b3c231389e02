"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file beside this module computes one result over the input
tables registered as views under their table names.  ``{{name}}`` inside a
file stands for the query of ``name.sql``, so shared steps are written once.
Tests compare the Spark jobs with these queries.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_REF = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The SQL text of ``name.sql`` with its ``{{...}}`` references expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _REF.sub(lambda m: reference_sql(m.group(1)), body)


def available() -> list[str]:
    """Names of the reference queries kept beside this module."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
