"""Football match-results analytics on Spark.

Composable ``DataFrame -> DataFrame`` operators and Spark jobs that

* read raw match rows (CSV files or a table of CSV lines), type, clean and
  enrich them into a prepared Parquet table,
* extract played matches from stored results web pages,
* publish matches as JSON messages on a topic and decode them again,
* total goals per team in watermarked event-time windows with Structured
  Streaming, and
* train, evaluate, save, load and apply an MLlib random forest that predicts a
  home win, draw or away win from the two team names.

``matchflow.plans`` holds one runnable job per named query; the other
subpackages hold the reusable pieces.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
