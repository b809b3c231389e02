"""Runnable jobs: one function per named query, taking ``(spark, folder)``.

``folder`` holds the input tables (``match_history``, ``match_messages``,
``result_pages``, ``fixture_requests``), one Parquet table each.  Jobs that
store output write it under the session's working root (see
:mod:`matchflow.session`) and return the stored result as a DataFrame.
"""
