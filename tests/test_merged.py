"""Results and club names brought together from all sources."""

from collections import Counter

from matchflow.operators.merge import RESULT, main_spellings, merge_results
from matchflow.plans.history import form_before_match, prepared_history
from matchflow.plans.merged import build_match_store, club_directory
from matchflow.plans.messages import messages_to_prepared
from matchflow.plans.oracle import reference_sql
from matchflow.plans.pages import extract_page_matches, latest_page_matches
from matchflow.sources.results import current_result
from tests.conftest import assert_same


def test_store_counts_the_rows_of_every_source(spark, odd):
    store = [r.asDict() for r in build_match_store(spark, odd).collect()]
    for name, source in (("history_rows", prepared_history(spark, odd)),
                         ("page_rows", extract_page_matches(spark, odd)),
                         ("message_rows", messages_to_prepared(spark, odd))):
        reported = Counter(tuple(r) for r in source.select(*RESULT).collect())
        assert {tuple(r[c] for c in RESULT): r[name] for r in store if r[name]} == reported
    scores = Counter((r["date"], r["home_team"], r["away_team"]) for r in store)
    assert all(r["conflicting"] == (scores[r["date"], r["home_team"], r["away_team"]] > 1) for r in store)


def test_other_scores_conflict(spark):
    schema = "date string, home_team string, away_team string, home_goals int, away_goals int"
    one = spark.createDataFrame([("d", "A", "B", 1, 0), ("d", "A", "B", 1, 0), ("d", "B", "A", 1, 0)], schema)
    two = spark.createDataFrame([("d", "A", "B", 2, 0)], schema)
    assert sorted(tuple(r)[1:] for r in merge_results(one=one, two=two).collect()) == [
        ("A", "B", 1, 0, 2, 0, True), ("A", "B", 2, 0, 0, 1, True), ("B", "A", 1, 0, 1, 0, False)]


def test_main_spelling_is_the_most_used_then_the_first(spark):
    names = ["Real", "real ", "real ", "\tREAL", "b", "B", "", " "]
    found = main_spellings(spark.createDataFrame([(n,) for n in names], "spelling string"))
    assert {r.spelling: (r.club, r.uses) for r in found.collect()} == {
        "Real": ("real ", 1), "real ": ("real ", 2), "\tREAL": ("real ", 1),
        "b": ("B", 1), "B": ("B", 1), "": ("", 1), " ": ("", 1)}


def test_club_directory_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(club_directory(spark, folder), reference_sql("club_spellings"), folder)


def test_form_matches_sql(spark, sf0001, odd):
    for folder in (sf0001, odd):
        assert_same(form_before_match(spark, folder), reference_sql("match_forms"), folder)


def test_latest_pages_replace_earlier_fetches(spark, sf0001):
    from matchflow.plans.pages import page_extract_counts
    from matchflow.sources.tables import result_pages

    latest = latest_page_matches(spark, sf0001)
    with_blocks = {r.page_id for r in page_extract_counts(spark, sf0001).filter("blocks > 0").collect()}
    current = {}
    for p in result_pages(spark, sf0001).select("url", "fetched_at", "page_id").collect():
        if p.page_id in with_blocks:
            current[p.url] = max(current.get(p.url, (p.fetched_at, p.page_id)), (p.fetched_at, p.page_id))
    pages = {page_id for _, page_id in current.values()}
    every = extract_page_matches(spark, sf0001)
    columns = [c for c in latest.columns if c != "url"]
    want = [tuple(r) for r in every.select(*columns).collect() if r.page_id in pages]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in latest.select(*columns).collect())
    assert current_result(spark, "latest_page_matches", sf0001).count() == len(want)
