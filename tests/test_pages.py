"""Extraction from results pages: the HTML pass on hand-written pages, a
render-and-extract round trip, and consistency of the page jobs."""

import html
import tracemalloc
from datetime import date

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from matchflow.functions.html_blocks import page_blocks, parse_pages
from matchflow.operators import extract as ex
from matchflow.plans import pages
from matchflow.schemas import RESULT_PAGE


def block(status="7.9, 17:00", home="Alpha", hg="2", away="Beta &amp; Sons", ag="1",
          cls="game_link", at=True, extra=""):
    # Made-up match block in the results-page markup.
    at_div = (f'<div class="at"><div class="name">{away}</div><div class="gls">{ag}</div></div>'
              if at else "")
    return (f'<a class="{cls}" href="/games/1">\n  <div class="status">{status}</div>{extra}\n'
            f'  <div class="ht"><div class="name"><span>{home}</span></div><div class="gls">{hg}</div></div>\n'
            f'  {at_div}\n</a>\n')


def page(*blocks):
    return "<html><body><div class='results_list'>" + "".join(blocks) + "</div></body></html>"


def test_block_fields_are_trimmed_decoded_text():
    got = page_blocks(page(block(home="  <span>Al</span>pha  ", away="L&#39;Étoile &amp; Co")))
    assert got == [{"status": "7.9, 17:00", "home_name": "Alpha", "home_goals": "2",
                    "away_name": "L'Étoile & Co", "away_goals": "1"}]


def test_missing_elements_and_odd_markup():
    got = page_blocks(page(
        block(cls="match game_link live"),
        block(at=False),
        block(status=" 01.08 <br>", extra="<br><img src=x>"),
        '<a class="other">no</a>',
        block(home="", hg=""),
    ))
    assert len(got) == 4
    assert got[0]["home_name"] == "Alpha"
    assert got[1]["away_name"] is None and got[1]["away_goals"] is None
    assert got[2]["status"] == "01.08"
    assert got[3]["home_name"] == "" and got[3]["home_goals"] == ""
    assert page_blocks(None) == [] and page_blocks("<html></html>") == []


def pages_frame(spark, docs, start=2020):
    # Made-up stored pages.
    rows = [(i, f"https://example.invalid/{i}", None, f"League {start}/{start + 1}", start, d)
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, RESULT_PAGE)


def test_played_blocks_become_matches(spark):
    docs = [page(
        block(),
        block(status="01.08"),
        block(status="31.07, 12:00"),
        block(hg="-"), block(hg=""), block(ag="-1"),
        block(status="Finished"), block(status="07.09.20"), block(status="31.02"),
        block(at=False),
        block(status="15.10", home="Gamma", hg="0", ag="0"),
    ), None, page()]
    frame = pages_frame(spark, docs)
    got = [(r.position, r.date, r.home_team, r.away_team, r.home_goals, r.away_goals)
           for r in ex.extract(frame).orderBy("page_id", "position").collect()]
    assert got == [
        (0, date(2020, 9, 7), "Alpha", "Beta & Sons", 2, 1),
        (1, date(2020, 8, 1), "Alpha", "Beta & Sons", 2, 1),
        (2, date(2021, 7, 31), "Alpha", "Beta & Sons", 2, 1),
        (10, date(2020, 10, 15), "Gamma", "Beta & Sons", 0, 0),
    ]
    counts = {r.page_id: (r.blocks, r.matches, r.skipped)
              for r in ex.page_counts(ex.with_blocks(frame)).collect()}
    assert counts == {0: (11, 4, 7), 1: (0, 0, 0), 2: (0, 0, 0)}


def test_rendered_matches_extract_back(spark, sf001):
    # Render pages from prepared history rows, one season per page, and read them back.
    from matchflow.plans.history import prepared_history
    rows = prepared_history(spark, sf001).filter(F.year("date").between(2010, 2012)) \
        .withColumn("start", F.when(F.month("date") >= 8, F.year("date")).otherwise(F.year("date") - 1)) \
        .select("start", "date", "home_team", "away_team", "home_goals", "away_goals").toPandas()
    docs, expected = [], []
    for i, (start, group) in enumerate(rows.groupby("start")):
        blocks = []
        for pos, r in enumerate(group.itertuples()):
            blocks.append(block(status=f"{r.date.day}.{r.date.month}, 18:00",
                                home=html.escape(r.home_team), hg=str(r.home_goals),
                                away=html.escape(r.away_team), ag=str(r.away_goals)))
            expected.append((i, pos, r.date, r.home_team.strip(), r.away_team.strip(),
                             r.home_goals, r.away_goals))
        docs.append((i, int(start), page(*blocks)))
    frame = spark.createDataFrame([(i, "u", None, "s", s, d) for i, s, d in docs], RESULT_PAGE)
    got = [(r.page_id, r.position, r.date, r.home_team, r.away_team, r.home_goals, r.away_goals)
           for r in ex.extract(frame).collect()]
    assert sorted(got) == sorted(expected) and len(got) > 100


def test_page_jobs_agree_with_each_other(spark, sf001):
    blocks = pages.page_block_fields(spark, sf001).toPandas()
    matches = pages.extract_page_matches(spark, sf001).toPandas()
    counts = pages.page_extract_counts(spark, sf001).toPandas().set_index("page_id")
    result_pages = spark.read.parquet(f"{sf001}/result_pages.parquet").select("page_id").toPandas()
    assert set(counts.index) == set(result_pages.page_id)
    assert (blocks.groupby("page_id").size().reindex(counts.index, fill_value=0) == counts.blocks).all()
    assert (matches.groupby("page_id").size().reindex(counts.index, fill_value=0) == counts.matches).all()
    dates = pages.block_match_dates(spark, sf001).toPandas()
    assert len(dates) == len(blocks)
    keyed = dates.dropna(subset=["date"]).set_index(["page_id", "position"]).date
    extracted = matches.set_index(["page_id", "position"]).date
    assert (keyed.reindex(extracted.index) == extracted).all()
    prepared = pages.pages_to_prepared(spark, sf001).toPandas()
    assert len(prepared) == len(matches)
    assert (prepared.total_goals == prepared.home_goals + prepared.away_goals).all()
    published = pages.pages_to_messages(spark, sf001).toPandas()
    assert len(published) == len(matches)
    assert set(published.date) == {d.isoformat() for d in matches.date}


def test_pages_to_team_goals_matches_a_direct_aggregate(spark, sf001):
    matches = pages.extract_page_matches(spark, sf001).toPandas()
    start = pd.to_datetime(matches.date)
    watermark = start.max() - pd.Timedelta(minutes=10)
    expected = matches.assign(start=start).groupby(["start", "home_team"]).home_goals.sum().reset_index()
    expected = expected[expected.start + pd.Timedelta(minutes=10) <= watermark]
    got = pages.pages_to_team_goals(spark, sf001).toPandas()
    assert len(got) == len(expected)
    assert sorted(zip(got.start.dt.tz_localize(None) if got.start.dt.tz else got.start, got.team, got.total_goals)) == \
        sorted(zip(expected.start, expected.home_team, expected.home_goals))


def test_parsing_memory_does_not_grow_with_the_batch():
    # Made-up pages of 20 blocks each, with a missing page among them.
    one = '<a class="game_link"><div class="status">1.9, 15:00</div><div class="ht"><div class="name">A</div></div></a>'
    peaks = []
    for pages in (100, 1500):
        batch = pa.array([None, *[one * 20] * pages])
        tracemalloc.start()
        found = parse_pages(batch)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert found[0].as_py() == [] and found[pages].as_py() == page_blocks(one * 20)
        assert len(found) == pages + 1
    assert peaks[1] < 2 * peaks[0]


def test_no_task_parses_very_many_pages(spark):
    # Made-up pages, all in one partition.
    stored = spark.range(0, 40_000, 1, 1).select(F.col("id").alias("page_id"), F.lit(page(block())).alias("html"))
    tasks = ex.with_blocks(stored, keep=["page_id"]).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert tasks.sum() == 40_000 and tasks.max() <= 2 * ex.PAGES_A_TASK
