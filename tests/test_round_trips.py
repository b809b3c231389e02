"""Property tests: arbitrary texts survive the CSV and HTML round trips."""

import html
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchflow.functions.html_blocks import page_blocks
from matchflow.operators import extract as ex
from matchflow.schemas import MATCH_COLUMNS, RESULT_PAGE
from matchflow.sources.csv import read_match_csv, write_match_csv

# Made-up names: any printable text, including quotes, commas, ampersands,
# angle brackets, Unicode and surrounding spaces, but no line breaks (the CSV
# reader takes one record per line so that large files split).
names = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc", "Zl", "Zp")), max_size=25)
optional_names = st.one_of(st.none(), names)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(optional_names, optional_names, optional_names,
                          st.integers(0, 20), st.integers(0, 20)), min_size=1, max_size=15))
def test_csv_round_trip_keeps_texts_nulls_and_empties(spark, rows):
    data = [(season, "2021-03-09", home, away, hg, ag) for season, home, away, hg, ag in rows]
    df = spark.createDataFrame(data, "season string, date string, home_team string, away_team string, "
                                     "home_goals int, away_goals int")
    path = tempfile.mkdtemp(prefix="csv-trip-") + "/out"
    write_match_csv(df, path)
    back = read_match_csv(spark, path).select(*MATCH_COLUMNS).collect()
    got = sorted((repr(r.season), repr(r.home_team), repr(r.away_team), int(r.home_goals),
                  int(r.away_goals)) for r in back)
    want = sorted((repr(s), repr(h), repr(a), hg, ag) for s, h, a, hg, ag in rows)
    assert got == want


def render(home: str, away: str, hg: int, ag: int) -> str:
    return (f'<a class="game_link"><div class="status">7.9, 17:00</div>'
            f'<div class="ht"><div class="name">{html.escape(home)}</div><div class="gls">{hg}</div></div>'
            f'<div class="at"><div class="name"><span>{html.escape(away)}</span></div>'
            f'<div class="gls">{ag}</div></div></a>')


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(names, names, st.integers(0, 99), st.integers(0, 99)), max_size=10))
def test_parser_reads_back_escaped_names(blocks):
    page = "<html><body>" + "".join(render(*b) for b in blocks) + "</body></html>"
    got = page_blocks(page)
    assert [(b["home_name"], b["away_name"], b["home_goals"], b["away_goals"]) for b in got] == \
        [(h.strip(), a.strip(), str(hg), str(ag)) for h, a, hg, ag in blocks]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(names, names, st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=10))
def test_extraction_job_reads_back_escaped_names(spark, blocks):
    page = "<html><body>" + "".join(render(*b) for b in blocks) + "</body></html>"
    frame = spark.createDataFrame([(1, "u", None, "League 2020/2021", 2020, page)], RESULT_PAGE)
    got = [(r.home_team, r.away_team, r.home_goals, r.away_goals)
           for r in ex.extract(frame).orderBy("position").collect()]
    assert got == [(h.strip(), a.strip(), hg, ag) for h, a, hg, ag in blocks]
