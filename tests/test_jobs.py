"""Jobs with chosen parameters, continued runs, and operators checked on rows made up for the test."""

import os

import pytest
from pyspark.sql import Row

from helpers import movies
from reelhouse import __main__ as cli
from reelhouse import jobs
from reelhouse.operators import browse, enrich
from reelhouse.schemas import DETAIL_RESPONSES, SEARCH_RESPONSES
from reelhouse.sources import storage


def _searches(spark, hits: dict):
    """Successful searches: one hit of (id, title, release_date, poster_path) per query, or none."""
    rows = [
        (i, query, None, 200, [] if hit is None else [Row(id=hit[0], title=hit[1], release_date=hit[2], popularity=1.0,
         vote_average=5.0, vote_count=3, poster_path=hit[3], backdrop_path=None)])
        for i, (query, hit) in enumerate(hits.items())
    ]
    columns = ["response_id", "query", "fetched_at", "status", "results"]
    return spark.createDataFrame(
        [tuple(dict(zip(columns, r))[f.name] for f in SEARCH_RESPONSES.fields) for r in rows], SEARCH_RESPONSES
    )


def test_doubtful_matches_differ_in_title_or_known_year(spark):
    m = movies(spark, [
        {"id": 1, "title": " Tide", "vote_average": 0.0, "release_date": "2001-01-01"},
        {"id": 2, "title": "Dune Song", "vote_average": 0.0, "release_date": "1999-05-05"},
        {"id": 3, "title": "Harbor", "vote_average": 0.0, "release_date": ""},
        {"id": 4, "title": "Rated", "vote_average": 6.0},
        {"id": 5, "title": "Unnamed", "vote_average": 0.0},
    ])
    found = _searches(spark, {
        " Tide": (11, "TIDE", "2001-09-09", None), "Dune Song": (12, "dune song", "2003-01-01", None),
        "Harbor": (13, "Harbour", "2001-01-01", None), "Rated": (14, "Other", None, None), "Unnamed": (15, None, None, None),
    })
    got = enrich.doubtful_matches(m, found).orderBy("row_ord").collect()
    assert [tuple(r) for r in got] == [
        (2, 2, "Dune Song", 1999, 12, "dune song", 2003, False, True),
        (3, 3, "Harbor", None, 13, "Harbour", 2001, True, False),
        (5, 5, "Unnamed", None, 15, None, None, True, False),
    ]


def test_plain_search_takes_every_character_literally(spark):
    rows = [(1, 1, 1, "A", "what (is) this?", 2.0), (2, 2, 2, "B", "what is this", 3.0), (3, 3, 3, "C", None, 9.0)]
    prepared = spark.createDataFrame(
        rows, "row_ord long, credits_row_ord long, id long, title string, search_corpus string, popularity double"
    )
    for query, ids in (("(IS)", [1]), ("is", [2, 1]), ("(", [1]), (".", []), ("", [])):
        assert [r["id"] for r in browse.search_titles(prepared, query, regex=False).orderBy("rank").collect()] == ids


def test_index_answers_a_chosen_title_without_a_rebuild(spark, data_dir, scratch_dir):
    tables, index = f"{data_dir}/sf0.001", f"{scratch_dir}/index"
    seed = jobs.list_titles(spark, tables).where("title is not null").orderBy("title").first()["title"]
    first = jobs.recommend_from_index(spark, tables, title=seed, run_dir=index).collect()
    stamp = os.path.getmtime(f"{index}/{storage.COMPLETE_MARKER}")
    again = jobs.recommend_from_index(spark, "/no/tables/needed", title=seed, run_dir=index).collect()
    assert sorted(first) == sorted(again) and os.path.getmtime(f"{index}/{storage.COMPLETE_MARKER}") == stamp
    want = jobs.recommend(spark, tables, title=seed).collect()
    assert sorted((r["rank"], r["id"]) for r in first) == sorted((r["rank"], r["id"]) for r in want)


def test_recommendations_by_id_equal_the_item_page(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    item = jobs.item_details(spark, tables).orderBy("id").first()["id"]
    page = jobs.item_page(spark, tables, item_id=item).where("rank > 0").collect()
    got = jobs.recommend_by_id(spark, tables, item_id=str(item)).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in got) == sorted((r["rank"], r["id"], r["score"]) for r in page)


def test_command_line_refuses_options_a_job_lacks(capsys):
    with pytest.raises(SystemExit):
        cli.main(["trending", "/tables", "--title", "Tide"])
    assert "trending does not take title" in capsys.readouterr().err
