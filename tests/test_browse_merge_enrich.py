"""Leaderboards, merge, enrichment, dedupe and asset routing on small built tables."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators import browse, catalog, enrich, merge, probes
from reelhouse.schemas import DETAIL_RESPONSES, LISTING_RESPONSES, SEARCH_RESPONSES
from helpers import credits, feed, genres_cell, movies


def _prepared(spark, rows):
    m = movies(spark, rows)
    c = credits(spark, [{"movie_id": r["id"], "cast": "[]", "crew": "[]"} for r in rows])
    return catalog.prepare_catalog(m, c)


def test_top_rated_popularity_boundary(spark):
    p = _prepared(spark, [
        {"id": 1, "title": "a", "popularity": 20.0, "vote_average": 9.0},
        {"id": 2, "title": "b", "popularity": 20.25, "vote_average": 5.0},
        {"id": 3, "title": "c", "popularity": math.nan, "vote_average": 8.0},
        {"id": 4, "title": "d", "popularity": None, "vote_average": 7.0},
    ])
    assert [r["id"] for r in browse.top_rated(p).collect()] == [2]


def test_trending_nan_last_and_ties_in_catalog_order(spark):
    p = _prepared(spark, [
        {"id": 1, "title": "a", "popularity": math.nan},
        {"id": 2, "title": "b", "popularity": 5.0},
        {"id": 3, "title": "c", "popularity": 5.0},
        {"id": 4, "title": "d", "popularity": None},
        {"id": 5, "title": "e", "popularity": 1.0},
    ])
    out = browse.trending(p, k=5).orderBy("rank").collect()
    assert [r["id"] for r in out] == [2, 3, 5, 1, 4]
    assert out[3]["popularity"] is None


def test_resolve_title_first_in_catalog_order(spark):
    p = _prepared(spark, [{"id": 1, "title": "Tide"}, {"id": 2, "title": "Tide"}, {"id": 3, "title": "tide"}])
    assert [r["id"] for r in browse.resolve_title(p, "Tide").collect()] == [1]
    assert browse.resolve_title(p, "Nope").count() == 0


def test_genre_summary_counts_most_popular(spark):
    p = _prepared(spark, [
        {"id": 1, "title": "A", "popularity": 9.0, "vote_average": 2.0, "genres": genres_cell("X", "X")},
        {"id": 2, "title": "B", "popularity": 1.0, "vote_average": 9.0, "genres": genres_cell("X")},
    ])
    assert [tuple(r) for r in browse.genre_summary(p).collect()] == [("X", 2, "A")]
    assert [tuple(r) for r in browse.genre_summary(p, "Y").collect()] == [("Y", 0, "N/A")]


def test_search_regex_and_plain(spark):
    p = _prepared(spark, [{"id": 1, "title": "Tide", "overview": "only here"}, {"id": 2, "title": "Other"}])
    assert [r["id"] for r in browse.search_titles(p, "t.de").collect()] == [1]
    assert browse.search_titles(p, "only").count() == 0
    assert browse.search_titles(p, "").count() == 0
    assert browse.search_titles(p, "(", regex=False).count() == 0
    with pytest.raises(Exception):
        browse.search_titles(p, "(").collect()


def test_genre_top_lists_equal_per_genre_queries(spark):
    rows = [{"id": i, "title": f"m{i}", "popularity": float(i % 7),
             "genres": genres_cell(*(["A"] if i % 2 else ["A", "B"]))} for i in range(40)]
    p = _prepared(spark, rows)
    lists = browse.genre_top_lists(p, k=5).collect()
    for g in ("A", "B"):
        got = [r["id"] for r in sorted((r for r in lists if r["genre"] == g), key=lambda r: r["rank"])]
        want = [r["id"] for r in browse.top_in_genre(p, g, k=5).orderBy("rank").collect()]
        assert got == want


def test_quantiles_within_one_rank(spark):
    rows = [{"id": i, "title": f"m{i}", "popularity": float((i * 37) % 101), "genres": genres_cell("A")} for i in range(101)]
    p = _prepared(spark, rows)
    r = browse.genre_popularity_quantiles(p).collect()[0]
    values = sorted(float((i * 37) % 101) for i in range(101))
    for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
        exact = math.ceil(q * 101)
        assert got in values[max(0, exact - 2): exact + 1]


def test_new_feed_rows_match_on_key_and_year(spark):
    m = movies(spark, [{"id": 41, "title": "Tide", "release_date": "2001-05-05"}])
    f = feed(spark, [
        {"movie_name": " TIDE ", "year": "2001"},
        {"movie_name": "Tide", "year": "2002"},
        {"movie_name": "Tide", "year": "2002"},
        {"movie_name": "Tide", "year": "I"},
    ])
    rows = merge.new_feed_rows(f, m)
    assert sorted(r["row_ord"] for r in rows.collect()) == [2, 3, 4]
    ids = merge.assign_ids(rows, merge.max_id(m)).collect()
    assert sorted((r["row_ord"], r["id"]) for r in ids) == [(2, 42), (3, 43), (4, 44)]


def test_assign_ids_gap_free_across_buckets(spark):
    df = spark.createDataFrame([(o,) for o in random.Random(3).sample(range(10_000_000), 500)], "row_ord long")
    out = merge.consecutive_numbers(df, ["row_ord"], "id", start=7).collect()
    pairs = sorted((r["row_ord"], r["id"]) for r in out)
    assert [i for _, i in pairs] == list(range(8, 508))


def _search_log(spark, rows):
    return spark.createDataFrame(rows, SEARCH_RESPONSES)


def _hit(vote_average=None, vote_count=None, popularity=None, release_date=None):
    return (1, "hit", release_date, popularity, vote_average, vote_count, None, None)


def test_backfill_and_date_repair(spark):
    from datetime import datetime

    t0, t1 = datetime(2026, 1, 1), datetime(2026, 2, 1)
    m = movies(spark, [
        {"id": 1, "title": "A", "vote_average": 0.0, "popularity": 9.0, "release_date": None},
        {"id": 2, "title": "B", "vote_average": 0.0, "release_date": "2001-01-01"},
        {"id": 3, "title": "C", "vote_average": 0.0, "release_date": "2001-03-04"},
        {"id": 4, "title": "D", "vote_average": 7.0, "release_date": "2001-01-01"},
        {"id": 5, "title": "E", "vote_average": None},
    ])
    log = _search_log(spark, [
        (1, "A", t0, 200, [_hit(vote_average=6.0, vote_count=10, popularity=None, release_date="2001-07-08")]),
        (2, "B", t0, 200, [_hit(vote_average=5.0, vote_count=3, popularity=2.0, release_date="2001-07-08")]),
        (3, "C", t1, 200, [_hit(vote_average=4.0, vote_count=3, popularity=2.0, release_date="2001-07-08")]),
        (4, "C", t0, 200, []),
        (5, "D", t0, 200, [_hit(vote_average=1.0, release_date="2009-09-09")]),
        (6, "E", t0, 200, [_hit(vote_average=1.0)]),
        (7, "B", t1, 500, None),
    ])
    out = {r["id"]: r for r in enrich.backfilled(m, log).collect()}
    assert (out[1]["vote_average"], out[1]["popularity"], out[1]["release_date"]) == (6.0, 0.0, "2001-07-08")
    assert out[2]["release_date"] == "2001-07-08"
    assert (out[3]["vote_average"], out[3]["release_date"]) == (4.0, "2001-03-04")
    assert (out[4]["vote_average"], out[4]["release_date"]) == (7.0, "2001-01-01")
    assert out[5]["vote_average"] is None
    report = enrich.enrichment_report(m, log).collect()[0]
    assert tuple(report) == (3, 3, 0)


def _sequential(rows):
    taken_ids, taken_keys, out = set(), set(), []
    for year, rank, i, title in sorted(rows):
        key = title.strip().lower() if title is not None else None
        if i in taken_ids or (key is not None and key in taken_keys):
            continue
        out.append((year, rank, i, title))
        taken_ids.add(i)
        if key is not None:
            taken_keys.add(key)
    return out


def test_dedupe_example(spark):
    rows = [(2024, 1, 1, "a"), (2024, 2, 2, "a"), (2024, 3, 2, "b"), (2024, 4, 1, "c"), (2024, 5, 3, "c")]
    df = spark.createDataFrame(rows, "release_year int, rank int, id long, title string")
    out = enrich.dedupe_candidates(df).orderBy("seq").collect()
    assert [(r["seq"], r["id"], r["title"]) for r in out] == [(1, 1, "a"), (2, 2, "b"), (3, 3, "c")]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.sampled_from(["a", "B", " b", "c", "d", None])), min_size=1, max_size=14))
def test_dedupe_equals_sequential_walk(spark, pairs):
    rows = [(2024 + (n % 2), n + 1, i, t) for n, (i, t) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "release_year int, rank int, id long, title string")
    got = [(r["release_year"], r["rank"], r["id"], r["title"]) for r in enrich.dedupe_candidates(df).orderBy("seq").collect()]
    assert got == _sequential(rows)


def test_discovery_ranks_and_unseen(spark):
    from datetime import datetime

    t0, t1 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    films = lambda base: [(base + j, f"new {base + j}", "", float(100 - j), 25 if j != 3 else 19) for j in range(5)]
    listing = spark.createDataFrame([
        (1, 2024, 1, t0, 200, films(0)),
        (2, 2024, 1, t1, 500, None),
        (3, 2025, 1, t0, 200, films(10) + [(11, " NEW 11 ", "", None, 30)]),
        (4, 2023, 1, t0, 200, films(20)),
    ], LISTING_RESPONSES)
    cands = enrich.discover_candidates(listing, per_year=3).orderBy("release_year", "rank").collect()
    assert [(r["release_year"], r["rank"], r["id"]) for r in cands] == [
        (2024, 1, 0), (2024, 2, 1), (2024, 3, 2), (2025, 1, 10), (2025, 2, 11), (2025, 3, 12)
    ]
    m = movies(spark, [{"id": 2, "title": "other"}, {"id": 99, "title": "  new 12"}])
    unseen = enrich.unseen_candidates(enrich.discover_candidates(listing, per_year=3), m).collect()
    assert sorted(r["id"] for r in unseen) == [0, 1, 10, 11]


def test_probe_titles(spark):
    m = movies(spark, [
        {"id": 1, "title": "Ärger im Paradies", "vote_average": 5.0, "popularity": math.nan},
        {"id": 2, "title": "ärger again", "vote_average": 6.0, "popularity": 2.0},
        {"id": 3, "title": None},
    ])
    out = {r["pattern"]: r for r in probes.probe_titles(m, ["ärger", "zzz"]).collect()}
    assert (out["ärger"]["found"], out["ärger"]["vote_average"], out["ärger"]["popularity"]) == (True, 5.0, None)
    assert (out["zzz"]["found"], out["zzz"]["vote_average"]) == (False, None)
    with pytest.raises(Exception):
        probes.probe_titles(m, ["("]).collect()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    from reelhouse.operators.skew import salted_join

    left = spark.createDataFrame([(i, 7 if i % 3 else i % 5, f"l{i}") for i in range(60)] + [(99, None, "n")],
                                 "row_ord long, k long, lv string")
    right = spark.createDataFrame([(7, "a"), (7, "b"), (1, "c"), (None, "d"), (42, "e")], "rk long, rv string")
    plain = left.join(right, left["k"] == right["rk"], how)
    salted = salted_join(left, right, ["k"], ["rk"], how, hot_rows=5, left_spread=F.col("row_ord"))
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.columns == plain.columns


def test_pipelines_unchanged_when_repeated_keys_are_salted(spark, data_dir):
    from reelhouse.sources.tables import read_table

    d = f"{data_dir}/sf0.01"
    m, c, f = read_table(spark, d, "movies"), read_table(spark, d, "credits"), read_table(spark, d, "feed")
    log = read_table(spark, d, "search_responses")
    pairs = [
        (catalog.prepare_catalog(m, c), catalog.prepare_catalog(m, c, hot_rows=1)),
        (merge.new_feed_rows(f, m), merge.new_feed_rows(f, m, hot_rows=1)),
        (enrich.with_hits(m, log), enrich.with_hits(m, log, hot_rows=1)),
    ]
    for plain, salted in pairs:
        assert sorted(map(repr, plain.collect())) == sorted(map(repr, salted.collect()))
