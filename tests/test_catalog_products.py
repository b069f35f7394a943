"""Consolidation, pending requests, site documents, search index and live catalog against plain Python."""

from __future__ import annotations

import json
import random

import pytest
from helpers import cast_cell, credits, crew_cell, genres_cell, movies
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.operators.catalog import prepare_catalog
from reelhouse.operators.consolidate import consolidate
from reelhouse.operators.skew import grid_join
from reelhouse.plans import refresh, search
from reelhouse.sources import storage
from reelhouse.sources.tables import read_table
from reelhouse.streaming.catalog import LOGS, live_catalog


def _tables(spark, folder, *names):
    return [read_table(spark, folder, name) for name in names]


@pytest.mark.parametrize("hot", ["left", "right", "both", "none"])
def test_grid_join_equals_a_plain_join_for_hot_keys(spark, hot):
    a = [(i, 7 if hot in ("left", "both") and i % 2 else i % 9) for i in range(80)] + [(99, None)]
    b = [(i, 7 if hot in ("right", "both") and i % 2 else i % 11) for i in range(70)] + [(99, None)]
    left, right = spark.createDataFrame(a, "x long, k long"), spark.createDataFrame(b, "y long, key long")
    joined = grid_join(left, right, "k", "key", F.col("x"), F.col("y"), hot_rows=6)
    assert joined.columns == ["x", "k", "y", "key"]
    assert sorted(map(tuple, joined.collect())) == sorted((x, k, y, j) for x, k in a for y, j in b if k is not None and k == j)


def test_a_film_keeps_one_row_of_each_table(spark):
    rng = random.Random(8)
    rows = [{"id": rng.randint(1, 40), "title": rng.choice(["A ", "a", "B", "\tb", "c", None]), "release_date": rng.choice(["2001-02-03", "2002-01-01", None])} for _ in range(60)]
    owned = [{"movie_id": rng.randint(1, 45), "title": "t", "cast": str(i)} for i in range(50)]
    group = list(range(60))
    for _ in rows:
        for i, a in enumerate(rows):
            for j, b in enumerate(rows):
                same = a["title"] and b["title"] and a["title"].strip().lower() == b["title"].strip().lower() and a["release_date"] and a["release_date"] == b["release_date"]
                if a["id"] == b["id"] or same:
                    group[i] = group[j] = min(group[i], group[j])
    expected = {}
    for film in sorted(set(group)):
        ids = {r["id"] for r, g in zip(rows, group, strict=True) if g == film}
        mine = [i + 1 for i, c in enumerate(owned) if c["movie_id"] in ids]
        expected[film + 1] = (rows[film]["id"], rows[film]["title"], min(mine, default=None), group.count(film), len(mine))
    found = consolidate(movies(spark, rows), credits(spark, owned), hot_rows=5)
    assert {r[0]: tuple(r[1:]) for r in found.films.collect()} == expected
    assert {r.row_ord: r.id for r in found.movies.collect()} == {k: v[0] for k, v in expected.items()}
    assert {(r.row_ord, r.movie_id) for r in found.credits.collect()} == {(v[2], v[0]) for v in expected.values() if v[2]}
    kept = {r["id"]: rows[g]["id"] for r, g in zip(rows, group, strict=True)}
    assert {tuple(r) for r in found.replaced_ids.collect()} == {(a, b) for a, b in kept.items() if a != b}
    again = consolidate(found.movies, found.credits)
    assert again.movies.count() == len(expected) and again.replaced_ids.isEmpty()


def test_pending_requests_are_those_that_never_succeeded(spark, data_dir):
    folder = f"{data_dir}/odd"
    (m,) = _tables(spark, folder, "movies")
    unseen = {str(r.id) for r in jobs.unseen_candidates(spark, folder).collect() if r.id is not None}
    routes = {r.row_ord: r.route for r in jobs.resolve_assets(spark, folder).collect()}
    needed = {("listing", f"{y}/{p}") for y in (2024, 2025) for p in range(1, 11)} | {(k, i) for k in ("details", "credits") for i in unseen}
    for r in m.collect():
        if r.title is not None and (r.vote_average == 0 or routes[r.row_ord] == "search"):
            needed.add(("search", r.title))
        if r.id is not None and routes[r.row_ord] == "id":
            needed.add(("details", str(r.id)))
    asked = {}
    for kind, name in zip(LOGS, jobs.LOG_TABLES, strict=True):
        for r in read_table(spark, folder, name).collect():
            key = r.query if kind == "search" else f"{r.release_year}/{r.page}" if kind == "listing" else str(r.request_id)
            asked.setdefault((kind, key), []).append((r.fetched_at, r.response_id, r.status))
    expected = set()
    for key in needed:
        log = asked.get(key, [])
        if all(status != 200 for *_, status in log):
            expected.add((*key, len(log), max(log)[2] if log else None))
    found = jobs.pending_provider_requests(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_the_search_index_answers_as_a_scan_does(spark, scratch_dir):
    # Made-up titles; some share their popularity, some lack it.
    titles = ["Sea (Blue)", "a.b", "Ünder sea", "aaaa", "The Sea", "SEA", None, "x\ny"] * 3
    m = movies(spark, [{"id": i, "title": t, "popularity": [None, float("nan"), 3.0, 3.0, 9.0][i % 5], "genres": genres_cell("Sea Life")} for i, t in enumerate(titles)])
    c = credits(spark, [{"movie_id": i, "cast": cast_cell("Ann Oh"), "crew": crew_cell(("Director", "Bo"))} for i in range(len(titles))])
    cat = refresh.Catalog(m, c)
    search.build_search_index(spark, cat, f"{scratch_dir}/index")
    queries = ["SEA", "sea", "a", "(b", ".", "a.b", "the sea", "sea life", "ü", "nothing", "aaaaa", "aaaa", "\ny", "ann oh", "", None, "sea"]
    asked = spark.createDataFrame([(q,) for q in queries], "query string")
    found = {}
    for r in search.answer_searches(spark, cat, f"{scratch_dir}/index", asked, k=7).collect():
        found.setdefault(r.query, {})[r["rank"]] = r.row_ord
    items = prepare_catalog(m, c).collect()
    for q in {q for q in queries if q}:
        hits = sorted((r for r in items if q.lower() in r.search_corpus), key=lambda r: (-(r.popularity or -1), r.row_ord))
        assert found.pop(q, {}) == {i + 1: r.row_ord for i, r in enumerate(hits[:7])}
    assert not found
    changed = refresh.Catalog(m.where("id != 3"), c)
    with pytest.raises(ValueError, match="has changed"):
        search.answer_searches(spark, changed, f"{scratch_dir}/index", asked)


def test_the_live_catalog_equals_the_batch_one_in_any_order_and_after_stops(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    cat = refresh.Catalog(*_tables(spark, folder, "movies", "credits"))
    logs = _tables(spark, folder, *jobs.LOG_TABLES)
    columns = ["row_ord", "id", "title", "vote_average", "vote_count", "popularity", "release_date", "origin"]
    refresh.enrich_catalog(spark, cat, refresh.ProviderLogs(*logs), f"{scratch_dir}/batch")
    paths = {kind: f"{scratch_dir}/{kind}" for kind in LOGS}
    for part in (1, 0):
        for kind, log in zip(LOGS, logs, strict=True):
            # Later responses arrive first.
            half = log.where((F.col("fetched_at") > "2026-04-01") == bool(part))
            half.repartition(2, "response_id").write.mode("append").parquet(paths[kind])
        found, version = live_catalog(spark, cat, paths, f"{scratch_dir}/live", files_per_batch=1)
    expected = refresh.read_catalog(spark, f"{scratch_dir}/batch")
    written = refresh.read_catalog(spark, version)
    for name, keys in (("movies", columns[:-1]), ("credits", ["row_ord", "movie_id", "title", "cast", "crew"])):
        want, got = (sorted(map(str, getattr(x, name).select(keys).collect())) for x in (expected, written))
        assert got == want
    assert found.columns == columns and found.count() == expected.movies.count()
    assert storage.is_complete(spark, version)
