"""Unified genres, completed records and people pages against plain Python over whole tables."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from helpers import cast_cell, credits, crew_cell, movies
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.functions.nested import decode_list
from reelhouse.functions.text import year_of_date
from reelhouse.operators.complete import complete_catalog
from reelhouse.operators.genres import unify_genres, with_unified_genres
from reelhouse.operators.people import people_pages
from reelhouse.schemas import CREDIT_RESPONSES, DETAIL_RESPONSES
from reelhouse.sources import storage
from reelhouse.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def _key(text):
    return None if text is None else text.strip().lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_genre_has_one_name(spark, data_dir, folder):
    m, a = (read_table(spark, f"{data_dir}/{folder}", n) for n in ("movies", "genre_aliases"))
    aliases = {r.alias: r.genre_id for r in a.collect()}
    rows = {r.row_ord: r.g for r in m.select("row_ord", decode_list(F.col("genres"), "genres").alias("g")).collect()}

    def genre(r):
        found = None if r is None else aliases.get(_key(r["name"]), r["id"])
        return None if found == 99999 else found

    spellings = defaultdict(Counter)
    for r in (r for records in rows.values() for r in records or [] if genre(r) is not None and r["name"] is not None):
        spellings[genre(r)][r["name"]] += 1
    names = {g: min(c, key=lambda n: (-c[n], n)) for g, c in spellings.items()}
    expected = {}
    for row, records in rows.items():
        kept = []
        for r in records or []:
            new = (genre(r), names[genre(r)]) if genre(r) in names else r and tuple(r)
            if genre(r) not in names or new not in kept:
                kept.append(new)
        expected[row] = None if records is None else kept
    unified = unify_genres(m, a, hot_rows=50)
    found = {r.row_ord: r.genres and [g and tuple(g) for g in r.genres] for r in unified.collect()}
    assert found == expected
    again = unify_genres(with_unified_genres(m, unified), a)
    assert {r.row_ord: r.genres and [g and tuple(g) for g in r.genres] for r in again.collect()} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_people_pages_sum_up_every_film(spark, data_dir, folder):
    m, c = (read_table(spark, f"{data_dir}/{folder}", n) for n in ("movies", "credits"))
    c = c.select("row_ord", "movie_id", decode_list(F.col("cast"), "cast").alias("cast"), decode_list(F.col("crew"), "crew").alias("crew"))
    owned = defaultdict(list)
    for r in c.collect():
        directors = {w["name"] for w in r.crew or [] if w and w["job"] == "Director"} - {None, ""}
        owned[r.movie_id].append((r.row_ord, {w["name"] for w in r["cast"] or [] if w} - {None, ""} | directors, directors))
    items, films, directed = defaultdict(list), defaultdict(set), defaultdict(set)
    for r in m.withColumn("year", year_of_date(F.col("release_date"))).collect():
        for order, people, directors in owned[r.id] if r.id is not None else []:
            for name in people:
                unknown = r.popularity is None or math.isnan(r.popularity)
                items[name].append((unknown, 0 if unknown else -r.popularity, r.row_ord, order, r.id, r.title, r.year))
                films[name].add(r.id)
                directed[name] |= {r.id} if name in directors else set()
    members = defaultdict(set)
    for name, ids in films.items():
        for i in ids:
            members[i].add(name)
    expected = {}
    for name, mine in items.items():
        years, best = [i[6] for i in mine if i[6] is not None], min(mine, key=lambda i: i[:4])
        shared = Counter(other for i in films[name] for other in members[i] if other != name)
        partners = sorted(shared, key=lambda o: (-shared[o], o))[:5]
        expected[name] = (len(films[name]), len(directed[name]), min(years, default=None), max(years, default=None), best[4], best[5], partners)
    found = jobs.people_pages(spark, f"{data_dir}/{folder}")
    assert {r.name: tuple(r[1:]) for r in found.collect()} == expected


def test_people_without_partners_or_years(spark):
    m = movies(spark, [{"id": 1, "title": "A"}, {"id": 1, "title": "A again", "popularity": 2.0}, {"id": 2, "title": "B"}])
    c = credits(spark, [{"movie_id": 1, "cast": cast_cell("Ann"), "crew": crew_cell(("Director", "Ann"), ("director", "Bo"))}])
    assert [tuple(r) for r in people_pages(m, c).collect()] == [("Ann", 1, 1, None, None, 1, "A again", [])]


def _log(spark, schema, bodies):
    body = schema["body"].dataType
    rows = [(i, request, None, 200, Row(**{f.name: values.get(f.name) for f in body.fields})) for i, (request, values) in enumerate(bodies)]
    return spark.createDataFrame(rows, schema)


def test_gaps_are_filled_from_details_of_the_same_title(spark):
    storage.shared_dir(spark)
    full = {"overview": "new", "release_date": "2003-04-05", "runtime": 90.0, "budget": 7, "genres": [Row(id=1, name="Drama")], "popularity": 9.0}
    m = movies(spark, [
        {"id": 1, "title": "Tide ", "overview": "", "release_date": "2003-01-01", "runtime": math.nan, "budget": 0, "genres": "[]", "popularity": None},
        {"id": 1, "title": "Other", "overview": None},
        {"id": 2, "title": "Full", "overview": "old", "release_date": "1999-02-03", "runtime": 5.0, "budget": 3, "genres": "[{'id': 4, 'name': 'War'}]"},
        {"id": 3, "title": "Empty", "overview": None, "release_date": "2001-01-01", "genres": "broken ["},
        {"id": None, "title": "Tide"},
    ])
    details = _log(spark, DETAIL_RESPONSES, [
        (1, {"title": "TIDE", **full}), (2, {"title": "full", **full}),
        (3, {"title": "Empty", "overview": "", "release_date": "2001-01-01", "runtime": math.nan, "budget": 0, "genres": []}),
    ])
    cast = [Row(cast_id=None, character=None, credit_id=None, gender=None, id=None, name=f"n{i}", order=None, profile_path=None) for i in range(12)]
    found_credits = _log(spark, CREDIT_RESPONSES, [(i, {"cast": cast}) for i in (1, 2)])
    owned = credits(spark, [{"movie_id": 2, "title": "Full"}])
    done = complete_catalog(m, owned, details, found_credits)
    assert [(r.row_ord, r.overview, r.release_date, r.genres and [tuple(g) for g in r.genres], r.filled, r.credits_added) for r in done.report.orderBy("row_ord").collect()] == [
        (1, "new", "2003-04-05", [(1, "Drama")], ["budget", "genres", "overview", "release_date", "runtime"], True),
        (2, None, None, None, [], True),
        (3, "old", "1999-02-03", [(4, "War")], [], False),
        (4, None, "2001-01-01", None, [], False),
        (5, None, None, None, [], False),
    ]
    first = done.movies.orderBy("row_ord").first()
    assert (first.title, first.budget, first.runtime, first.popularity, json.loads(first.genres)) == ("Tide ", 7, 90.0, None, [{"id": 1, "name": "Drama"}])
    (added,) = done.credits.where("row_ord > 1").collect()
    assert (added.row_ord, added.movie_id, added.title, len(json.loads(added.cast))) == (2, 1, "TIDE", 10)


@pytest.mark.parametrize("folder", FOLDERS)
def test_completing_twice_changes_nothing_more(spark, data_dir, scratch_dir, folder):
    storage.shared_dir(spark)
    tables = f"{data_dir}/{folder}"
    report = jobs.complete_catalog(spark, tables, scratch_dir)
    m, c = (storage.read_version(spark, scratch_dir, n) for n in ("movies", "credits"))
    old = read_table(spark, tables, "movies")
    assert m.schema == old.schema and m.count() == old.count() == report.count()
    changed = {r.row_ord: r.filled for r in report.where("size(filled) > 0").collect()}
    before = {r.row_ord: r for r in old.collect()}
    for r in m.collect():
        differ = [n for n in r.asDict() if repr(r[n]) != repr(before[r.row_ord][n])]
        assert sorted(differ) == changed.get(r.row_ord, [])
    assert changed and not {"id", "title", "keywords"} & {n for names in changed.values() for n in names}
    again = complete_catalog(m, c, *[read_table(spark, tables, n) for n in ("detail_responses", "credit_responses")])
    assert again.report.where("size(filled) > 0 or credits_added").isEmpty()
