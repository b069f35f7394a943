"""Spark jobs against plain-Python versions on whole tables (sf0.01 unless BRUTEFORCE_SCALE says otherwise).

List cells are decoded with Python's own JSON and literal parsers, and the
features, the TF-IDF model and the top-5 neighbours are rebuilt with NumPy.
"""

import ast
import json
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelhouse import jobs


SCALE = os.environ.get("BRUTEFORCE_SCALE", "sf0.01")


def _rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{SCALE}/{name}.parquet").to_pylist()


def decode(cell):
    if cell is None:
        return None
    for parse in (json.loads, ast.literal_eval):
        try:
            value = parse(cell)
            break
        except Exception:
            continue
    else:
        return None
    if not isinstance(value, list) or not all(r is None or isinstance(r, dict) for r in value):
        return None
    return value


def names(records):
    if records is None or any(r is None or r.get("name") is None for r in records):
        return []
    return [r["name"] for r in records]


def director(records):
    for r in records or []:
        if r is not None and r.get("job") == "Director" and r.get("name") is not None:
            return r["name"]
    return "Unknown"


@pytest.fixture(scope="module")
def tables(data_dir):
    return {n: _rows(data_dir, n) for n in ("movies", "credits")}


@pytest.fixture(scope="module")
def prepared_py(tables):
    by_id = defaultdict(list)
    for c in tables["credits"]:
        by_id[c["movie_id"]].append(c)
    items = []
    for m in tables["movies"]:
        for c in by_id.get(m["id"], []):
            g, k = names(decode(m["genres"])), names(decode(m["keywords"]))
            cast = names((decode(c["cast"]) or [])[:5] if decode(c["cast"]) is not None else None)
            d = director(decode(c["crew"]))
            tags = " ".join(
                [m["overview"] or ""] + [" ".join(g)] * 3 + [" ".join(k)] * 2
                + [" ".join(n.replace(" ", "") for n in cast), d.replace(" ", ""), d.replace(" ", "")]
            )
            corpus = " ".join([m["title"] or "", " ".join(g), " ".join(k), " ".join(cast), d]).lower()
            items.append(dict(row_ord=m["row_ord"], credits_row_ord=c["row_ord"], id=m["id"], title=m["title"],
                              genres_list=g, keywords_list=k, cast_list=cast, director=d, tags=tags,
                              search_corpus=corpus))
    return items


def test_names_match_python_parsers(spark, data_dir, tables):
    got = {r["row_ord"]: r["genre_names"] for r in jobs.extract_genre_names(spark, f"{data_dir}/{SCALE}").collect()}
    assert got == {m["row_ord"]: names(decode(m["genres"])) for m in tables["movies"]}
    got = {r["row_ord"]: r["keyword_names"] for r in jobs.extract_keyword_names(spark, f"{data_dir}/{SCALE}").collect()}
    assert got == {m["row_ord"]: names(decode(m["keywords"])) for m in tables["movies"]}
    got = {r["row_ord"]: r["director"] for r in jobs.first_director(spark, f"{data_dir}/{SCALE}").collect()}
    assert got == {c["row_ord"]: director(decode(c["crew"])) for c in tables["credits"]}
    got = {r["row_ord"]: r["cast_names"] for r in jobs.top_cast(spark, f"{data_dir}/{SCALE}").collect()}
    want = {}
    for c in tables["credits"]:
        cast = decode(c["cast"])
        want[c["row_ord"]] = names(cast[:5] if cast is not None else None)
    assert got == want


def test_decode_flags_match(spark, data_dir, tables):
    got = {r["row_ord"]: (r["cast_ok"], r["crew_ok"]) for r in jobs.decode_nested(spark, f"{data_dir}/{SCALE}").collect()}
    want = {c["row_ord"]: (decode(c["cast"]) is not None, decode(c["crew"]) is not None) for c in tables["credits"]}
    assert got == want


def test_validate_nested_counts(spark, data_dir, tables):
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.validate_nested(spark, f"{data_dir}/{SCALE}").collect()}
    for table, cols in (("movies", ["genres", "keywords", "production_companies", "production_countries", "spoken_languages"]),
                        ("credits", ["cast", "crew"])):
        for col in cols:
            cells = [row[col] for row in tables[table]]
            dec = [decode(x) for x in cells]
            want = (
                len(cells),
                sum(x is None for x in cells),
                sum(d is not None for d in dec),
                sum(x is not None and d is None for x, d in zip(cells, dec)),
                sum(d is not None and len(d) == 0 for d in dec),
                sum(d is not None and any(r is None or r.get("name") is None for r in d) for d in dec),
            )
            assert got[(table, col)] == want, (table, col)


def test_prepared_features(spark, data_dir, prepared_py):
    got = {(r["row_ord"], r["credits_row_ord"]): r for r in jobs.prepare_catalog(spark, f"{data_dir}/{SCALE}").collect()}
    assert len(got) == len(prepared_py)
    for it in prepared_py:
        r = got[(it["row_ord"], it["credits_row_ord"])]
        for col in ("genres_list", "keywords_list", "cast_list", "director", "search_corpus"):
            assert r[col] == it[col], col
        assert r["tags"].split() == it["tags"].split()


def _model(prepared_py, stop=frozenset(), max_features=5000):
    token = re.compile(r"(?u)\b\w\w+\b")
    counts = [Counter(t for t in token.findall(it["tags"].lower()) if t not in stop) for it in prepared_py]
    total, df = Counter(), Counter()
    for c in counts:
        total.update(c)
        df.update(c.keys())
    vocab = sorted(total, key=lambda t: (-total[t], t))[:max_features]
    n = len(prepared_py)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    index = {t: i for i, t in enumerate(vocab)}
    mat = np.zeros((n, len(vocab)))
    for i, c in enumerate(counts):
        for t, v in c.items():
            if t in index:
                mat[i, index[t]] = v * idf[t]
    norms = np.linalg.norm(mat, axis=1)
    mat[norms > 0] /= norms[norms > 0, None]
    return vocab, idf, mat


def test_vocabulary_and_neighbors(spark, data_dir, prepared_py):
    vocab, idf, mat = _model(prepared_py)
    got_vocab = {r["term"]: r["idf"] for r in jobs.vocabulary(spark, f"{data_dir}/{SCALE}").collect()}
    assert set(got_vocab) == set(vocab)
    assert all(got_vocab[t] == pytest.approx(idf[t]) for t in vocab)

    items = sorted(prepared_py, key=lambda it: (it["row_ord"], it["credits_row_ord"]))
    order = {(it["row_ord"], it["credits_row_ord"]): i for i, it in enumerate(items)}
    pos = [order[(it["row_ord"], it["credits_row_ord"])] for it in prepared_py]
    sorted_mat = np.zeros_like(mat)
    sorted_mat[pos] = mat
    scores = np.round(sorted_mat @ sorted_mat.T, 9)
    ids = np.array([it["id"] for it in items])
    got = defaultdict(list)
    for r in jobs.neighbors(spark, f"{data_dir}/{SCALE}").collect():
        got[(r["src_row_ord"], r["src_credits_row_ord"])].append((r["rank"], r["dst_row_ord"], r["dst_credits_row_ord"], r["score"]))
    for i, it in enumerate(items):
        s = scores[i].copy()
        s[ids == ids[i]] = -np.inf
        top = np.argsort(-s, kind="stable")[:5]
        want = [(items[j]["row_ord"], items[j]["credits_row_ord"]) for j in top]
        have = [(d, c) for _, d, c, _ in sorted(got[(it["row_ord"], it["credits_row_ord"])])]
        assert have == want, it["row_ord"]


def test_genre_queries(spark, data_dir, prepared_py, tables):
    pop = {m["row_ord"]: m["popularity"] for m in tables["movies"]}
    key = lambda it: (pop[it["row_ord"]] is None or math.isnan(pop[it["row_ord"]]),
                      -(pop[it["row_ord"]] or 0) if not (pop[it["row_ord"]] is None or math.isnan(pop[it["row_ord"]])) else 0,
                      it["row_ord"], it["credits_row_ord"])
    by_genre = defaultdict(list)
    for it in prepared_py:
        for g in set(it["genres_list"]):
            by_genre[g].append(it)
    summary = {r["genre"]: (r["items"], r["most_popular_title"]) for r in jobs.genre_summary(spark, f"{data_dir}/{SCALE}").collect()}
    assert summary == {g: (len(v), min(v, key=key)["title"]) for g, v in by_genre.items()}
    lists = defaultdict(list)
    for r in jobs.genre_top_lists(spark, f"{data_dir}/{SCALE}").collect():
        lists[r["genre"]].append((r["rank"], r["row_ord"], r["credits_row_ord"]))
    for g, v in by_genre.items():
        want = [(it["row_ord"], it["credits_row_ord"]) for it in sorted(v, key=key)[:20]]
        assert [(a, b) for _, a, b in sorted(lists[g])] == want
    assert [r["genre"] for r in jobs.distinct_genres(spark, f"{data_dir}/{SCALE}").collect()] == sorted(by_genre)
    drama = [(it["row_ord"], it["credits_row_ord"]) for it in sorted(by_genre.get(jobs.DEFAULT_GENRE, []), key=key)[:20]]
    got = [(r["row_ord"], r["credits_row_ord"]) for r in jobs.top_in_genre(spark, f"{data_dir}/{SCALE}").orderBy("rank").collect()]
    assert got == drama


def test_search_titles(spark, data_dir, prepared_py, tables):
    pop = {m["row_ord"]: m["popularity"] for m in tables["movies"]}
    q = jobs.DEFAULT_QUERY.lower()
    hits = [it for it in prepared_py if re.search(q, it["search_corpus"])]

    def key(it):
        p = pop[it["row_ord"]]
        missing = p is None or math.isnan(p)
        return (missing, 0 if missing else -p, it["row_ord"], it["credits_row_ord"])

    want = [(it["row_ord"], it["credits_row_ord"]) for it in sorted(hits, key=key)[:20]]
    got = [(r["row_ord"], r["credits_row_ord"]) for r in jobs.search_titles(spark, f"{data_dir}/{SCALE}").orderBy("rank").collect()]
    assert got == want


def _title_key(t):
    return t.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0                　").lower() if t is not None else None


def _year(d):
    if d is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d):
        return None
    try:
        import datetime

        return datetime.date.fromisoformat(d).year
    except ValueError:
        return None


def test_duplicate_groups_match_union_find(spark, data_dir, tables):
    parent = {m["row_ord"]: m["row_ord"] for m in tables["movies"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_key = {}
    for m in tables["movies"]:
        keys = [("id", m["id"])]
        tk, yr = _title_key(m["title"]), _year(m["release_date"])
        if tk is not None and yr is not None:
            keys.append(("pair", tk, yr))
        for k in keys:
            if k in first_by_key:
                a, b = find(first_by_key[k]), find(m["row_ord"])
                parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = m["row_ord"]
    groups = defaultdict(list)
    for r in parent:
        groups[find(r)].append(r)
    want = {r: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for r in g}
    got = {r["row_ord"]: (r["group_id"], r["group_size"]) for r in jobs.catalog_duplicate_groups(spark, f"{data_dir}/{SCALE}").collect()}
    assert got == want


def test_duplicate_groups_long_chain(spark):
    from reelhouse.operators import audit
    from helpers import movies

    # A chain linked alternately by id and by (title, year): 40 rows, one component.
    rows = []
    for i in range(40):
        rows.append({"row_ord": i + 1, "id": (i + 1) // 2, "title": f"t{i // 2}", "release_date": "2001-01-02"})
    out = audit.catalog_duplicate_groups(movies(spark, rows), max_rounds=12).collect()
    assert {(r["group_id"], r["group_size"]) for r in out} == {(1, 40)}


def _latest(rows, key):
    best = {}
    for r in rows:
        if r["status"] != 200:
            continue
        k = tuple(r[c] for c in key)
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k]["fetched_at"], best[k]["response_id"]):
            best[k] = r
    return best


def test_conformed_discovered_films(spark, data_dir):
    tables_dir = f"{data_dir}/{SCALE}"
    accepted = {r["seq"]: r["id"] for r in jobs.dedupe_candidates(spark, tables_dir).collect()}
    details = _latest(_rows(data_dir, "detail_responses"), ["request_id"])
    credits = _latest(_rows(data_dir, "credit_responses"), ["request_id"])

    def text(v):
        return "" if v is None else v

    def num(v):
        return 0 if v is None else v

    movies_out = {r["seq"]: r for r in jobs.conform_provider_movies(spark, tables_dir).collect()}
    credits_out = {r["seq"]: r for r in jobs.conform_provider_credits(spark, tables_dir).collect()}
    assert set(movies_out) == set(accepted) == set(credits_out)
    for seq, film_id in accepted.items():
        body = details[(film_id,)]["body"]
        m = movies_out[seq]
        assert m["id"] == film_id
        assert (m["title"], m["overview"], m["homepage"], m["tagline"]) == tuple(
            text(body[c]) for c in ("title", "overview", "homepage", "tagline"))
        assert m["original_language"] == (body["original_language"] if body["original_language"] is not None else "en")
        assert m["status"] == (body["status"] if body["status"] is not None else "Released")
        assert (m["budget"], m["vote_count"]) == (num(body["budget"]), num(body["vote_count"]))
        assert m["popularity"] == (0.0 if body["popularity"] is None else body["popularity"])
        assert [(g["id"], g["name"]) for g in m["genres"]] == [
            (num(g["id"]), text(g["name"])) for g in (body["genres"] or [])]
        assert m["keywords"] == []
        cbody = credits[(film_id,)]["body"]
        c = credits_out[seq]
        assert c["movie_id"] == film_id and c["title"] == text(body["title"])
        cast = (cbody["cast"] or [])[:10]
        assert [(x["cast_id"], x["order"], x["name"], x["gender"]) for x in c["cast"]] == [
            (i if x["cast_id"] is None else x["cast_id"], i if x["order"] is None else x["order"],
             text(x["name"]), num(x["gender"])) for i, x in enumerate(cast)]
        assert [(x["job"], x["name"], x["id"]) for x in c["crew"]] == [
            (text(x["job"]), text(x["name"]), num(x["id"])) for x in (cbody["crew"] or [])]
