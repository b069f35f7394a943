"""Versioned writes, CSV export, merge/refresh plans and streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import merge
from reelhouse.plans import ingest, refresh
from reelhouse.schemas import DETAIL_RESPONSES, FEED_RAW, SEARCH_RESPONSES
from reelhouse.sources import provider, storage
from reelhouse.sources.tables import read_table
from reelhouse.streaming import logs as streams
from helpers import movies, credits


def test_refuse_target_inside_input(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    src = f"{scratch_dir}/in"
    df.write.parquet(src)
    before = sorted(os.listdir(src))
    for target in (src, f"{src}/out", scratch_dir):
        with pytest.raises(ValueError):
            storage.write_version(spark, target, {"t": df}, inputs=[src])
    assert sorted(os.listdir(src)) == before
    assert not storage.is_complete(spark, f"{src}/out")


def test_csv_export_round_trip(spark, scratch_dir):
    # Made-up titles with quotes, commas, newlines, padding, empty text, null and Unicode.
    tricky = ['a "quoted", comma\nnewline', "  padded  ", "", None, "ünï ☃"]
    m = movies(spark, [
        {"id": i, "title": t, "overview": t, "genres": "[{'id': 1, 'name': \"O'Neil\"}]" if i == 0 else "junk"}
        for i, t in enumerate(tricky)
    ])
    c = credits(spark, [{"movie_id": 0, "cast": "[]", "crew": None}])
    out = f"{scratch_dir}/export"
    ingest.export_catalog_csv(spark, m, c, out)
    back = ingest.read_csv_back(spark, storage.table_location(spark, out, "movies"), ingest.exported_movies_schema())
    back = back.orderBy("row_ord").collect()
    assert [r["title"] for r in back] == tricky
    assert [r["overview"] for r in back] == tricky
    assert back[0]["genres"] == '[{"id":1,"name":"O\'Neil"}]'
    assert back[1]["genres"] is None


def test_merge_feed_twice_adds_only_unmatchable_rows(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    cat = refresh.Catalog(read_table(spark, d, "movies"), read_table(spark, d, "credits"))
    feed, aliases = read_table(spark, d, "feed"), read_table(spark, d, "genre_aliases")
    first = refresh.merge_feed(spark, cat, feed, aliases, f"{scratch_dir}/v1")
    merged = refresh.read_catalog(spark, f"{scratch_dir}/v1")
    added = {r["id"] for r in first.collect()}
    new_movies = merged.movies.join(cat.movies.select("row_ord"), "row_ord", "left_anti")
    new_credits = merged.credits.join(cat.credits.select("row_ord"), "row_ord", "left_anti")
    assert {r["id"] for r in new_movies.collect()} == added == {r["movie_id"] for r in new_credits.collect()}
    start = merge.max_id(cat.movies)
    assert sorted(added) == list(range(start + 1, start + 1 + len(added)))
    second = refresh.merge_feed(spark, merged, feed, aliases, f"{scratch_dir}/v2").collect()
    assert all(r["year"] is None or r["title"] is None for r in second)


def test_refresh_resumes_from_completed_stages(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    args = (
        refresh.Catalog(read_table(spark, d, "movies"), read_table(spark, d, "credits")),
        read_table(spark, d, "feed"), read_table(spark, d, "genre_aliases"),
        refresh.ProviderLogs(*[read_table(spark, d, n) for n in
                               ("search_responses", "listing_responses", "detail_responses", "credit_responses")]),
    )
    root = f"{scratch_dir}/refresh"
    once = refresh.refresh_catalog(spark, *args, root).collect()
    stamp = os.path.getmtime(f"{root}/merged/{storage.COMPLETE_MARKER}")
    again = refresh.refresh_catalog(spark, *args, root).collect()
    assert once == again
    assert os.path.getmtime(f"{root}/merged/{storage.COMPLETE_MARKER}") == stamp
    row = once[0]
    assert row["movies_after"] == row["movies_before"] + row["merged"] + row["discovered"]


def _split_into_files(spark, df, folder, parts, order):
    rows = df.orderBy(order).collect()
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def test_stream_latest_details_survives_restart(spark, data_dir, scratch_dir):
    log = spark.read.schema(DETAIL_RESPONSES).parquet(f"{data_dir}/sf0.001/detail_responses.parquet")
    staged = f"{scratch_dir}/staged"
    _split_into_files(spark, log, staged, 4, "response_id")
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    out = f"{scratch_dir}/state"
    for i in range(4):
        os.rename(f"{staged}/part={i:03d}", f"{live}/part={i:03d}")
        got = streams.stream_provider_responses(spark, f"{live}/*", out, files_per_batch=1)
    want = provider.latest_details(log).select("request_id", "response_id", "fetched_at", "title", "popularity", "vote_count")
    assert sorted(got.collect()) == sorted(want.collect())


def test_stream_feed_merge_equals_batch(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    m, f = read_table(spark, d, "movies"), read_table(spark, d, "feed")
    c, aliases = read_table(spark, d, "credits"), read_table(spark, d, "genre_aliases")
    staged = f"{scratch_dir}/staged"
    _split_into_files(spark, f.select(*[c.name for c in FEED_RAW.fields]), staged, 3, "row_ord")
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    out = f"{scratch_dir}/state"
    for i in range(3):
        os.rename(f"{staged}/part={i:03d}", f"{live}/part={i:03d}")
        got = streams.stream_feed_merge(spark, m, c, aliases, f"{live}/*", out, files_per_batch=1)
    rows = merge.assign_ids(merge.new_feed_rows(f, m), merge.max_id(m))
    want = rows.select("row_ord", "id", F.col("movie_name").alias("title"), F.col("year_key").alias("year"))
    assert sorted(got.collect()) == sorted(want.collect())
    refresh.merge_feed(spark, refresh.Catalog(m, c), f, aliases, f"{scratch_dir}/batch")
    batch = refresh.read_catalog(spark, f"{scratch_dir}/batch")
    streamed_movies, streamed_credits = streams.read_streamed_catalog(spark, m, c, out)
    assert sorted(map(repr, streamed_movies.collect())) == sorted(map(repr, batch.movies.collect()))
    assert sorted(map(repr, streamed_credits.collect())) == sorted(map(repr, batch.credits.collect()))


def test_stream_backfill_equals_batch(spark, data_dir, scratch_dir):
    from reelhouse.operators import enrich

    d = f"{data_dir}/sf0.01"
    m = read_table(spark, d, "movies")
    log = spark.read.schema(SEARCH_RESPONSES).parquet(f"{d}/search_responses.parquet")
    staged = f"{scratch_dir}/staged"
    _split_into_files(spark, log, staged, 3, "response_id")
    live = f"{scratch_dir}/live"
    os.makedirs(live)
    out = f"{scratch_dir}/state"
    for i in range(3):
        os.rename(f"{staged}/part={i:03d}", f"{live}/part={i:03d}")
        got = streams.stream_ratings_backfill(spark, m, f"{live}/*", out, files_per_batch=1)
    batch = enrich.backfilled(m, log).where(F.col("row_ord").isin([r["row_ord"] for r in enrich.filter_unrated(m).collect()]))
    want = batch.select("row_ord", "id", "vote_average", "vote_count", "popularity", "release_date")
    assert sorted(got.collect()) == sorted(want.collect())


def test_read_catalog_csv_keeps_quoted_multiline_cells(spark, scratch_dir):
    from reelhouse.schemas import FEED_RAW
    from reelhouse.sources.tables import read_catalog_csv

    path = f"{scratch_dir}/feed.csv"
    # A made-up feed export with a quoted, multi-line cell and an "NA" cell.
    with open(path, "w", encoding="utf-8") as out:
        out.write('row_ord,movie_name,year,genre,overview,director,cast\n')
        out.write('1," Tide, the ""Return""",2001,"Drama,,War","line one\nline two",NA,\n')
        out.write('2,Plain,,,,,\n')
    rows = read_catalog_csv(spark, path, FEED_RAW).orderBy("row_ord").collect()
    assert rows[0]["movie_name"] == ' Tide, the "Return"'
    assert rows[0]["overview"] == "line one\nline two"
    assert rows[0]["director"] == "NA" and rows[0]["cast"] is None
    assert rows[1]["year"] is None
    with_na = read_catalog_csv(spark, path, FEED_RAW, na_values=("NA",)).orderBy("row_ord").collect()
    assert with_na[0]["director"] is None


def test_stream_discovery_equals_batch(spark, data_dir, scratch_dir):
    from reelhouse.operators import enrich
    from reelhouse.schemas import CREDIT_RESPONSES, LISTING_RESPONSES

    d = f"{data_dir}/sf0.01"
    m = read_table(spark, d, "movies")
    logs = {
        "listing": spark.read.schema(LISTING_RESPONSES).parquet(f"{d}/listing_responses.parquet"),
        "details": spark.read.schema(DETAIL_RESPONSES).parquet(f"{d}/detail_responses.parquet"),
        "credits": spark.read.schema(CREDIT_RESPONSES).parquet(f"{d}/credit_responses.parquet"),
    }
    for name, log in logs.items():
        _split_into_files(spark, log, f"{scratch_dir}/staged/{name}", 3, "response_id")
        os.makedirs(f"{scratch_dir}/live/{name}")
    out = f"{scratch_dir}/state"
    for i in range(3):
        for name in logs:
            os.rename(f"{scratch_dir}/staged/{name}/part={i:03d}", f"{scratch_dir}/live/{name}/part={i:03d}")
        got = streams.stream_discovery(
            spark, m, f"{scratch_dir}/live/listing/*", f"{scratch_dir}/live/details/*",
            f"{scratch_dir}/live/credits/*", out, files_per_batch=1,
        )
    want = enrich.discovery(m, logs["listing"], logs["details"], logs["credits"])
    assert sorted(got.collect()) == sorted(want.collect())


def test_snapshot_reader_and_catalog_writer(spark, data_dir, scratch_dir):
    d = f"{data_dir}/sf0.001"
    for kind, name in (("search", "search_responses"), ("details", "detail_responses")):
        snap = provider.read_provider_snapshot(spark, f"{d}/{name}.parquet", kind)
        direct = {"search": provider.search_hits, "details": provider.latest_details}[kind](read_table(spark, d, name))
        assert sorted(map(repr, snap.collect())) == sorted(map(repr, direct.collect()))
    m, c = read_table(spark, d, "movies"), read_table(spark, d, "credits")
    from reelhouse.schemas import MOVIES_RAW

    ingest.write_catalog(spark, m, c, f"{scratch_dir}/catalog-parquet", inputs=[d])
    back = storage.read_version(spark, f"{scratch_dir}/catalog-parquet", "movies")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, m.collect()))
    ingest.write_catalog(spark, m, c, f"{scratch_dir}/catalog-csv", fmt="csv", inputs=[d])
    back = ingest.read_csv_back(spark, storage.table_location(spark, f"{scratch_dir}/catalog-csv", "movies"), MOVIES_RAW)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, m.collect()))
    with pytest.raises(ValueError):
        ingest.write_catalog(spark, m, c, f"{d}/x", inputs=[d])


def test_versions_never_overwrite_earlier_attempts(spark, scratch_dir):
    version = f"{scratch_dir}/v"
    stale = f"{version}/attempt-stale/t"
    spark.createDataFrame([(0,)], "x int").write.parquet(stale)
    before = sorted(os.listdir(stale))
    storage.write_version(spark, version, {"t": spark.createDataFrame([(1,), (2,)], "x int")})
    assert sorted(os.listdir(stale)) == before
    assert sorted(r["x"] for r in storage.read_version(spark, version, "t").collect()) == [1, 2]
    with pytest.raises(ValueError):
        storage.write_version(spark, version, {"t": spark.createDataFrame([(3,)], "x int")})


def test_csv_columns_follow_their_header_names(spark, scratch_dir):
    from reelhouse.schemas import FEED_RAW
    from reelhouse.sources.tables import read_catalog_csv

    names = [f.name for f in FEED_RAW.fields if f.name != "row_ord"][::-1]
    path = f"{scratch_dir}/feed.csv"
    with open(path, "w") as out:
        out.write(",".join(names) + "\n")
        for film in ("One", "Two"):
            out.write(",".join(film if n == "movie_name" else "2001" if n == "year" else "" for n in names) + "\n")
    rows = read_catalog_csv(spark, path, FEED_RAW).orderBy("row_ord").collect()
    assert [(r["row_ord"], r["movie_name"], r["year"]) for r in rows] == [(0, "One", "2001"), (1, "Two", "2001")]
    with open(path, "w") as out:
        out.write("movie_name\nOne\n")
    with pytest.raises(ValueError, match="no column"):
        read_catalog_csv(spark, path, FEED_RAW)
