"""Ready-to-run jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the stored tables (``<name>.parquet`` in ``tables_dir``) and
runs one operator over the whole of them with its usual parameters.  Jobs
that need a seed from the data, such as a title to recommend from, read it
from the tables.  Jobs that write tables or checkpoint state do so under the
session's shared folder (``spark.checkpoint.dir``).

Jobs about one title, item, genre or search text take it as a keyword.  Those
that write tables in stages, and the streams, take a ``run_dir``: a job given the
folder of a stopped run continues that run.

Run one from the command line with ``python -m reelhouse JOB TABLES_DIR``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import nested
from reelhouse.functions.stopwords import ENGLISH_STOP_WORDS
from reelhouse.functions.text import title_key
from reelhouse.operators import (
    approx,
    assets,
    audit,
    browse,
    catalog,
    complete,
    consolidate,
    enrich,
    genres,
    merge,
    pending,
    people,
    probes,
    similarity,
    textmodel,
)
from reelhouse.operators import recommend as recs
from reelhouse.plans import ingest as ingest_plans
from reelhouse.plans import refresh as refresh_plans
from reelhouse.plans import search as search_plans
from reelhouse.plans import site as site_plans
from reelhouse.sources import provider, storage
from reelhouse.sources.tables import read_table, table_path
from reelhouse.streaming import catalog as live
from reelhouse.streaming import logs as streams

# Parameters of the browse jobs.
DEFAULT_GENRE = "Drama"
DEFAULT_QUERY = "the"
PLAIN_QUERY = "."
PROBE_PATTERNS = ("lantern", "^the ", "bridge.*river", "[0-9]$", "no such title at all")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.prepare_catalog(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def _first_title(prepared: DataFrame) -> str:
    row = prepared.where(F.col("title").isNotNull()).orderBy(*browse.item_order()).select("title").limit(1).collect()
    return row[0]["title"] if row else ""


def _first_id(prepared: DataFrame) -> int:
    row = prepared.orderBy(*browse.item_order()).select("id").limit(1).collect()
    return row[0]["id"] if row else -1


def _model(spark: SparkSession, tables_dir: str):
    """Prepared items and the fitted model, kept for the several passes a query makes over them."""
    prepared = _prepared(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    counts, vocab, weights, n_items = textmodel.fit(prepared)
    return prepared, counts, vocab, weights.persist(StorageLevel.MEMORY_AND_DISK)


# --- catalog features -------------------------------------------------------------------


def extract_genre_names(spark, tables_dir):
    return catalog.genre_names(_t(spark, tables_dir, "movies"))


def extract_keyword_names(spark, tables_dir):
    return catalog.keyword_names(_t(spark, tables_dir, "movies"))


def top_cast(spark, tables_dir):
    return catalog.top_cast(_t(spark, tables_dir, "credits"))


def first_director(spark, tables_dir):
    return catalog.first_director(_t(spark, tables_dir, "credits"))


def fill_text_defaults(spark, tables_dir):
    return catalog.fill_text_defaults(_t(spark, tables_dir, "movies"))


def join_credits(spark, tables_dir):
    return catalog.join_credits(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def prepare_catalog(spark, tables_dir):
    """The prepared catalog, written as a new version and read back."""
    folder = storage.job_dir(spark, "prepare_catalog")
    storage.write_version(spark, folder, {"prepared": _prepared(spark, tables_dir)}, inputs=[tables_dir])
    return storage.read_version(spark, folder, "prepared")


def weighted_tags(spark, tables_dir):
    return catalog.weighted_tags(_prepared(spark, tables_dir))


def search_corpus(spark, tables_dir):
    return catalog.search_corpus(_prepared(spark, tables_dir))


def decode_nested(spark, tables_dir):
    credits = _t(spark, tables_dir, "credits")
    decoded = credits.select(
        "row_ord", "movie_id",
        nested.decode_list(F.col("cast"), "cast").alias("cast"),
        nested.decode_list(F.col("crew"), "crew").alias("crew"),
    )
    return decoded.select(
        "row_ord", "movie_id", "cast", "crew",
        F.col("cast").isNotNull().alias("cast_ok"), F.col("crew").isNotNull().alias("crew_ok"),
    )


def encode_nested(spark, tables_dir):
    credits = _t(spark, tables_dir, "credits")
    return credits.select(
        "row_ord",
        nested.encode_list(nested.decode_list(F.col("cast"), "cast")).alias("cast_json"),
        nested.encode_list(nested.decode_list(F.col("crew"), "crew")).alias("crew_json"),
    )


# --- browse -------------------------------------------------------------------------------


def trending(spark, tables_dir):
    return browse.trending(_prepared(spark, tables_dir), k=5)


def search_titles(spark, tables_dir, query=DEFAULT_QUERY):
    return browse.search_titles(_prepared(spark, tables_dir), query, k=20)


def search_titles_plain(spark, tables_dir, query=PLAIN_QUERY):
    """Search for ``query`` as typed: no character has a special meaning."""
    return browse.search_titles(_prepared(spark, tables_dir), query, k=20, regex=False)


def top_in_genre(spark, tables_dir, genre=DEFAULT_GENRE):
    return browse.top_in_genre(_prepared(spark, tables_dir), genre, k=20)


def top_rated(spark, tables_dir):
    return browse.top_rated(_prepared(spark, tables_dir), min_popularity=20, k=20)


def distinct_genres(spark, tables_dir):
    return browse.distinct_genres(_prepared(spark, tables_dir))


def genre_summary(spark, tables_dir):
    return browse.genre_summary(_prepared(spark, tables_dir))


def genre_top_lists(spark, tables_dir):
    return browse.genre_top_lists(_prepared(spark, tables_dir), k=20)


def genre_popularity_quantiles(spark, tables_dir):
    return browse.genre_popularity_quantiles(_prepared(spark, tables_dir))


def filter_by_genre(spark, tables_dir, genre=DEFAULT_GENRE):
    return browse.filter_by_genre(_prepared(spark, tables_dir), genre)


def resolve_title(spark, tables_dir, title=None):
    """The item that ``title`` (by default the first catalog title) stands for."""
    prepared = _prepared(spark, tables_dir)
    return browse.resolve_title(prepared, _first_title(prepared) if title is None else title)


def list_titles(spark, tables_dir):
    return browse.list_titles(_prepared(spark, tables_dir))


def item_details(spark, tables_dir):
    """Detail cards for every catalog id."""
    prepared = _prepared(spark, tables_dir)
    return browse.item_details(prepared, prepared.select("id"))


# --- text model and recommendations -----------------------------------------------------


def term_counts(spark, tables_dir):
    return textmodel.term_counts(_prepared(spark, tables_dir))


def vocabulary(spark, tables_dir):
    _, _, vocab, _ = _model(spark, tables_dir)
    return vocab


def tfidf_weights(spark, tables_dir):
    _, _, _, weights = _model(spark, tables_dir)
    return weights


def cosine_pairs(spark, tables_dir):
    prepared, _, _, weights = _model(spark, tables_dir)
    return recs.cosine_pairs(similarity.item_vectors(prepared, weights))


def neighbors(spark, tables_dir):
    prepared, _, _, weights = _model(spark, tables_dir)
    return recs.neighbors(prepared, similarity.item_vectors(prepared, weights), k=5)


def recommend(spark, tables_dir, title=None):
    """Five recommendations for ``title``, by default the first catalog title."""
    prepared, _, _, weights = _model(spark, tables_dir)
    return recs.recommend(prepared, weights, _first_title(prepared) if title is None else title, k=5)


def recommend_by_id(spark, tables_dir, item_id=None):
    """Five recommendations for the item ``item_id``, by default the first catalog item."""
    prepared, _, _, weights = _model(spark, tables_dir)
    return recs.recommend_by_id(prepared, weights, _first_id(prepared) if item_id is None else int(item_id), k=5)


def reference_parity_recommend(spark, tables_dir):
    """Recommendations in the compatibility mode of earlier single-machine scores.

    The model drops the common English stop words, and the list skips the
    first-ranked item rather than the seed (ranks 2 to 6), as those scores did.
    """
    prepared = _prepared(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    _, _, weights, _ = textmodel.fit(prepared, stop_words=ENGLISH_STOP_WORDS)
    weights = weights.persist(StorageLevel.MEMORY_AND_DISK)
    return recs.recommend(prepared, weights, _first_title(prepared), k=5, exclude_self=False)


def approx_neighbors(spark, tables_dir):
    prepared, _, _, weights = _model(spark, tables_dir)
    return approx.approx_neighbors(similarity.item_vectors(prepared, weights), weights, k=5)


def recommend_batch(spark, tables_dir):
    """Recommendations for every distinct title of the catalog, in one pass over the model."""
    prepared, _, _, weights = _model(spark, tables_dir)
    seeds = prepared.where(F.col("title").isNotNull()).select("title").distinct()
    return recs.recommend_batch(prepared, similarity.item_vectors(prepared, weights), seeds, k=5)


def item_page(spark, tables_dir, item_id=None):
    """The page of the item ``item_id``, by default the first catalog item."""
    prepared, _, _, weights = _model(spark, tables_dir)
    movies = _t(spark, tables_dir, "movies")
    details, searches = _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "search_responses")

    def posters(row_ords):
        shown = movies.where(F.col("row_ord").isin(row_ords))
        return assets.resolve_assets_for_shown(shown, details, searches)

    return recs.item_page(prepared, weights, _first_id(prepared) if item_id is None else int(item_id), posters, k=5)


# --- provider snapshots -------------------------------------------------------------------


def search_hits(spark, tables_dir):
    return provider.search_hits(_t(spark, tables_dir, "search_responses"))


def listing_entries(spark, tables_dir):
    return provider.listing_entries(_t(spark, tables_dir, "listing_responses"))


def latest_details(spark, tables_dir):
    return provider.latest_details(_t(spark, tables_dir, "detail_responses"))


def latest_provider_credits(spark, tables_dir):
    return provider.latest_provider_credits(_t(spark, tables_dir, "credit_responses"))


# --- merge ----------------------------------------------------------------------------------


def title_keys(spark, tables_dir):
    return merge.title_keys(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "feed"))


def year_keys(spark, tables_dir):
    return merge.year_keys(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "feed"))


def split_genres(spark, tables_dir):
    return merge.split_genres(_t(spark, tables_dir, "feed"), _t(spark, tables_dir, "genre_aliases"))


def split_cast(spark, tables_dir):
    return merge.split_cast(_t(spark, tables_dir, "feed"))


def director_to_crew(spark, tables_dir):
    return merge.director_to_crew(_t(spark, tables_dir, "feed"))


def placeholder_dates(spark, tables_dir):
    return merge.placeholder_dates(_t(spark, tables_dir, "feed"))


def new_feed_rows(spark, tables_dir):
    rows = merge.new_feed_rows(_t(spark, tables_dir, "feed"), _t(spark, tables_dir, "movies"))
    return rows.select("row_ord", "movie_name", "title_key", F.col("year_key").alias("year"))


def _new_rows_with_ids(spark, tables_dir):
    movies = _t(spark, tables_dir, "movies")
    rows = merge.new_feed_rows(_t(spark, tables_dir, "feed"), movies)
    return merge.assign_ids(rows, merge.max_id(movies))


def assign_ids(spark, tables_dir):
    return _new_rows_with_ids(spark, tables_dir).select("row_ord", "id")


def conform_feed_movies(spark, tables_dir):
    return merge.conform_feed_movies(_new_rows_with_ids(spark, tables_dir), _t(spark, tables_dir, "genre_aliases"))


def conform_feed_credits(spark, tables_dir):
    return merge.conform_feed_credits(_new_rows_with_ids(spark, tables_dir))


def merge_report(spark, tables_dir):
    movies, feed = _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "feed")
    return merge.merge_report(feed, movies, _t(spark, tables_dir, "credits"), merge.new_feed_rows(feed, movies))


# --- enrichment -----------------------------------------------------------------------------


def filter_unrated(spark, tables_dir):
    return enrich.filter_unrated(_t(spark, tables_dir, "movies"))


def match_provider(spark, tables_dir):
    return enrich.match_provider(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "search_responses"))


def doubtful_rating_matches(spark, tables_dir):
    return enrich.doubtful_matches(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "search_responses"))


def backfill_ratings(spark, tables_dir):
    return enrich.backfill_ratings(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "search_responses"))


def repair_release_dates(spark, tables_dir):
    return enrich.repair_release_dates(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "search_responses"))


def enrichment_report(spark, tables_dir):
    return enrich.enrichment_report(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "search_responses"))


def rating_coverage(spark, tables_dir):
    return enrich.rating_coverage(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def discover_candidates(spark, tables_dir):
    return enrich.discover_candidates(_t(spark, tables_dir, "listing_responses"))


def unseen_candidates(spark, tables_dir):
    return enrich.unseen_candidates(
        enrich.discover_candidates(_t(spark, tables_dir, "listing_responses")), _t(spark, tables_dir, "movies")
    )


def attach_provider_records(spark, tables_dir):
    unseen = unseen_candidates(spark, tables_dir)
    return enrich.attach_provider_records(
        unseen, _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "credit_responses")
    )


def dedupe_candidates(spark, tables_dir):
    storage.shared_dir(spark)
    return enrich.dedupe_candidates(attach_provider_records(spark, tables_dir))


def conform_provider_movies(spark, tables_dir):
    accepted = dedupe_candidates(spark, tables_dir)
    return enrich.conform_provider_movies(accepted, _t(spark, tables_dir, "detail_responses"))


def conform_provider_credits(spark, tables_dir):
    accepted = dedupe_candidates(spark, tables_dir)
    return enrich.conform_provider_credits(
        accepted, _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "credit_responses")
    )


def discovery_report(spark, tables_dir):
    return enrich.discovery_report(dedupe_candidates(spark, tables_dir))


def probe_titles(spark, tables_dir):
    return probes.probe_titles(_t(spark, tables_dir, "movies"), PROBE_PATTERNS)


# --- assets -----------------------------------------------------------------------------------


def asset_urls(spark, tables_dir):
    return assets.asset_urls(provider.latest_details(_t(spark, tables_dir, "detail_responses")))


def resolve_assets(spark, tables_dir):
    return assets.resolve_assets(
        _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "search_responses")
    )


def asset_coverage(spark, tables_dir):
    return assets.asset_coverage(
        _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "search_responses")
    )


def featured(spark, tables_dir):
    return assets.featured(
        _prepared(spark, tables_dir), _t(spark, tables_dir, "movies"),
        _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "search_responses"),
    )


# --- audits -----------------------------------------------------------------------------------


def validate_nested(spark, tables_dir):
    return audit.validate_nested(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def catalog_quality_report(spark, tables_dir):
    return audit.catalog_quality_report(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def duplicate_catalog_ids(spark, tables_dir):
    return audit.duplicate_catalog_ids(_t(spark, tables_dir, "movies"))


def catalog_duplicate_groups(spark, tables_dir):
    storage.shared_dir(spark)
    return audit.catalog_duplicate_groups(_t(spark, tables_dir, "movies"))


def _logs_by_kind(spark, tables_dir):
    return {kind: _t(spark, tables_dir, table) for kind, table in zip(live.LOGS, LOG_TABLES, strict=True)}


def provider_fetch_health(spark, tables_dir):
    return audit.provider_fetch_health(_logs_by_kind(spark, tables_dir))


def pending_provider_requests(spark, tables_dir):
    """Requests that enrichment and image lookup need and that have never succeeded."""
    return pending.pending_requests(_t(spark, tables_dir, "movies"), _logs_by_kind(spark, tables_dir))


def most_requested_titles(spark, tables_dir):
    return audit.most_requested_titles(_t(spark, tables_dir, "detail_responses"), k=20)


def detail_value_drift(spark, tables_dir):
    return audit.detail_value_drift(_t(spark, tables_dir, "detail_responses"))


# --- jobs that write tables ---------------------------------------------------------------------

CATALOG_TABLES = ("movies", "credits")
LOG_TABLES = ("search_responses", "listing_responses", "detail_responses", "credit_responses")


def _inputs(tables_dir, names):
    return [table_path(tables_dir, n) for n in names]


def _catalog(spark, tables_dir):
    return refresh_plans.Catalog(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))


def _logs(spark, tables_dir):
    return refresh_plans.ProviderLogs(
        _t(spark, tables_dir, "search_responses"), _t(spark, tables_dir, "listing_responses"),
        _t(spark, tables_dir, "detail_responses"), _t(spark, tables_dir, "credit_responses"),
    )


def ingest_catalog(spark, tables_dir):
    """Typed movies (with bad cell counts) of a fresh ingest version."""
    out = storage.job_dir(spark, "ingest_catalog")
    ingest_plans.ingest_catalog(
        spark, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"), out,
        _inputs(tables_dir, CATALOG_TABLES),
    )
    return storage.read_version(spark, out, "movies")


def import_csv_catalog(spark, tables_dir, run_dir=None):
    """The movies table loaded from the raw files movies.csv, credits.csv and feed.csv of a folder.

    All three tables are written to ``run_dir``, ready for the other jobs.
    """
    files = {name: f"{tables_dir.rstrip('/')}/{name}.csv" for name in ingest_plans.CSV_TABLES}
    tables = ingest_plans.import_csv_catalog(spark, files, run_dir or storage.job_dir(spark, "import_csv_catalog"))
    return _t(spark, tables, "movies")


def ingest_provider_snapshots(spark, tables_dir):
    out = storage.job_dir(spark, "ingest_provider_snapshots")
    logs = {
        "search": _t(spark, tables_dir, "search_responses"),
        "listing": _t(spark, tables_dir, "listing_responses"),
        "details": _t(spark, tables_dir, "detail_responses"),
        "credits": _t(spark, tables_dir, "credit_responses"),
    }
    return ingest_plans.ingest_provider_snapshots(spark, logs, out, _inputs(tables_dir, LOG_TABLES))


def export_catalog_csv(spark, tables_dir):
    """The exported movies CSV read back: row_ord, id, title, overview and genres as JSON text."""
    out = storage.job_dir(spark, "export_catalog_csv")
    ingest_plans.export_catalog_csv(
        spark, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"), out,
        _inputs(tables_dir, CATALOG_TABLES),
    )
    back = ingest_plans.read_csv_back(
        spark, storage.table_location(spark, out, "movies"), ingest_plans.exported_movies_schema()
    )
    return back.select("row_ord", "id", "title", "overview", F.col("genres").alias("genres_json"))


def consolidate_catalog(spark, tables_dir, run_dir=None):
    """One row per film, after writing the catalog without repeated records."""
    storage.shared_dir(spark)
    out = run_dir or storage.job_dir(spark, "consolidate_catalog")
    found = consolidate.consolidate(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))
    storage.write_version(spark, out, vars(found), _inputs(tables_dir, CATALOG_TABLES))
    return storage.read_version(spark, out, "films")


def complete_catalog(spark, tables_dir, run_dir=None):
    """What provider details filled in for each movies row, after writing the completed catalog."""
    storage.shared_dir(spark)
    out = run_dir or storage.job_dir(spark, "complete_catalog")
    found = complete.complete_catalog(
        *[_t(spark, tables_dir, name) for name in (*CATALOG_TABLES, "detail_responses", "credit_responses")]
    )
    storage.write_version(spark, out, vars(found), _inputs(tables_dir, (*CATALOG_TABLES, "detail_responses", "credit_responses")))
    return storage.read_version(spark, out, "report")


def unify_genres(spark, tables_dir, run_dir=None):
    """Each movies row's genres under one name per genre, after writing the movies table with them."""
    out = run_dir or storage.job_dir(spark, "unify_genres")
    movies = _t(spark, tables_dir, "movies")
    unified = genres.unify_genres(movies, _t(spark, tables_dir, "genre_aliases"))
    tables = {"movies": genres.with_unified_genres(movies, unified)}
    storage.write_version(spark, out, tables, _inputs(tables_dir, ("movies", "genre_aliases")))
    written = storage.read_version(spark, out, "movies")
    return written.select("row_ord", "id", nested.decode_list(F.col("genres"), "genres").alias("genres"))


def people_pages(spark, tables_dir, run_dir=None):
    """A page for every actor and director, written as a table and read back."""
    out = run_dir or storage.job_dir(spark, "people_pages")
    pages = people.people_pages(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"))
    storage.write_version(spark, out, {"people": pages}, _inputs(tables_dir, CATALOG_TABLES))
    return storage.read_version(spark, out, "people")


def publish_site(spark, tables_dir, run_dir=None):
    """The entries of every document that a catalog website asks for, after writing the documents."""
    posters = resolve_assets(spark, tables_dir)
    out = run_dir or storage.job_dir(spark, "publish_site")
    inputs = _inputs(tables_dir, (*CATALOG_TABLES, "detail_responses", "search_responses"))
    return site_plans.publish_site(spark, _catalog(spark, tables_dir), posters, out, inputs)


def build_search_index(spark, tables_dir, run_dir=None):
    """Answers to a log of searches from a stored index, which is built first if ``run_dir`` has none.

    Names in the feed stand for the searches: people look for films they have heard of.
    """
    out = run_dir or storage.job_dir(spark, "build_search_index")
    cat = _catalog(spark, tables_dir)
    if not storage.is_complete(spark, out):
        search_plans.build_search_index(spark, cat, out, _inputs(tables_dir, CATALOG_TABLES))
    searches = _t(spark, tables_dir, "feed").select(title_key(F.col("movie_name")).alias("query")).distinct()
    return search_plans.answer_searches(spark, cat, out, searches, k=20)


def merge_feed(spark, tables_dir):
    out = storage.job_dir(spark, "merge_feed")
    return refresh_plans.merge_feed(
        spark, _catalog(spark, tables_dir), _t(spark, tables_dir, "feed"), _t(spark, tables_dir, "genre_aliases"),
        out, _inputs(tables_dir, (*CATALOG_TABLES, "feed")),
    )


def enrich_catalog(spark, tables_dir):
    out = storage.job_dir(spark, "enrich_catalog")
    return refresh_plans.enrich_catalog(
        spark, _catalog(spark, tables_dir), _logs(spark, tables_dir), out,
        _inputs(tables_dir, (*CATALOG_TABLES, *LOG_TABLES)),
    )


def build_recommender_index(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "build_recommender_index")
    return refresh_plans.build_recommender_index(
        spark, _catalog(spark, tables_dir), out, _inputs(tables_dir, CATALOG_TABLES)
    )


def recommend_from_index(spark, tables_dir, title=None, run_dir=None):
    """Five recommendations for ``title`` (by default the first one) from a stored index.

    The index is read from ``run_dir`` if a complete one is there, and built first otherwise.
    """
    out = run_dir or storage.job_dir(spark, "recommend_from_index")
    if not storage.is_complete(spark, out):
        build_recommender_index(spark, tables_dir, out)
    if title is None:
        title = _first_title(refresh_plans.read_index(spark, out)["prepared"])
    return refresh_plans.recommend_from_index(spark, out, title, k=5)


def refresh_catalog(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "refresh_catalog")
    return refresh_plans.refresh_catalog(
        spark, _catalog(spark, tables_dir), _t(spark, tables_dir, "feed"), _t(spark, tables_dir, "genre_aliases"),
        _logs(spark, tables_dir), out, _inputs(tables_dir, (*CATALOG_TABLES, "feed", *LOG_TABLES)),
    )


def refresh_index_after_merge(spark, tables_dir):
    out = storage.job_dir(spark, "refresh_index_after_merge")
    return refresh_plans.refresh_index_after_merge(
        spark, _catalog(spark, tables_dir), _t(spark, tables_dir, "feed"), _t(spark, tables_dir, "genre_aliases"),
        out, _inputs(tables_dir, (*CATALOG_TABLES, "feed")),
    )


def top_rated_after_enrichment(spark, tables_dir):
    out = storage.job_dir(spark, "top_rated_after_enrichment")
    return refresh_plans.top_rated_after_enrichment(
        spark, _catalog(spark, tables_dir), _logs(spark, tables_dir), out,
        _inputs(tables_dir, (*CATALOG_TABLES, *LOG_TABLES)),
    )


# --- streaming jobs -------------------------------------------------------------------------------


def _log_glob(tables_dir, name):
    # A glob naming exactly the stored file: file streams watch a folder or a pattern.
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_provider_responses(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "stream_provider_responses")
    return streams.stream_provider_responses(spark, _log_glob(tables_dir, "detail_responses"), out)


def stream_ratings_backfill(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "stream_ratings_backfill")
    return streams.stream_ratings_backfill(
        spark, _t(spark, tables_dir, "movies"), _log_glob(tables_dir, "search_responses"), out
    )


def stream_feed_merge(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "stream_feed_merge")
    return streams.stream_feed_merge(
        spark, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits"), _t(spark, tables_dir, "genre_aliases"),
        _log_glob(tables_dir, "feed"), out,
    )


def compact_catalog(spark, tables_dir, run_dir=None, feed_path=None):
    """The movies table after a streamed feed merge in ``run_dir``, folded into one version.

    New files of ``feed_path`` (by default the stored feed), one a batch, are merged first.
    """
    run_dir = run_dir or storage.job_dir(spark, "compact_catalog")
    movies, credits = _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "credits")
    streams.stream_feed_merge(
        spark, movies, credits, _t(spark, tables_dir, "genre_aliases"), feed_path or _log_glob(tables_dir, "feed"), run_dir, 1
    )
    streams.compact_streamed_catalog(spark, movies, credits, run_dir)
    last = movies.agg(F.max("row_ord")).first()[0] or 0
    origin = F.when(F.col("row_ord") > last, "feed").otherwise("catalog").alias("origin")
    merged, _ = streams.read_streamed_catalog(spark, movies, credits, run_dir)
    return merged.select("row_ord", "id", "title", "release_date", origin)


def stream_discovery(spark, tables_dir, run_dir=None):
    out = run_dir or storage.job_dir(spark, "stream_discovery")
    storage.shared_dir(spark)
    return streams.stream_discovery(
        spark, _t(spark, tables_dir, "movies"), _log_glob(tables_dir, "listing_responses"),
        _log_glob(tables_dir, "detail_responses"), _log_glob(tables_dir, "credit_responses"), out,
    )


def live_catalog(spark, tables_dir, run_dir=None):
    """The movies table kept current from the four response logs, read as streams."""
    out = run_dir or storage.job_dir(spark, "live_catalog")
    storage.shared_dir(spark)
    paths = {kind: _log_glob(tables_dir, table) for kind, table in zip(live.LOGS, LOG_TABLES, strict=True)}
    inputs = _inputs(tables_dir, (*CATALOG_TABLES, *LOG_TABLES))
    return live.live_catalog(spark, _catalog(spark, tables_dir), paths, out, inputs)[0]
