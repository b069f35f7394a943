"""End-to-end catalog jobs: merge a feed, enrich, build the recommender index, refresh.

Each job writes its tables under a new version folder and never over an
input.  ``refresh_catalog`` chains the stages under one root, one version
folder per stage; a stage whose folder is complete is read back instead of
recomputed, so a rerun after a stop resumes from the last completed stage.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import browse, catalog, enrich, merge, similarity, textmodel
from reelhouse.operators import recommend as recs
from reelhouse.operators.rows import side_by_side
from reelhouse.schemas import CREDIT_COLUMNS, MOVIE_COLUMNS
from reelhouse.sources import storage


@dataclass
class Catalog:
    """The two catalog tables in their stored form (list cells as text)."""

    movies: DataFrame
    credits: DataFrame


def _max(df: DataFrame, column: str) -> int:
    value = df.agg(F.max(column)).collect()[0][0]
    return int(value) if value is not None else 0


def read_catalog(spark: SparkSession, version_dir: str) -> Catalog:
    return Catalog(storage.read_version(spark, version_dir, "movies"), storage.read_version(spark, version_dir, "credits"))


# --- merge -----------------------------------------------------------------------------------


def merge_feed(
    spark: SparkSession,
    cat: Catalog,
    feed: DataFrame,
    genre_aliases: DataFrame,
    version_dir: str,
    inputs: Iterable[str] = (),
) -> DataFrame:
    """Append the feed's new films to movies and credits and write both under ``version_dir``.

    Returns the added rows: feed row_ord, new id, title (movie_name) and year.
    The new rows with their ids are checkpointed once, so the two tables and
    the report see the same ids even if an executor is lost.
    """
    storage.refuse_overlap(version_dir, inputs)
    new_rows = merge.new_feed_rows(feed, cat.movies)
    with_ids = merge.assign_ids(new_rows, merge.max_id(cat.movies)).checkpoint(eager=True)
    movies_new = merge.as_catalog_movies(merge.conform_feed_movies(with_ids, genre_aliases), 0)
    credits_new = merge.as_catalog_credits(merge.conform_feed_credits(with_ids), 0)
    added = with_ids.select("row_ord", "id", F.col("movie_name").alias("title"), F.col("year_key").alias("year"))
    report = merge.merge_report(feed, cat.movies, cat.credits, with_ids)
    storage.write_version(
        spark,
        version_dir,
        {
            "movies": merge.append_rows(cat.movies.select(*MOVIE_COLUMNS), movies_new),
            "credits": merge.append_rows(cat.credits.select(*CREDIT_COLUMNS), credits_new),
            "added": added,
            "report": report,
        },
        inputs=inputs,
    )
    return storage.read_version(spark, version_dir, "added")


# --- enrich ------------------------------------------------------------------------------------


@dataclass
class ProviderLogs:
    search: DataFrame
    listing: DataFrame
    details: DataFrame
    credits: DataFrame


def enrich_catalog(
    spark: SparkSession,
    cat: Catalog,
    logs: ProviderLogs,
    version_dir: str,
    inputs: Iterable[str] = (),
    years=enrich.YEARS,
) -> DataFrame:
    """Backfill unrated movies, append accepted discovered films, write both tables.

    Returns one row per row of the new movies table with its origin
    ('catalog' or 'discovered').  Discovered rows are not backfilled in the
    same run.  The enrichment report and rating coverage are written beside
    the tables.
    """
    storage.refuse_overlap(version_dir, inputs)
    backfilled = enrich.backfilled(cat.movies.select(*MOVIE_COLUMNS), logs.search)
    accepted = enrich.discovery(cat.movies, logs.listing, logs.details, logs.credits, years).checkpoint(eager=True)
    base_ord = _max(cat.movies, "row_ord")
    movies_new = merge.as_catalog_movies(
        enrich.conform_provider_movies(accepted, logs.details).withColumnRenamed("seq", "row_ord"), 0
    )
    credits_new = merge.as_catalog_credits(
        enrich.conform_provider_credits(accepted, logs.details, logs.credits).withColumnRenamed("seq", "row_ord"), 0
    )
    movies = merge.append_rows(backfilled, movies_new)
    credits = merge.append_rows(cat.credits.select(*CREDIT_COLUMNS), credits_new)
    storage.write_version(
        spark,
        version_dir,
        {
            "movies": movies,
            "credits": credits,
            "accepted": accepted,
            "enrichment_report": enrich.enrichment_report(cat.movies, logs.search),
            "rating_coverage": enrich.rating_coverage(movies, credits),
        },
        inputs=inputs,
    )
    written = storage.read_version(spark, version_dir, "movies")
    return written.select(
        "row_ord", "id", "title", "vote_average", "vote_count", "popularity", "release_date",
        F.when(F.col("row_ord") > F.lit(base_ord), "discovered").otherwise("catalog").alias("origin"),
    )


# --- recommender index ----------------------------------------------------------------------------


def _stored(spark: SparkSession, folder: str, build) -> DataFrame:
    """The table stored in ``folder``; built and written first unless already complete."""
    if not storage.is_complete(spark, folder):
        storage.write_version(spark, folder, {"table": build()})
    return storage.read_version(spark, folder, "table")


def fit_and_store(spark: SparkSession, cat: Catalog, version_dir: str, stop_words=()) -> tuple[DataFrame, DataFrame]:
    """Write the prepared table, vocabulary and weights; return prepared and weights read back.

    Each part is written once: a rerun reuses the parts already complete.
    """
    prepared = _stored(spark, f"{version_dir}/prepared", lambda: catalog.prepare_catalog(cat.movies, cat.credits))
    n_items = prepared.count()
    counts = textmodel.term_counts(prepared, stop_words)
    vocab = _stored(spark, f"{version_dir}/vocabulary", lambda: textmodel.vocabulary(counts, n_items))
    weights = _stored(spark, f"{version_dir}/weights", lambda: textmodel.tfidf_weights(counts, vocab))
    return prepared, weights


def _titled_neighbors(prepared: DataFrame, top: DataFrame) -> DataFrame:
    names = prepared.select(
        F.col("row_ord").alias("dst_row_ord"), F.col("credits_row_ord").alias("dst_credits_row_ord"),
        F.col("title").alias("dst_title"),
    )
    return top.join(names, ["dst_row_ord", "dst_credits_row_ord"], "left").select(
        "src_row_ord", "src_credits_row_ord", F.col("rank").cast("int").alias("rank"), "dst_row_ord",
        "dst_credits_row_ord", "dst_id", "dst_title", F.round("score", 6).alias("score"),
    )


def build_recommender_index(
    spark: SparkSession, cat: Catalog, version_dir: str, inputs: Iterable[str] = (), k: int = 5, stop_words=()
) -> DataFrame:
    """Store the prepared catalog, vocabulary, weights and top-``k`` neighbours; return the neighbours.

    The version is marked complete only after all four tables are written.
    """
    storage.refuse_overlap(version_dir, inputs)
    prepared, weights = fit_and_store(spark, cat, version_dir, stop_words)
    neighbors = _stored(
        spark,
        f"{version_dir}/neighbors",
        lambda: _titled_neighbors(prepared, recs.neighbors(prepared, similarity.item_vectors(prepared, weights), k=k)),
    )
    storage.mark_complete(spark, version_dir)
    return neighbors


def read_index(spark: SparkSession, version_dir: str) -> dict[str, DataFrame]:
    """The tables of a complete recommender index: prepared, vocabulary, weights, neighbors."""
    if not storage.is_complete(spark, version_dir):
        raise ValueError(f"index {version_dir} is not complete")
    return {
        name: storage.read_version(spark, f"{version_dir}/{name}", "table")
        for name in ("prepared", "vocabulary", "weights", "neighbors")
    }


def recommend_from_index(
    spark: SparkSession, version_dir: str, title: str, k: int = 5, exclude_self: bool = True
) -> DataFrame:
    """The recommendation query answered from a stored index.

    With ``exclude_self`` and ``k`` within the stored neighbour count, the
    answer is a lookup of the seed's stored neighbours; otherwise the seed is
    scored against the stored weights (one pass, no refit).  Scores are rounded
    to 6 places either way.
    """
    index = read_index(spark, version_dir)
    prepared, neighbors = index["prepared"], index["neighbors"]
    stored_k = neighbors.agg(F.max("rank")).collect()[0][0] or 0
    if not exclude_self or k > stored_k:
        rescored = recs.recommend(prepared, index["weights"], title, k, exclude_self)
        return rescored.withColumn("score", F.round("score", 6))
    seed = (
        prepared.where(F.col("title") == F.lit(title))
        .orderBy("row_ord", "credits_row_ord")
        .select("row_ord", "credits_row_ord")
        .limit(1)
        .collect()
    )
    if not seed:
        return spark.createDataFrame([], recs.RECOMMEND_SCHEMA)
    src = seed[0]
    return neighbors.where(
        (F.col("src_row_ord") == F.lit(src["row_ord"]))
        & (F.col("src_credits_row_ord") == F.lit(src["credits_row_ord"]))
        & (F.col("rank") <= F.lit(k))
    ).select(
        "rank",
        F.col("dst_row_ord").alias("row_ord"),
        F.col("dst_credits_row_ord").alias("credits_row_ord"),
        F.col("dst_id").alias("id"),
        F.col("dst_title").alias("title"),
        "score",
    )


# --- refresh ----------------------------------------------------------------------------------------


def refresh_catalog(
    spark: SparkSession,
    cat: Catalog,
    feed: DataFrame,
    genre_aliases: DataFrame,
    logs: ProviderLogs,
    root: str,
    inputs: Iterable[str] = (),
) -> DataFrame:
    """Merge, enrich, then index, each stage in its own version folder under ``root``.

    Enrichment runs on the merged tables, so merged films (unrated) are
    backfilled too.  Returns one row of stage counts.
    """
    storage.refuse_overlap(root, inputs)
    merged_dir, enriched_dir, index_dir = f"{root}/merged", f"{root}/enriched", f"{root}/index"
    if not storage.is_complete(spark, merged_dir):
        merge_feed(spark, cat, feed, genre_aliases, merged_dir, inputs)
    merged = read_catalog(spark, merged_dir)
    if not storage.is_complete(spark, enriched_dir):
        enrich_catalog(spark, merged, logs, enriched_dir, inputs)
    enriched = read_catalog(spark, enriched_dir)
    if not storage.is_complete(spark, index_dir):
        build_recommender_index(spark, enriched, index_dir, inputs)
    one = F.lit(1)
    merge_rep = storage.read_version(spark, merged_dir, "report").select(
        F.col("movies_before"), F.col("added").alias("merged")
    )
    enrich_rep = storage.read_version(spark, enriched_dir, "enrichment_report").select("attempted", "enriched")
    discovered = storage.read_version(spark, enriched_dir, "accepted").agg(F.count(one).alias("discovered"))
    indexed = storage.read_version(spark, f"{index_dir}/prepared", "table").agg(F.count(one).alias("items_indexed"))
    out = side_by_side(merge_rep, enrich_rep, discovered, indexed)
    return out.select(
        "movies_before", "merged", "attempted", "enriched", "discovered",
        (F.col("movies_before") + F.col("merged") + F.col("discovered")).alias("movies_after"),
        "items_indexed",
    )


def refresh_index_after_merge(
    spark: SparkSession,
    cat: Catalog,
    feed: DataFrame,
    genre_aliases: DataFrame,
    root: str,
    inputs: Iterable[str] = (),
    k: int = 5,
) -> DataFrame:
    """Merge the feed, refit the model on the merged catalog, and rank neighbours of the new films."""
    storage.refuse_overlap(root, inputs)
    merged_dir, index_dir = f"{root}/merged", f"{root}/index"
    if not storage.is_complete(spark, merged_dir):
        merge_feed(spark, cat, feed, genre_aliases, merged_dir, inputs)
    merged = read_catalog(spark, merged_dir)
    added = storage.read_version(spark, merged_dir, "added").select("id")
    prepared, weights = fit_and_store(spark, merged, index_dir)
    vectors = similarity.item_vectors(prepared, weights)
    sources = vectors.join(added, "id", "left_semi")
    top = similarity.top_k_similar(sources, vectors, k, exclude_same_id=True)
    names = prepared.select(
        F.col("row_ord").alias("dst_row_ord"), F.col("credits_row_ord").alias("dst_credits_row_ord"),
        F.col("title").alias("dst_title"),
    )
    src_ids = prepared.select(
        F.col("row_ord").alias("src_row_ord"), F.col("credits_row_ord").alias("src_credits_row_ord"),
        F.col("id").alias("src_id"),
    )
    result = top.join(names, ["dst_row_ord", "dst_credits_row_ord"]).join(
        src_ids, ["src_row_ord", "src_credits_row_ord"]
    ).select(
        "src_id", F.col("rank").cast("int").alias("rank"), "dst_id", "dst_title", F.round("score", 6).alias("score")
    )
    neighbors = _stored(spark, f"{index_dir}/neighbors", lambda: result)
    storage.mark_complete(spark, index_dir)
    return neighbors


def top_rated_after_enrichment(
    spark: SparkSession,
    cat: Catalog,
    logs: ProviderLogs,
    version_dir: str,
    inputs: Iterable[str] = (),
    min_popularity: float = 20.0,
    k: int = 20,
) -> DataFrame:
    """The top-rated leaderboard on the enriched catalog (backfill and discovery applied)."""
    if not storage.is_complete(spark, version_dir):
        enrich_catalog(spark, cat, logs, version_dir, inputs)
    enriched = read_catalog(spark, version_dir)
    prepared = catalog.prepare_catalog(enriched.movies, enriched.credits)
    board = browse.top_rated(prepared, min_popularity, k)
    return board.select("rank", "id", "title", "vote_average", "popularity")
