"""Catalog features: decoded names, director, tags, search text and the prepared table.

Each catalog item is one movies row paired with one credits row of the same
id (``row_ord``, ``credits_row_ord``).  The heavy list cells are reduced to
the few names the features need *before* the join, so the shuffle carries a
handful of short strings per row instead of whole cast and crew lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import nested, text
from reelhouse.operators.skew import HOT_ROWS, grid_join

PREPARED_COLUMNS = [
    "row_ord", "credits_row_ord", "id", "title", "overview", "release_date", "popularity",
    "vote_average", "vote_count", "genres_list", "keywords_list", "cast_list", "director",
    "tags", "search_corpus",
]


def nan_to_null(c):
    return F.nanvl(c, F.lit(None).cast("double"))


NAME_FIELDS = ("name",)
CREW_FIELDS = ("job", "name")


def genre_names(movies: DataFrame) -> DataFrame:
    """row_ord, id and the genre names of each movies row, in stored order."""
    decoded = movies.select("row_ord", "id", nested.decode_list(F.col("genres"), "genres", NAME_FIELDS).alias("_g"))
    return decoded.select("row_ord", "id", nested.record_names(F.col("_g")).alias("genre_names"))


def keyword_names(movies: DataFrame) -> DataFrame:
    """row_ord, id and the keyword names of each movies row, in stored order."""
    decoded = movies.select("row_ord", "id", nested.decode_list(F.col("keywords"), "keywords", NAME_FIELDS).alias("_k"))
    return decoded.select("row_ord", "id", nested.record_names(F.col("_k")).alias("keyword_names"))


def top_cast(credits: DataFrame, n: int = 5) -> DataFrame:
    """row_ord, movie_id and the first ``n`` billed cast names of each credits row."""
    decoded = credits.select(
        "row_ord", "movie_id", F.slice(nested.decode_list(F.col("cast"), "cast", NAME_FIELDS), 1, n).alias("_c")
    )
    return decoded.select("row_ord", "movie_id", nested.record_names(F.col("_c")).alias("cast_names"))


def first_director(credits: DataFrame) -> DataFrame:
    """row_ord, movie_id and the director of each credits row (``Unknown`` if none)."""
    return credits.select(
        "row_ord", "movie_id",
        nested.first_director(nested.decode_list(F.col("crew"), "crew", CREW_FIELDS)).alias("director"),
    )


def fill_text_defaults(movies: DataFrame) -> DataFrame:
    """Missing overview and release date text become empty strings."""
    return movies.select(
        "row_ord",
        "id",
        F.coalesce("overview", F.lit("")).alias("overview"),
        F.coalesce("release_date", F.lit("")).alias("release_date"),
    )


def join_credits(movies: DataFrame, credits: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Inner equi-join of movies and credits on id; repeated ids on either side fan out."""
    m = movies.select("row_ord", "id", "title")
    c = credits.select(
        F.col("row_ord").alias("credits_row_ord"), F.col("movie_id"), F.col("title").alias("credits_title")
    )
    joined = grid_join(m, c, "id", "movie_id", F.col("row_ord"), F.col("credits_row_ord"), hot_rows)
    return joined.select("row_ord", "credits_row_ord", "id", "title", "credits_title")


def _movie_features(movies: DataFrame) -> DataFrame:
    decoded = movies.select(
        "row_ord", "id", "title", "overview", "release_date", "popularity", "vote_average", "vote_count",
        nested.decode_list(F.col("genres"), "genres", NAME_FIELDS).alias("_g"),
        nested.decode_list(F.col("keywords"), "keywords", NAME_FIELDS).alias("_k"),
    )
    return decoded.select(
        "row_ord",
        "id",
        "title",
        F.coalesce("overview", F.lit("")).alias("overview"),
        F.coalesce("release_date", F.lit("")).alias("release_date"),
        nan_to_null(F.col("popularity")).alias("popularity"),
        "vote_average",
        "vote_count",
        nested.record_names(F.col("_g")).alias("genres_list"),
        nested.record_names(F.col("_k")).alias("keywords_list"),
    )


def _credit_features(credits: DataFrame) -> DataFrame:
    decoded = credits.select(
        F.col("row_ord").alias("credits_row_ord"),
        "movie_id",
        F.slice(nested.decode_list(F.col("cast"), "cast", NAME_FIELDS), 1, 5).alias("_c"),
        nested.decode_list(F.col("crew"), "crew", CREW_FIELDS).alias("_w"),
    )
    return decoded.select(
        "credits_row_ord",
        "movie_id",
        nested.record_names(F.col("_c")).alias("cast_list"),
        nested.first_director(F.col("_w")).alias("director"),
    )


def prepare_catalog(movies: DataFrame, credits: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The prepared catalog: one row per (movies row, credits row) pair with the same id.

    An id that either table repeats more than ``hot_rows`` times is split over
    several tasks (see :func:`reelhouse.operators.skew.grid_join`).
    """
    m = _movie_features(movies)
    c = _credit_features(credits)
    joined = grid_join(m, c, "id", "movie_id", F.col("row_ord"), F.col("credits_row_ord"), hot_rows)
    return joined.select(
        "row_ord",
        "credits_row_ord",
        "id",
        "title",
        "overview",
        "release_date",
        "popularity",
        "vote_average",
        "vote_count",
        "genres_list",
        "keywords_list",
        "cast_list",
        "director",
        text.weighted_tags(
            F.col("overview"), F.col("genres_list"), F.col("keywords_list"), F.col("cast_list"), F.col("director")
        ).alias("tags"),
        text.search_corpus(
            F.col("title"), F.col("genres_list"), F.col("keywords_list"), F.col("cast_list"), F.col("director")
        ).alias("search_corpus"),
    )


def weighted_tags(prepared: DataFrame) -> DataFrame:
    return prepared.select("row_ord", "credits_row_ord", "id", "tags")


def search_corpus(prepared: DataFrame) -> DataFrame:
    return prepared.select("row_ord", "credits_row_ord", "id", "search_corpus")
