"""Merge a second catalog feed into the catalog.

A feed row describes a film the catalog lacks unless some movies row has the
same title key and the same year.  New rows keep feed order, get consecutive
ids after the catalog's largest id, and are conformed to the catalog's movie
and credit columns.  Nothing is deduplicated within the feed: exact repeats
are all added, and rows with a null key or year never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import text
from reelhouse.functions.nested import encode_list
from reelhouse.operators.numbering import consecutive_numbers
from reelhouse.operators.rows import side_by_side
from reelhouse.operators.skew import HOT_ROWS, salted_join
from reelhouse.schemas import MOVIE_COLUMNS, MOVIE_LIST_COLUMNS

UNKNOWN_GENRE_ID = 99999


def title_keys(movies: DataFrame, feed: DataFrame) -> DataFrame:
    return movies.select(F.lit("movies").alias("source"), "row_ord", text.title_key(F.col("title")).alias("title_key")).unionByName(
        feed.select(F.lit("feed").alias("source"), "row_ord", text.title_key(F.col("movie_name")).alias("title_key"))
    )


def year_keys(movies: DataFrame, feed: DataFrame) -> DataFrame:
    return movies.select(
        F.lit("movies").alias("source"), "row_ord", text.year_of_date(F.col("release_date")).alias("year")
    ).unionByName(
        feed.select(F.lit("feed").alias("source"), "row_ord", text.year_of_number(F.col("year")).alias("year"))
    )


def catalog_keys(movies: DataFrame) -> DataFrame:
    """Distinct (title_key, year) pairs of the catalog with both parts known."""
    return (
        movies.select(text.title_key(F.col("title")).alias("title_key"), text.year_of_date(F.col("release_date")).alias("year"))
        .where(F.col("title_key").isNotNull() & F.col("year").isNotNull())
        .distinct()
    )


def keyed_feed(feed: DataFrame) -> DataFrame:
    return feed.select(
        "*",
        text.title_key(F.col("movie_name")).alias("title_key"),
        text.year_of_number(F.col("year")).alias("year_key"),
    )


def new_feed_rows(feed: DataFrame, movies: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Feed rows whose (title key, year) is not in the catalog; null keys never match.

    Returns every feed column plus ``title_key`` and ``year_key``.  The catalog
    side is distinct keys; a key repeated across many feed rows is split over
    salts.
    """
    keys = catalog_keys(movies).select(F.col("title_key").alias("_tk"), F.col("year").alias("_yk"))
    return salted_join(
        keyed_feed(feed), keys, ["title_key", "year_key"], ["_tk", "_yk"], "left_anti", hot_rows,
        left_spread=F.col("row_ord"),
    )


def max_id(movies: DataFrame) -> int:
    """Largest catalog id, 0 for an empty catalog (a single aggregated value)."""
    value = movies.agg(F.max("id")).collect()[0][0]
    return int(value) if value is not None else 0


def assign_ids(new_rows: DataFrame, start: int) -> DataFrame:
    """Ids start+1, start+2, ... in feed order (ascending row_ord)."""
    return consecutive_numbers(new_rows, ["row_ord"], "id", start=start)


def alias_map(genre_aliases: DataFrame) -> Column:
    """The alias table, a fixed list of a few dozen names, as a literal ``map<string,bigint>``."""
    rows = genre_aliases.select("alias", "genre_id").collect()
    if not rows:
        return F.create_map().cast("map<string,bigint>")
    return F.create_map(*[x for r in rows for x in (F.lit(r["alias"]), F.lit(r["genre_id"]).cast("bigint"))])


def with_split_genres(feed: DataFrame, genre_aliases: DataFrame, name: str = "genres") -> DataFrame:
    """Add the feed's genre records ``{id, name}`` as column ``name``."""
    return feed.withColumn(name, text.split_genres(F.col("genre"), alias_map(genre_aliases), UNKNOWN_GENRE_ID))


def split_genres(feed: DataFrame, genre_aliases: DataFrame) -> DataFrame:
    return with_split_genres(feed, genre_aliases).select("row_ord", "genres")


def split_cast(feed: DataFrame) -> DataFrame:
    return feed.select("row_ord", text.split_cast(F.col("cast")).alias("cast"))


def director_to_crew(feed: DataFrame) -> DataFrame:
    return feed.select("row_ord", text.director_to_crew(F.col("director")).alias("crew"))


def placeholder_dates(feed: DataFrame) -> DataFrame:
    return feed.select("row_ord", text.placeholder_date(text.year_of_number(F.col("year"))).alias("release_date"))


_EMPTY = {
    "keywords": "array<struct<id:bigint,name:string>>",
    "production_companies": "array<struct<name:string,id:bigint>>",
    "production_countries": "array<struct<iso_3166_1:string,name:string>>",
}


def conform_feed_movies(
    new_rows: DataFrame, genre_aliases: DataFrame, language: tuple[str, str] = ("hi", "Hindi")
) -> DataFrame:
    """New feed rows (with ``id``) mapped to the twenty movie columns, keyed by feed row_ord."""
    with_genres = with_split_genres(new_rows, genre_aliases)
    return with_genres.select(
        "row_ord",
        F.lit(0).cast("bigint").alias("budget"),
        "genres",
        F.lit("").alias("homepage"),
        F.col("id").cast("bigint").alias("id"),
        F.array().cast(_EMPTY["keywords"]).alias("keywords"),
        F.lit(language[0]).alias("original_language"),
        F.col("movie_name").alias("original_title"),
        "overview",
        F.lit(0.0).alias("popularity"),
        F.array().cast(_EMPTY["production_companies"]).alias("production_companies"),
        F.array().cast(_EMPTY["production_countries"]).alias("production_countries"),
        text.placeholder_date(F.col("year_key")).alias("release_date"),
        F.lit(0).cast("bigint").alias("revenue"),
        F.lit(0.0).alias("runtime"),
        F.array(F.struct(F.lit(language[0]).alias("iso_639_1"), F.lit(language[1]).alias("name"))).alias(
            "spoken_languages"
        ),
        F.lit("Released").alias("status"),
        F.lit("").alias("tagline"),
        F.col("movie_name").alias("title"),
        F.lit(0.0).alias("vote_average"),
        F.lit(0).cast("bigint").alias("vote_count"),
    )


def conform_feed_credits(new_rows: DataFrame) -> DataFrame:
    """New feed rows (with ``id``) mapped to the four credit columns, keyed by feed row_ord."""
    return new_rows.select(
        "row_ord",
        F.col("id").cast("bigint").alias("movie_id"),
        F.col("movie_name").alias("title"),
        text.split_cast(F.col("cast")).alias("cast"),
        text.director_to_crew(F.col("director")).alias("crew"),
    )


def append_rows(base: DataFrame, new: DataFrame, order_col: str = "row_ord") -> DataFrame:
    """``base`` followed by ``new`` (union by column name), new rows numbered after base.

    ``new`` rows keep their relative order by ``order_col`` and get
    consecutive ``row_ord`` values after the largest of ``base``; helper
    columns that ``base`` lacks are dropped.
    """
    start = base.agg(F.max("row_ord")).collect()[0][0] or 0
    numbered = consecutive_numbers(new.withColumnRenamed(order_col, "_src_ord"), ["_src_ord"], "row_ord", start=int(start))
    return base.unionByName(numbered.select(*base.columns))


def as_catalog_movies(conformed: DataFrame, row_ord_start: int) -> DataFrame:
    """Conformed movies as rows of the stored catalog: list cells as JSON text, new row_ord."""
    numbered = consecutive_numbers(
        conformed.withColumnRenamed("row_ord", "_src_ord"), ["_src_ord"], "row_ord", start=row_ord_start
    )
    return numbered.select(
        *[encode_list(F.col(c)).alias(c) if c in MOVIE_LIST_COLUMNS else F.col(c) for c in MOVIE_COLUMNS]
    )


def as_catalog_credits(conformed: DataFrame, row_ord_start: int) -> DataFrame:
    numbered = consecutive_numbers(
        conformed.withColumnRenamed("row_ord", "_src_ord"), ["_src_ord"], "row_ord", start=row_ord_start
    )
    return numbered.select(
        "row_ord", "movie_id", "title", encode_list(F.col("cast")).alias("cast"), encode_list(F.col("crew")).alias("crew")
    )


def merge_report(feed: DataFrame, movies: DataFrame, credits: DataFrame, added: DataFrame) -> DataFrame:
    """Input sizes, rows skipped as already present, rows added and sizes afterwards (one row)."""
    one = F.count(F.lit(1))
    counts = side_by_side(
        feed.agg(one.alias("feed_rows")),
        movies.agg(one.alias("movies_before")),
        credits.agg(one.alias("credits_before")),
        added.agg(one.alias("added")),
    )
    return counts.select(
        "feed_rows", "movies_before", "credits_before",
        (F.col("feed_rows") - F.col("added")).alias("skipped"), "added",
        (F.col("movies_before") + F.col("added")).alias("movies_after"),
        (F.col("credits_before") + F.col("added")).alias("credits_after"),
    )
