"""A page for every actor and director: films, years, best-known film and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import nested
from reelhouse.functions.text import year_of_date
from reelhouse.operators.catalog import CREW_FIELDS, NAME_FIELDS, nan_to_null
from reelhouse.operators.skew import HOT_ROWS, grid_join


def _people(credits: DataFrame) -> DataFrame:
    """Each credits row's cast names and director names."""
    decoded = credits.select(
        F.col("row_ord").alias("credits_row_ord"), "movie_id",
        nested.decode_list(F.col("cast"), "cast", NAME_FIELDS).alias("_c"),
        nested.decode_list(F.col("crew"), "crew", CREW_FIELDS).alias("_w"),
    )

    def names(records):
        return F.coalesce(F.filter(F.transform(records, lambda r: r["name"]), lambda n: n != ""), F.array().cast("array<string>"))

    directors = names(F.filter("_w", lambda r: r["job"] == "Director"))
    return decoded.select("credits_row_ord", "movie_id", names(F.col("_c")).alias("_cast"), directors.alias("_directors"))


def partners(film_people: DataFrame, k: int = 5) -> DataFrame:
    """(name, partners): the ``k`` people who share most films with each person, from distinct (id, name) rows.

    Pairs are made within one film only and counted before they are shuffled.
    """
    casts = film_people.groupBy("id").agg(F.collect_set("name").alias("names"))
    pairs = casts.select(F.explode("names").alias("name"), "names").select("name", F.explode("names").alias("partner"))
    shared = pairs.where("name != partner").groupBy("name", "partner").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("name").orderBy(F.desc("n"), "partner"))
    best = shared.withColumn("place", place).where(F.col("place") <= k)
    listed = best.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("place", "partner"))).alias("best"))
    return listed.select("name", F.col("best.partner").alias("partners"))


def people_pages(movies: DataFrame, credits: DataFrame, k: int = 5, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One row per name in a cast list or among the directors of a film that is in the catalog.

    A film is a distinct id, however often the catalog repeats it.  Names
    compare exactly; missing and empty ones are left out.  The best-known film
    has the highest popularity, ties going to the earlier catalog row.
    """
    films = movies.select(
        "row_ord", "id", "title", year_of_date(F.col("release_date")).alias("year"), nan_to_null(F.col("popularity")).alias("popularity")
    )
    items = grid_join(films, _people(credits), "id", "movie_id", F.col("row_ord"), F.col("credits_row_ord"), hot_rows)
    everyone = F.explode(F.array_union("_cast", "_directors")).alias("name")
    fame = F.struct(
        F.col("popularity").isNotNull().alias("known"), F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
        (-F.col("row_ord")).alias("row"), (-F.col("credits_row_ord")).alias("credits_row"),
    )
    roles = items.select("id", "title", "year", fame.alias("fame"), "_directors", everyone)
    # One row per person and film first, so that a prolific name reaches its task already summed up.
    by_film = roles.groupBy("name", "id").agg(
        F.max(F.array_contains("_directors", F.col("name")).cast("int")).alias("directed"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.max("fame").alias("fame"), F.max_by("title", "fame").alias("title"),
    )
    pages = by_film.groupBy("name").agg(
        F.count(F.lit(1)).alias("films"), F.sum("directed").alias("directed"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
        F.max_by(F.struct("id", "title"), "fame").alias("best"),
    )
    return pages.join(partners(by_film.select("id", "name"), k), "name", "left").select(
        "name", "films", "directed", "first_year", "last_year",
        F.col("best.id").alias("best_known_id"), F.col("best.title").alias("best_known_title"),
        F.coalesce("partners", F.array().cast("array<string>")).alias("partners"),
    )
