"""Browse queries over the prepared catalog: leaderboards, search, genre pages, details.

Every list is ordered by its measure descending with nulls (and NaN, which
the prepared table already turned into null) last, then by catalog order
(row_ord, credits_row_ord).  Top-k lists use ``orderBy().limit()``, which
Spark plans as a per-partition top-k followed by a merge of k rows per task,
and per-genre lists use a ranked window, which Spark plans with a partial
group limit before the shuffle so that a huge genre never moves whole.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_order():
    """Catalog order of prepared items: row_ord, then credits_row_ord."""
    return [F.col("row_ord").asc(), F.col("credits_row_ord").asc()]


def _nan_null(name: str):
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def by_popularity():
    return [_nan_null("popularity").desc_nulls_last(), *item_order()]


def _ranked(df: DataFrame, order, k: int, columns: list) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based rank; at most k rows reach the window."""
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *columns)


def trending(prepared: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most popular items; time plays no part."""
    return _ranked(prepared, by_popularity(), k, ["row_ord", "id", "title", "popularity"])


def search_titles(prepared: DataFrame, query: str, k: int = 20, regex: bool = True) -> DataFrame:
    """Items whose search text matches the lower-cased query, most popular first."""
    cols = ["row_ord", "credits_row_ord", "id", "title", "popularity"]
    if not query:
        return _ranked(prepared.where(F.lit(False)), by_popularity(), k, cols)
    needle = query.lower()
    if regex:
        hit = F.col("search_corpus").rlike("(?s)" + needle)  # a dot also matches a line break
    else:
        hit = F.col("search_corpus").contains(F.lit(needle))
    return _ranked(prepared.where(hit), by_popularity(), k, cols)


def filter_by_genre(prepared: DataFrame, genre: str) -> DataFrame:
    """Every item whose genre names contain ``genre`` exactly."""
    return prepared.where(F.array_contains("genres_list", genre)).select(
        "row_ord", "credits_row_ord", "id", "title"
    )


def top_in_genre(prepared: DataFrame, genre: str, k: int = 20) -> DataFrame:
    """The ``k`` most popular items of one genre."""
    return _ranked(
        prepared.where(F.array_contains("genres_list", genre)),
        by_popularity(),
        k,
        ["row_ord", "credits_row_ord", "id", "title", "popularity"],
    )


def top_rated(prepared: DataFrame, min_popularity: float = 20.0, k: int = 20) -> DataFrame:
    """Highest vote_average among items with popularity strictly above ``min_popularity``."""
    popular = prepared.where(_nan_null("popularity") > F.lit(float(min_popularity)))
    order = [_nan_null("vote_average").desc_nulls_last(), *item_order()]
    return _ranked(
        popular, order, k, ["row_ord", "credits_row_ord", "id", "title", "popularity", "vote_average"]
    )


def _item_genres(prepared: DataFrame) -> DataFrame:
    """One row per (item, distinct genre name of the item)."""
    return prepared.select(
        "row_ord", "credits_row_ord", "id", "title", "popularity",
        F.explode(F.array_distinct("genres_list")).alias("genre"),
    )


def distinct_genres(prepared: DataFrame) -> DataFrame:
    """Every genre name used by some item, in code-point order."""
    return prepared.select(F.explode("genres_list").alias("genre")).distinct().orderBy("genre")


def _popularity_key():
    # Smallest key = most popular; null popularity after every known value.
    return F.struct(
        _nan_null("popularity").isNull().alias("missing"),
        (-_nan_null("popularity")).alias("neg_popularity"),
        F.col("row_ord"),
        F.col("credits_row_ord"),
    )


def genre_summary(prepared: DataFrame, genre: str | None = None) -> DataFrame:
    """Per genre: the number of items and the title of its most popular item."""
    per_item = _item_genres(prepared)
    if genre is not None:
        per_item = per_item.where(F.col("genre") == F.lit(genre))
    summary = per_item.groupBy("genre").agg(
        F.count(F.lit(1)).alias("items"),
        F.min_by("title", _popularity_key()).alias("most_popular_title"),
    )
    if genre is None:
        return summary
    requested = prepared.sparkSession.createDataFrame([(genre,)], "genre string")
    return requested.join(summary, "genre", "left").select(
        "genre",
        F.coalesce("items", F.lit(0).cast("bigint")).alias("items"),
        F.when(F.col("items").isNull(), F.lit("N/A")).otherwise(F.col("most_popular_title")).alias(
            "most_popular_title"
        ),
    )


def genre_top_lists(prepared: DataFrame, k: int = 20) -> DataFrame:
    """Every genre page at once: the ``k`` most popular items of each genre."""
    order = Window.partitionBy("genre").orderBy(*by_popularity())
    ranked = _item_genres(prepared).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "genre", "rank", "row_ord", "credits_row_ord", "id", "title",
        _nan_null("popularity").alias("popularity"),
    )


def genre_popularity_quantiles(prepared: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile popularity per genre, with exact item counts.

    ``percentile_approx`` keeps a bounded sketch per genre and merges sketches
    map-side, so a genre that holds a third of the catalog costs no more than a
    small one.  With the default accuracy the rank error is at most 1/10000 of
    the genre's items.
    """
    known = _item_genres(prepared).where(_nan_null("popularity").isNotNull())
    q = F.percentile_approx("popularity", [0.5, 0.9], accuracy)
    return known.groupBy("genre").agg(F.count(F.lit(1)).alias("items"), q.alias("q")).select(
        "genre", "items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def resolve_title(prepared: DataFrame, title: str) -> DataFrame:
    """The first item, in catalog order, whose title equals ``title`` exactly."""
    return (
        prepared.where(F.col("title") == F.lit(title))
        .orderBy(*item_order())
        .limit(1)
        .select("row_ord", "credits_row_ord", "id", "title")
    )


def list_titles(prepared: DataFrame) -> DataFrame:
    """Every item's title, repeats kept."""
    return prepared.select("row_ord", "credits_row_ord", "id", "title")


def year_text(release_date):
    """First four characters of the date, or ``N/A`` when it is null or empty."""
    return F.when(
        release_date.isNull() | (release_date == F.lit("")), F.lit("N/A")
    ).otherwise(F.substring(release_date, 1, 4))


def item_details(prepared: DataFrame, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Detail cards for the items whose id is in ``ids`` (a collection or a one-column table)."""
    if isinstance(ids, DataFrame):
        chosen = prepared.join(ids.select(F.col(ids.columns[0]).alias("id")).distinct(), "id", "left_semi")
    else:
        chosen = prepared.where(F.col("id").isin(sorted(set(ids))))
    return chosen.select(
        "row_ord",
        "credits_row_ord",
        "id",
        "title",
        F.col("vote_average").alias("rating"),
        year_text(F.col("release_date")).alias("year"),
        F.col("genres_list").alias("genres"),
        F.coalesce("overview", F.lit("")).alias("overview"),
        "director",
        F.array_join("cast_list", ", ").alias("cast"),
    )
