"""One movies row and at most one credits row per film.

Catalog rows that :func:`~reelhouse.operators.audit.catalog_duplicate_groups`
links describe the same film.  The film keeps its first movies row and its
first credits row, and every id that it was known by points to the kept one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.audit import catalog_duplicate_groups
from reelhouse.operators.skew import HOT_ROWS, salted_join


@dataclass
class Consolidation:
    """The consolidated tables, a summary row per film, and the kept id for each old one."""

    movies: DataFrame
    credits: DataFrame
    films: DataFrame
    replaced_ids: DataFrame


def consolidate(movies: DataFrame, credits: DataFrame, hot_rows: int = HOT_ROWS) -> Consolidation:
    """Merge the repeated records of each film.

    Credits rows without a movie are left out, since nothing shows them.
    """
    groups = catalog_duplicate_groups(movies, hot_rows=hot_rows)
    # A group is named by its smallest row_ord, which is the row that stays.
    rows = movies.select("row_ord", "id").join(groups.select("row_ord", "group_id"), "row_ord", "left")
    rows = rows.select("row_ord", "id", F.coalesce("group_id", "row_ord").alias("film")).checkpoint()
    sizes = rows.groupBy("film").agg(F.count(F.lit(1)).alias("movies_rows"))
    kept = movies.join(sizes.withColumnRenamed("film", "row_ord"), "row_ord")
    ids = rows.groupBy(F.col("id").alias("old_id")).agg(F.min("film").alias("film"))
    ids = ids.join(kept.select(F.col("row_ord").alias("film"), F.col("id").alias("kept_id")), "film").checkpoint()

    owned = salted_join(credits.select("row_ord", "movie_id"), ids, ["movie_id"], ["old_id"], "inner", hot_rows, F.col("row_ord"))
    first = owned.groupBy("film", "kept_id").agg(F.min("row_ord").alias("credits_row_ord"), F.count(F.lit(1)).alias("credits_rows"))
    renamed = first.select(F.col("credits_row_ord").alias("row_ord"), F.col("kept_id").alias("movie_id"))
    films = kept.select("row_ord", "id", "title", "movies_rows").join(
        first.select(F.col("film").alias("row_ord"), "credits_row_ord", "credits_rows"), "row_ord", "left"
    )
    return Consolidation(
        kept.select(movies.columns),
        credits.drop("movie_id").join(renamed, "row_ord").select(credits.columns),
        films.select(
            "row_ord", "id", "title", "credits_row_ord", "movies_rows",
            F.coalesce("credits_rows", F.lit(0)).cast("bigint").alias("credits_rows"),
        ),
        ids.where("old_id != kept_id").select("old_id", "kept_id"),
    )
