"""Fill the gaps in catalog records from saved provider details, and add missing credits.

A film without a credits row shows up in no list, search or recommendation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import nested
from reelhouse.functions.text import title_key
from reelhouse.operators.enrich import conform_provider_credits
from reelhouse.operators.merge import as_catalog_credits
from reelhouse.schemas import MOVIE_LIST_COLUMNS, MOVIES_RAW
from reelhouse.sources import provider

#: Columns that name a film or that its ratings feed, and keywords, which the provider's details lack.
KEPT = ("row_ord", "id", "title", "keywords", "popularity", "vote_average", "vote_count")
FILLED = [f for f in MOVIES_RAW.fields if f.name not in KEPT]


@dataclass
class Completion:
    """The completed tables and a row per movies row that says what was filled in."""

    movies: DataFrame
    credits: DataFrame
    report: DataFrame


def _has_value(value: Column, field: T.StructField) -> Column:
    if field.name in MOVIE_LIST_COLUMNS:
        return F.coalesce(F.size(value) > 0, F.lit(False))
    if isinstance(field.dataType, T.StringType):
        return F.coalesce(value != "", F.lit(False))
    return F.coalesce((value != 0) & ~F.isnan(value.cast("double")), F.lit(False))


def complete_catalog(
    movies: DataFrame, credits: DataFrame, detail_responses: DataFrame, credit_responses: DataFrame
) -> Completion:
    """Complete every movies row whose id's latest details carry the same title.

    Missing are null, NaN, zero and empty values, cells that do not decode, and
    release dates on the first of January, which stand for an unknown day.
    The film's identity, keywords and ratings never change.  An id without
    credits gets one row from the provider's latest credits, if one of its
    movies rows has such details.  A second run changes nothing.
    """
    names = [f.name for f in FILLED]
    details = provider.latest_details(detail_responses).select(
        "request_id", title_key(F.col("title")).alias("_key"), F.struct(*names).alias("_new")
    )
    old = F.struct(*[
        (nested.decode_list(F.col(n), n) if n in MOVIE_LIST_COLUMNS else F.col(n)).alias(n) for n in names
    ])
    same = (F.col("id") == F.col("request_id")) & (title_key(F.col("title")) == F.col("_key"))
    rows = movies.withColumn("_old", old).join(details, same, "left")

    def filled(field: T.StructField) -> Column:
        before, after = F.col("_old")[field.name], F.col("_new")[field.name]
        missing = ~_has_value(before, field)
        if field.name == "release_date":
            missing = missing | (before == "nan") | before.endswith("-01-01")
            return missing & _has_value(after, field) & ~before.eqNullSafe(after)
        return missing & _has_value(after, field)

    changed = F.array_sort(F.array_compact(F.array(*[F.when(filled(f), F.lit(f.name)) for f in FILLED])))
    rows = rows.withColumn("filled", changed)

    def value(field: T.StructField) -> Column:
        new = F.col("_new")[field.name]
        new = nested.encode_list(new) if field.name in MOVIE_LIST_COLUMNS else new.cast(field.dataType)
        return F.when(F.array_contains("filled", field.name), new).otherwise(F.col(field.name)).alias(field.name)

    by_name = {f.name: f for f in FILLED}
    completed = rows.select(*[value(by_name[c]) if c in by_name else F.col(c) for c in movies.columns])

    bare = rows.where(F.col("request_id").isNotNull()).groupBy("id").agg(F.min("row_ord").alias("seq"))
    bare = bare.join(credits.select(F.col("movie_id").alias("id")), "id", "left_anti")
    bare = bare.join(provider.latest_provider_credits(credit_responses).select(F.col("request_id").alias("id")), "id", "left_semi")
    bare = bare.checkpoint()
    last = credits.agg(F.max("row_ord")).first()[0] or 0
    found = conform_provider_credits(bare, detail_responses, credit_responses).withColumnRenamed("seq", "row_ord")
    genres = F.when(F.array_contains("filled", "genres"), F.col("_new.genres")).otherwise(F.col("_old.genres"))
    text = {n: F.when(F.array_contains("filled", n), F.col("_new")[n]).otherwise(F.col(n)).alias(n) for n in ("overview", "release_date", "runtime")}
    report = rows.join(bare.select("id", F.lit(True).alias("_added")), "id", "left").select(
        "row_ord", "id", *text.values(), genres.alias("genres"), "filled", F.coalesce("_added", F.lit(False)).alias("credits_added")
    )
    return Completion(completed, credits.unionByName(as_catalog_credits(found, last)), report)
