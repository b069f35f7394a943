"""Spot checks that given titles are present in the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def probe_titles(movies: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """For each pattern: whether any title matches, and the first match's rating and popularity.

    A title matches when part of it matches the regular expression, ignoring
    case, with Unicode character classes.  The patterns are a short parameter
    list, so each becomes a pair of conditional aggregates and the catalog is
    read once, with no join; an invalid pattern fails the job.
    """
    spark = movies.sparkSession
    if not patterns:
        return spark.createDataFrame([], "pattern string, found boolean, vote_average double, popularity double")
    popularity = F.nanvl(F.col("popularity"), F.lit(None).cast("double"))
    aggs = []
    for i, p in enumerate(patterns):
        hit = F.col("title").rlike("(?iU)" + p)
        aggs += [
            F.count_if(F.coalesce(hit, F.lit(False))).alias(f"n{i}"),
            F.min_by(
                F.struct(F.col("vote_average").alias("vote_average"), popularity.alias("popularity")),
                F.when(hit, F.col("row_ord")),
            ).alias(f"m{i}"),
        ]
    one = movies.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("pattern"),
                (F.col(f"n{i}") > 0).alias("found"),
                F.when(F.col(f"n{i}") > 0, F.col(f"m{i}")["vote_average"]).alias("vote_average"),
                F.when(F.col(f"n{i}") > 0, F.col(f"m{i}")["popularity"]).alias("popularity"),
            )
            for i, p in enumerate(patterns)
        ]
    )
    return one.select(F.explode(rows).alias("r")).select("r.*")
