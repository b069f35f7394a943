"""Provider requests that enrichment and image lookup still wait for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import assets, enrich
from reelhouse.sources import provider

LISTING_PAGES = 10


def pending_requests(
    movies: DataFrame,
    logs: dict[str, DataFrame],
    years: Sequence[int] = enrich.YEARS,
    pages: int = LISTING_PAGES,
    id_threshold: int = assets.ID_THRESHOLD,
) -> DataFrame:
    """Each needed request that has never succeeded: kind, request, attempts and last_status.

    ``logs`` maps 'search', 'listing', 'details' and 'credits' to the response
    logs.  Needed are searches for unrated titles and for images looked up by
    title, the first ``pages`` listing pages of each year, details of listed
    films that the catalog lacks and for images looked up by id, and credits of
    these films.  ``attempts`` is 0 and ``last_status`` null for what was never asked.
    """
    spark = movies.sparkSession
    looked_up = assets.routed(movies, id_threshold)
    unseen = enrich.unseen_candidates(enrich.discover_candidates(logs["listing"], years), movies)
    listed = spark.createDataFrame([(f"{year}/{page}",) for year in years for page in range(1, pages + 1)], "request string")
    by_id = looked_up.where("route = 'id'")
    needed = {
        "search": enrich.filter_unrated(movies).select("title").union(looked_up.where("route = 'search'").select("title")),
        "listing": listed,
        "details": unseen.select("id").union(by_id.select("id")),
        "credits": unseen.select("id"),
    }

    def pending(kind: str) -> DataFrame:
        request: Column = F.col(needed[kind].columns[0]).cast("string")
        asked = logs[kind].groupBy(provider.request_key(kind).alias("request")).agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") == provider.OK).alias("ok"),
            F.max_by("status", provider.recency()).alias("last_status"),
        )
        wanted = needed[kind].select(request.alias("request")).where("request is not null").distinct()
        return wanted.join(asked, "request", "left").where("coalesce(ok, 0) = 0").select(
            F.lit(kind).alias("kind"), "request", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status"
        )

    first, *others = map(pending, needed)
    for other in others:
        first = first.unionByName(other)
    return first
