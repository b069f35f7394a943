"""Saved provider responses turned into clean snapshot tables.

Each log holds every fetch, including retries and re-fetches, in arrival
order.  A snapshot keeps, per request key, the latest successful response:
among the key's status-200 rows the one with the greatest ``fetched_at``, ties
to the greater ``response_id``.  The pick is an aggregate (``max_by``), which
Spark combines map-side, so a request fetched millions of times never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas

OK = 200
SEARCH_KEY = ["query"]
LISTING_KEY = ["release_year", "page"]
REQUEST_KEY = ["request_id"]


def recency(fetched_at: Column | str = "fetched_at", response_id: Column | str = "response_id") -> Column:
    """Ordering value of a response: later ``fetched_at`` first, then larger ``response_id``."""
    return F.struct(F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at,
                    F.col(response_id) if isinstance(response_id, str) else response_id)


def latest_successful(log: DataFrame, key: list[str], payload: list[str]) -> DataFrame:
    """One row per key with a status-200 response: the key, response_id, fetched_at and payload."""
    kept = ["response_id", "fetched_at", *payload]
    picked = (
        log.where(F.col("status") == OK)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*kept), recency()).alias("_latest"))
    )
    return picked.select(*key, *[F.col("_latest")[c].alias(c) for c in kept])


def search_hits(search_responses: DataFrame) -> DataFrame:
    """One row per hit of each query's latest successful search, ``pos`` 0-based."""
    latest = latest_successful(search_responses, SEARCH_KEY, ["results"])
    return latest.select(
        "query", "response_id", F.posexplode("results").alias("pos", "hit")
    ).select(
        "query",
        F.col("pos").cast("int").alias("pos"),
        "response_id",
        *[F.col("hit")[c].alias(c) for c in (
            "id", "title", "vote_average", "vote_count", "popularity",
            "release_date", "poster_path", "backdrop_path",
        )],
    )


def first_hits(search_responses: DataFrame) -> DataFrame:
    """The first (pos 0) hit of each query's latest successful search."""
    return search_hits(search_responses).where(F.col("pos") == 0)


def listing_entries(listing_responses: DataFrame) -> DataFrame:
    """One row per film of each listing page's latest successful response."""
    latest = latest_successful(listing_responses, LISTING_KEY, ["results"])
    return latest.select(
        "release_year", "page", "response_id", F.posexplode("results").alias("pos", "film")
    ).select(
        "release_year",
        "page",
        F.col("pos").cast("int").alias("pos"),
        "response_id",
        *[F.col("film")[c].alias(c) for c in ("id", "title", "release_date", "popularity", "vote_count")],
    )


DETAIL_FIELDS = [
    "id", "title", "original_title", "original_language", "overview", "tagline", "homepage",
    "status", "release_date", "budget", "revenue", "runtime", "popularity", "vote_average",
    "vote_count", "genres", "production_companies", "production_countries", "spoken_languages",
    "poster_path", "backdrop_path",
]


def latest_details(detail_responses: DataFrame) -> DataFrame:
    """One detail record per requested id, from its latest successful response."""
    latest = latest_successful(detail_responses, REQUEST_KEY, ["body"])
    return latest.select(
        "request_id", "response_id", "fetched_at", *[F.col("body")[c].alias(c) for c in DETAIL_FIELDS]
    )


def latest_provider_credits(credit_responses: DataFrame) -> DataFrame:
    """One credit record (cast and crew) per requested id, from its latest successful response."""
    latest = latest_successful(credit_responses, REQUEST_KEY, ["body"])
    return latest.select(
        "request_id", "response_id", F.col("body")["cast"].alias("cast"), F.col("body")["crew"].alias("crew")
    )


def request_key(kind: str) -> Column:
    """Request key of a log row as text, for counting distinct requests across logs."""
    if kind == "search":
        return F.col("query")
    if kind == "listing":
        return F.concat_ws("/", F.col("release_year").cast("string"), F.col("page").cast("string"))
    return F.col("request_id").cast("string")


SNAPSHOTS = {
    "search": (search_hits, schemas.SEARCH_RESPONSES),
    "listing": (listing_entries, schemas.LISTING_RESPONSES),
    "details": (latest_details, schemas.DETAIL_RESPONSES),
    "credits": (latest_provider_credits, schemas.CREDIT_RESPONSES),
}


def read_provider_snapshot(spark, path: str, kind: str) -> DataFrame:
    """Read a saved response log of one ``kind`` and return its clean snapshot table.

    ``kind`` is 'search', 'listing', 'details' or 'credits'; the log is read with
    its declared schema, only status-200 responses count, and each request keeps
    its latest successful response (flattened, result order kept).
    """
    build, schema = SNAPSHOTS[kind]
    return build(spark.read.schema(schema).parquet(path))
