"""Enrich the catalog from saved provider responses.

Two steps.  *Backfill*: unrated movies (vote_average = 0) whose raw title has
a saved search get the first hit's rating, votes and popularity, and a
missing or placeholder release date gets the hit's date.  *Discovery*: the
most popular listed films of the target years that the catalog lacks, and
for which both a detail and a credit record were saved, are accepted in
arrival order and conformed to catalog rows.

The discovery candidate set is bounded by ``per_year * len(years)`` rows, so
it may be broadcast against the catalog and the response logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import title_key, year_of_date
from reelhouse.operators.numbering import consecutive_numbers
from reelhouse.operators.rows import side_by_side
from reelhouse.operators.skew import HOT_ROWS, salted_join
from reelhouse.sources import provider, storage

YEARS = (2024, 2025)
MIN_VOTES = 20
PER_YEAR = 200


def is_unrated():
    return F.col("vote_average") == F.lit(0.0)


def filter_unrated(movies: DataFrame) -> DataFrame:
    """Movies rows with vote_average equal to 0; null and NaN are not selected."""
    return movies.where(is_unrated()).select("row_ord", "id", "title", "release_date")


def _hits_by_title(first_hits: DataFrame) -> DataFrame:
    return first_hits.select(
        F.col("query").alias("_query"),
        F.lit(True).alias("matched"),
        F.col("id").alias("hit_id"),
        F.col("vote_average").alias("hit_vote_average"),
        F.col("vote_count").alias("hit_vote_count"),
        F.col("popularity").alias("hit_popularity"),
        F.col("release_date").alias("hit_release_date"),
    )


def with_hits(movies: DataFrame, search_responses: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Movies rows with the pos-0 hit of the latest successful search for their exact title.

    The hit table has one row per query, so the join never fans out; a title
    shared by a large share of the catalog is split over salts, its one hit
    row copied to each.
    """
    hits = _hits_by_title(provider.first_hits(search_responses))
    spread = F.col("row_ord") if "row_ord" in movies.columns else None
    joined = salted_join(movies, hits, ["title"], ["_query"], "left", hot_rows, left_spread=spread).drop("_query")
    return joined.withColumn("matched", F.coalesce("matched", F.lit(False)))


def match_provider(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Each unrated movie with its first search hit (matched false when there is none)."""
    unrated = movies.where(is_unrated()).select("row_ord", "id", "title")
    return with_hits(unrated, search_responses).select(
        "row_ord", "id", "title", "matched", "hit_id", "hit_vote_average", "hit_vote_count",
        "hit_popularity", "hit_release_date",
    )


def doubtful_matches(movies: DataFrame, search_responses: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Unrated movies whose first search hit has another title or year, so that its rating may be another film's."""
    unrated = movies.where(is_unrated()).select("row_ord", "id", "title", year_of_date(F.col("release_date")).alias("year"))
    hits = provider.first_hits(search_responses).select(
        F.col("query").alias("_query"), F.col("id").alias("hit_id"), F.col("title").alias("hit_title"),
        year_of_date(F.col("release_date")).alias("hit_year"),
    )
    matched = salted_join(unrated, hits, ["title"], ["_query"], "inner", hot_rows, left_spread=F.col("row_ord"))
    return matched.select(
        "row_ord", "id", "title", "year", "hit_id", "hit_title", "hit_year",
        (~title_key(F.col("title")).eqNullSafe(title_key(F.col("hit_title")))).alias("title_differs"),
        F.coalesce(F.col("year") != F.col("hit_year"), F.lit(False)).alias("year_differs"),
    ).where("title_differs or year_differs")


def _missing_date(c):
    return c.isNull() | (c == F.lit("")) | (c == F.lit("nan")) | c.endswith("-01-01")


def backfilled(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    """All movies columns after backfill and date repair, computed in one projection.

    The unrated set is fixed before anything changes: the rating written by the
    backfill does not stop the date repair of the same row.
    """
    joined = with_hits(movies, search_responses)
    target = is_unrated() & F.col("matched")
    repair = (
        target
        & F.col("hit_release_date").isNotNull()
        & (F.col("hit_release_date") != F.lit(""))
        & _missing_date(F.col("release_date"))
    )
    replaced = {
        "vote_average": F.when(target, F.coalesce("hit_vote_average", F.lit(0.0))).otherwise(F.col("vote_average")),
        "vote_count": F.when(target, F.coalesce("hit_vote_count", F.lit(0).cast("bigint"))).otherwise(F.col("vote_count")),
        "popularity": F.when(target, F.coalesce("hit_popularity", F.lit(0.0))).otherwise(F.col("popularity")),
        "release_date": F.when(repair, F.col("hit_release_date")).otherwise(F.col("release_date")),
    }
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in movies.columns])


def backfill_ratings(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    return backfilled(movies, search_responses).select("row_ord", "id", "vote_average", "vote_count", "popularity")


def repair_release_dates(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    return backfilled(movies, search_responses).select("row_ord", "id", "release_date")


def enrichment_report(movies: DataFrame, search_responses: DataFrame) -> DataFrame:
    """attempted (unrated rows), enriched (those with a hit) and failed."""
    m = match_provider(movies, search_responses)
    return m.agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("matched")).alias("enriched"),
    ).select("attempted", "enriched", (F.col("attempted") - F.col("enriched")).alias("failed"))


def rating_coverage(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Catalog sizes and rated (> 0) versus unrated (= 0) movies; NaN and null count in neither.

    Spark orders NaN above every number, so ``NaN > 0`` holds and is excluded explicitly.
    """
    m = movies.agg(
        F.count(F.lit(1)).alias("movies_rows"),
        F.count_if((F.col("vote_average") > 0) & ~F.isnan("vote_average")).alias("rated"),
        F.count_if(is_unrated()).alias("unrated"),
    )
    c = credits.agg(F.count(F.lit(1)).alias("credits_rows"))
    return side_by_side(m, c).select("movies_rows", "credits_rows", "rated", "unrated")


def discover_candidates(
    listing_responses: DataFrame,
    years: Sequence[int] = YEARS,
    min_votes: int = MIN_VOTES,
    per_year: int = PER_YEAR,
) -> DataFrame:
    """The ``per_year`` most popular listed films of each year with at least ``min_votes`` votes.

    Ranked within each year by popularity descending (nulls last), then page
    and position; the rank filter lets Spark keep only ``per_year`` rows per
    year and partition before the shuffle.
    """
    entries = provider.listing_entries(
        listing_responses.where(F.col("release_year").isin(list(years)))
    ).where(F.col("vote_count") >= F.lit(min_votes))
    order = Window.partitionBy("release_year").orderBy(
        F.nanvl("popularity", F.lit(None).cast("double")).desc_nulls_last(), F.col("page").asc(), F.col("pos").asc()
    )
    ranked = entries.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= per_year).select(
        "release_year", "rank", "id", "title", "popularity", "vote_count", "page", "pos"
    )


def unseen_candidates(candidates: DataFrame, movies: DataFrame) -> DataFrame:
    """Candidates whose title key and id are both absent from the catalog.

    The two conditions are two anti joins (one OR condition would plan a
    nested loop).  The bounded candidate keys are broadcast to find the few
    catalog rows that collide, so the catalog is scanned, not shuffled.
    """
    cand = candidates.select("release_year", "rank", "id", "title").withColumn("_key", title_key(F.col("title")))
    seen_keys = (
        movies.select(title_key(F.col("title")).alias("_key"))
        .join(F.broadcast(cand.select("_key").distinct()), "_key", "left_semi")
        .distinct()
    )
    seen_ids = movies.select("id").join(F.broadcast(cand.select("id").distinct()), "id", "left_semi").distinct()
    return (
        cand.join(seen_keys, "_key", "left_anti")
        .join(seen_ids, "id", "left_anti")
        .select("release_year", "rank", "id", "title")
    )


def _requested(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of a response log whose request_id is a candidate id."""
    return log.join(ids.select(F.col("id").alias("request_id")).distinct(), "request_id", "left_semi")


def candidate_details(details_log: DataFrame, candidates: DataFrame) -> DataFrame:
    return provider.latest_details(_requested(details_log, candidates))


def candidate_credits(credits_log: DataFrame, candidates: DataFrame) -> DataFrame:
    return provider.latest_provider_credits(_requested(credits_log, candidates))


def attach_provider_records(unseen: DataFrame, detail_responses: DataFrame, credit_responses: DataFrame) -> DataFrame:
    """Unseen candidates that have both a saved detail record and a saved credit record."""
    details = candidate_details(detail_responses, unseen).select(
        F.col("request_id").alias("id"), F.col("title").alias("details_title")
    )
    credits = candidate_credits(credit_responses, unseen).select(F.col("request_id").alias("id"))
    return unseen.join(details, "id", "inner").join(credits, "id", "left_semi").select(
        "release_year", "rank", "id", "title", "details_title"
    )


def dedupe_candidates(attached: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Accept rows in arrival order unless an accepted row already holds their id or title key.

    Rounds replace the sequential walk: a row that comes first among the
    undecided rows for both its id and its title key is accepted, and every
    undecided row sharing a key with an accepted row is rejected.  Each round
    accepts at least the earliest undecided row and the result equals the walk
    exactly.  Each round's state is checkpointed, which keeps the plan short
    and survives lost executors.  ``max_rounds`` only guards against runaway
    loops: exceeding it raises instead of returning a partial answer.
    """
    storage.shared_dir(attached.sparkSession)
    arrival = [F.col("release_year").asc(), F.col("rank").asc()]
    pending = attached.select(
        "release_year", "rank", "id", "title", title_key(F.col("title")).alias("_key")
    )
    accepted_parts = []
    rounds = 0
    while True:
        pending = pending.checkpoint(eager=True)
        if pending.isEmpty():
            break
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"dedupe_candidates did not finish within {max_rounds} rounds")
        first_id = F.col("id").isNull() | (F.row_number().over(Window.partitionBy("id").orderBy(*arrival)) == 1)
        first_key = F.col("_key").isNull() | (F.row_number().over(Window.partitionBy("_key").orderBy(*arrival)) == 1)
        flagged = pending.withColumn("_fid", first_id).withColumn("_fkey", first_key)
        accepted = flagged.where(F.col("_fid") & F.col("_fkey")).drop("_fid", "_fkey").checkpoint(eager=True)
        accepted_parts.append(accepted)
        pending = pending.join(accepted.select("id").where(F.col("id").isNotNull()), "id", "left_anti").join(
            accepted.select("_key").where(F.col("_key").isNotNull()), "_key", "left_anti"
        )
    if accepted_parts:
        accepted_all = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted_all = accepted_all.unionByName(part)
    else:
        accepted_all = pending
    numbered = consecutive_numbers(
        accepted_all, ["release_year", "rank"], "seq", start=0, bucket=F.col("release_year").cast("bigint")
    )
    return numbered.select("seq", "release_year", "rank", "id", "title")


def conform_provider_movies(accepted: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Accepted candidates as the twenty movie columns, from their latest detail record."""
    d = candidate_details(detail_responses, accepted).withColumnRenamed("id", "body_id")
    j = accepted.select("seq", "id").join(d, accepted["id"] == d["request_id"], "left")

    def text0(c):
        return F.coalesce(F.col(c), F.lit(""))

    def num0(c, t="bigint"):
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    return j.select(
        "seq",
        num0("budget").alias("budget"),
        F.coalesce(
            F.transform("genres", lambda g: F.struct(
                F.coalesce(g["id"], F.lit(0).cast("bigint")).alias("id"), F.coalesce(g["name"], F.lit("")).alias("name"))),
            F.array().cast("array<struct<id:bigint,name:string>>"),
        ).alias("genres"),
        text0("homepage").alias("homepage"),
        F.col("id"),
        F.array().cast("array<struct<id:bigint,name:string>>").alias("keywords"),
        F.coalesce(F.col("original_language"), F.lit("en")).alias("original_language"),
        text0("original_title").alias("original_title"),
        text0("overview").alias("overview"),
        num0("popularity", "double").alias("popularity"),
        F.coalesce(
            F.transform("production_companies", lambda c: F.struct(
                F.coalesce(c["name"], F.lit("")).alias("name"), F.coalesce(c["id"], F.lit(0).cast("bigint")).alias("id"))),
            F.array().cast("array<struct<name:string,id:bigint>>"),
        ).alias("production_companies"),
        F.coalesce(
            F.transform("production_countries", lambda c: F.struct(
                F.coalesce(c["iso_3166_1"], F.lit("")).alias("iso_3166_1"), F.coalesce(c["name"], F.lit("")).alias("name"))),
            F.array().cast("array<struct<iso_3166_1:string,name:string>>"),
        ).alias("production_countries"),
        text0("release_date").alias("release_date"),
        num0("revenue").alias("revenue"),
        num0("runtime", "double").alias("runtime"),
        F.coalesce(
            F.transform("spoken_languages", lambda s: F.struct(
                F.coalesce(s["iso_639_1"], F.lit("")).alias("iso_639_1"), F.coalesce(s["name"], F.lit("")).alias("name"))),
            F.array().cast("array<struct<iso_639_1:string,name:string>>"),
        ).alias("spoken_languages"),
        F.coalesce(F.col("status"), F.lit("Released")).alias("status"),
        text0("tagline").alias("tagline"),
        text0("title").alias("title"),
        num0("vote_average", "double").alias("vote_average"),
        num0("vote_count").alias("vote_count"),
    )


def conform_provider_credits(
    accepted: DataFrame, detail_responses: DataFrame, credit_responses: DataFrame, max_cast: int = 10
) -> DataFrame:
    """Accepted candidates as credit rows: first ``max_cast`` cast members and all crew."""
    titles = candidate_details(detail_responses, accepted).select(
        F.col("request_id").alias("_tid"), F.col("title").alias("_title")
    )
    creds = candidate_credits(credit_responses, accepted)
    j = accepted.select("seq", "id").join(creds, accepted["id"] == creds["request_id"], "left").join(
        titles, F.col("id") == F.col("_tid"), "left"
    )
    cast = F.transform(
        F.slice(F.coalesce("cast", F.array().cast("array<struct<cast_id:bigint,character:string,credit_id:string,gender:int,id:bigint,name:string,order:int,profile_path:string>>")), 1, max_cast),
        lambda c, i: F.struct(
            F.coalesce(c["cast_id"], i.cast("bigint")).alias("cast_id"),
            F.coalesce(c["character"], F.lit("")).alias("character"),
            F.coalesce(c["credit_id"], F.lit("")).alias("credit_id"),
            F.coalesce(c["gender"], F.lit(0)).alias("gender"),
            F.coalesce(c["id"], F.lit(0).cast("bigint")).alias("id"),
            F.coalesce(c["name"], F.lit("")).alias("name"),
            F.coalesce(c["order"], i.cast("int")).alias("order"),
            c["profile_path"].alias("profile_path"),
        ),
    )
    crew = F.transform(
        F.coalesce("crew", F.array().cast("array<struct<credit_id:string,department:string,gender:int,id:bigint,job:string,name:string,profile_path:string>>")),
        lambda c: F.struct(
            F.coalesce(c["credit_id"], F.lit("")).alias("credit_id"),
            F.coalesce(c["department"], F.lit("")).alias("department"),
            F.coalesce(c["gender"], F.lit(0)).alias("gender"),
            F.coalesce(c["id"], F.lit(0).cast("bigint")).alias("id"),
            F.coalesce(c["job"], F.lit("")).alias("job"),
            F.coalesce(c["name"], F.lit("")).alias("name"),
            c["profile_path"].alias("profile_path"),
        ),
    )
    return j.select(
        "seq", F.col("id").alias("movie_id"), F.coalesce("_title", F.lit("")).alias("title"),
        cast.alias("cast"), crew.alias("crew"),
    )


def discovery_report(accepted: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Films accepted per target year and the running total through each year."""
    spark = accepted.sparkSession
    wanted = spark.createDataFrame([(int(y),) for y in sorted(set(years))], "release_year int")
    per_year = accepted.groupBy("release_year").agg(F.count(F.lit(1)).alias("added"))
    running = Window.orderBy("release_year").rowsBetween(Window.unboundedPreceding, 0)
    return (
        wanted.join(per_year, "release_year", "left")
        .select("release_year", F.coalesce("added", F.lit(0).cast("bigint")).alias("added"))
        .withColumn("running_total", F.sum("added").over(running).cast("bigint"))
    )


def discovery(
    movies: DataFrame,
    listing_responses: DataFrame,
    detail_responses: DataFrame,
    credit_responses: DataFrame,
    years: Sequence[int] = YEARS,
    min_votes: int = MIN_VOTES,
    per_year: int = PER_YEAR,
) -> DataFrame:
    """The accepted discovered films (dedupe_candidates) for the target years."""
    candidates = discover_candidates(listing_responses, years, min_votes, per_year)
    unseen = unseen_candidates(candidates, movies)
    attached = attach_provider_records(unseen, detail_responses, credit_responses)
    return dedupe_candidates(attached)
