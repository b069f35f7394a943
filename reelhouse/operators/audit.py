"""Data-quality audits of the catalog and of the provider response logs.

All counts are single aggregation passes (map-side combined), so a hot key or
a huge table never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import nested, text
from reelhouse.operators.rows import side_by_side
from reelhouse.operators.skew import HOT_ROWS, hot_keys, salted_join
from reelhouse.schemas import CREDIT_LIST_COLUMNS, MOVIE_LIST_COLUMNS
from reelhouse.sources import provider, storage


def _cell_audit(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    # Decode each cell once (names only), then derive every flag from the decoded column.
    df = df.select(*columns, *[nested.decode_list(F.col(c), c, ("name",)).alias(f"_d_{c}") for c in columns])
    aggs = [F.count(F.lit(1)).alias("cells")]
    for c in columns:
        decoded = F.col(f"_d_{c}")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(decoded.isNotNull()).alias(f"{c}__decoded"),
            F.count_if(F.col(c).isNotNull() & decoded.isNull()).alias(f"{c}__malformed"),
            F.count_if(F.size(decoded) == 0).alias(f"{c}__empty"),
            F.count_if(decoded.isNotNull() & nested.has_nameless_record(decoded)).alias(f"{c}__nameless"),
        ]
    totals = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("cells").alias("cells"),
                    F.col(f"{c}__null").alias("null_cells"),
                    F.col(f"{c}__decoded").alias("decoded"),
                    F.col(f"{c}__malformed").alias("malformed"),
                    F.col(f"{c}__empty").alias("empty"),
                    F.col(f"{c}__nameless").alias("nameless"),
                )
                for c in columns
            ]
        )
    )
    return totals.select(per_column.alias("r")).select("r.*")


def validate_nested(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Per list column: null, decodable, malformed, empty and nameless cells."""
    return _cell_audit(movies, "movies", MOVIE_LIST_COLUMNS).unionByName(
        _cell_audit(credits, "credits", CREDIT_LIST_COLUMNS)
    )


def catalog_quality_report(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """One row of catalog data-quality counts."""
    per_id = movies.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("repeated_id_rows"),
    )
    rows = movies.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
        F.count_if(F.col("vote_average") == 0).alias("unrated"),
        F.count_if(F.col("vote_average").isNull()).alias("null_ratings"),
        F.count_if(F.col("popularity").isNull() | F.isnan("popularity")).alias("missing_popularity"),
        F.count_if(F.col("release_date").isNull() | (F.col("release_date") == "")).alias("missing_dates"),
        F.count_if(F.col("release_date").endswith("-01-01")).alias("placeholder_dates"),
    )
    credit_ids = credits.select(F.col("movie_id").alias("id")).distinct()
    without = movies.join(credit_ids, "id", "left_anti").agg(F.count(F.lit(1)).alias("without_credits"))
    movie_ids = movies.select(F.col("id").alias("movie_id")).distinct()
    orphans = credits.join(movie_ids, "movie_id", "left_anti").agg(F.count(F.lit(1)).alias("credits_orphans"))
    return side_by_side(rows, ids, without, orphans).select(
        "rows", "distinct_ids", "repeated_id_rows", "null_titles", "unrated", "null_ratings",
        "missing_popularity", "missing_dates", "placeholder_dates", "without_credits", "credits_orphans",
    )


def duplicate_catalog_ids(movies: DataFrame) -> DataFrame:
    """Ids held by two or more movies rows: copies, distinct versions, titles, first row."""
    content = [c for c in movies.columns if c != "row_ord"]
    versions = movies.select(*content).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    per_id = movies.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("title")).alias("titles"),
        F.min("row_ord").alias("first_row_ord"),
    ).where(F.col("copies") >= 2)
    return per_id.join(versions, "id", "inner").select("id", "copies", "versions", "titles", "first_row_ord")


def catalog_duplicate_groups(
    movies: DataFrame, max_rounds: int | None = None, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """Rows linked transitively by a shared id or a shared (title key, year).

    Connected components by min-label propagation with pointer jumping.  Every
    row starts with its own row_ord as label.  Each round, every id and every
    (title key, year) takes the smallest label among its rows, every row takes
    the smallest label of its two keys, and then the label's own label (a row
    whose label is row r adopts r's label), which doubles the reach of a round.
    Rounds stop when no label changes; each round is checkpointed.  Labels end
    as the smallest row_ord of the component.  The per-key minimums are
    aggregates, combined map-side, and the joins back to the rows split a key
    or label shared by more than ``hot_rows`` rows over salts, so a key shared
    by a third of the catalog stays cheap.
    """
    storage.shared_dir(movies.sparkSession)
    rows = movies.select(
        "row_ord",
        "id",
        text.title_key(F.col("title")).alias("tk"),
        text.year_of_date(F.col("release_date")).alias("yr"),
    ).withColumn("label", F.col("row_ord"))
    has_pair = F.col("tk").isNotNull() & F.col("yr").isNotNull()
    # The id and (title key, year) of a row never change between rounds: find their hot keys once.
    hot_ids = hot_keys(rows, ["id"], hot_rows).checkpoint(eager=True)
    hot_pairs = hot_keys(rows, ["tk", "yr"], hot_rows).checkpoint(eager=True)
    rows = rows.checkpoint(eager=True)
    rounds = 0
    while True:
        by_id = rows.groupBy(F.col("id").alias("_id")).agg(F.min("label").alias("id_label"))
        by_pair = rows.where(has_pair).groupBy(F.col("tk").alias("_tk"), F.col("yr").alias("_yr")).agg(
            F.min("label").alias("pair_label")
        )
        spread = F.col("row_ord")
        with_id = salted_join(rows, by_id, ["id"], ["_id"], "left", hot_rows, spread, hot_ids).drop("_id")
        with_keys = salted_join(with_id, by_pair, ["tk", "yr"], ["_tk", "_yr"], "left", hot_rows, spread, hot_pairs)
        stepped = with_keys.select(
            "row_ord", "id", "tk", "yr", "label",
            F.least("label", "id_label", F.coalesce("pair_label", F.col("label"))).alias("step_label"),
        )
        jumps = stepped.select(F.col("row_ord").alias("_target"), F.col("step_label").alias("jump_label"))
        moved = (
            salted_join(stepped, jumps, ["step_label"], ["_target"], "left", hot_rows, spread)
            .select(
                "row_ord", "id", "tk", "yr", "label",
                F.least("step_label", F.coalesce("jump_label", F.col("step_label"))).alias("new_label"),
            )
        ).checkpoint(eager=True)
        changed = moved.where(F.col("new_label") < F.col("label")).limit(1).count()
        rows = moved.select("row_ord", "id", "tk", "yr", F.col("new_label").alias("label"))
        rounds += 1
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"catalog_duplicate_groups did not converge within {max_rounds} rounds")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        rows.join(sizes, "label")
        .where(F.col("group_size") >= 2)
        .select("row_ord", F.col("label").alias("group_id"), "group_size")
    )


LOG_KINDS = ("search", "listing", "details", "credits")


def _status_counts():
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("responses"),
        F.count_if(s == 200).alias("ok"),
        F.count_if(s == 429).alias("rate_limited"),
        F.count_if(s == 404).alias("not_found"),
        F.count_if((s >= 500) & (s <= 599)).alias("server_error"),
        F.count_if(~((s == 200) | (s == 429) | (s == 404) | ((s >= 500) & (s <= 599)))).alias("other"),
    ]


def utc_day(ts):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def provider_fetch_health(logs: dict[str, DataFrame]) -> DataFrame:
    """Responses per log kind and UTC day, by outcome, with distinct requests fetched."""
    parts = [
        logs[kind].select(
            F.lit(kind).alias("kind"), utc_day(F.col("fetched_at")).alias("day"), "status",
            provider.request_key(kind).alias("request_key"),
        )
        for kind in LOG_KINDS
        if kind in logs
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("kind", "day").agg(
        *_status_counts(), F.count_distinct("request_key").alias("requests")
    )


def most_requested_titles(detail_responses: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested provider ids, with their latest known title."""
    ok = F.col("status") == 200
    per_id = detail_responses.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.max_by(F.col("body")["title"], F.when(ok, provider.recency())).alias("title"),
    )
    order = [F.col("responses").desc(), F.col("request_id").asc()]
    top = per_id.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "request_id", "responses", "ok", "title",
    )


def detail_value_drift(detail_responses: DataFrame) -> DataFrame:
    """Per id with two or more successful responses: change between first and latest values."""
    ok = detail_responses.where(F.col("status") == 200)
    first_key = provider.recency()
    per_id = ok.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("ok_responses"),
        F.min_by(F.struct("fetched_at", F.col("body")["popularity"].alias("p"), F.col("body")["vote_count"].alias("v")), first_key).alias("first"),
        F.max_by(F.struct("fetched_at", F.col("body")["popularity"].alias("p"), F.col("body")["vote_count"].alias("v")), first_key).alias("last"),
    )
    return per_id.where(F.col("ok_responses") >= 2).select(
        "request_id",
        "ok_responses",
        F.col("first")["fetched_at"].alias("first_fetched_at"),
        F.col("last")["fetched_at"].alias("last_fetched_at"),
        (F.col("last")["p"] - F.col("first")["p"]).alias("popularity_change"),
        (F.col("last")["v"] - F.col("first")["v"]).alias("vote_count_change"),
    )
