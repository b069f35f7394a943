"""Structured Streaming jobs over the provider response logs and the feed.

Response logs arrive as files.  Each stream keeps, per request key, the latest
successful response in Spark's state store (a streaming ``max_by``
aggregation in update mode), so arrival order and late rows do not matter:
an older response that arrives late never replaces a newer one.  Every
micro-batch writes the keys it changed under ``changes/batch_id=<n>`` in a
fresh attempt folder; a batch replayed after a failure writes the same rows
again, and readers reduce the change folders to the latest row per key (merge
on read), so a restart neither loses nor double-applies rows and nothing is
ever overwritten.

Stream positions and state live in each job's checkpoint folder; running a
job again with the same folders resumes where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators import enrich, merge
from reelhouse.schemas import (
    CREDIT_COLUMNS,
    CREDIT_RESPONSES,
    DETAIL_RESPONSES,
    FEED_RAW,
    LISTING_RESPONSES,
    MOVIE_COLUMNS,
    SEARCH_RESPONSES,
)
from reelhouse.sources import provider
from reelhouse.sources.storage import folder_names, is_complete, path_exists, read_version, write_version

OK = 200


def _source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batch_path(out_dir: str, table: str, batch_id: int) -> str:
    """A fresh folder for one attempt at one micro-batch.

    A replayed batch writes a new attempt beside the old one instead of
    replacing it; readers reduce per key (or per row), so the copies count once.
    """
    return f"{out_dir}/{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"


def _run(query_builder, checkpoint: str, handle: Callable[[DataFrame, int], None], mode: str) -> None:
    query = (
        query_builder.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_latest_responses(
    spark: SparkSession,
    log_path: str,
    schema: T.StructType,
    key: list[str],
    payload: list[str],
    out_dir: str,
    files_per_batch: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Stream a response log into ``out_dir/changes``: the latest successful response per key.

    ``on_batch`` also sees every batch of changed keys, after they are written.
    """
    kept = ["response_id", "fetched_at", *payload]
    latest = (
        _source(spark, log_path, schema, files_per_batch)
        .where(F.col("status") == OK)
        .groupBy(*key)
        .agg(F.max_by(F.struct(*kept), provider.recency()).alias("_latest"))
        .select(*key, *[F.col("_latest")[c].alias(c) for c in kept])
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(_batch_path(out_dir, "changes", batch_id))
        if on_batch is not None:
            on_batch(batch, batch_id)

    _run(latest, f"{out_dir}/_checkpoint", handle, "update")


def read_latest(spark: SparkSession, out_dir: str, key: list[str], schema: T.StructType) -> DataFrame:
    """The current table of a stream: latest successful response per key, shaped like the log."""
    log_fields = [f for f in schema.fields if f.name != "status"]
    if not path_exists(spark, f"{out_dir}/changes"):
        return spark.createDataFrame([], T.StructType(log_fields)).withColumn("status", F.lit(OK))
    changes = spark.read.parquet(f"{out_dir}/changes").drop("batch_id", "attempt")
    payload = [c for c in changes.columns if c not in key]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*payload), provider.recency()).alias("_l"))
    return latest.select(*key, *[F.col("_l")[c].alias(c) for c in payload]).withColumn("status", F.lit(OK))


def stream_provider_responses(
    spark: SparkSession, log_path: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Latest successful detail response per requested id, kept up to date from a stream."""
    stream_latest_responses(
        spark, log_path, DETAIL_RESPONSES, provider.REQUEST_KEY, ["body"], out_dir, files_per_batch
    )
    details = provider.latest_details(read_latest(spark, out_dir, provider.REQUEST_KEY, DETAIL_RESPONSES))
    return details.select("request_id", "response_id", "fetched_at", "title", "popularity", "vote_count")


def stream_ratings_backfill(
    spark: SparkSession, movies: DataFrame, log_path: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Backfill unrated movies as saved searches stream in.

    Each batch recomputes the unrated movies whose title is among the queries
    the batch changed (from the static catalog and the query's latest
    response) and upserts them under ``updates/batch_id=<n>``; a movie keeps
    the values of the last batch that touched it (copies of a replayed batch
    are identical).
    """
    # The catalog side is static: keep it once instead of rescanning it for every micro-batch.
    unrated = movies.where(enrich.is_unrated()).select(*movies.columns).persist(StorageLevel.MEMORY_AND_DISK)

    def upsert(changed: DataFrame, batch_id: int) -> None:
        log = changed.withColumn("status", F.lit(OK))
        touched = unrated.join(changed.select(F.col("query").alias("title")).distinct(), "title", "left_semi")
        rows = enrich.backfilled(touched, log).select(
            "row_ord", "id", "vote_average", "vote_count", "popularity", "release_date"
        )
        rows.write.mode("errorifexists").parquet(_batch_path(out_dir, "updates", batch_id))

    stream_latest_responses(
        spark, log_path, SEARCH_RESPONSES, provider.SEARCH_KEY, ["results"], out_dir, files_per_batch, upsert
    )
    base = unrated.select("row_ord", "id", "vote_average", "vote_count", "popularity", "release_date")
    if not path_exists(spark, f"{out_dir}/updates"):
        return base
    updates = spark.read.parquet(f"{out_dir}/updates")
    last = updates.groupBy("row_ord").agg(
        F.max_by(F.struct("vote_average", "vote_count", "popularity", "release_date"), "batch_id").alias("u")
    )
    joined = base.join(last, "row_ord", "left")
    return joined.select(
        "row_ord", "id",
        *[F.when(F.col("u").isNotNull(), F.col("u")[c]).otherwise(F.col(c)).alias(c)
          for c in ("vote_average", "vote_count", "popularity", "release_date")],
    )


def stream_feed_merge(
    spark: SparkSession,
    movies: DataFrame,
    credits: DataFrame,
    genre_aliases: DataFrame,
    feed_path: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge each arriving batch of feed rows into the catalog, with ids continuing across batches.

    New rows are matched only against the original catalog (feed rows never
    match one another).  A batch's ids start after the largest id written by
    earlier batches (or the catalog's largest id), so ids stay consecutive in
    arrival order.  Each batch appends its conformed rows to the movies and
    credits tables (``movies/`` and ``credits/`` under ``out_dir``, list cells
    as JSON text); an appended row's row_ord follows from its id, so it too is
    consecutive after the catalog's rows.  A replayed batch writes the same
    rows again and readers keep one copy per row (:func:`read_streamed_catalog`).
    Returns the added rows: feed row_ord, id, title and year.
    """
    # The catalog keys are static: keep them once instead of recomputing them for every micro-batch.
    keys = (
        merge.catalog_keys(movies)
        .select(F.col("title_key").alias("_tk"), F.col("year").alias("_yk"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    catalog_max = merge.max_id(movies)
    movies_max = movies.agg(F.max("row_ord")).collect()[0][0] or 0
    credits_max = credits.agg(F.max("row_ord")).collect()[0][0] or 0

    def upsert(batch: DataFrame, batch_id: int) -> None:
        start = catalog_max
        if path_exists(spark, f"{out_dir}/added"):
            earlier = spark.read.parquet(f"{out_dir}/added").where(F.col("batch_id") < batch_id)
            start = max(start, merge.max_id(earlier))
        new_rows = merge.keyed_feed(batch).join(
            keys, (F.col("title_key") == F.col("_tk")) & (F.col("year_key") == F.col("_yk")), "left_anti"
        )
        with_ids = merge.assign_ids(new_rows, start).persist()
        with_ids.select(
            "row_ord", "id", F.col("movie_name").alias("title"), F.col("year_key").alias("year")
        ).write.mode("errorifexists").parquet(_batch_path(out_dir, "added", batch_id))
        offset = F.col("id") - F.lit(catalog_max)
        conformed = merge.conform_feed_movies(with_ids, genre_aliases)
        merge.as_catalog_movies(conformed, 0).withColumn("row_ord", F.lit(movies_max) + offset).write.mode(
            "errorifexists"
        ).parquet(_batch_path(out_dir, "movies", batch_id))
        merge.as_catalog_credits(merge.conform_feed_credits(with_ids), 0).withColumn(
            "row_ord", F.lit(credits_max) + F.col("movie_id") - F.lit(catalog_max)
        ).write.mode("errorifexists").parquet(_batch_path(out_dir, "credits", batch_id))
        with_ids.unpersist()

    stream = _source(spark, feed_path, FEED_RAW, files_per_batch)
    _run(stream, f"{out_dir}/_checkpoint", upsert, "append")
    if not path_exists(spark, f"{out_dir}/added"):
        return spark.createDataFrame([], "row_ord long, id long, title string, year int")
    added = spark.read.parquet(f"{out_dir}/added").dropDuplicates(["row_ord"])
    return added.select("row_ord", "id", "title", "year")


def _compacted_through(spark: SparkSession, out_dir: str) -> int:
    """The last batch that the newest complete compaction holds, -1 if there is none."""
    done = [int(name) for name in folder_names(spark, f"{out_dir}/compacted") if is_complete(spark, f"{out_dir}/compacted/{name}")]
    return max(done, default=-1)


def read_streamed_catalog(spark: SparkSession, movies: DataFrame, credits: DataFrame, out_dir: str, until: int | None = None):
    """The catalog with every streamed batch appended: (movies, credits), one copy per row.

    Starts from the newest compaction, so only the batches after it are read;
    ``until`` leaves out the batches after that one.
    """
    through = _compacted_through(spark, out_dir)
    out = []
    for base, name, columns in ((movies, "movies", MOVIE_COLUMNS), (credits, "credits", CREDIT_COLUMNS)):
        table = (read_version(spark, f"{out_dir}/compacted/{through}", name) if through >= 0 else base).select(*columns)
        batches = [int(folder.partition("=")[2]) for folder in folder_names(spark, f"{out_dir}/{name}")]
        later = [f"{out_dir}/{name}/batch_id={n}" for n in sorted(batches) if n > through and (until is None or n <= until)]
        if later:
            appended = spark.read.parquet(*[f"{folder}/*" for folder in later]).dropDuplicates(["row_ord"]).select(*columns)
            table = table.unionByName(appended)
        out.append(table)
    return tuple(out)


def compact_streamed_catalog(spark: SparkSession, movies: DataFrame, credits: DataFrame, out_dir: str) -> None:
    """Fold the batches merged so far into one new version of both tables.

    Readers go over to both tables at once, when the version is complete; until
    then, and after a stop midway, they read the batches.  Only batches that the
    stream has finished are folded, so one that arrives meanwhile is read from
    its own folder.  Nothing is written if no batch has come since the last time.
    """
    finished = max((int(name) for name in folder_names(spark, f"{out_dir}/_checkpoint/commits") if name.isdigit()), default=-1)
    if finished > _compacted_through(spark, out_dir):
        tables = dict(zip(("movies", "credits"), read_streamed_catalog(spark, movies, credits, out_dir, finished), strict=True))
        write_version(spark, f"{out_dir}/compacted/{finished}", tables)


def stream_discovery(
    spark: SparkSession,
    movies: DataFrame,
    listing_path: str,
    details_path: str,
    credits_path: str,
    out_dir: str,
    files_per_batch: int | None = None,
    years=enrich.YEARS,
) -> DataFrame:
    """Discovery over streamed listing, detail and credit logs.

    The three logs stream into latest-per-key tables; the accepted films are
    the batch discovery over those tables, so a film accepted early but later
    displaced by a newer listing or detail response drops out.
    """
    parts = {
        "listing": (listing_path, LISTING_RESPONSES, provider.LISTING_KEY, ["results"]),
        "details": (details_path, DETAIL_RESPONSES, provider.REQUEST_KEY, ["body"]),
        "credits": (credits_path, CREDIT_RESPONSES, provider.REQUEST_KEY, ["body"]),
    }
    tables = {}
    for name, (path, schema, key, payload) in parts.items():
        stream_latest_responses(spark, path, schema, key, payload, f"{out_dir}/{name}", files_per_batch)
        tables[name] = read_latest(spark, f"{out_dir}/{name}", key, schema)
    return enrich.discovery(movies, tables["listing"], tables["details"], tables["credits"], years)
