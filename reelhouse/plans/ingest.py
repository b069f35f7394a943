"""Ingest the raw catalog and the provider logs into typed tables; export back to CSV.

All writers go through :mod:`reelhouse.sources.storage`: a new version folder
per run, never over an input, marked complete only after every table of the
run is written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import nested
from reelhouse.operators.rows import side_by_side
from reelhouse.schemas import CREDIT_LIST_COLUMNS, MOVIE_LIST_COLUMNS, TABLE_SCHEMAS
from reelhouse.sources import provider, storage
from reelhouse.sources.tables import read_catalog_csv

MOVIE_SCALARS = [
    "row_ord", "id", "title", "original_title", "original_language", "overview", "tagline", "homepage",
    "status", "release_date", "budget", "revenue", "runtime", "popularity", "vote_average", "vote_count",
]


def _decoded(df: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """``keep`` columns, the raw list cells, and each cell decoded once as ``_d_<column>``."""
    return df.select(
        *keep, *[F.col(c).alias(f"_raw_{c}") for c in columns],
        *[nested.decode_list(F.col(c), c).alias(f"_d_{c}") for c in columns],
    )


def _bad_count(columns: list[str]):
    flags = [F.when(F.col(f"_raw_{c}").isNotNull() & F.col(f"_d_{c}").isNull(), 1).otherwise(0) for c in columns]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def typed_movies(movies: DataFrame) -> DataFrame:
    """Movies with list cells decoded, NaN popularity as null and a per-row bad cell count."""
    decoded = _decoded(movies, MOVIE_SCALARS, MOVIE_LIST_COLUMNS)
    scalars = [
        F.nanvl("popularity", F.lit(None).cast("double")).alias("popularity") if c == "popularity" else F.col(c)
        for c in MOVIE_SCALARS
    ]
    lists = [F.col(f"_d_{c}").alias(c) for c in MOVIE_LIST_COLUMNS]
    return decoded.select(*scalars, *lists, _bad_count(MOVIE_LIST_COLUMNS).alias("bad_cells"))


def typed_credits(credits: DataFrame) -> DataFrame:
    """Credits with cast and crew decoded and a per-row bad cell count."""
    decoded = _decoded(credits, ["row_ord", "movie_id", "title"], CREDIT_LIST_COLUMNS)
    return decoded.select(
        "row_ord", "movie_id", "title",
        *[F.col(f"_d_{c}").alias(c) for c in CREDIT_LIST_COLUMNS],
        _bad_count(CREDIT_LIST_COLUMNS).alias("bad_cells"),
    )


def quarantine(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Every raw row with a non-null list cell that does not decode, with its raw cells."""

    def bad_rows(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
        decoded = _decoded(df, ["row_ord", key], columns)
        bad = F.filter(
            F.array(*[F.when(F.col(f"_raw_{c}").isNotNull() & F.col(f"_d_{c}").isNull(), F.lit(c)) for c in columns]),
            lambda x: x.isNotNull(),
        )
        raw = F.create_map(*[v for c in columns for v in (F.lit(c), F.col(f"_raw_{c}"))])
        return decoded.select(
            F.lit(table).alias("table_name"), "row_ord", F.col(key).alias("key"),
            bad.alias("bad_columns"), raw.alias("raw_cells"),
        ).where(F.size("bad_columns") > 0)

    return bad_rows(movies, "movies", "id", MOVIE_LIST_COLUMNS).unionByName(
        bad_rows(credits, "credits", "movie_id", CREDIT_LIST_COLUMNS)
    )


def ingest_catalog(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, version_dir: str, inputs: Iterable[str] = ()
) -> str:
    """Write typed movies, typed credits and the quarantine under ``version_dir``."""
    return storage.write_version(
        spark,
        version_dir,
        {
            "movies": typed_movies(movies),
            "credits": typed_credits(credits),
            "quarantine": quarantine(movies, credits),
        },
        inputs=inputs,
    )


CSV_TABLES = ("movies", "credits", "feed")


def import_csv_catalog(spark: SparkSession, files: dict[str, str], version_dir: str) -> str:
    """Load raw CSV files of the catalog and a feed into tables, and return the folder that holds them.

    ``files`` gives the path of each of movies, credits and feed.  The files need
    no row numbers: records are numbered from 0 in file order.  The folder has
    the layout that every job reads, ``<name>.parquet`` for each table.
    """
    tables = {f"{name}.parquet": read_catalog_csv(spark, files[name], TABLE_SCHEMAS[name]) for name in CSV_TABLES}
    storage.write_version(spark, version_dir, tables, inputs=files.values())
    return storage.table_location(spark, version_dir, "movies.parquet").rpartition("/")[0]


LOG_TABLES = {
    "search": ("search_responses", provider.SEARCH_KEY, provider.search_hits, "search_hits"),
    "listing": ("listing_responses", provider.LISTING_KEY, provider.listing_entries, "listing_entries"),
    "details": ("detail_responses", provider.REQUEST_KEY, provider.latest_details, "latest_details"),
    "credits": ("credit_responses", provider.REQUEST_KEY, provider.latest_provider_credits, "latest_provider_credits"),
}


def ingest_provider_snapshots(
    spark: SparkSession, logs: dict[str, DataFrame], version_dir: str, inputs: Iterable[str] = ()
) -> DataFrame:
    """Write the four snapshot tables and return one summary row per log.

    ``logs`` maps 'search', 'listing', 'details' and 'credits' to the response logs.
    """
    snapshots = {LOG_TABLES[k][3]: LOG_TABLES[k][2](logs[k]) for k in LOG_TABLES}
    storage.write_version(spark, version_dir, snapshots, inputs=inputs)
    parts = []
    for kind, (_, key, _, name) in LOG_TABLES.items():
        log = logs[kind]
        counts = log.agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_if(F.col("status") == 200).alias("ok"),
            F.count_distinct(F.struct(*key)).alias("requests"),
            F.count_distinct(F.when(F.col("status") == 200, F.struct(*key))).alias("kept"),
        )
        written = storage.read_version(spark, version_dir, name).agg(F.count(F.lit(1)).alias("rows_written"))
        parts.append(
            side_by_side(counts, written).select(
                F.lit(kind).alias("kind"), "responses", "ok", "requests", "kept", "rows_written"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Marks an empty (not null) text cell while reading CSV back.
_EMPTY_TEXT = "\u0000"
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def encode_for_csv(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text (null fields omitted); scalars unchanged."""
    return df.select(
        *[
            nested.encode_list(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export written by :func:`export_catalog_csv`; empty text stays distinct from null."""
    reader = spark.read.schema(schema)
    for k, v in {**CSV_WRITE_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY_TEXT, "mode": "FAILFAST"}.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def export_catalog_csv(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, version_dir: str, inputs: Iterable[str] = ()
) -> str:
    """Write typed movies and credits as CSV with a header, nested columns as JSON text."""
    tables = {
        "movies": encode_for_csv(typed_movies(movies).drop("bad_cells")),
        "credits": encode_for_csv(typed_credits(credits).drop("bad_cells")),
    }
    return storage.write_version(spark, version_dir, tables, inputs=inputs, fmt="csv", options=CSV_WRITE_OPTIONS)


def exported_movies_schema() -> T.StructType:
    """Schema of the exported movies CSV: the raw catalog schema (list cells as text)."""
    typed = TABLE_SCHEMAS["movies"]
    order = MOVIE_SCALARS + MOVIE_LIST_COLUMNS
    by_name = {f.name: f for f in typed.fields}
    return T.StructType([by_name[c] for c in order])


def write_catalog(
    spark: SparkSession,
    movies: DataFrame,
    credits: DataFrame,
    version_dir: str,
    fmt: str = "parquet",
    inputs: Iterable[str] = (),
) -> str:
    """Write both catalog tables under one new version, as Parquet or as CSV with a header.

    Nested columns are written as JSON text for CSV; a target that is or
    contains an input is refused before anything is written.
    """
    if fmt == "csv":
        return storage.write_version(
            spark, version_dir, {"movies": encode_for_csv(movies), "credits": encode_for_csv(credits)},
            inputs=inputs, fmt="csv", options=CSV_WRITE_OPTIONS,
        )
    return storage.write_version(spark, version_dir, {"movies": movies, "credits": credits}, inputs=inputs, fmt=fmt)
