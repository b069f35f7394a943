"""Declared types of the catalog, the feed and the provider response logs.

Catalog exports keep nested lists as text cells; once decoded they take the
element types below, which are also the element types of the provider logs.
"""

from pyspark.sql import types as T

GENRE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
KEYWORD = GENRE
COMPANY = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])
COUNTRY = T.StructType(
    [T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())]
)
LANGUAGE = T.StructType(
    [T.StructField("iso_639_1", T.StringType()), T.StructField("name", T.StringType())]
)
CAST_MEMBER = T.StructType(
    [
        T.StructField("cast_id", T.LongType()),
        T.StructField("character", T.StringType()),
        T.StructField("credit_id", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("order", T.IntegerType()),
        T.StructField("profile_path", T.StringType()),
    ]
)
CREW_MEMBER = T.StructType(
    [
        T.StructField("credit_id", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("profile_path", T.StringType()),
    ]
)

# Element type of every list cell, by column name.
LIST_CELL_TYPES = {
    "genres": T.ArrayType(GENRE),
    "keywords": T.ArrayType(KEYWORD),
    "production_companies": T.ArrayType(COMPANY),
    "production_countries": T.ArrayType(COUNTRY),
    "spoken_languages": T.ArrayType(LANGUAGE),
    "cast": T.ArrayType(CAST_MEMBER),
    "crew": T.ArrayType(CREW_MEMBER),
}
MOVIE_LIST_COLUMNS = [
    "genres",
    "keywords",
    "production_companies",
    "production_countries",
    "spoken_languages",
]
CREDIT_LIST_COLUMNS = ["cast", "crew"]

# The catalog export as stored: list cells are text.
MOVIES_RAW = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("production_companies", T.StringType()),
        T.StructField("production_countries", T.StringType()),
        T.StructField("spoken_languages", T.StringType()),
    ]
)
MOVIE_COLUMNS = [f.name for f in MOVIES_RAW.fields]

# The twenty movie columns in the order the catalog writer conforms them to.
CONFORMED_MOVIE_COLUMNS = [
    "budget",
    "genres",
    "homepage",
    "id",
    "keywords",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "vote_average",
    "vote_count",
]

CREDITS_RAW = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)
CREDIT_COLUMNS = [f.name for f in CREDITS_RAW.fields]

FEED_RAW = T.StructType(
    [
        T.StructField("row_ord", T.LongType()),
        T.StructField("movie_name", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("director", T.StringType()),
        T.StructField("cast", T.StringType()),
    ]
)

GENRE_ALIASES = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("genre_id", T.LongType())]
)

SEARCH_HIT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
    ]
)
LISTED_FILM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
    ]
)
DETAIL_BODY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("homepage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("genres", T.ArrayType(GENRE)),
        T.StructField("production_companies", T.ArrayType(COMPANY)),
        T.StructField("production_countries", T.ArrayType(COUNTRY)),
        T.StructField("spoken_languages", T.ArrayType(LANGUAGE)),
        T.StructField("poster_path", T.StringType()),
        T.StructField("backdrop_path", T.StringType()),
    ]
)
CREDIT_BODY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("cast", T.ArrayType(CAST_MEMBER)),
        T.StructField("crew", T.ArrayType(CREW_MEMBER)),
    ]
)


def _log(request_fields, results_field):
    return T.StructType(
        [T.StructField("response_id", T.LongType())]
        + request_fields
        + [
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            results_field,
        ]
    )


SEARCH_RESPONSES = _log(
    [T.StructField("query", T.StringType())],
    T.StructField("results", T.ArrayType(SEARCH_HIT)),
)
LISTING_RESPONSES = _log(
    [T.StructField("release_year", T.IntegerType()), T.StructField("page", T.IntegerType())],
    T.StructField("results", T.ArrayType(LISTED_FILM)),
)
DETAIL_RESPONSES = _log(
    [T.StructField("request_id", T.LongType())], T.StructField("body", DETAIL_BODY)
)
CREDIT_RESPONSES = _log(
    [T.StructField("request_id", T.LongType())], T.StructField("body", CREDIT_BODY)
)

TABLE_SCHEMAS = {
    "movies": MOVIES_RAW,
    "credits": CREDITS_RAW,
    "feed": FEED_RAW,
    "genre_aliases": GENRE_ALIASES,
    "search_responses": SEARCH_RESPONSES,
    "listing_responses": LISTING_RESPONSES,
    "detail_responses": DETAIL_RESPONSES,
    "credit_responses": CREDIT_RESPONSES,
}
