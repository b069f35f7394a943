"""Column expressions for titles, years, tags, search text and feed cells.

All of them are built-in expressions, so they run inside whole-stage codegen
or as interpreted higher-order functions in the JVM; none needs a Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind, plus the ASCII
# information separators that Python's str.strip() also removes.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Terms of the text model: maximal runs of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_outer(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


# Casts also take suffixes (2019d) and hexadecimal notation, which are not years.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def title_key(text: Column) -> Column:
    """Comparable title: outer white space removed, then lower-cased."""
    return F.lower(strip_outer(text))


def year_of_date(date_text: Column) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date, else null; never raises."""
    parsed = F.try_to_date(date_text, "yyyy-MM-dd")
    return F.when(date_text.rlike(_ISO_DATE), F.year(parsed))


def year_of_number(text: Column) -> Column:
    """Year from numeric text: whole numbers only (``2019.0`` gives 2019), else null."""
    bare = strip_outer(text)
    value = F.when(bare.rlike(_DECIMAL), bare).try_cast("double")
    whole = (
        value.isNotNull()
        & ~F.isnan(value)
        & (F.abs(value) < F.lit(2147483648.0))
        & (value == F.floor(value))
    )
    return F.when(whole, value.cast("int"))


def placeholder_date(year: Column) -> Column:
    """``YYYY-01-01`` for a known year, ``''`` for a null one."""
    return F.coalesce(F.concat(year.cast("string"), F.lit("-01-01")), F.lit(""))


def _join_spaced(names: Column) -> Column:
    return F.array_join(names, " ")


def weighted_tags(
    overview: Column,
    genre_names: Column,
    keyword_names: Column,
    cast_names: Column,
    director: Column,
) -> Column:
    """Tag text: overview once, genres three times, keywords twice, people once each.

    Person names lose their spaces so that each stays a single token; the
    director is repeated twice.  The title is not part of the tags.
    """
    genres = F.concat(_join_spaced(genre_names), F.lit(" "))
    keywords = F.concat(_join_spaced(keyword_names), F.lit(" "))
    people = _join_spaced(F.transform(cast_names, lambda n: F.replace(n, F.lit(" "), F.lit(""))))
    directed = F.concat(F.replace(director, F.lit(" "), F.lit("")), F.lit(" "))
    return F.concat(
        F.coalesce(overview, F.lit("")),
        F.lit(" "),
        F.repeat(genres, 3),
        F.lit(" "),
        F.repeat(keywords, 2),
        F.lit(" "),
        people,
        F.lit(" "),
        F.repeat(directed, 2),
    )


def search_corpus(
    title: Column, genre_names: Column, keyword_names: Column, cast_names: Column, director: Column
) -> Column:
    """Lower-cased search text: title, genres, keywords, top cast and director, space-joined."""
    return F.lower(
        F.concat_ws(
            " ",
            F.coalesce(title, F.lit("")),
            _join_spaced(genre_names),
            _join_spaced(keyword_names),
            _join_spaced(cast_names),
            director,
        )
    )


def terms(text: Column) -> Column:
    """Lower-cased model terms of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def split_pieces(text: Column) -> Column:
    """Comma-separated pieces with outer white space removed; empty pieces kept."""
    return F.transform(F.split(text, ",", -1), strip_outer)


def split_genres(genre_text: Column, alias_ids: Column, unknown_id: int = 99999) -> Column:
    """Genre records ``{id, name}`` from comma-separated names.

    ``alias_ids`` is a ``map<string, bigint>`` from lower-case alias to genre
    id; unknown names get ``unknown_id``.  A null text gives an empty list.
    """
    records = F.transform(
        split_pieces(genre_text),
        lambda name: F.struct(
            F.coalesce(F.try_element_at(alias_ids, F.lower(name)), F.lit(unknown_id).cast("bigint")).alias("id"),
            name.alias("name"),
        ),
    )
    return F.when(genre_text.isNull(), F.array().cast("array<struct<id:bigint,name:string>>")).otherwise(records)


_CAST_TYPE = (
    "array<struct<cast_id:bigint,character:string,credit_id:string,gender:int,"
    "id:bigint,name:string,order:int,profile_path:string>>"
)
_CREW_TYPE = (
    "array<struct<credit_id:string,department:string,gender:int,id:bigint,"
    "job:string,name:string,profile_path:string>>"
)


def split_cast(cast_text: Column) -> Column:
    """Cast records from comma-separated names; position gives cast_id and order."""
    records = F.transform(
        split_pieces(cast_text),
        lambda name, i: F.struct(
            i.cast("bigint").alias("cast_id"),
            F.lit("").alias("character"),
            F.lit("").alias("credit_id"),
            F.lit(0).alias("gender"),
            F.lit(0).cast("bigint").alias("id"),
            name.alias("name"),
            i.cast("int").alias("order"),
            F.lit(None).cast("string").alias("profile_path"),
        ),
    )
    return F.when(cast_text.isNull(), F.array().cast(_CAST_TYPE)).otherwise(records.cast(_CAST_TYPE))


def director_to_crew(director_text: Column) -> Column:
    """One directing crew record named by the whole (stripped) text; commas are not split."""
    record = F.struct(
        F.lit("").alias("credit_id"),
        F.lit("Directing").alias("department"),
        F.lit(0).alias("gender"),
        F.lit(0).cast("bigint").alias("id"),
        F.lit("Director").alias("job"),
        strip_outer(director_text).alias("name"),
        F.lit(None).cast("string").alias("profile_path"),
    )
    return F.when(director_text.isNull(), F.array().cast(_CREW_TYPE)).otherwise(
        F.array(record).cast(_CREW_TYPE)
    )


def image_url(path: Column, prefix: str) -> Column:
    """``prefix`` + path without one leading ``/``; null when nothing is left."""
    trimmed = F.regexp_replace(path, r"^/", "")
    return F.when(trimmed != F.lit(""), F.concat(F.lit(prefix), trimmed))
