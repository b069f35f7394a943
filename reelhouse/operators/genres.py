"""One id and one name for each genre of the catalog.

Films merged from a feed spell their genres in their own way, so a page for
one genre would miss them.  The alias table says which spellings mean the same
genre; the spelling that most records use becomes the name of all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import nested
from reelhouse.functions.text import title_key
from reelhouse.operators.merge import UNKNOWN_GENRE_ID, alias_map
from reelhouse.operators.skew import HOT_ROWS, salted_join


def unify_genres(movies: DataFrame, genre_aliases: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """row_ord, id and the renamed genre records of each movies row.

    A record's genre is its name's alias id, or else its own id.  Ties between
    spellings go to the smaller one.  Of records that end up with the same
    genre, a film keeps the first.  Records of the unknown genre, of none, or of
    one that no record names stay as they are.  A cell that does not decode
    gives null.  Running this on its own result changes nothing.
    """
    aliases = alias_map(genre_aliases)
    decoded = movies.select("row_ord", "id", nested.decode_list(F.col("genres"), "genres").alias("genres"))
    records = decoded.select("row_ord", F.posexplode("genres").alias("pos", "record"))
    genre = F.coalesce(F.try_element_at(aliases, title_key(F.col("record.name"))), F.col("record.id"))
    records = records.withColumn("genre", F.when(genre != UNKNOWN_GENRE_ID, genre))

    spelled = records.where("genre is not null and record.name is not null")
    spelled = spelled.groupBy("genre", F.col("record.name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    names = spelled.groupBy(F.col("genre").alias("named")).agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("name"))

    joined = salted_join(records, names, ["genre"], ["named"], "left", hot_rows, F.col("row_ord"))
    unified = joined.select(
        "row_ord", "pos", "named",
        F.when(F.col("named").isNull(), F.col("record")).otherwise(F.struct(F.col("named").alias("id"), "name")).alias("record"),
    )
    lists = unified.groupBy("row_ord").agg(F.sort_array(F.collect_list(F.struct("pos", "named", "record"))).alias("found"))
    ids = F.transform("found", lambda r: r["named"])
    first = F.filter("found", lambda r: r["named"].isNull() | (F.array_position(ids, r["named"]) == r["pos"] + 1))
    return decoded.join(lists, "row_ord", "left").select(
        "row_ord", "id", F.coalesce(F.transform(first, lambda r: r["record"]), "genres").alias("genres")
    )


def with_unified_genres(movies: DataFrame, unified: DataFrame) -> DataFrame:
    """``movies`` with the genres that :func:`unify_genres` found; cells that do not decode keep their text."""
    cells = unified.select("row_ord", nested.encode_list(F.col("genres")).alias("_cell"))
    return movies.join(cells, "row_ord", "left").withColumn("genres", F.coalesce("_cell", "genres")).select(movies.columns)
