"""Exact copies found through an index of text digests that outlives a run.

The index is a Parquet table bucketed and sorted by digest, with one row per
distinct text seen so far.  A batch is reduced to one row per digest, held
against the index by a sort-merge anti-join that moves no index row, and what
the index lacks is appended.  Texts themselves never leave their task.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored

BUCKETS = 64
#: White space that does not tell texts apart.
IGNORED = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space, as 32 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED, ""), 256))


def open_index(spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Name of the session's table over the index in ``folder``, created empty if there is none.

    An index keeps the number of buckets that it was created with.
    """
    spark.createDataFrame([(buckets,)], "buckets int").write.mode("ignore").parquet(f"{folder}/settings")
    buckets = spark.read.parquet(f"{folder}/settings").first().buckets
    name = f"digest_index_{md5(folder.encode()).hexdigest()}"
    place = f"{folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
    )
    return name


def find_copies(docs: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) repeat another text, given the index in ``folder``.

    Texts are equal when only white space tells them apart; null equals the
    empty text.  A text that the index holds belongs to the document that
    brought it in.  Of equal new texts the longest stays, then the one with the
    smallest doc_id (a missing one comes last), then one of the repeated rows;
    it enters the index.  Returns a row per row: doc_id, keep_id (the document
    that holds the text), group_size (rows of ``docs`` with the text), kept and
    text_sha256.  A batch that is run again, as after a failure, gives the same
    result.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    index = open_index(spark, folder, kind, buckets)
    size = F.coalesce(F.length("text"), F.lit(0))
    rows = stored(
        docs.select("doc_id", text_digest(F.col("text")).alias("digest"), size.alias("size"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    order = F.struct((-F.col("size")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    batch = stored(rows.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")), "batch_digests")
    fresh = batch.join(spark.table(index), "digest", "left_anti")
    fresh.select("digest", F.col("first.doc_id").alias("keep_id")).repartition(buckets, "digest").write.insertInto(index)
    owned = stored(
        batch.join(spark.table(index), "digest").select("digest", "keep_id", "group_size", "first.row", F.col("first.doc_id").alias("first_id")),
        "owned_digests",
    )
    first = F.col("row") == F.col("first_row")
    return rows.join(owned.withColumnRenamed("row", "first_row"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (first & F.col("keep_id").eqNullSafe(F.col("first_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
