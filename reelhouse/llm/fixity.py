"""Fixity audit of web archive replicas with Merkle trees.

Records are hashed, then ranges of consecutive records, then ranges of
ranges, up to one root per archive.  Replicas whose roots agree are equal.
Where they differ, only children of differing nodes are compared, so the
audit moves a few hashes per damaged record instead of the archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored

ARCHIVE_RECORDS = 4096
FANOUT = 16


def archive_records(pages: DataFrame, archive_records: int = ARCHIVE_RECORDS) -> DataFrame:
    """WARC response records of ``pages`` (page_id, url, html): archive, record number, size and digest.

    Pages are filed by id, ``archive_records`` ids to an archive.  The digest
    covers the record's target and payload; a missing one differs from an
    empty one.  Pages without an id cannot be filed and go to archive -1 under
    a number made from their content.
    """
    payload = F.coalesce("html", F.lit(""))
    body = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Length: "), F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"), payload, F.lit("\r\n\r\n"),
    )
    missing = F.concat(F.col("url").isNull().cast("string"), F.col("html").isNull().cast("string"))
    filed = F.coalesce(F.col("page_id"), F.pmod(F.xxhash64("url", "html"), F.lit(archive_records)))
    return pages.select(
        F.when(F.col("page_id").isNull(), -1).otherwise(F.floor(F.col("page_id") / archive_records)).cast("bigint").alias("archive"),
        F.pmod(filed, F.lit(archive_records)).cast("bigint").alias("record"),
        F.octet_length(body).cast("bigint").alias("size"),
        F.sha2(F.concat(missing, body), 256).alias("digest"),
    )


def _combined(digest: Column) -> Column:
    """Order-free digest of the records filed under one number, usually just one."""
    checks = F.sum(F.xxhash64(digest).cast("decimal(38,0)")).cast("string")
    return F.sha2(F.concat_ws(":", F.count(digest), F.min(digest), F.max(digest), checks), 256)


def merkle_levels(records: DataFrame, archive_records: int = ARCHIVE_RECORDS, fanout: int = FANOUT) -> list[DataFrame]:
    """Tree levels (archive, node, hash, size) from single records up to one root per archive."""
    leaves = records.groupBy("archive", F.col("record").alias("node")).agg(_combined(F.col("digest")).alias("hash"), F.sum("size").alias("size"))
    levels, width = [stored(leaves, "record_hashes")], archive_records
    while width > 1:
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))
        above = levels[-1].groupBy("archive", F.floor(F.col("node") / fanout).alias("parent")).agg(
            F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["node"], c["hash"])), ","), 256).alias("hash"),
            F.sum("size").alias("size"),
        )
        levels.append(above.withColumnRenamed("parent", "node"))
        width = -(-width // fanout)
    return levels


def damaged_records(
    primary: DataFrame, replica: DataFrame, archive_records: int = ARCHIVE_RECORDS, fanout: int = FANOUT
) -> DataFrame:
    """Records in which two replicas (tables of :func:`archive_records`) differ.

    Returns archive, record, fault (``changed``, ``missing`` from the replica
    or ``added`` to it), the sizes on both sides, and the byte ``offset`` of
    the record in the primary archive (null for added ones).  Equal replicas,
    and two empty ones, give no rows.
    """
    ours = merkle_levels(primary, archive_records, fanout)
    theirs = merkle_levels(replica, archive_records, fanout)
    differing = None
    for level in reversed(range(len(ours))):
        a, b = (
            side[level].select("archive", "node", F.col("hash").alias(f"{name}_hash"), F.col("size").alias(f"{name}_size"))
            for side, name in ((ours, "primary"), (theirs, "replica"))
        )
        if differing is not None:
            below = differing.select("archive", F.col("node").alias("parent"))
            a, b = (
                x.withColumn("parent", F.floor(F.col("node") / fanout)).join(below, ["archive", "parent"], "left_semi").drop("parent")
                for x in (a, b)
            )
        both = a.join(b, ["archive", "node"], "full").where(~F.col("primary_hash").eqNullSafe(F.col("replica_hash")))
        differing = stored(both, "differing_nodes")
    # Offsets are sums over an archive's records before, of which there is a fixed number.
    touched = ours[0].join(differing.select("archive").distinct(), "archive", "left_semi")
    before = touched.select("archive", F.col("node").alias("earlier"), "size")
    offsets = (
        before.groupBy("archive").agg(F.array_sort(F.collect_list(F.struct("earlier", "size"))).alias("sizes"))
    )
    earlier = F.filter("sizes", lambda s: s["earlier"] < F.col("node"))
    offset = F.aggregate(earlier, F.lit(0).cast("bigint"), lambda total, s: total + s["size"])
    fault = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("primary_hash").isNull(), "added").otherwise("changed")
    return differing.join(offsets, "archive", "left").select(
        "archive", F.col("node").alias("record"), fault.alias("fault"), "primary_size", "replica_size",
        F.when(F.col("primary_hash").isNotNull(), offset).alias("offset"),
    )
