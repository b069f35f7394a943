"""Gap-free consecutive numbering without funnelling rows through one task.

A global ``row_number()`` would move the whole table into a single partition.
Instead, rows are grouped into buckets of a sortable bucket key, each bucket
is counted, the (small) table of bucket counts is prefix-summed, and each row
adds its row number within its bucket to its bucket's offset.  Only the
bucket counts, one row per non-empty bucket, ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def range_bucket(order_col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of a non-negative, unique integer order key: ``floor(key / width)``."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("bigint")


def consecutive_numbers(
    df: DataFrame,
    order_cols: list[str],
    name: str,
    start: int = 0,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ascending ``order_cols`` order.

    ``bucket`` must be non-decreasing in ``order_cols`` (so buckets are
    contiguous ranges of the order); by default it is the first order column
    divided by a fixed width, which bounds the rows numbered per task.
    """
    bucket = bucket if bucket is not None else range_bucket(order_cols[0])
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*[F.col(c).asc() for c in order_cols]))
    return (
        keyed.join(offsets, "_bucket", "inner")
        .withColumn(name, (F.lit(start) + F.coalesce("_offset", F.lit(0)) + within).cast("bigint"))
        .drop("_bucket", "_offset")
    )
