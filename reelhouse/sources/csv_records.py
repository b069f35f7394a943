"""Records of CSV files whose cells hold line breaks, read in parallel.

Spark reads such files with one task each, since a line break may stand inside
a quoted cell and a split can't tell.  Counting quotes tells: a line starts a
record exactly when an even number of quotes precedes it in its file.  A first
pass counts quotes and possible record starts per split.  Adding these up over
the splits, one small row each, gives every split its number of preceding quotes and
records, so that a second pass can put the lines of each record together and
number the records.  Only records at the edges of a batch of lines are moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _quoted(lines: pa.Array, before: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Whether each line starts within quotes, whether it holds text, and the quotes so far, given those before."""
    quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
    so_far = before + np.cumsum(quotes)
    text = ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)
    return (so_far - quotes) % 2 == 1, text, int(so_far[-1])


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with the same value of ``column``."""
    values = batch.column(column).to_numpy()
    edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its quotes, and the records that start in it after an even and after an odd number of quotes."""
    counts: dict[tuple[str, int], list[int]] = {}
    for batch in batches:
        for lines in _runs(batch, "split"):
            found = counts.setdefault((lines.column("file")[0].as_py(), lines.column("block")[0].as_py()), [0, 0, 0])
            inside, text, quotes = _quoted(lines.column("value"), found[0])
            found[:] = quotes, found[1] + int((text & ~inside).sum()), found[2] + int((text & inside).sum())
    rows = [(*split, *found) for split, found in counts.items()]
    types = [pa.string(), *[pa.int64()] * 4]
    columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
    yield pa.RecordBatch.from_arrays(columns, names=["file", "block", "quotes", "even", "odd"])


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each record put together; ``edge`` marks those that may lack lines of other batches."""
    split, quotes, records, line = -1, 0, 0, 0
    for batch in batches:
        for lines in _runs(batch, "split"):
            first = {name: lines.column(name)[0].as_py() for name in ("split", "quotes", "record", "in_file")}
            if first["split"] != split:
                split, quotes, records, line = first["split"], first["quotes"], 0, 0
            inside, text, quotes = _quoted(lines.column("value"), quotes)
            starts = text & ~inside
            rows = np.flatnonzero(starts | inside)
            number = records - 1 + np.cumsum(starts)[rows]
            texts = lines.column("value").take(pa.array(rows)).to_pylist()
            at = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]])) if len(rows) else rows
            ends = [*at[1:].tolist(), len(rows)]
            joined = ["\n".join(texts[a:b]) if b - a > 1 else texts[a] for a, b in zip(at.tolist(), ends, strict=False)]
            edge = np.zeros(len(at), bool)
            edge[:1] = edge[-1:] = True
            number, place = number[at], (split << 40) + line + rows[at]
            # The first record of a file is its header.
            kept = first["in_file"] + number > 0
            columns = [pa.array(first["record"] + number), pa.array(place), pa.array(joined, pa.string()), pa.array(edge)]
            yield pa.RecordBatch.from_arrays(columns, names=["record", "place", "text", "edge"]).filter(pa.array(kept))
            records, line = records + int(starts.sum()), line + len(lines)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record, text) of each record of the CSV file or folder ``path``, headers left out.

    ``record`` counts from 0 in the order of file names and lines.  Cells may
    hold line breaks within quotes; blank lines between records don't count.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")
    )
    counts = lines.withColumn("split", F.xxhash64("file", "block")).mapInArrow(_count, "file string, block bigint, quotes bigint, even bigint, odd bigint")
    in_order = Window.orderBy("file", "block")
    in_file = Window.partitionBy("file").orderBy("block")

    def before(value, window):
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    # One row per split of the files, however many records they hold.
    splits = counts.withColumn("quotes", before(F.col("quotes"), in_file)).withColumn(
        "starts", F.when(F.col("quotes") % 2 == 0, F.col("even")).otherwise(F.col("odd"))
    )
    splits = splits.select(
        "file", "block", "quotes",
        F.row_number().over(in_order).cast("bigint").alias("split"),
        before(F.col("starts"), in_file).alias("in_file"),
        (before(F.col("starts"), in_order) - F.dense_rank().over(Window.orderBy("file"))).alias("record"),
    )
    numbered = lines.join(F.broadcast(splits), ["file", "block"]).select("value", "split", "quotes", "in_file", "record")
    records = numbered.mapInArrow(_assemble, "record bigint, place bigint, text string, edge boolean")
    parts = F.array_sort(F.collect_list(F.struct("place", "text")))
    edges = records.where("edge").groupBy("record").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    return records.where("not edge").select("record", "text").union(edges).withColumn("text", F.regexp_replace("text", "\r$", ""))
