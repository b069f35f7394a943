"""Compaction of a streamed feed merge: the same rows before, after and with later batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.sources import storage
from reelhouse.sources.tables import read_table
from reelhouse.streaming import logs


def _rows(tables):
    return [sorted(map(str, table.collect())) for table in tables]


def test_compaction_changes_no_row_and_takes_later_batches(spark, data_dir, scratch_dir):
    folder, out = f"{data_dir}/sf0.001", f"{scratch_dir}/stream"
    movies, credits, aliases, feed = (read_table(spark, folder, n) for n in ("movies", "credits", "genre_aliases", "feed"))
    middle = feed.approxQuantile("row_ord", [0.3, 0.6], 0)

    def arrive(low, high):
        rows = feed.where((F.col("row_ord") > low) & (F.col("row_ord") <= high))
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        logs.stream_feed_merge(spark, movies, credits, aliases, f"{scratch_dir}/feed", out, 1)
        return _rows(logs.read_streamed_catalog(spark, movies, credits, out))

    arrive(-1, middle[0])
    before = arrive(middle[0], middle[1])
    # A compaction that stopped midway leaves files that nobody reads.
    movies.limit(1).write.parquet(f"{out}/compacted/1/attempt-stopped/movies")
    logs.compact_streamed_catalog(spark, movies, credits, out)
    assert storage.is_complete(spark, f"{out}/compacted/1")
    assert _rows(logs.read_streamed_catalog(spark, movies, credits, out)) == before
    logs.compact_streamed_catalog(spark, movies, credits, out)
    assert storage.folder_names(spark, f"{out}/compacted") == ["1"]
    after = arrive(middle[1], 1 << 40)
    assert len(after[0]) > len(before[0]) and set(before[0]) < set(after[0])
    logs.compact_streamed_catalog(spark, movies, credits, out)
    assert _rows(logs.read_streamed_catalog(spark, movies, credits, out)) == after

    whole = f"{scratch_dir}/at_once"
    logs.stream_feed_merge(spark, movies, credits, aliases, f"{folder}/feed.parque[t]", whole)
    assert _rows(logs.read_streamed_catalog(spark, movies, credits, whole)) == after
