"""A stored index that answers whole logs of catalog searches.

The index lists, for every run of one to three characters, the items whose
search text holds it.  An item that contains a query contains each run of three
characters in it, so the query's rarest run gives the candidates, and only their
texts are read.  A query of up to three characters is a run itself: its list is
the answer.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.browse import by_popularity
from reelhouse.operators.catalog import prepare_catalog
from reelhouse.plans.refresh import Catalog
from reelhouse.sources import storage

GRAM = 3
ITEM = ["row_ord", "credits_row_ord"]
_ANSWER = ["row_ord", "credits_row_ord", "id", "title", "popularity"]


def catalog_fingerprint(cat: Catalog) -> int:
    """A number that changes whenever a row of either catalog table does, whatever the order of rows."""
    total = 0
    for df in (cat.movies, cat.credits):
        hashed = df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(F.sum("h").alias("h"), F.count(F.lit(1)).alias("n"))
        row = hashed.first()
        total = hash((total, int(row.h or 0), row.n))
    return total


def _runs(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters in ``text``."""
    starts = F.sequence(F.lit(1), F.length(text) - (size - 1))
    found = F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))
    return F.when(F.length(text) >= size, F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def build_search_index(spark: SparkSession, cat: Catalog, version_dir: str, inputs: Iterable[str] = ()) -> None:
    """Write the searchable items and the items of each run of characters, then mark the index complete."""
    storage.refuse_overlap(version_dir, inputs)
    prepared = prepare_catalog(cat.movies, cat.credits).select(*_ANSWER, "search_corpus")
    storage.write_version(spark, f"{version_dir}/items", {"items": prepared}, inputs)
    items = storage.read_version(spark, f"{version_dir}/items", "items")
    runs = F.flatten(F.array(*[_runs(F.col("search_corpus"), size) for size in range(1, GRAM + 1)]))
    postings = items.select(F.explode(runs).alias("run"), *ITEM, "popularity")
    tables = {
        "postings": postings.repartitionByRange("run", *ITEM).sortWithinPartitions("run"),
        "built_from": spark.createDataFrame([(catalog_fingerprint(cat),)], "fingerprint bigint"),
    }
    storage.write_version(spark, f"{version_dir}/runs", tables, inputs)
    postings = storage.read_version(spark, f"{version_dir}/runs", "postings")
    storage.write_version(spark, f"{version_dir}/sizes", {"sizes": postings.groupBy("run").agg(F.count(F.lit(1)).alias("n"))}, inputs)
    storage.mark_complete(spark, version_dir)


def answer_searches(spark: SparkSession, cat: Catalog, version_dir: str, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most popular items that contain each of ``queries`` (query) as plain text, in any case.

    Returns query, rank and the item; a query without matches has no rows, and a
    repeated, null or empty one no rows of its own.  Raises if the index was
    built from another state of the catalog.
    """
    if not storage.is_complete(spark, version_dir):
        raise ValueError(f"search index {version_dir} is not complete")
    built_from = storage.read_version(spark, f"{version_dir}/runs", "built_from").first().fingerprint
    if built_from != catalog_fingerprint(cat):
        raise ValueError(f"the catalog has changed since {version_dir} was built; build a new index")
    items = storage.read_version(spark, f"{version_dir}/items", "items")
    postings = storage.read_version(spark, f"{version_dir}/runs", "postings")
    sizes = storage.read_version(spark, f"{version_dir}/sizes", "sizes")

    asked = queries.select("query", F.lower("query").alias("needle")).where("needle != ''").distinct()
    parts = F.when(F.length("needle") <= GRAM, F.array("needle")).otherwise(_runs(F.col("needle"), GRAM))
    known = asked.select("query", "needle", F.explode(parts).alias("run")).join(sizes, "run", "left")
    # A run that no item holds rules the query out.
    rarest = known.groupBy("query", "needle").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "run")).alias("rarest"))
    chosen = rarest.where("rarest.n > 0").select("query", "needle", "rarest.run")
    candidates = postings.join(chosen, "run").drop("run")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(*by_popularity())
        return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)

    is_run = F.length("needle") <= GRAM
    short = best(candidates.where(is_run)).select("query", *ITEM)
    long = candidates.where(~is_run).join(items.select(*ITEM, "search_corpus"), ITEM).where(F.contains("search_corpus", "needle"))
    matches = short.union(best(long.select("query", *ITEM, "popularity")).select("query", *ITEM))
    return best(matches.join(items.select(*_ANSWER), ITEM)).select("query", "rank", *_ANSWER)
