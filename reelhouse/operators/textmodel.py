"""TF-IDF text model over the prepared catalog's tags.

The model is kept in long form: ``term_counts`` (item, term, count), a
``vocabulary`` of at most ``max_features`` terms with their idf, and unit
``tfidf_weights`` (item, term, weight).  The vocabulary is bounded by
``max_features`` by construction, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.text import terms

ITEM = ["row_ord", "credits_row_ord"]
MAX_FEATURES = 5000


def term_counts(prepared: DataFrame, stop_words: Iterable[str] = ()) -> DataFrame:
    """Count each term of each item's tags, after removing ``stop_words``.

    The tags are brought together by item before they are split, which is far
    less to shuffle than their terms and serves all later steps by item.
    """
    tags = prepared.select(*ITEM, "tags").repartition(*ITEM)
    exploded = tags.select(*ITEM, F.explode(terms(F.col("tags"))).alias("term"))
    stop = sorted(set(stop_words))
    if stop:
        exploded = exploded.where(~F.col("term").isin(stop))
    return exploded.groupBy(*ITEM, "term").agg(F.count(F.lit(1)).alias("count"))


def vocabulary(counts: DataFrame, n_items: int, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the highest total count, with df and idf.

    Ties at the cut go to the smaller term.  ``idf = ln((1 + N) / (1 + df)) + 1``
    with N the number of items, including items without any term.
    """
    per_term = counts.groupBy("term").agg(
        F.sum("count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("df")
    )
    kept = per_term.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    return kept.select(
        "term",
        "total",
        "df",
        (F.log((F.lit(1.0) + F.lit(float(n_items))) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
    )


def tfidf_weights(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Unit-length weight vectors: count x idf over vocabulary terms, L2-normalised per item."""
    raw = counts.join(F.broadcast(vocab.select("term", "idf")), "term", "inner").select(
        *ITEM, "term", (F.col("count") * F.col("idf")).alias("raw")
    )
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(*ITEM)))
    return raw.select(*ITEM, "term", (F.col("raw") / norm).alias("weight"))


def fit(prepared: DataFrame, stop_words: Iterable[str] = (), max_features: int = MAX_FEATURES):
    """Counts, vocabulary and weights for a prepared catalog, plus the item count N."""
    n_items = prepared.count()
    # Counts feed both the vocabulary and the weights: compute them once.
    counts = term_counts(prepared, stop_words).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = vocabulary(counts, n_items, max_features)
    return counts, vocab, tfidf_weights(counts, vocab), n_items
