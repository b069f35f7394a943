"""Benchmark passages found in documents through a positional inverted index.

Every window of consecutive benchmark words is a phrase.  Its words differ
widely in how often the documents use them, so the index stores the postings
(document, position) of the rarest words only.  Shifting a posting by its
word's place in the whole passage gives the passage's start.  Where no second rare
word agrees on about the same start, nothing can match.  The postings left are
shifted to the starts of phrases; those on which rare words agree are then held against the postings of all the other words, read
only from the documents concerned.  A phrase matches by proximity when a word
was put in or left out, so that others stand one position off their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.columns import alphanumeric_words
from reelhouse.llm.stored import stored

WINDOW_WORDS = 13
RAREST_WORDS = 2
#: Positions that words may stand off their place in a proximity match, and words that it may lack.
SLACK = 1


def phrases(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(phrase, item_id, terms, passage, first) for each distinct window of each item; shorter items are one window.

    ``passage`` names the item's text and ``first`` is where in it the window starts.
    """
    cut = items.select("item_id", alphanumeric_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("w") - window + 1))
    return (
        cut.select("item_id", "w", F.xxhash64("w").alias("passage"), F.explode(starts).alias("first"))
        .select("item_id", "passage", "first", F.slice("w", F.col("first"), F.lit(window)).alias("terms"))
        .groupBy(F.array_join("terms", " ").alias("phrase"), "item_id", "terms")
        .agg(F.min(F.struct("passage", "first")).alias("at"))
        .select("phrase", "item_id", "terms", "at.*")
    )


def _tokens(docs: DataFrame) -> DataFrame:
    return docs.select("key", F.posexplode(alphanumeric_words(F.col("text"))).alias("pos", "term"))


def phrase_matches(docs: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """(key, phrase, size, start, exact) of each place in ``docs`` (key, text) that holds a phrase.

    ``terms`` has a row (phrase, place, term, size, passage, at) for each word of
    each phrase; ``at`` is the word's place in a passage that holds the phrase.  With ``slack`` above 0, words may stand up to that many positions
    off their place and as many may be missing (a proximity match, not
    ``exact``); 0 finds exact phrases.  Phrases too short to be told by the
    words left must have all of them.
    """
    vocabulary = terms.select("term").distinct()
    frequency = _tokens(docs).join(vocabulary, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # A phrase with more words that no document uses than may be missing occurs nowhere.
    known = terms.join(frequency, "term", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarity = Window.partitionBy("phrase").orderBy("n", "place")
    missing = F.when(F.col("size") > 2 * (RAREST_WORDS + slack), slack).otherwise(0)
    unused = F.count_if(F.col("n") == 0).over(Window.partitionBy("phrase"))
    ranked = known.withColumn("rank", F.row_number().over(rarity)).withColumn("unused", unused).where(F.col("unused") <= missing)
    # Of this many rare words, RAREST_WORDS are left whichever are missing.
    rare = stored(ranked.where(F.col("rank") <= RAREST_WORDS + missing).select("phrase", "place", "term", "size", "passage", "at"), "rare_terms")

    postings = stored(_tokens(docs).join(rare.select("term").distinct(), "term"), "postings")
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack))).alias("shift") if slack else F.lit(0).alias("shift")
    # Neighbouring phrases share their rare words, so passages give far fewer rows than phrases.
    words = rare.groupBy("passage", "at", "term").agg(F.min("size").alias("least_size"))
    begin = F.col("pos") - F.col("at")
    around = Window.partitionBy("key", "passage").orderBy("begin").rangeBetween(-2 * slack, 2 * slack)
    hits = (
        postings.join(words, "term").select("key", "passage", "at", "pos", "least_size", begin.alias("begin"))
        .withColumn("agree", (F.min("at").over(around) != F.max("at").over(around)) | (F.col("least_size") == 1))
        .where("agree").select("key", "passage", "at", "pos")
    )
    agreed = (
        hits.join(rare, ["passage", "at"])
        .select("key", "phrase", "size", "place", "pos", shifts)
        .select("key", "phrase", "size", "place", (F.col("pos") - F.col("place") + F.col("shift")).alias("start"))
        .where("start >= 0")
        .groupBy("key", "phrase", "size", "start")
        .agg(F.count_distinct("place").alias("agree"))
        .where(F.col("agree") >= F.least(F.col("size"), F.lit(RAREST_WORDS)))
        .select("key", "phrase", "size", "start")
    )
    agreed = stored(agreed, "rare_term_matches")
    expected = (
        agreed.join(terms.select("phrase", "place", "term"), "phrase")
        .select("key", "phrase", "size", "start", "place", "term", shifts)
        .withColumn("pos", F.col("start") + F.col("place") + F.col("shift"))
    )
    concerned = docs.join(agreed.select("key").distinct(), "key", "left_semi")
    return (
        _tokens(concerned)
        .join(expected, ["key", "pos", "term"])
        .groupBy("key", "phrase", "size", "start")
        .agg(
            F.size(F.collect_set("place")).alias("agree"),
            # Places, not rows: a document that is listed twice holds each word once.
            F.size(F.collect_set(F.when(F.col("shift") == 0, F.col("place")))).alias("in_place"),
        )
        .where(F.col("agree") >= F.col("size") - missing)
        .select("key", "phrase", "size", "start", (F.col("in_place") == F.col("size")).alias("exact"))
    )


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, least_share: float = 0.05
) -> DataFrame:
    """Benchmark words found in each row of ``docs`` (doc_id, text), given ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any phrase found), n_items,
    items_sha256 (of the sorted ids, comma-joined), contaminated (hits make up at
    least ``least_share`` of the words) and n_near_items (items with a phrase
    found exactly or by proximity; the other columns count exact ones only).  Null, empty and blank texts
    have no words and are clean; rows that repeat each get their result.
    """
    key: Column = F.xxhash64(F.col("doc_id"), F.col("text"))
    docs = docs.select("doc_id", "text", key.alias("key"))
    found = stored(phrases(items, window), "phrases")
    terms = stored(
        found.groupBy("phrase", "terms").agg(F.min(F.struct("passage", "first")).alias("in"))
        .select("phrase", F.size("terms").alias("size"), "in.*", F.posexplode("terms").alias("place", "term"))
        .select("phrase", "place", "term", "size", "passage", (F.col("first") + F.col("place")).alias("at")),
        "phrase_terms",
    )
    texts = docs.select("key", "text")
    places = stored(phrase_matches(texts, terms, SLACK).distinct(), "phrase_matches")
    matches = places.where("exact")
    near = (
        places.select("key", "phrase").distinct()
        .join(found.select("phrase", "item_id"), "phrase")
        .groupBy("key")
        .agg(F.size(F.collect_set(F.col("item_id").cast("string"))).cast("bigint").alias("n_near_items"))
    )
    hits = (
        matches.select("key", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)).alias("pos"))
        .distinct()
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    # An item has one id, so a document's list is no longer than the benchmark.
    by_item = (
        matches.select("key", "phrase").distinct()
        .join(found.select("phrase", "item_id"), "phrase")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    )
    # The same text under the same id is one key: copies must not multiply each other.
    per_key = near.join(hits.join(by_item, "key"), "key", "left")
    counted = docs.select("doc_id", "key", F.size(alphanumeric_words(F.col("text"))).cast("bigint").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return counted.join(per_key, "key", "left").select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
        ((hit > 0) & (hit >= F.col("n_words") * F.lit(least_share))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).cast("bigint").alias("n_near_items"),
    )
