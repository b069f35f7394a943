"""Phrases whose words stand together more often than chance, by the stripes pattern.

Each word keys a stripe: a counter of the words that follow it, two at a time.
Tasks count the stripes of their own texts, and adding up equal entries merges
them.  The merged stripes hold everything at once: an entry is the count of a
phrase of three words, the sum of a prefix's entries is that prefix's total, and
its largest entry is the count of its most frequent extension.

The stripe of a common word is dealt out by its second words.  What is then left
together is one word pair, with an entry for each distinct word after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import Words, mix, slices, split_words, text_bytes, word_hashes

#: Bytes that end a piece of text; no phrase spans them.
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_BREAK | np.isin(np.arange(256), [0x20, 0x09]))
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Entries that a task adds up before it passes them on, and rows that it passes on at a time.
_HELD = 1 << 21
_ROWS = 1 << 14
#: Candidates of a language are first ranked in this many groups.
_GROUPS = 64


def _words(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, their keys (equal for equal words of one language) and where a phrase ends."""
    words = split_words(part.column("text"), _WORD)
    languages = part.column("lang").dictionary_encode()
    names = languages.dictionary.fill_null("")
    bounds = text_bytes(names)
    salt = word_hashes(Words(bounds[0], bounds[1][:-1], bounds[1][1:], np.arange(len(names) + 1)))
    owner = np.repeat(np.arange(len(part)), words.counts)
    # A plain XOR would give "de" in English the key of "en" in German, and "en" in English none.
    keys = mix(mix(word_hashes(words) + _STEP) ^ salt[languages.indices.to_numpy()][owner]) if len(owner) else np.zeros(0, np.uint64)
    breaks = np.concatenate([[0], np.cumsum(_BREAK[words.data])])
    last = np.ones(len(keys), bool)
    last[:-1] = (breaks[words.ends[:-1]] != breaks[words.starts[1:]]) | (owner[1:] != owner[:-1])
    return words, keys, last


def _entries(part: pa.RecordBatch) -> np.ndarray:
    """Each word that another one follows, with that word and the next one, 0 if there is none."""
    _, keys, last = _words(part)
    at = np.flatnonzero(~last)
    next_ = np.zeros(len(at), np.uint64)
    more = ~last[at + 1]
    next_[more] = keys[at[more] + 2]
    return np.stack([keys[at], keys[at + 1], next_])


def _stripes_of(entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``entries`` as stripes with equal entries added up.

    They are sorted by a hash that starts with bits of the first word.  Where two
    hashes agree by chance an entry may appear twice, which merging puts right.
    """
    part = entries[1] >> np.uint64(60)
    low = mix(entries[1] ^ mix(entries[2])) >> np.uint64(32)
    order = np.argsort((entries[0] & np.uint64(0xFFFFFFF000000000)) | part << np.uint64(32) | low)
    entries, part = entries[:, order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (entries[:, 1:] != entries[:, :-1]).any(axis=0)
    at = np.flatnonzero(new)
    counts, (first, second, next_), part = np.diff(np.append(at, len(order))), entries[:, at], part[at]
    new = np.ones(len(at), bool)
    new[1:] = (first[1:] != first[:-1]) | (part[1:] != part[:-1])
    starts = np.flatnonzero(new)
    bounds = pa.array(np.append(starts, len(at)).astype(np.int32))
    lists = (pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (second.view(np.int64), next_.view(np.int64), counts.astype(np.int32)))
    stripes = pa.RecordBatch.from_arrays(
        [pa.array(first[starts].view(np.int64)), pa.array(part[starts].astype(np.int32)), *lists], names=["first", "part", "second", "next", "n"]
    )
    for row in range(0, len(stripes), _ROWS):
        yield stripes.slice(row, _ROWS)


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    for part in slices(batches):
        held.append(_entries(part))
        if sum(e.shape[1] for e in held) > _HELD:
            yield from _stripes_of(np.concatenate(held, axis=1))
            held = []
    if held:
        yield from _stripes_of(np.concatenate(held, axis=1))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of some texts with their key, language, wording and count."""
    for part in slices(batches):
        words, keys, _ = _words(part)
        _, at, counts = np.unique(keys, return_index=True, return_counts=True)
        owner = np.searchsorted(words.first, at, side="right") - 1
        raw = words.data.tobytes()
        wordings = [raw[a:b].decode() for a, b in zip(words.starts[at], words.ends[at], strict=True)]
        columns = [pa.array(keys[at].view(np.int64)), part.column("lang").take(pa.array(owner)), pa.array(wordings, pa.string()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["key", "lang", "word", "n"])


def _merged(stripes: DataFrame, least_count: int) -> DataFrame:
    """(first, second, next, n) of each frequent phrase; next is 0 for a pair."""
    key = ["first", "part", "second", "next"]
    entries = stripes.repartition("first", "part").select("first", "part", F.inline(F.arrays_zip("second", "next", "n")))
    triples = entries.groupBy(*key).agg(F.sum("n").alias("n"))
    # Every entry counts towards its pair as well.
    counts_for = F.when((F.col("next") != 0) & (F.col("n") >= least_count), F.array("next", F.lit(0))).otherwise(F.array(F.lit(0).cast("bigint")))
    phrases = triples.select("first", "part", "second", F.explode(counts_for).alias("next"), "n").groupBy(*key).agg(F.sum("n").alias("n"))
    return phrases.where(F.col("n") >= least_count).drop("part")


def collocations(docs: DataFrame, least_count: int = 10, first: int = 2000, subsumed_percent: int = 50) -> DataFrame:
    """The ``first`` phrases of two or three words of each language of ``docs`` (text, lang).

    A phrase counts wherever its words follow each other without punctuation
    or a line break between them, and needs ``least_count`` such places.  Its
    score, in millionths, is its count squared over the product of the counts
    of its two parts, for the cut that gives the lowest score (a tie goes to
    the earlier cut).  A phrase goes when a longer frequent one holds it in
    ``subsumed_percent`` of its places or more.  Returns lang, rank, phrase, a
    (its count), l and r (its parts' counts), n (all words of the language)
    and score.  A null lang is ``und``; null and empty texts have no words;
    repeated rows count each; other columns are ignored.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    stripes = texts.mapInArrow(_stripes, "first bigint, part int, second array<bigint>, next array<bigint>, n array<int>")
    phrases = stored(_merged(stripes, least_count), "phrases")
    words = texts.mapInArrow(_vocabulary, "key bigint, lang string, word string, n bigint")
    words = stored(words.groupBy("key", "lang", "word").agg(F.sum("n").alias("n")), "vocabulary")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    # Parts of a phrase are words (second is 0) and pairs, looked up in one table.
    none = F.lit(0).cast("bigint")
    parts = words.where(F.col("n") >= least_count).select(F.struct(F.col("key").alias("first"), none.alias("second")).alias("part"), "n").union(
        phrases.where("next = 0").select(F.struct("first", "second"), "n")
    )
    left, right = (parts.select(F.col("part").alias(side), F.col("n").alias(count)) for side, count in (("left", "l"), ("right", "r")))

    def part(first: str, second: str | None = None) -> Column:
        return F.struct(F.col(first).alias("first"), (F.col(second) if second else none).alias("second"))

    def cut(k: int, left: Column, right: Column) -> Column:
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    key = ["first", "second", "next"]
    is_pair = F.col("next") == 0
    cuts = F.when(is_pair, F.array(cut(1, part("first"), part("second")))).otherwise(
        F.array(cut(1, part("first"), part("second", "next")), cut(2, part("first", "second"), part("next")))
    )
    # In decimals, since the products may pass 64 bits.
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = (
        phrases.withColumnRenamed("n", "a").select(*key, "a", F.explode(cuts).alias("cut")).select(*key, "a", "cut.*")
        .join(left, "left").join(right, "right")
        .groupBy(*key, "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    )
    inner = F.array(part("first", "second"), part("second", "next"))
    longer = phrases.where(~is_pair).select(F.explode(inner).alias("inner"), "n").groupBy("inner").agg(F.max("n").alias("longer"))
    kept = (
        scored.withColumn("inner", F.when(is_pair, part("first", "second"))).join(longer, "inner", "left")
        .where(F.coalesce(100 * F.col("longer") < subsumed_percent * F.col("a"), F.lit(True)))
        .select(*key, "a", "best.*")
    )

    # Wordings are needed for the phrases near the top only; ties all come along.
    top = kept.join(words.select(F.col("key").alias("first"), "lang", F.col("word").alias("word1")), "first")
    top = top.withColumn("group", F.pmod(F.xxhash64(*key), F.lit(_GROUPS)))
    for within in (["lang", "group"], ["lang"]):
        by_score = Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"))
        top = top.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= first)
    named = stored(top, "top_phrases")
    for number, name in ((2, "second"), (3, "next")):
        named = named.join(words.select(F.col("key").alias(name), F.col("word").alias(f"word{number}")), name, "left")
    phrase = F.concat_ws(" ", "word1", "word2", "word3").alias("phrase")
    ranked = named.select("lang", phrase, "a", "l", "r", "score").withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("bigint")
    )
    return ranked.where(F.col("rank") <= first).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
