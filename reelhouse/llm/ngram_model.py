"""Log10 probabilities of texts under an n-gram model held in a Bloom filter.

The filter stores logarithmically quantised counts: an n-gram whose count
reaches ``2 ** (q - 1)`` is entered once for each level 1 to q.  Workers
get the filter by broadcast and read a count back by probing level after level
until one is missing.  Smoothing mixes the word pair's estimate with the word's
own add-one probability.

Every n-gram of the training texts is entered, and the filter grows with them.
It is broadcast in segments of bounded size.  A task reads some texts, looks their
n-grams up in one segment after another and then scores them, so that it holds
one segment at a time and the texts are read once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import UNSPACED, mix, pack_low_bytes, slices, split_words, unpack_low_bytes, word_hashes

#: Filter bits per training token, for a word and a pair; an n-gram has no more entries than occurrences.
TOKEN_BITS = 16
#: Bytes of the filter that are broadcast at a time and that a task holds.
SEGMENT_BYTES = 64 << 20
#: Slices of texts whose n-grams a task holds while it goes through the segments.
HELD_SLICES = 4
PROBES = 3
#: Words of at least this share are looked up exactly; there are at most a million.
FREQUENT_SHARE = 1e-6
PAIR_WEIGHT = 0.2
_BUCKET_KEYS = 1 << 21
_KEY_BITS = 40
START, END = np.uint64(0x51A27), np.uint64(0xE4D)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _token_stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with START before and END after each, and each text's offset."""
    words = split_words(texts, UNSPACED)
    tokens = np.empty(len(words.starts) + 2 * len(texts), np.uint64)
    first = words.first + 2 * np.arange(len(texts) + 1)
    edge = np.zeros(len(tokens), bool)
    edge[first[:-1]] = edge[first[1:] - 1] = True
    tokens[first[:-1]], tokens[first[1:] - 1] = START, END
    tokens[~edge] = word_hashes(words)
    return tokens, first


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + word)


def _tally(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with their summed counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    ends = np.append(at[1:], len(keys))
    if counts is None:
        return keys[at], ends - at
    return keys[at], np.add.reduceat(counts, at) if len(at) else np.zeros(0, np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    for part in slices(batches):
        tokens, _ = _token_stream(part.column("text"))
        new, n = _tally(tokens[tokens != START])
        keys, counts = _tally(np.concatenate([keys, new]), np.concatenate([counts, n]))
        if len(keys) > _BUCKET_KEYS:
            yield rows()
            keys, counts = keys[:0], counts[:0]
    yield rows()


def _count_ngrams(bucket_bits: int):
    """Rows (bucket, keys, counts) of words and word pairs; keys are packed five bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, _ = _token_stream(part.column("text"))
            pairs = _pairs(tokens[:-1], tokens[1:])[tokens[:-1] != END]
            found = np.concatenate([mix(tokens), pairs]) >> np.uint64(64 - bucket_bits - _KEY_BITS)
            keys, counts = _tally(found)
            bucket = (keys >> np.uint64(_KEY_BITS)).astype(np.int64)
            edges = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1))
            packed = pack_low_bytes(keys)
            filled = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(filled),
                    pa.array([packed[edges[b] : edges[b + 1]].tobytes() for b in filled], pa.binary()),
                    pa.array([counts[edges[b] : edges[b + 1]].astype(np.int32).tobytes() for b in filled], pa.binary()),
                ],
                names=["bucket", "keys", "counts"],
            )

    return run


def _bit_places(keys: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Places of an entry in its bucket's segment of ``bits`` bits, one array per probe."""
    seed = mix(keys ^ mix(np.array([level], np.uint64)))
    for k in range(PROBES):
        yield ((mix(seed + np.uint64(k)) >> np.uint64(32)) * np.uint64(bits) >> np.uint64(32)).astype(np.int64)


def _filter_bucket(bits: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        keys = unpack_low_bytes(b"".join(table.column("keys").to_pylist()))
        counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32).astype(np.int64)
        keys, counts = _tally(keys, counts)
        segment, level, floor = np.zeros(bits, bool), 1, 1
        while len(keys := keys[counts >= floor]):
            counts = counts[counts >= floor]
            for places in _bit_places(keys, level, bits):
                segment[places] = True
            level, floor = level + 1, floor * 2
        return pa.table({"bucket": [key[0].as_py()], "bits": [np.packbits(segment).tobytes()]})

    return run


@dataclass
class Segment:
    """Filter bits of consecutive buckets, ``size`` bits each."""

    bits: np.ndarray
    first_bucket: int
    size: int

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Quantised count level of each n-gram key of these buckets, 0 if it was never seen."""
        bucket = (keys >> np.uint64(_KEY_BITS)).astype(np.int64) - self.first_bucket
        keys = keys & np.uint64((1 << _KEY_BITS) - 1)
        found, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        level = 1
        while len(left):
            held = np.ones(len(left), bool)
            for places in _bit_places(keys[left], level, self.size):
                at = bucket[left] * self.size + places
                held &= (self.bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            left = left[held]
            found[left] = level
            level += 1
        return found


@dataclass
class Totals:
    """What every pass knows: how buckets are dealt, exact counts of frequent words, and corpus totals."""

    bucket_bits: int
    segment_buckets: int
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int

    def exact(self, words: np.ndarray) -> np.ndarray:
        """Training count of frequent words, -1 for others."""
        if not len(self.frequent):
            return np.full(len(words), -1, np.int64)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, self.frequent_counts[at], -1)


class Lookup:
    """A slice of texts and the count levels of its n-grams, two a token: the word and the pair that it ends."""

    def __init__(self, part: pa.RecordBatch, totals: Totals) -> None:
        self.part = part
        self.tokens, self.first = _token_stream(part.column("text"))
        self.exact = totals.exact(self.tokens)
        grams, wanted = np.zeros((len(self.tokens), 2), np.uint64), np.zeros((len(self.tokens), 2), bool)
        grams[:, 0], grams[1:, 1] = mix(self.tokens), _pairs(self.tokens[:-1], self.tokens[1:])
        wanted[:, 0], wanted[:, 1] = (self.exact < 0) & (self.tokens != START), self.tokens != START
        self.at = np.flatnonzero(wanted)
        self.keys = grams.ravel()[self.at] >> np.uint64(64 - totals.bucket_bits - _KEY_BITS)
        self.levels = np.zeros(2 * len(self.tokens), np.uint8)

    def search(self, segment: Segment, buckets: int) -> None:
        """Fill in the levels of the n-grams that lie in the ``buckets`` buckets of ``segment``."""
        bucket = (self.keys >> np.uint64(_KEY_BITS)).astype(np.int64) - segment.first_bucket
        here = (bucket >= 0) & (bucket < buckets)
        self.levels[self.at[here]] = segment.levels(self.keys[here])


def _forget(segment) -> None:
    """Free a broadcast's value in this worker; its next use reads the worker's local copy again."""
    if hasattr(segment, "_path"):
        vars(segment).pop("_value", None)


def _score(model, segments: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Totals = model.value
        rng = np.random.default_rng()
        parts = slices(batches)
        while group := [Lookup(part, held) for part in islice(parts, HELD_SLICES)]:
            for segment in segments:
                for lookup in group:
                    lookup.search(segment.value, held.segment_buckets)
                _forget(segment)
            while group:
                yield scores(group.pop(0), held, rng)

    def scores(lookup: Lookup, held: Totals, rng: np.random.Generator) -> pa.RecordBatch:
        part, tokens, first, exact = lookup.part, lookup.tokens, lookup.first, lookup.exact
        known = exact >= 0
        rare = ~known & (tokens != START)
        levels = lookup.levels.astype(np.int64)
        level, pair = levels[0::2], levels[1::2]
        low = np.where(known, exact, np.where(level > 0, 1 << np.maximum(level - 1, 0), 0))
        high = np.where(known, exact, 1 << level)
        high[tokens == START] = max(1, held.exact(np.array([END]))[0])
        total = held.tokens + held.distinct + 1
        single = (low + 1) / total
        share = np.zeros(len(tokens))
        share[1:] = np.minimum(1.0, np.where(pair > 0, 1 << np.maximum(pair - 1, 0), 0)[1:] / high[:-1])
        logs = np.log10(PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * single)
        logs[tokens == START] = 0
        base = np.where(known, np.log10(np.maximum(exact, 0) + 1.0), 0.0)
        count = np.diff(first) - 1
        rare_counts = np.add.reduceat(rare.astype(np.int64), first[:-1])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(rng.integers(-(1 << 63), 1 << 63, len(count), dtype=np.int64)),
                part.column("doc_id"),
                part.column("held_out"),
                pa.array(count),
                pa.array(count - rare_counts),
                pa.array(np.add.reduceat(base, first[:-1]) - count * math.log10(total)),
                pa.array(np.add.reduceat(logs, first[:-1])),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(rare_counts)]).astype(np.int32)), pa.array(tokens[rare].view(np.int64))
                ),
            ],
            names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
        )

    return run


def score_texts(docs: DataFrame, held_out: str = "held_out", segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, and a boolean column that marks held-out rows).

    Rows whose flag is not true train the model.  Returns doc_id, held_out,
    n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram log10 probability, from exact
    counts of every word) and score (the filter model's).  Words end at ASCII
    white space; A-Z count as a-z.  Null and empty texts have only their end.
    Repeated rows are scored each, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    train = docs.where("not held_out").select("text")
    counts = stored(
        train.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts"
    )
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("n") >= tokens * FREQUENT_SHARE).toPandas()
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)

    # Buckets follow the corpus, so that none holds more keys than a task can sort.
    bucket_bits = min(20, max(4, math.ceil(math.log2(max(1, 2 * tokens / _BUCKET_KEYS)))))
    size = 8 * math.ceil(max(1 << 16, TOKEN_BITS * tokens) / (8 << bucket_bits))
    buckets = stored(
        train.mapInArrow(_count_ngrams(bucket_bits), "bucket bigint, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(_filter_bucket(size), "bucket bigint, bits binary"),
        "filter_buckets",
    )
    each = min(1 << bucket_bits, max(1, 8 * segment_bytes // size))
    model = spark.sparkContext.broadcast(
        Totals(bucket_bits, each, words[order], frequent["n"].to_numpy(np.int64)[order], tokens, distinct)
    )

    def segment(number: int):
        bits = np.zeros(each * size // 8, np.uint8)
        for row in buckets.where(F.col("bucket").between(number * each, (number + 1) * each - 1)).toLocalIterator():
            at = (row.bucket - number * each) * size // 8
            bits[at : at + size // 8] = np.frombuffer(row.bits, np.uint8)
        return spark.sparkContext.broadcast(Segment(bits, number * each, size))

    score = _score(model, [segment(number) for number in range(math.ceil((1 << bucket_bits) / each))])
    kind = dict(docs.dtypes)["doc_id"]
    scored = stored(
        docs.mapInArrow(
            score,
            f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
            "base_score double, score double, rare array<bigint>",
        ),
        "text_scores",
    )
    # Rare words hold a bounded share of all tokens each, so this join has no hot key.
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("logs", F.lit(0.0))).alias("base_score"),
        "score",
    )
