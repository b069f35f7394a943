"""Groups of documents whose word shingles overlap almost completely.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join runs in four steps, none of which compares all pairs:

1. Documents with the same set fall into one class, so copies cost one row.
2. Each set is dealt into parts by shingle hash, with more parts than two
   linked sets can differ in.  Linked sets therefore agree on a part, and sets
   that agree on one form a neighbourhood.
3. Within a neighbourhood a DivideSkip search answers the T-occurrence
   problem: every set queries the inverted lists of the others, merges its
   short lists, probes its long lists by binary search, and keeps the sets
   found on at least as many lists as the required overlap.
4. The links found are followed to connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.stored import stored
from reelhouse.llm.words import UNSPACED, mix, pack_low_bytes, shingles, slices, split_words, unpack_low_bytes

#: Sets that one search task holds, at most twice.
BLOCK_SETS = 2048
#: Parts that one task of the neighbourhood search sorts at a time.
BUCKET_PARTS = 1 << 20
#: Most bits of the broadcast that marks sets with neighbours.
MARK_BITS = 1 << 29
#: Weight of a list's length in the choice between merging and probing it.
LONG_LIST_WEIGHT = 0.4
_LIMIT = 1 << 31
#: Leading bits of a set's key that stand for it in the search for neighbourhoods.
NODE_BITS = 40


def size_classes(percent: int) -> np.ndarray:
    """Smallest set size of each class; linked sets lie in the same or in neighbouring classes."""
    sizes = [1]
    while sizes[-1] < _LIMIT:
        sizes.append(sizes[-1] * 100 // percent + 1)
    return np.array(sizes)


def part_counts(percent: int) -> np.ndarray:
    """Parts per set in each size class.

    Linked sets of a class differ in at most ``d`` shingles, so of ``d + 1``
    parts one is untouched.  Small sets get more parts, so that the chance that
    every untouched part is empty stays below 1e-12; a class whose sets link
    only when equal needs no parts.
    """
    sizes = size_classes(percent)
    differ = (sizes[1:] - 1) * (100 - percent) // percent
    common = np.maximum(1, -(-sizes[:-1] * percent // 100))
    with np.errstate(over="ignore"):
        wide = np.minimum(np.ceil(differ * 10.0 ** (12 / common)), 1 << 20).astype(np.int64)
    return np.where(differ > 0, np.maximum(differ + 1, wide), 0)


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key per non-empty set (0 for empty ones)."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(1)), dtype=np.uint64)])
    keys = mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64))
    return np.where(np.diff(offsets) > 0, keys, np.uint64(0)).view(np.int64)


def _describe(n: int, percent: int):
    """Rows (doc_id, n_shingles, set_key, n_parts); a set has at most ``n_parts`` filled parts."""
    sizes, counts = size_classes(percent), np.append(part_counts(percent), 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            hashes, offsets = shingles(split_words(rows.column("text"), UNSPACED), n)
            length = np.diff(offsets)
            own = np.searchsorted(sizes, length, "right") - 1
            parts = sum(np.minimum(length, counts[np.maximum(level, -1)]) for level in (own, own - 1))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(length), pa.array(_set_keys(hashes, offsets)), pa.array(parts)],
                names=["doc_id", "n_shingles", "set_key", "n_parts"],
            )

    return run


def _parts(n: int, percent: int, bucket_bits: int):
    """Rows (bucket, parts, nodes): part labels of a slice and the set that has each, five bytes apiece."""
    sizes, counts = size_classes(percent), part_counts(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            hashes, offsets = shingles(split_words(rows.column("text"), UNSPACED), n)
            keys, length = _set_keys(hashes, offsets), np.diff(offsets)
            _, once = np.unique(keys, return_index=True)
            fresh = np.zeros(len(keys), bool)
            fresh[once] = True
            own = np.searchsorted(sizes, length, "right") - 1
            owner = np.repeat(np.arange(len(keys)), length)
            found, holders = [], []
            for level in (own, own - 1):
                parts = np.where(fresh & (length > 0) & (level >= 0), counts[np.maximum(level, 0)], 0)
                start = np.cumsum(parts) - parts
                used = parts[owner] > 0
                doc, value = owner[used], mix(hashes[used] + np.uint64(7))
                place = start[doc] + ((value >> np.uint64(32)) * parts[doc].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
                total = np.zeros(int(parts.sum()), np.uint64)
                np.add.at(total, place, mix(value))
                holder = np.repeat(np.arange(len(keys)), parts)
                filled = total != 0
                index = (np.arange(len(total)) - start[holder]).astype(np.uint64)
                label = mix(total + mix(index * np.uint64(1 << 12) + level[holder].astype(np.uint64)))
                found.append(label[filled])
                holders.append(holder[filled])
            part, holder = np.concatenate(found), np.concatenate(holders)
            order = np.argsort(part, kind="stable")
            part, holder = part[order], keys[holder[order]]
            # Sets of this slice that agree are chained by labels of their own; only the chain's first has the part's.
            again = np.concatenate([[False], part[1:] == part[:-1]]) if len(part) else np.zeros(0, bool)
            chain = mix(part + holder.view(np.uint64))
            label = np.concatenate([np.where(again, chain, part), chain[again]])
            node = np.concatenate([holder, np.roll(holder, 1)[again]]).view(np.uint64) >> np.uint64(64 - NODE_BITS)
            order = np.argsort(label)
            label, node = label[order] >> np.uint64(64 - bucket_bits - 40), node[order]
            edges = np.searchsorted(label >> np.uint64(40), np.arange((1 << bucket_bits) + 1, dtype=np.uint64))
            labels, nodes = pack_low_bytes(label), pack_low_bytes(node)
            filled = np.flatnonzero(np.diff(edges))
            columns = [pa.array([x[edges[b] : edges[b + 1]].tobytes() for b in filled], pa.binary()) for x in (labels, nodes)]
            yield pa.RecordBatch.from_arrays([pa.array(filled), *columns], names=["bucket", "parts", "nodes"])

    return run


def _agreeing(table: pa.Table) -> pa.Table:
    """Pairs that connect all sets of a bucket with the same part."""
    part, node = (unpack_low_bytes(b"".join(table.column(name).to_pylist())) for name in ("parts", "nodes"))
    order = np.lexsort((node, part))
    part, node = part[order], node[order]
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    head = np.repeat(node[first], np.diff(np.append(first, len(part))))
    pairs = np.unique(np.stack([node, head], 1)[node != head], axis=0).astype(np.int64)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _marks(wanted: DataFrame) -> np.ndarray:
    """Bits that are set for every ``set_key`` of ``wanted`` and for few others.

    Beyond MARK_BITS more of the others pass, which costs time but no result.
    """
    size = min(MARK_BITS, max(1 << 15, 1 << math.ceil(math.log2(8 * wanted.count() + 1))))
    place = F.col("set_key").bitwiseAND(F.lit(size - 1).cast("bigint")) + 1
    rows = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    marks = np.zeros((size >> 15, 1 << 12), np.uint8)
    for row in rows.collect():
        marks[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return marks.ravel()


def _shingle_sets(n: int, marks):
    """Rows (set_key, shingles) of the marked sets, each once a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = marks.value
        for rows in slices(batches):
            hashes, offsets = shingles(split_words(rows.column("text"), UNSPACED), n)
            keys = _set_keys(hashes, offsets)
            place = keys & (8 * len(bits) - 1)
            marked = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
            kept = marked[np.unique(keys[marked], return_index=True)[1]]
            sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(keys), sets], names=["set_key", "shingles"]).take(pa.array(kept))

    return run


def divide_skip_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` (arrays of distinct integers) that join all linked sets into trees.

    A set already joined to the one that asks is not tested again, so a group
    of n near copies costs about n tests rather than n squared.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    length = np.array([len(sets[i]) for i in order])
    if not len(length) or not length[-1]:
        return []
    total = len(order)
    _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    owner = np.repeat(np.arange(total), length)
    postings = np.sort(codes.astype(np.int64) * total + owner)
    lists = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    first = np.concatenate([[0], np.cumsum(length)])
    holders = postings % total
    group = np.arange(total)
    links = []
    for asks in range(1, total):
        size = int(length[asks])
        need = -(-size * percent // 100)
        terms = codes[first[asks] : first[asks + 1]]
        spread = lists[terms + 1] - lists[terms]
        ranked = np.argsort(spread, kind="stable")
        terms, spread = terms[ranked], spread[ranked]
        # The longest lists are set aside, more of them the shorter they are; an
        # answer is then on at least need - aside of the short lists.
        aside = min(need - 1, int(need / (1 + LONG_LIST_WEIGHT * np.log2(spread[-1]))))
        short, long = terms[: size - aside], terms[size - aside :]
        spans = [holders[lists[t] : lists[t + 1]] for t in short[spread[: size - aside] > 1]]
        if not spans:
            continue
        counts = np.bincount(np.concatenate(spans), minlength=total)[:asks]
        required = -(-percent * (size + length[:asks]) // (100 + percent))
        found = np.flatnonzero((counts > 0) & (counts >= required - aside) & (length[:asks] >= need))
        found = found[group[found] != group[asks]]
        found = found[np.argsort(-counts[found], kind="stable")]
        while len(found):
            other, found = int(found[0]), found[1:]
            probe = long * total + other
            at = np.minimum(np.searchsorted(postings, probe), len(postings) - 1)
            common = int(counts[other]) + int((postings[at] == probe).sum())
            if common >= required[other]:
                links.append((order[asks], order[other]))
                group[group == group[asks]] = group[other]
                found = found[group[found] != group[asks]]
    return links


def _search(percent: int):
    def run(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_numpy()
        sets = [np.asarray(x) for x in table.column("shingles").combine_chunks().to_numpy(zero_copy_only=False)]
        links = np.array(divide_skip_links(sets, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[links[:, 0]], "b": keys[links[:, 1]]})

    return run


def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that can be reached over links of
    at least ``percent`` per cent similarity.  Words end at ASCII white space
    and A-Z count as a-z.  A text of fewer than ``shingle_words`` words has one
    shingle; null, empty and blank texts have none and stay alone.  Repeated
    rows are copies of each other.  A missing doc_id never names a group.
    """
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    sets = stored(
        docs.mapInArrow(_describe(shingle_words, percent), f"doc_id {kind}, n_shingles bigint, set_key bigint, n_parts bigint"),
        "shingle_sets",
    )
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))

    n_parts = sets.agg(F.sum("n_parts")).first()[0] or 0
    bucket_bits = min(24, max(4, math.ceil(math.log2(max(1, n_parts / BUCKET_PARTS)))))
    parts = docs.select("text").mapInArrow(_parts(shingle_words, percent, bucket_bits), "bucket bigint, parts binary, nodes binary")
    hoods = connected_components(parts.groupBy("bucket").applyInArrow(_agreeing, "a bigint, b bigint"))

    # The shingles of each set that has neighbours; the marks keep other texts from being shuffled.
    near = firsts.join(hoods, F.shiftrightunsigned("set_key", 64 - NODE_BITS) == F.col("node"))
    wanted = stored(near.select("set_key", "component"), "neighbourhoods")
    blocks = wanted.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_sets)).alias("blocks"))
    marks = docs.sparkSession.sparkContext.broadcast(_marks(wanted))
    members = (
        docs.select("text")
        .mapInArrow(_shingle_sets(shingle_words, marks), "set_key bigint, shingles array<bigint>")
        .dropDuplicates(["set_key"])
        .join(wanted.join(blocks, "component"), "set_key")
    )
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    tasks = (
        members.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_key", "shingles")
    )
    links = tasks.groupBy("component", "low", "high").applyInArrow(_search(percent), "a bigint, b bigint")
    linked = connected_components(links).withColumnRenamed("node", "set_key")

    named = firsts.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_set = named.join(names, "component").select("set_key", "component_id")
    return sets.join(by_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
