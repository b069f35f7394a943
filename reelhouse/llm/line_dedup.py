"""Repeated lines removed across documents, near repeats included.

Lines are reduced to their lower-case words.  Equal ones fall into one class.
Two classes are near when editing a fifth of the longer one's words, or fewer,
turns one into the other.

An edit changes one word and at most three runs of three words, so near lines
share many runs; where a line is too short for that, they share pairs or words.
With all runs in one fixed order, rare ones first, near lines agree on one of
the first few.  Runs that stand in one place only come before all others, so
they are counted but never sent, and a line with enough of them has no near
line.  The lines left are joined on the rest of their first runs, which finds
every near line, and on blocks of their SimHashes, where very similar lines agree.
Candidates are verified by their edit distance, and of every connected group of
lines the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.components import connected_components
from reelhouse.llm.stored import stored
from reelhouse.llm.words import ALPHANUMERIC, mix, ngram_hashes, slices, split_words, text_bytes, word_hashes

LEAST_WORDS = 5
#: Words of a hundred that near lines have in common at least.
PERCENT = 80
#: Words in the runs that lines are joined on; shorter runs serve lines that may be near without sharing a longer one.
_RUN_LENGTHS = 3, 2, 1
#: Runs that stand in so many places are of the next level; rarer ones come first.
_LEVELS = 2, 4, 32
#: Hashes are counted by their upper 34 bits, of which the first ones name a shard.
_SHARD_BITS = 10
_REST_BITS = 24
#: Most slots of a table of levels, as a power of two; four slots take a byte.
_MOST_SLOT_BITS = 30
#: Hashes that a task sorts at a time.
_HELD_HASHES = 1 << 21
#: Pairs of lines whose words a task counts at a time.
_HELD_PAIRS = 1 << 10
#: Lines that share a join key are all held against each other if they are at most so many.
_MOST_COMPARED = 64
#: A SimHash has 128 bits and agrees on one of four blocks when at most three bits differ.
_BLOCKS = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Lines:
    """Lines of enough words: each one's text, number, words (``hashes`` from ``first`` on) and key."""

    owner: np.ndarray
    number: np.ndarray
    size: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    key: np.ndarray


def _split_lines(texts: pa.Array, least_words: int) -> Lines | None:
    words = split_words(texts, ALPHANUMERIC)
    if not len(words.starts):
        return None
    owner = np.repeat(np.arange(len(texts)), words.counts)
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    _, offsets = text_bytes(texts)
    line = breaks[words.starts] - breaks[offsets[owner]]
    first = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | (owner[1:] != owner[:-1])]))
    size = np.diff(np.append(first, len(line)))
    enough = size >= least_words
    if not enough.any():
        return None
    hashes = word_hashes(words)[np.repeat(enough, size)]
    size, at = size[enough], first[enough]
    first = np.cumsum(size) - size
    place = (np.arange(len(hashes)) - np.repeat(first, size)).astype(np.uint64)
    key = mix(np.add.reduceat(mix(hashes + mix(place + np.uint64(1))), first)).view(np.int64)
    return Lines(owner[at], line[at], size, first, hashes, key)


def _one_sign_a_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line, also with every word written as one character, so that edits count by the word.

    Different words may get the same character, so a distance between wordings
    is never above the true one.
    """
    for part in slices(batches):
        words = split_words(part.column("text"), ALPHANUMERIC)
        signs = (0x3400 + word_hashes(words) % np.uint64(0x6A00)).astype("<u2")
        wordings = [signs[a:b].tobytes().decode("utf-16-le") for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        columns = [part.column("line_key"), pa.array(wordings, pa.string()), part.column("text")]
        yield pa.RecordBatch.from_arrays(columns, names=["line_key", "wording", "text"])


def _own_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines with a character for each word that only this word has within its pair."""
    for batch in batches:
        sides = [split_words(batch.column(name), ALPHANUMERIC) for name in ("a_text", "b_text")]
        hashes = np.concatenate([word_hashes(side) for side in sides])
        row = np.concatenate([np.repeat(np.arange(len(batch)), side.counts) for side in sides])
        order = np.lexsort((hashes, row))
        new = np.ones(len(order), np.int64)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
        number = np.cumsum(new)
        first = number[np.searchsorted(row[order], np.arange(len(batch)))] if len(order) else number
        signs = np.zeros(len(order), np.uint32)
        signs[order] = number - first[row[order]] + 0x100
        signs[signs >= 0xD800] += 0x800
        parts = np.split(signs.astype("<u4"), [len(sides[0].starts)])
        wordings = [
            pa.array([signs[x:y].tobytes().decode("utf-32-le") for x, y in zip(side.first[:-1], side.first[1:], strict=True)], pa.string())
            for side, signs in zip(sides, parts, strict=True)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *wordings], names=["a", "b", "a_text", "b_text"])


def _alike(percent: int):
    """Pairs of lines, each word written as one character, without those whose words differ too much in any order."""

    def bags(wordings: pa.Array) -> np.ndarray:
        """How many words of each line fall on each of 256 bins; all signs take three bytes."""
        raw, offsets = text_bytes(wordings)
        signs = raw.reshape(-1, 3).astype(np.int64)
        line = np.repeat(np.arange(len(wordings)), np.diff(offsets) // 3)
        return np.bincount(line << 8 | (signs[:, 1] & 3) << 6 | signs[:, 2] & 63, minlength=len(wordings) << 8).reshape(-1, 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _HELD_PAIRS):
                part = batch.slice(start, _HELD_PAIRS)
                a, b = bags(part.column("a_text")), bags(part.column("b_text"))
                # An edit takes a word away, puts one in, or both.
                allowed = 2 * _allowed(np.maximum(a.sum(axis=1), b.sum(axis=1)), percent)
                yield part.filter(pa.array(np.abs(a - b).sum(axis=1) <= allowed))

    return run


def _lines(least_words: int):
    """One row per line of enough words: its text's key, its number, its class and its number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            if lines := _split_lines(part.column("text"), least_words):
                columns = [part.column("key").take(pa.array(lines.owner)), *map(pa.array, (lines.number, lines.key, lines.size))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "line", "line_key", "size"])

    return run


def _allowed(size, percent: int):
    """Edits that lines may differ in when the longer one has ``size`` words."""
    return size * (100 - percent) // 100


def _rank(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by ``keys``, the last one first, and each ordered item's place in its run of equal last keys."""
    order = np.lexsort(keys)
    last = keys[-1][order]
    start = np.flatnonzero(np.concatenate([[True], last[1:] != last[:-1]]))
    return order, np.arange(len(last)) - np.repeat(start, np.diff(np.append(start, len(last))))


@lru_cache(maxsize=None)
def _first_runs(size: int, percent: int) -> dict[int, int]:
    """For each length of runs on which a line of ``size`` words may meet a near one, how many of its first runs are enough.

    They are one more than the edits can change: ``length`` runs an edit, but
    one less where a word is put in, as happens at least once for each word
    that the other line has more.
    """
    enough: dict[int, int] = {}
    for longer in range(size, size * 100 // percent + 1):
        edits = _allowed(longer, percent)
        if longer - size <= edits:
            length = next(n for n in _RUN_LENGTHS if longer - n + 1 > n * edits)
            enough[length] = max(enough.get(length, 0), length * edits - (longer - size) + 1)
    return enough


def _runs(lines: Lines, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length of runs: the line and hash of each run, and how many first runs of each line are enough."""
    sizes, which = np.unique(lines.size, return_inverse=True)
    enough = [_first_runs(int(size), percent) for size in sizes]
    line = np.repeat(np.arange(len(lines.size)), lines.size)
    for length in _RUN_LENGTHS:
        first = np.array([runs.get(length, 0) for runs in enough])[which]
        if first.any():
            start = line[: max(0, len(line) - length + 1)]
            at = np.flatnonzero((start == line[length - 1 :]) & (first[start] > 0))
            yield line[at], mix(ngram_hashes(lines.hashes, length)[at] + np.uint64(length)), first


def _packed(hashes: np.ndarray) -> pa.RecordBatch:
    """The upper bits of ``hashes`` by shard, in order, with their counts up to 255, as planes of bytes that compress well."""
    names = np.sort(hashes >> np.uint64(64 - _SHARD_BITS - _REST_BITS)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    counts = np.diff(np.append(first, len(names)))
    names = names[first]
    bounds = np.searchsorted(names, np.arange((1 << _SHARD_BITS) + 1) << _REST_BITS)
    planes = names.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes[:, 3] = np.minimum(counts, 255)
    shards = [(i, planes[a:b].T.tobytes()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _ in shards], pa.int32()), pa.array([x for _, x in shards], pa.binary())], names=["shard", "packed"])


def _levels(rows: DataFrame, hashes_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], slots: int, least: tuple[int, ...]) -> np.ndarray:
    """A table with the level, 0 to 3, of every hash that ``hashes_of`` finds in ``rows``: how many counts of ``least`` it reaches.

    It has about ``slots`` slots.  Hashes that share one get the highest level among them, never a lower one than their own.
    """
    bits = min(max(slots.bit_length(), _SHARD_BITS + 2), _MOST_SLOT_BITS) - _SHARD_BITS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for hashes in hashes_of(batches):
            held.append(hashes)
            if sum(map(len, held)) > _HELD_HASHES:
                yield _packed(np.concatenate(held))
                held = []
        if sum(map(len, held)):
            yield _packed(np.concatenate(held))

    def count(shard: pa.Table) -> pa.Table:
        parts = [np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1) for packed in shard["packed"]]
        low, middle, high, counts = np.concatenate(parts, axis=1).astype(np.int64)
        counted = np.sort((low | middle << 8 | high << 16) << 8 | counts)
        names = counted >> 8
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        level = np.searchsorted(least, np.add.reduceat(counted & 255, first), side="right").astype(np.uint8)
        table = np.zeros(1 << bits, np.uint8)
        np.maximum.at(table, names[first] >> (_REST_BITS - bits), level)
        table = np.bitwise_or.reduce(table.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8), axis=1)
        return pa.table({"shard": shard["shard"][:1], "levels": pa.array([table.tobytes()], pa.binary())})

    found = rows.mapInArrow(pack, "shard int, packed binary").groupBy("shard").applyInArrow(count, "shard int, levels binary").toArrow()
    out = np.zeros((1 << _SHARD_BITS, 1 << (bits - 2)), np.uint8)
    for shard, levels in zip(found["shard"].to_pylist(), found["levels"], strict=True):
        out[shard] = np.frombuffer(levels.as_buffer(), np.uint8)
    return out.reshape(-1)


def _level(levels: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - 1 - len(levels).bit_length())
    return (levels[slot >> np.uint64(2)] >> ((slot & np.uint64(3)) << np.uint64(1)).astype(np.uint8)) & np.uint8(3)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column("hash").to_numpy().view(np.uint64)


def _may_be_among(rows: DataFrame) -> Callable[[str], Column]:
    """Tells of a column of hashes which may be a ``key.hash`` of ``rows``; it never leaves one out.

    Documents that are not among them need no shuffle to find that out.
    """
    table = rows.sparkSession.sparkContext.broadcast(_levels(rows.select("key.hash"), _hashes, 16 * rows.count(), (1,)))

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        return pa.array(_level(table.value, hashes.to_numpy(zero_copy_only=False).view(np.uint64)) > 0)

    return among


def _places(text: np.ndarray, line: np.ndarray) -> np.ndarray:
    """A hash of each line's place: its text's hash and its number there."""
    return mix(text.view(np.uint64) + (line.astype(np.uint64) + np.uint64(1)) * _STEP)


def _first_places(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield _places(*(batch.column(name).to_numpy() for name in ("hash", "line")))


def _distinct_lines(batches: Iterator[pa.RecordBatch], least_words: int, places: np.ndarray) -> Iterator[Lines]:
    """The lines that stand at one of ``places``, so that copies of a line are passed over; a few may come again."""
    for part in slices(batches):
        if lines := _split_lines(part.column("text"), least_words):
            own = _level(places, _places(part.column("hash").to_numpy()[lines.owner], lines.number)) > 0
            if own.any():
                size = lines.size[own]
                hashes = lines.hashes[np.repeat(own, lines.size)]
                yield Lines(lines.owner[own], lines.number[own], size, np.cumsum(size) - size, hashes, lines.key[own])


def _simhash_blocks(hashes: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The blocks of each line's SimHash, a row per block; a bit is what most of its words have there."""
    blocks = np.zeros((_BLOCKS, len(first)), np.uint64)
    for half, source in enumerate((hashes, mix(hashes + _STEP))):
        for bit in range(64):
            ones = np.add.reduceat(((source >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), first)
            blocks[2 * half + bit // 32] |= (2 * ones > size).astype(np.uint64) << np.uint64(bit % 32)
    return mix(blocks + (np.arange(_BLOCKS, dtype=np.uint64)[:, None] + np.uint64(1)) * _STEP)


def _join_keys(least_words: int, percent: int, places, known):
    """The join keys of each distinct line that may have a near one: its first runs that stand elsewhere too, and the blocks of its SimHash.

    ``high`` and ``low`` hold 128 bits, each the parity of how many of the
    line's words fall on it; an edit flips two of them at most.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in _distinct_lines(batches, least_words, places.value):
            owners, keys = [], []
            for line, hashes, enough in _runs(lines, percent):
                level = _level(known.value, hashes)
                left = enough - np.bincount(line[level == 0], minlength=len(enough))
                kept = np.flatnonzero((level > 0) & (left[line] > 0))
                line, hashes, level = line[kept], hashes[kept], level[kept]
                # A run's second occurrence in a line counts as another run.
                order, again = _rank(mix(hashes + line.astype(np.uint64) * _STEP))
                hashes[order] = mix(hashes[order] + again.astype(np.uint64))
                order, place = _rank(hashes, level, line)
                order = order[place < left[line[order]]]
                owners.append(line[order])
                keys.append(hashes[order])
            chosen, line = np.unique(np.concatenate(owners), return_inverse=True)
            if not len(chosen):
                continue
            size = lines.size[chosen]
            first = np.cumsum(size) - size
            hashes = lines.hashes[np.repeat(lines.first[chosen] - first, size) + np.arange(size.sum())]
            bit = np.uint64(1) << (hashes & np.uint64(63))
            upper = (hashes & np.uint64(64)) > 0
            high, low = (np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), first) for half in (upper, ~upper))
            join_key = np.concatenate([*keys, _simhash_blocks(hashes, first, size).reshape(-1)])
            line = np.concatenate([line, np.tile(np.arange(len(chosen)), _BLOCKS)])
            columns = [join_key.view(np.int64), lines.key[chosen][line], size[line], high[line].view(np.int64), low[line].view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["join_key", "line_key", "size", "high", "low"])

    return run


def join_keys(docs: DataFrame, lines: DataFrame, first_places: DataFrame, least_words: int, percent: int) -> DataFrame:
    """The keys on which near lines of ``docs`` (hash, text) meet.

    ``lines`` has the ``size`` of each line, and ``first_places`` (hash, line) where each distinct line stands first.
    """
    context = docs.sparkSession.sparkContext
    n_lines, n_words = lines.agg(F.count("size"), F.coalesce(F.sum("size"), F.lit(0))).first()
    places = context.broadcast(_levels(first_places, _first_places, 16 * n_lines, (1,)))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for distinct in _distinct_lines(batches, least_words, places.value):
            yield from (hashes for _, hashes, _ in _runs(distinct, percent))

    known = context.broadcast(_levels(docs, runs, n_words, _LEVELS))
    return docs.mapInArrow(
        _join_keys(least_words, percent, places, known), "join_key bigint, line_key bigint, size bigint, high bigint, low bigint"
    )


def _near_rows(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """:func:`_may_be_near` for rows of join_key, line_key, size, high and low, but not for a line and itself."""
    allowed = _allowed(np.maximum(a[:, 2], b[:, 2]), percent)
    flipped = np.bitwise_count((a[:, 3:] ^ b[:, 3:]).view(np.uint64)).sum(axis=1, dtype=np.int64)
    return (a[:, 1] != b[:, 1]) & (np.abs(a[:, 2] - b[:, 2]) <= allowed) & (flipped <= 2 * allowed)


def _meet(rows: np.ndarray, begun: np.ndarray | None, percent: int) -> pa.RecordBatch:
    """Those of ``rows``, in order, that may be near another line with their join key, and the first such line where it may be near.

    ``begun`` is the first row of a long run whose earlier part has gone on.  Rows of long runs all stay.
    """
    rows = rows[np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])]
    key = rows[:, 0]
    _, start, size = np.unique(key, return_index=True, return_counts=True)
    stays = np.repeat(size > _MOST_COMPARED, size)
    if begun is not None:
        stays |= key == begun[0]
    at, further = np.flatnonzero(~stays), 1
    while len(at := at[at + further < len(key)]) and len(at := at[key[at] == key[at + further]]):
        near = at[_near_rows(rows[at], rows[at + further], percent)]
        stays[near] = stays[near + further] = True
        further += 1
    rows = rows[stays]
    _, start, run = np.unique(rows[:, 0], return_index=True, return_inverse=True)
    first = rows[start[run]]
    if begun is not None:
        first[rows[:, 0] == begun[0]] = begun
    columns = [*map(pa.array, np.ascontiguousarray(rows.T)), pa.array(first[:, 1], mask=~_near_rows(rows, first, percent))]
    return pa.RecordBatch.from_arrays(columns, names=["join_key", "line_key", "size", "high", "low", "first"])


def _meetings(percent: int):
    """:func:`_meet` over rows sorted by join_key and line_key, however they are cut into batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, begun = np.zeros((0, 5), np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            held = np.concatenate([held, np.column_stack([column.to_numpy() for column in batch.columns])])
            last = np.searchsorted(held[:, 0], held[-1, 0])
            end = len(held) if len(held) - last > _MOST_COMPARED else last
            if end:
                yield _meet(held[:end], begun, percent)
            if end > last and (begun is None or begun[0] != held[last, 0]):
                begun = held[last]
            held = held[end:]
        if len(held):
            yield _meet(held, begun, percent)

    return run


def _may_be_near(a: str, b: str, percent: int) -> Column:
    """Whether lengths and parities leave lines ``a`` and ``b`` a chance to be near; it never rejects near ones."""
    allowed = F.expr(f"greatest({a}.size, {b}.size) * {100 - percent} div 100")
    flipped = F.expr(f"bit_count({a}.high ^ {b}.high) + bit_count({a}.low ^ {b}.low)")
    return (F.abs(F.col(f"{a}.size") - F.col(f"{b}.size")) <= allowed) & (flipped <= 2 * allowed)


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose lines are near."""
    allowed = F.expr(f"cast(greatest(length(a_text), length(b_text)) * {100 - percent} div 100 as int)")

    def close(pairs: DataFrame, column: str, prepare: Callable) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(texts.select(F.col("line_key").alias(side), F.col(column).alias(f"{side}_text")), side)
        pairs = pairs.select("a", "b", "a_text", "b_text").mapInArrow(prepare, "a bigint, b bigint, a_text string, b_text string")
        return pairs.withColumn("allowed", allowed).where(F.expr("levenshtein(a_text, b_text, allowed) >= 0")).select("a", "b")

    return close(stored(close(pairs, "wording", _alike(percent)), "close_wordings").select("a", "b"), "text", _own_signs)


def near_lines(dealt: DataFrame, texts_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links (a, b) that join all near lines into groups.

    ``dealt`` comes from :func:`join_keys`, and ``texts_of`` gives the texts of a table of line keys.  Lines that share
    a join key are first held against one of them; only lines that this leaves
    in different groups are then held against each other, so a group of n near
    lines costs about n comparisons rather than n squared.
    """
    sorted_keys = dealt.repartition("join_key").sortWithinPartitions("join_key", "line_key")
    shared = stored(
        sorted_keys.mapInArrow(_meetings(percent), "join_key bigint, line_key bigint, size bigint, high bigint, low bigint, first bigint"),
        "shared_keys",
    )
    to_first = stored(shared.where("first is not null").select(F.col("line_key").alias("a"), F.col("first").alias("b")).distinct(), "near_first")
    links = stored(_verified(to_first, texts_of(to_first), percent), "near_links")

    sharing = Window.partitionBy("join_key")
    line = F.struct("line_key", "size", "high", "low")
    grouped = shared.join(connected_components(links).withColumnRenamed("node", "line_key"), "line_key", "left")
    grouped = grouped.select("join_key", line.alias("a"), F.coalesce("component", "line_key").alias("component"))
    apart = grouped.withColumn("low", F.min("component").over(sharing)).withColumn("high", F.max("component").over(sharing))
    apart = stored(apart.where("low != high").select("join_key", "a", "component"), "lines_apart")
    other = apart.select("join_key", F.col("a").alias("b"), F.col("component").alias("other"))
    rest = apart.join(other, (apart["join_key"] == other["join_key"]) & (F.col("component") < F.col("other")) & _may_be_near("a", "b", percent))
    ends = F.greatest("a.line_key", "b.line_key").alias("a"), F.least("a.line_key", "b.line_key").alias("b")
    rest = stored(rest.select(*ends).distinct().join(to_first, ["a", "b"], "left_anti"), "near_rest")
    return links.union(_verified(rest, texts_of(rest), percent))


def drop_repeated_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, percent: int = PERCENT, count_as: str = "dropped_lines"
) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without lines that an earlier document or line holds.

    Adds the number of lines dropped as ``count_as``, in place of a column of that name.  Lines of fewer than ``least_words`` words stay.
    The first occurrence is the one with the smallest doc_id, then the
    smallest line number.  Null and empty texts pass unchanged; rows that
    repeat an earlier row in id and text keep the same lines as that row.
    """
    rows = docs.select(F.struct("*").alias("row"), F.struct("doc_id", F.xxhash64("doc_id", "text").alias("hash")).alias("key"))
    key = rows.schema["key"].dataType.simpleString()
    lines = stored(rows.select("key", "row.text").mapInArrow(_lines(least_words), f"key {key}, line bigint, line_key bigint, size bigint"), "lines")
    place = F.struct("key", "line")
    classes = stored(lines.groupBy("line_key").agg(F.min(place).alias("first"), F.max(place).alias("last")), "line_classes")

    def texts_of(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
        where = classes.join(wanted, "line_key").groupBy("first.key").agg(F.collect_list(F.struct("line_key", "first.line")).alias("at"))
        where = stored(where, "line_places")
        line = F.get(F.split("text", "\n"), F.col("at.line").cast("int"))
        return stored(
            rows.select("key", "row.text").where(_may_be_among(where)("key.hash")).join(where, "key").dropDuplicates(["key"])
            .select("text", F.explode("at").alias("at")).select("at.line_key", line.alias("text"))
            .mapInArrow(_one_sign_a_word, "line_key bigint, wording string, text string"),
            "line_texts",
        )

    dealt = join_keys(rows.select("key.hash", "row.text"), lines, classes.select("first.key.hash", "first.line"), least_words, percent)
    linked = connected_components(near_lines(dealt, texts_of, percent)).withColumnRenamed("node", "line_key")

    # Only classes that occur more than once or have near ones lose lines.
    grouped = classes.join(linked, "line_key", "left").where("component is not null or first != last")
    grouped = grouped.withColumn("component", F.coalesce("component", "line_key"))
    stays = grouped.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = grouped.join(stays, "component").select("line_key", "stays")
    dropped = stored(
        lines.join(repeated, "line_key")
        .where(F.struct("key", "line") != F.col("stays"))
        .groupBy("key").agg(F.collect_set(F.col("line").cast("int")).alias("dropped")),
        "dropped_lines",
    )
    # Only documents that may lose lines are shuffled.
    loses = _may_be_among(dropped)("key.hash")
    left = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    kept = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    changed = rows.where(loses).join(dropped, "key", "left")
    changed = changed.select(F.col("row").withField("text", kept).alias("row"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n"))
    return (
        rows.where(~loses).select("row", F.lit(0).alias("n")).union(changed)
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != count_as], F.col("n").alias(count_as))
    )
