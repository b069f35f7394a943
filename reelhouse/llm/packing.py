"""Token sequences packed from whole documents by dominance reduction and best fit.

Packing depends only on how many pieces have each length, and lengths are
bounded by the capacity.  So Spark counts pieces per length, a plan is made
from that bounded histogram, and Spark deals the pieces into the plan.  The
plan's size depends on the capacity alone, never on the number of documents.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.stored import stored
from reelhouse.llm.words import slices

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
#: Distinct words whose ids a task remembers, and words tokenized at a time.
_KNOWN_WORDS = 1 << 19
_BATCH_WORDS = 1 << 12
_LETTER_THEN_MARK = "([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\\[-`{}~])"


@dataclass(frozen=True)
class Segment:
    """``bins`` sequences from ``sequence`` on take ``each`` pieces of ``length``, from ``offset`` on."""

    length: int
    rank: int
    each: int
    sequence: int
    bins: int
    offset: int


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[Segment]:
    """Where the pieces of each length go, given how many there are.

    First the instance is reduced by dominance (Martello and Toth): a piece
    that fits with no other one, a piece and its exact complement, and the
    largest piece with the largest partner when no three pieces fit, are as
    good as any packing that holds the piece, so they are fixed for good.  The
    rest goes by falling length into the fullest sequence that has room.
    """
    left = Counter({k: n for k, n in lengths.items() if n > 0})
    rank: Counter = Counter()
    plan: list[Segment] = []
    sequences = 0

    def put(length: int, each: int, sequence: int, bins: int, offset: int) -> None:
        plan.append(Segment(length, rank[length], each, sequence, bins, offset))
        rank[length] += each * bins
        left[length] -= each * bins
        if not left[length]:
            del left[length]

    def fix(bins: int, *pieces: int) -> None:
        nonlocal sequences
        offset = 0
        for piece in pieces:
            put(piece, 1, sequences, bins, offset)
            offset += piece
        sequences += bins

    for length in sorted(left, reverse=True):
        other = capacity - length
        if length == capacity:
            fix(left[length], length)
        elif other == length and left[length] > 1:
            fix(left[length] // 2, length, length)
        elif length > other and left[other]:
            fix(min(left[length], left[other]), length, other)
    left = +left
    present = sorted(left)
    while present:
        largest = present[-1]
        room = capacity - largest
        others = [x for x in present[:2] for _ in range(min(2, left[x] - (x == largest)))][:2]
        at = bisect_left(present, room + 1) - 1
        partner = present[at] if at >= 0 else 0
        if partner == largest and left[largest] == 1:
            partner = present[at - 1] if at else 0
        if not partner:
            fix(left[largest], largest)
        elif sum(others) > room or len(others) < 2:
            fix(left[largest] // 2 if partner == largest else min(left[largest], left[partner]), largest, partner)
        else:
            break
        present = [x for x in present if left[x] > 0]

    rooms: list[int] = []
    open_bins: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if room not in open_bins:
                insort(rooms, room)
            open_bins.setdefault(room, []).append((sequence, bins))

    for length in sorted(left, reverse=True):
        while left[length] > 0:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
                    rooms.pop(at)
            else:
                room, sequence, bins = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += bins
            each = room // length
            full = min(bins, left[length] // each)
            rest = left[length] - full * each if full < bins else 0
            if full:
                put(length, each, sequence, full, capacity - room)
                leave(room - each * length, sequence, full)
            if rest:
                put(length, rest, sequence + full, 1, capacity - room)
                leave(room - rest * length, sequence + full, 1)
            used = full + bool(rest)
            leave(room, sequence + used, bins - used)
    return plan


def _is_plain(word: str) -> bool:
    """Whether a word is made of Latin letters that Unicode normalization leaves alone."""
    return word.isalpha() and (word.isascii() or max(word) <= "ÿ")


def _token_ids(tokenizer: Tokenizer, words: list[str]) -> Iterator[tuple[str, list[int]]]:
    """Each of ``words`` with its ids, in any order; plain ones must be in lower case.

    Plain words go straight to the tokenizer's model, which takes a third of
    the time of its full course; the others take that course in small batches.
    """
    model, divide = tokenizer.model, tokenizer.pre_tokenizer
    others = []
    for word in words:
        if _is_plain(word):
            written = word if word.isascii() else divide.pre_tokenize_str(word)[0][0]
            yield word, [token.id for token in model.tokenize(written)]
        else:
            others.append(word)
    for at in range(0, len(others), _BATCH_WORDS):
        some = others[at : at + _BATCH_WORDS]
        for word, encoding in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
            yield word, encoding.ids


def _pieces(tokenizer_file: str, capacity: int, end_id: int):
    """One row per piece of each text; distinct words are tokenized once a task.

    The ids of all words known so far lie in one array, and words are handed to
    the tokenizer in small batches on one thread, which bounds a task's memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        known: dict[str, int] = {}
        table, bounds = array("I"), array("q", [0])
        for rows in slices(batches):
            # The tokenizer drops white space and never joins what it divides:
            # words end at spaces, and before punctuation that follows a letter (but
            # for the bar, which its special tokens hold).
            spaced = pc.replace_substring_regex(rows.column("text").fill_null(""), _LETTER_THEN_MARK, "\\1 \\2")
            split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            names = [w.lower() if _is_plain(w) else w for w in words.dictionary.to_numpy(zero_copy_only=False)]
            if len(known) + len(names) > _KNOWN_WORDS:
                known, table, bounds = {}, array("I"), array("q", [0])
            new = list(dict.fromkeys(w for w in names if w not in known))
            for word, found in _token_ids(tokenizer, new):
                known[word] = len(known)
                table.extend(found)
                bounds.append(len(table))
            number = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
            ids, bound = np.array(table, np.uint32), np.array(bounds, np.int64)
            codes = number[words.indices.to_numpy()]
            counts = np.diff(bound)[codes]
            ends = np.concatenate([[0], np.cumsum(counts)])
            flat = ids[np.repeat(bound[codes] - ends[:-1], counts) + np.arange(ends[-1])]
            first = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
            out: list[tuple] = []
            for row in range(len(rows)):
                tokens = np.append(flat[first[row] : first[row + 1]], np.uint32(end_id)).astype("<u4")
                for piece, at in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[at : at + capacity]
                    out.append((row, piece, at, len(part), crc32(part.tobytes())))
            at = np.array(out, np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(at[:, 0])), pa.array(at[:, 1].astype(np.int32)), *(pa.array(at[:, k]) for k in (2, 3, 4))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, end_id: int = 1
) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in a sequence of at most ``capacity`` tokens.

    A document is its tokens and ``end_id``; null and empty texts have only the
    latter.  Only documents longer than a sequence are cut.  Returns a row per
    piece: doc_id, piece, start, length, ids_crc32 (of the piece's little-endian
    32-bit ids), sequence_id and offset.  Repeated rows are packed each.

    ``tokenizer_file`` must be readable on every worker; it defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    kind = dict(docs.dtypes)["doc_id"]
    pieces = stored(
        docs.select("doc_id", "text")
        .mapInArrow(
            _pieces(tokenizer_file, capacity, end_id),
            f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint",
        )
        .withColumn("task", F.spark_partition_id()),
        "token_pieces",
    )
    # Rank pieces of a length without gathering them: number them within a task's
    # rows, and shift by the counts of the tasks before.
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    shifted = counts.withColumn(
        "before", F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ).drop("n")
    lengths = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(lengths, capacity)
    rows = [(s.length, s.rank, s.each, s.sequence, s.offset, s.rank + s.each * s.bins) for s in plan]
    segments = spark.createDataFrame(rows, "length bigint, rank bigint, each bigint, sequence bigint, base bigint, until bigint")
    by_length = segments.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("until", "rank", "each", "sequence", "base"))).alias("segments"))
    within = F.row_number().over(Window.partitionBy("length", "task").orderBy("doc_id", "piece")) - 1
    placed = (
        pieces.withColumn("within", within)
        .join(shifted, ["length", "task"])
        .withColumn("place", F.col("within") + F.col("before"))
        .join(F.broadcast(by_length), "length")
        .withColumn("s", F.filter("segments", lambda s: (s["rank"] <= F.col("place")) & (F.col("place") < s["until"]))[0])
        .withColumn("nth", F.col("place") - F.col("s.rank"))
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("s.sequence") + F.floor(F.col("nth") / F.col("s.each"))).cast("bigint").alias("sequence_id"),
        (F.col("s.base") + F.col("nth") % F.col("s.each") * F.col("length")).cast("bigint").alias("offset"),
    )
