"""Tokens of two tokenizers aligned by the bytes of text that they cover.

Both tokenizers cut the same bytes, so aligning them is a merge of two sorted
lists of token ends.  Binary searches along the merge's diagonals cut it into
pieces of equal work that need nothing from each other; only a group that
starts in one piece and ends in a later one is put together afterwards.

How often two ids overlap is counted over all documents.  Each block of texts
lists its distinct pairs once, the counts of these pairs come back to the
block, and its documents are scored from them.  So what moves between tasks
grows with the distinct pairs of a block, and a pair that every document holds
appears only once a block.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import slices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Merged token ends in a piece of work.
PIECE = 1 << 17
#: How byte-level vocabularies divide text before they merge bytes.
_BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """A tokenizer as ids of a text, and the bytes of each id."""

    def __init__(self, tokens: list[bytes], encode: Callable[[str], np.ndarray]) -> None:
        self.encode = encode
        self.size = np.array([len(t) for t in tokens], np.int64)
        self._start = np.cumsum(self.size) - self.size
        self._data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        size = self.size[ids]
        shift = self._start[ids] - (np.cumsum(size) - size)
        return self._data[np.repeat(shift, size) + np.arange(size.sum())].tobytes()


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        stated = json.load(file)
    special = {token["id"] for token in stated["added_tokens"]}
    # Bytes that print are written as themselves, the others as the characters from 256 on.
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in entry): i for entry, i in stated["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte level", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Vocabulary(tokens, lambda text: np.array(encoding.encode_ordinary(text), np.int64))


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model; its pieces write a space as U+2581 and unknown characters as bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        tokens.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return Vocabulary(tokens, lambda text: np.array(model.encode(text), np.int64))


def split_merge(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut sorted ``a`` and ``b`` so that each piece merges ``size`` elements, ``a`` first on ties.

    Every cut lies on a diagonal of the merge (so many elements before it) and
    is found by binary search; the searches know nothing of each other.
    """
    before = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(0, before - len(b)), np.minimum(before, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        take = np.zeros(len(before), bool)
        take[open_] = a[middle[open_]] <= b[(before - middle - 1)[open_]]
        low, high = np.where(open_ & take, middle + 1, low), np.where(open_ & ~take, middle, high)
    return low, before - low


@dataclass
class Overlaps:
    """Overlapping tokens (``a[k]``, ``b[k]``) in order, and the last token of each group on either side."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def _merge_piece(a: np.ndarray, b: np.ndarray, a0: int, b0: int, previous: int) -> tuple[np.ndarray, ...]:
    """Overlaps and groups that end in a piece; ``previous`` is the last end before it."""
    ends = np.concatenate([a, b])
    order = np.argsort(ends, kind="stable")
    ends, from_a = ends[order], order < len(a)
    at_a = a0 + np.cumsum(from_a) - from_a
    at_b = b0 + np.cumsum(~from_a) - ~from_a
    shared = ~from_a & (ends == np.concatenate([[previous], ends[:-1]]))
    # An end closes the overlap of the two tokens open there, and a shared end does so once.
    return at_a[~shared], at_b[~shared], at_a[shared] - 1, at_b[shared]


def overlaps(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> Overlaps:
    """All overlaps of two token sequences over the same bytes, given where their tokens end."""
    cut_a, cut_b = split_merge(a, b, size)
    found = []
    for a0, a1, b0, b1 in zip(cut_a[:-1], cut_a[1:], cut_b[:-1], cut_b[1:], strict=True):
        found.append(_merge_piece(a[a0:a1], b[b0:b1], a0, b0, a[a0 - 1] if a0 else -1))
    return Overlaps(*(np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*found, strict=True))) if found else Overlaps(*[np.zeros(0, np.int64)] * 4)


def _names(size: int, last: str) -> np.ndarray:
    """Each id in digits, followed by a comma, then each followed by ``last``."""
    return np.array([f"{i}{mark}" for mark in (",", last) for i in range(size)], object)


def _aligned(byte_level_file: str, piece_file: str, with_groups: bool):
    """A row per text, and a row per block of texts with the id pairs that overlap in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = byte_level_vocabulary(byte_level_file), piece_vocabulary(piece_file)
        names = [_names(len(side.size), last) for side, last in zip(sides, "|;", strict=True)]
        for number, part in enumerate(slices(batches)):
            texts = part.column("text").fill_null("").to_pylist()
            ids: list[list[np.ndarray]] = [[], []]
            counts = np.zeros((2, len(texts)), np.int64)
            for row, text in enumerate(texts):
                if not text:
                    continue
                # The second tokenizer puts the space before the text itself.
                found = sides[0].encode(f" {text}"), sides[1].encode(text)
                if all(side.spell(i) == f" {text}".encode() for side, i in zip(sides, found, strict=True)):
                    for side in (0, 1):
                        ids[side].append(found[side])
                        counts[side, row] = len(found[side])
            a, b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in ids)
            end_a, end_b = np.cumsum(sides[0].size[a]), np.cumsum(sides[1].size[b])
            found = overlaps(end_a, end_b)
            first_a, first_b = (np.concatenate([[0], np.cumsum(side)]) for side in counts)

            # Every token in the order of groups, first those of the first tokenizer.
            bound_a, bound_b = np.append(-1, found.group_a), np.append(-1, found.group_b)
            group_a, group_b = np.searchsorted(found.group_a, np.arange(len(a))), np.searchsorted(found.group_b, np.arange(len(b)))
            written = np.empty(len(a) + len(b), object)
            last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            last_a[found.group_a], last_b[found.group_b] = len(sides[0].size), len(sides[1].size)
            written[np.arange(len(a)) + bound_b[group_a] + 1] = names[0][a + last_a]
            written[np.arange(len(b)) + bound_a[group_b + 1] + 1] = names[1][b + last_b]
            first = first_a + first_b
            groups = ["".join(written[x:y].tolist())[:-1] for x, y in zip(first[:-1], first[1:], strict=True)]

            pairs, links, times = np.unique(a[found.a] << 32 | b[found.b], return_inverse=True, return_counts=True)
            at_link, at_group = np.searchsorted(found.a, first_a), np.searchsorted(found.group_a, first_a)
            whole = pa.array([None] * len(part), pa.string())
            block = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(part), block)),
                    part.column("doc_id"),
                    pa.array(counts[0]),
                    pa.array(counts[1]),
                    pa.array(np.diff(at_group)),
                    pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                    pa.array(groups) if with_groups else whole,
                    pa.ListArray.from_arrays(pa.array(at_link.astype(np.int32)), pa.array(links.astype(np.int32))),
                    pa.array([None] * len(part), pa.list_(pa.int64())),
                    pa.array([None] * len(part), pa.list_(pa.int64())),
                ],
                names=_COLUMNS,
            )
            one = lambda kind: pa.array([None], kind)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    one(part.schema.field("doc_id").type),
                    *[one(pa.int64())] * 3,
                    *[one(pa.string())] * 2,
                    one(pa.list_(pa.int32())),
                    *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (pairs, times)),
                ],
                names=_COLUMNS,
            )

    return run


_COLUMNS = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "links", "pairs", "times"]


def _scored(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of one block, given the corpus-wide counts of the block's pairs."""
    order = np.argsort(counts.column("place").to_numpy())
    n, best = (counts.column(name).to_numpy()[order].astype(np.int64) for name in ("n", "best"))
    links = documents.column("links").combine_chunks()
    flat = links.flatten().to_numpy()
    ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
    sums = [np.concatenate([[0], np.cumsum(values[flat])])[ends] for values in (best, n)]
    out = documents.drop_columns(["block", "links"])
    for name, values in (("n_links", np.diff(ends)), ("n_best", np.diff(sums[0])), ("count_sum", np.diff(sums[1]))):
        out = out.append_column(name, pa.array(values))
    return out


def align_tokenizers(
    docs: DataFrame, byte_level_file: str | None = None, piece_file: str | None = None, with_groups: bool = False
) -> DataFrame:
    """Align the tokens of two tokenizers in each row of ``docs`` (doc_id, text).

    A text is read with a space before it.  Byte offsets where tokens of both
    end cut them into groups.  Returns doc_id, n_a and n_b (tokens), n_groups,
    groups_sha256 (of the groups as ``a1,a2|b1;a3|b2,b3``), n_links (pairs of
    tokens that share a byte), n_best (links whose id pair is the second id's
    most frequent one in all documents, ties included) and count_sum (how often
    the ids of each link are linked in all documents, added up); ``with_groups``
    adds groups itself.  Texts that are null or empty, or that a tokenizer does
    not give back byte by byte, have no tokens.  Rows that repeat count each;
    other columns are ignored.

    The files must be readable on every worker; they default to
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names.
    """
    byte_level_file = byte_level_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE)
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    own = f"doc_id {dict(docs.dtypes)['doc_id']}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, groups string"
    aligned = stored(
        docs.select("doc_id", "text").mapInArrow(
            _aligned(byte_level_file, piece_file, with_groups),
            f"block bigint, {own}, links array<int>, pairs array<bigint>, times array<bigint>",
        ),
        "aligned_tokens",
    )
    blocks = aligned.where("pairs is not null")
    counted = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("pair")).groupBy("pair.pairs").agg(F.sum("pair.times").alias("n"))
    counted = stored(counted.select(F.col("pairs").alias("pair"), F.col("pairs").bitwiseAND(F.lit((1 << 32) - 1)).alias("b"), "n"), "id_pairs")
    # One row per id of the second vocabulary, whatever the number of documents.
    most = counted.groupBy("b").agg(F.max("n").alias("most"))
    known = counted.join(F.broadcast(most), "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    wanted = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(known, "pair")
    wanted = wanted.select(F.col("block").alias("of_block"), "place", "n", "best")
    texts = aligned.where("links is not null").drop("pairs", "times")
    scored = texts.groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(_scored, f"{own}, n_links bigint, n_best bigint, count_sum bigint")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return scored.select(*columns, *(["groups"] if with_groups else []))
