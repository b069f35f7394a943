"""Token alignment against a byte-by-byte walk, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelhouse.llm.token_alignment import align_tokenizers, overlaps, split_merge

SCHEMA = "doc_id bigint, text string, n_a string, block string, pair string"
TEXTS = [
    None, "", " ", "Hello world", "Hello world", "  two  spaces\n\n\ttabs\r\n", "naïve café 東京 🙂🙂 ﬁn", "<|endoftext|> and <s> stay text",
    "a ▁ b", "1234567 !!! ??", "don't we'll", "\x00\x01", "x" * 5_000, " " * 3_000, "The quick brown fox " * 400, "é ​ z",
]


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_pieces_of_a_merge_give_the_overlaps_of_a_plain_walk(size):
    rng = np.random.default_rng(size)
    for total in (0, 1, 5, 60, 300):
        a, b = (np.unique(np.append(rng.integers(1, total + 1, total // k), total)) if total else np.zeros(0, np.int64) for k in (2, 3))
        at_a, at_b = split_merge(a, b, size)
        assert all(x <= size for x in np.diff(at_a + at_b))
        covers = [(np.searchsorted(a, i, "right"), np.searchsorted(b, i, "right")) for i in range(total)]
        found = overlaps(a, b, size)
        assert list(zip(found.a, found.b, strict=True)) == list(dict.fromkeys(covers))
        assert a[found.group_a].tolist() == b[found.group_b].tolist() == sorted({*a} & {*b})


def _bytes_of_a(tokenizer):
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printed]
    byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return lambda i: bytes(byte_of[c] for c in tokenizer.id_to_token(i))


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    bytes_a = _bytes_of_a(first)

    def bytes_b(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        whole = f" {text}".encode()
        if not text or b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            rows.append((0, 0, "", []))
            continue
        over_a = [k for k, i in enumerate(a) for _ in bytes_a(i)]
        over_b = [k for k, i in enumerate(b) for _ in bytes_b(i)]
        links = list(dict.fromkeys(zip(over_a, over_b, strict=True)))
        groups, start = [], (0, 0)
        for byte in range(len(whole)):
            x, y = over_a[byte] + 1, over_b[byte] + 1
            if byte + 1 == len(whole) or (over_a[byte + 1] == x and over_b[byte + 1] == y):
                groups.append(",".join(map(str, a[start[0] : x])) + "|" + ",".join(map(str, b[start[1] : y])))
                start = x, y
        pairs = [(a[x], b[y]) for x, y in links]
        counts.update(pairs)
        rows.append((len(a), len(b), ";".join(groups), pairs))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, len(g.split(";")) if g else 0, len(pairs), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs),
         sha256(g.encode()).hexdigest() if g else "", g)
        for n_a, n_b, g, pairs in rows
    ]


def test_alignment_matches_a_plain_walk(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice(" abcdeäß.\n東") for _ in range(rng.randint(1, 80))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in align_tokenizers(docs, with_groups=True).collect()}
    assert found == dict(enumerate(_plain(texts)))


def test_an_empty_table_has_no_tokens(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).count() == 0
