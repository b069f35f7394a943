"""Toxicity scores of texts after undoing leetspeak, spacing and repetition.

Disguised words pass a noisy channel: letters become look-alike signs, are
spaced out or repeated.  For each such span a lattice holds the letters every
sign may stand for, and a Viterbi search picks the likeliest reading under a
character model of the corpus.  A linear model then scores the restored text
from its words and word beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.stored import stored
from reelhouse.llm.words import ALPHANUMERIC, hash_spans, slices, split_words, text_bytes

#: Labelled rows that the model learns from at most; they are those with the smallest id hash.
SAMPLE_ROWS = 20_000
#: Word features that the model weighs, the most telling ones of the sample.
MODEL_FEATURES = 1024
BEGINNINGS = (4, 5, 6)

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SIGNS = re.escape("".join(LOOK_ALIKES))
#: Letters set apart one by one, letters mixed with signs, and letters repeated three times or more.
DISGUISED = re.compile(
    rf"(?<![\w@$])(?:[a-z{_SIGNS}][ ._*-]){{3,}}[a-z{_SIGNS}](?![\w@$])"
    rf"|(?<![a-z{_SIGNS}])(?=[{_SIGNS}]*[a-z])(?=[a-z]*[{_SIGNS}])[a-z{_SIGNS}]{{3,}}(?<![!|+])"
    r"|(?<![a-z])(?=[a-z]*?([a-z])\1\1)[a-z]+"
)
_LETTERS = 27
#: Bytes of text whose letters a task counts at a time.
_HELD_BYTES = 1 << 18
_SEPARATORS = np.frombuffer(b" ._*-", np.uint8)


def _character_classes() -> np.ndarray:
    """Class of each byte: 1 to 26 for a letter in either case, else 0."""
    out = np.zeros(256, np.int64)
    out[65:91] = out[97:123] = np.arange(1, 27)
    return out


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes, total = _character_classes(), np.zeros(_LETTERS**3, np.int64)
    for part in slices(batches):
        raw, _ = text_bytes(part.column("text"))
        # Each byte becomes several numbers, so only a stretch of them is held at a time.
        for start in range(0, len(raw) - 2, _HELD_BYTES):
            c = classes[raw[start : start + _HELD_BYTES + 2]]
            total += np.bincount((c[:-2] * _LETTERS + c[1:-1]) * _LETTERS + c[2:], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a letter after two others, from every text; letter 0 is any word border."""
    rows = docs.select("text").mapInArrow(_count_characters, "triple bigint, n bigint")
    counts = np.full(_LETTERS**3, 0.5)
    for row in rows.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row.triple] += row.n
    counts = counts.reshape(_LETTERS, _LETTERS, _LETTERS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def decode(span: str, model: np.ndarray) -> str:
    """The likeliest reading of a disguised span, in letters only.

    Separators are dropped, signs stand for one of their letters, and a letter
    repeated three times or more stands for one or two of it.
    """
    letters = re.sub(r"[ ._*-]", "", span)
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for run in re.finditer(r"(.)\1*", letters):
        sign, count = run[1], len(run[0])
        repeats = (1, 2) if count > 2 else (count,)
        options = [letter * n for letter in LOOK_ALIKES.get(sign, sign) for n in repeats]
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for option in options:
                x, y, total = a, b, score
                for letter in option:
                    z = ord(letter) - 96
                    total += model[x, y, z]
                    x, y = y, z
                if (x, y) not in following or total > following[x, y][0]:
                    following[x, y] = (total, text + option)
        paths = following
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items())[1]


def _suspicious() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that are letters, and single bytes that are signs that may stand for one."""
    letters, signs = _character_classes() > 0, np.zeros(256, bool)
    signs[[ord(c) for c in LOOK_ALIKES if ord(c) < 128]] = True
    return letters, signs


def _disguised_lines(texts: pa.Array) -> dict[int, set[int]]:
    """Numbers of the lines that may hold a disguised word, by text: a quick sieve before the patterns."""
    raw, offsets = text_bytes(texts)
    if len(raw) < 3:
        return {}
    letters, signs = _suspicious()
    raw = np.where(letters[raw], raw | 32, raw)
    letter, sign = letters[raw], signs[raw]
    hit = np.zeros(len(raw), bool)
    hit[1:] = (letter[1:] & sign[:-1]) | (sign[1:] & letter[:-1])
    hit[2:] |= letter[2:] & (raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2])
    # The euro sign takes three bytes, so every line that holds one is looked at.
    hit[2:] |= (raw[:-2] == 0xE2) & (raw[1:-1] == 0x82) & (raw[2:] == 0xAC)
    # Four letters or signs, each followed by a separator but for the last.
    one = letter | sign
    apart = one[:-1] & np.isin(raw[1:], _SEPARATORS)
    hit[6:] |= apart[:-5] & apart[2:-3] & apart[4:-1] & one[6:]
    breaks = np.concatenate([[0], np.cumsum(raw == 10)])
    at = np.flatnonzero(hit)
    owner = np.searchsorted(offsets, at, "right") - 1
    found: dict[int, set[int]] = {}
    for text, line in np.unique(np.stack([owner, breaks[at] - breaks[offsets[owner]]]), axis=1).T.tolist():
        found.setdefault(text, set()).add(line)
    return found


def restore(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """The texts with every disguised word decoded."""
    read = lru_cache(1 << 16)(lambda span: decode(span, model))
    restored = texts.fill_null("").to_pylist()
    for text, numbers in _disguised_lines(texts).items():
        lines = restored[text].split("\n")
        for i in numbers:
            lines[i] = DISGUISED.sub(lambda m: read(m[0]), lines[i].lower())
        restored[text] = "\n".join(lines)
    return pa.array(restored, pa.string())


def _features(texts: pa.Array, model: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each restored text (of those ``wanted``), as sorted 32-bit hashes, and each text's offset."""
    words = split_words(restore(texts, model), ALPHANUMERIC)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    sieve = np.zeros(1 << 16, bool)
    if wanted is not None:
        sieve[wanted & 0xFFFF] = True
    found = []
    for size in (0, *BEGINNINGS):
        chosen = words.ends - words.starts > size
        starts = words.starts[chosen]
        ends = starts + size if size else words.ends[chosen]
        hashes = (hash_spans(words.data, starts, ends) ^ np.uint64(size << 40)) >> np.uint64(32)
        owners = owner[chosen]
        if wanted is not None:
            kept = sieve[hashes & np.uint64(0xFFFF)]
            hashes, owners = hashes[kept], owners[kept]
        found.append((owners << np.uint64(32)) | hashes)
    keys = np.sort(np.concatenate(found))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64), offsets


def _extract(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            features, offsets = _features(part.column("text"), model)
            found = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(features))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), found], names=["toxic", "features"])

    return run


def _totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def fit_weights(rows: list[np.ndarray], toxic: np.ndarray, size: int, steps: int = 400) -> np.ndarray:
    """Logistic regression on sets of feature numbers below ``size``; the last weight is the constant."""
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), np.diff(offsets))
    weights, moment, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weights[-1] = -2.0
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(_totals(weights[flat], offsets) + weights[-1], -30, 30)))
        error = (chance - toxic) / max(1, len(rows))
        slope = np.append(np.bincount(flat, error[owner], size), error.sum())
        slope[:-1] += 1e-4 * weights[:-1]
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def _score(model: np.ndarray, features: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, offsets = _features(part.column("text"), model, features)
            at = np.minimum(np.searchsorted(features, found), max(0, len(features) - 1))
            worth = np.where(features[at] == found, weights[at], 0.0) if len(features) else np.zeros(len(found))
            chance = 1 / (1 + np.exp(-np.clip(_totals(worth, offsets) + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text), learned from ``labels`` (doc_id, toxic 0 or 1).

    Scores lie between 0 and 1.  Null and empty texts get the score of a text
    without any telling word; without labels every text gets the same low
    score.  Repeated rows are scored each.
    """
    model = character_model(docs)
    sample = (
        labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("bigint").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    taught = stored(texts.mapInArrow(_extract(model), "toxic bigint, features array<bigint>"), "toxicity_sample")
    rows, toxic_rows = taught.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = toxic_rows / max(1, rows)
    telling = (
        taught.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
        .where("n >= 3")
        .withColumn("signal", F.abs(F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * (rate * (1 - rate) + 1e-9)))
        .orderBy(F.desc("signal"), "feature").limit(MODEL_FEATURES)
    )
    features = np.sort(np.array([r.feature for r in telling.select("feature").collect()], np.int64))
    chosen = docs.sparkSession.createDataFrame([(int(f), i) for i, f in enumerate(features)], "feature bigint, number bigint")
    kept = (
        taught.withColumn("row", F.monotonically_increasing_id())
        .select("row", "toxic", F.explode_outer("features").alias("feature"))
        .join(F.broadcast(chosen), "feature", "left")
        .groupBy("row", "toxic").agg(F.collect_list("number").alias("numbers"))
        .toPandas()
    )
    numbers = [np.asarray(x, np.int64) for x in kept["numbers"]]
    weights = fit_weights(numbers, kept["toxic"].to_numpy(float), len(features))
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(_score(model, features, weights), f"doc_id {kind}, score double")
