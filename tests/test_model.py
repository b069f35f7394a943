"""The TF-IDF model and recommendations on a hand-checkable catalog.

Five items with tags 'rocket rocket moon', 'rocket mars', 'moon garden',
'rocket mars' and nothing; idf and cosines are worked out by hand.
"""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import  textmodel

TAGS = ["rocket rocket moon", "rocket mars", "moon garden", "rocket mars", ""]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, i, i, f"t{i}", t) for i, t in enumerate(TAGS)]
    prepared = spark.createDataFrame(rows, "row_ord long, credits_row_ord long, id long, title string, tags string")
    counts, vocab, weights, n = textmodel.fit(prepared)
    return prepared, vocab, weights


def test_idf(model):
    _, vocab, _ = model
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["rocket"] == pytest.approx(math.log(6 / 4) + 1)
    assert idf["moon"] == pytest.approx(1.693147, abs=1e-6)
    assert idf["garden"] == pytest.approx(2.098612, abs=1e-6)


def test_weights_unit_length(model):
    _, _, weights = model
    w = {(r["row_ord"], r["term"]): r["weight"] for r in weights.collect()}
    assert w[(0, "rocket")] == pytest.approx(0.856606, abs=1e-6)
    assert w[(0, "moon")] == pytest.approx(0.515971, abs=1e-6)
    norms = weights.groupBy("row_ord").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(r["n"] == pytest.approx(1.0) for r in norms)
    assert not any(k[0] == 4 for k in w)


def test_stop_words_and_vocabulary_cut(spark):
    rows = [(0, 0, 0, "t0", "the cat the dog"), (1, 1, 1, "t1", "bird cat")]
    prepared = spark.createDataFrame(rows, "row_ord long, credits_row_ord long, id long, title string, tags string")
    counts = textmodel.term_counts(prepared, stop_words={"the"})
    assert sorted(r["term"] for r in counts.collect()) == ["bird", "cat", "cat", "dog"]
    vocab = textmodel.vocabulary(counts, 2, max_features=2).collect()
    assert sorted(r["term"] for r in vocab) == ["bird", "cat"]


def _made_up_vectors(spark, n: int):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        terms = sorted({f"t{int(t)}" for t in rng.zipf(1.3, rng.integers(0, 12)) if t < 400})
        rows.append((i // 2, i % 2, i // 3, terms, [len(terms) ** -0.5 for _ in terms]))
    return rows, spark.createDataFrame(rows, "row_ord long, credits_row_ord long, id long, terms array<string>, weights array<double>")


def test_terms_are_counted_with_one_shuffle_by_item(spark):
    # The same item twice, as after a repeated load: its counts add up.
    rows = [(0, 0, "cat dog cat"), (0, 0, "dog"), (1, 0, None)]
    counts = textmodel.term_counts(spark.createDataFrame(rows, "row_ord long, credits_row_ord long, tags string"))
    vectors = counts.groupBy("row_ord", "credits_row_ord").agg({"count": "sum"})
    assert vectors._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(r["term"], r["count"]) for r in counts.collect()} == {("cat", 2), ("dog", 2)}
