"""Exact copies against a plain grouping of texts made up for the test."""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import functions as F

from reelhouse.llm.digest_index import find_copies

SCHEMA = "doc_id bigint, text string, keep_id string, digest string, row string"
ROWS = [
    (1, "a b"), (2, "a  b\n"), (3, "ab"), (4, "a\x0b\x0cb\r"), (5, None), (6, ""), (7, " \t"), (8, "a b"), (9, "ä" * 70_000),
    (10, "ä" * 70_000), (11, "one"), (11, "one"), (None, "none"), (12, "none"), (None, "alone"), (None, "alone"), (13, "A b"),
]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], SCHEMA).repartition(3)


def _plain(text):
    return re.sub("[\x20\x09-\x0d]", "", text or "")


def test_copies_match_a_plain_grouping(spark, scratch_dir):
    found = find_copies(_docs(spark, ROWS), f"{scratch_dir}/index", buckets=3).collect()
    assert len(found) == len(ROWS)
    groups = {}
    for i, t in ROWS:
        groups.setdefault(_plain(t), []).append((-len(t or ""), i is None, i or 0))
    by_digest = {sha256(t.encode()).hexdigest(): g for t, g in groups.items()}
    for r in found:
        group = by_digest[r.text_sha256]
        _, unnamed, keeper = min(group)
        assert (r.keep_id, r.group_size) == (None if unnamed else keeper, len(group))
        assert not r.kept or r.doc_id == r.keep_id
    assert sum(r.kept for r in found) == len(groups)


def test_later_batches_are_held_against_the_index(spark, scratch_dir):
    folder = f"{scratch_dir}/index"
    first = {tuple(r) for r in find_copies(_docs(spark, ROWS[:7]), folder, buckets=3).collect()}
    # The same batch again, as after a failure, changes nothing; nor does another number of buckets.
    assert {tuple(r) for r in find_copies(_docs(spark, ROWS[:7]), folder, buckets=5).collect()} == first
    later = {r.doc_id: r for r in find_copies(_docs(spark, [(20, "  a    b  "), (21, "new"), (22, None)]), folder).collect()}
    assert [(i, later[i].keep_id, later[i].kept) for i in (20, 21, 22)] == [(20, 2, False), (21, 21, True), (22, 7, False)]


def test_an_empty_table_has_no_copies(spark, scratch_dir):
    assert find_copies(_docs(spark, ROWS).where(F.lit(False)), f"{scratch_dir}/index").count() == 0
