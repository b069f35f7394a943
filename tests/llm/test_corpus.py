"""Corpus operators against plain Python on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import fixity, licence_scan, line_dedup, packing, phrase_index, quality_rules, secret_ledger, toxicity
from reelhouse.llm.jaccard_join import jaccard_groups
from reelhouse.llm.ngram_model import score_texts

SCHEMA = "doc_id bigint, text string, part string, row string, key string"
LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})
ALPHANUMERIC = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UNSPACED = re.compile("[^\x20\x09-\x0d]+")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    vocabulary = ["the", "of", "a", *(f"w{i}é" for i in range(300))]
    texts: list[str | None] = [None, "", " \n\t ", "One", "one two", "ONE two"]
    for _ in range(40):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(3, 120))]
        texts += [" ".join(words), "\n".join(" ".join(words[i : i + 12]) for i in range(0, len(words), 12))]
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def _words(text: str | None, pattern: re.Pattern = UNSPACED) -> list[str]:
    return pattern.findall((text or "").translate(LOWER))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_jaccard_groups_match_all_pairs(docs, size, percent):
    sets = {}
    for i, text in enumerate(_texts()):
        w = _words(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(docs, size, percent, block_sets=7).collect()}
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_copies_under_a_repeated_id_are_found(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(5, a), (5, b), (5, a), (5, None), (7, a + " more"), (8, b + " more"), (None, b), (9, "a0 b0"), (None, a + " more words"), (10, a + " more words here")]
    found = {r.doc_id: r.component_id for r in jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()}
    assert (found[7], found[8], found[9], found[10]) == (5, 5, 9, 5)


def test_model_base_scores_are_exact_and_probabilities_add_up(docs):
    flagged = docs.withColumn("held_out", F.col("doc_id") % 5 == 2)
    tokens = {i: [*_words(t), None] for i, t in enumerate(_texts())}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 2 for w in ws)
    total, distinct = counts.total(), len(counts)
    for r in score_texts(flagged).collect():
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.score < 0


def test_rare_pairs_stay_known_in_a_large_corpus(spark):
    rows = [*((i, "x " * 4_000_000, False) for i in range(3)), (3, "one two three four", False), (4, "one two three four", True), (5, "one three two four", True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, held_out boolean")
    scores = {r.doc_id: r.score for r in score_texts(docs).where("held_out").collect()}
    assert scores[4] > scores[5] + 10


def test_segments_of_the_filter_add_up(docs):
    flagged = docs.withColumn("held_out", F.col("doc_id") % 5 == 2)
    whole, parts = ({r.doc_id: r.score for r in score_texts(flagged, **size).collect()} for size in ({}, {"segment_bytes": 30_000}))
    assert whole.keys() == parts.keys() and all(math.isclose(whole[i], parts[i], rel_tol=1e-9) for i in whole)


def test_plans_place_every_piece_without_gaps():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([5, 17, 50])
        lengths = {rng.randint(1, capacity): rng.randint(1, 9) for _ in range(8)}
        bins, placed = defaultdict(list), Counter()
        for s in packing.plan_sequences(lengths, capacity):
            for i in range(s.each * s.bins):
                placed[s.length] += 1
                bins[s.sequence + i // s.each].append((s.offset + i % s.each * s.length, s.length))
        assert placed == Counter(lengths)
        for pieces in bins.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")
    expected = set()
    for i, text in enumerate(_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected |= {(i, at // 4096, at, len(ids[at : at + 4096]), crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)}
    rows = packing.pack_documents(docs).collect()
    assert {tuple(r)[:5] for r in rows} == expected
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)


def test_unusual_words_keep_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    texts = [
        "don't. a's.b 's don''s it's, 'tis' x_'ll", "H\u0331. T\u0308! \u0130. x\u226e a=\u0338b", "\u0391\u03a3. \u2014. a\u2014. STRASSE Stra\u00dfe",
        "a<|endoftext|>b. <|ENDOFTEXT|> <|startoftext|>x", "\u00c5 \u00aa\u00ba \u00b5 \u00ff\u0178", "x\t.y\r\n.z a1.b2",
    ]
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{packing.TOKENIZER_FILE}")
    expected = {i: crc32(np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in enumerate(texts)}
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.ids_crc32 for r in rows} == expected


def test_contamination_matches_a_window_scan(spark, docs):
    texts = _texts()
    items = [(1, texts[7]), (2, "one, TWO!"), (3, None), (4, " ".join(_words(texts[10])[5:40])), (5, "w1é nowhere")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: tuple(r)[1:6] for r in phrase_index.contamination(docs, benchmark).collect()}
    windows = defaultdict(set)
    for item, text in items:
        w = _words(text, ALPHANUMERIC)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k : k + 13])].add(item)
    for i, text in enumerate(texts):
        w, hit, ids = _words(text, ALPHANUMERIC), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if w[k] == window[0] and tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    ids |= owners
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        assert found[i] == (len(w), len(hit), len(ids), digest, bool(hit) and 20 * len(hit) >= len(w))


def test_passages_with_a_word_more_or_less_match_by_proximity(spark):
    passage = [f"p{i}" for i in range(13)]
    texts = [passage, [*passage[:6], "new", *passage[6:]], [*passage[:6], *passage[7:]], [*passage[:4], *passage[9:]], passage[::-1]]
    rows = [(i, " ".join(["before", "it", *t, "after"])) for i, t in enumerate(texts)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(["unused", *passage[:12]]))], "item_id bigint, text string")
    for chosen in (rows, rows[1:2], rows[2:3]):
        docs = spark.createDataFrame(chosen, "doc_id bigint, text string")
        found = {r.doc_id: (r.n_items, r.n_near_items > 0) for r in phrase_index.contamination(docs, items).collect()}
        assert found == {i: (int(i == 0), i < 3) for i, _ in chosen}


def test_secrets_are_placed_and_scanned_once(spark):
    # Credentials made up for the test.
    texts = [None, "", "é token = \"abcdefgh12\" and TOKEN: short", "AKIA" + "Q" * 16 + " " + "0f" * 20, "password: token: abcdefgh99"]
    rows = spark.createDataFrame(list(enumerate([*texts, texts[2]])), "doc_id bigint, text string")
    found = {r.doc_id: r.spans for r in secret_ledger.secret_findings(rows).collect()}
    assert found == {0: "", 1: "", 2: "assign:2:21", 3: "access:0:20,hex:21:61", 4: "", 5: "assign:2:21"}
    versions = rows.select(F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    ledger = secret_ledger.update_ledger(versions).persist()
    assert ledger.count() == 4 * len(secret_ledger.RULES)
    assert secret_ledger.update_ledger(versions, ledger).isEmpty()
    assert {r.doc_id: r.spans for r in secret_ledger.secret_findings(rows, ledger).collect()} == found


def test_text_statistics_match_plain_counts(docs):
    for r in quality_rules.text_statistics(docs).collect():
        text = _texts()[r.doc_id] or ""
        words, lines = UNSPACED.findall(text), [x for x in text.split("\n") if UNSPACED.search(x)]
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if counts[w] > 1 for k in (i, i + 1, i + 2)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )


def test_quality_rules_learn_a_threshold(spark):
    rows = [(i, " ".join(f"v{i}x{k}" + ("#" if i % 3 == 0 else "") for k in range(60)), i % 3) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, other int")
    labels = docs.select("doc_id", F.when(F.col("other") == 0, 0).otherwise(1).alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, labels).collect()}
    assert kept == {i: i % 3 != 0 for i in range(120)}


def test_disguised_words_are_restored_and_scored(spark, docs):
    # Insults made up for the test stand in for toxic text.
    rng = random.Random(9)
    clean = ["the", "modem", "garden", "ready", "water", "mirror", "radio"]
    rows = [(i, " ".join([*rng.choices(clean, k=20), *(["dimrod"] if i % 4 == 0 else [])])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    odd = [(1000, "you d1mr0d"), (1001, "d i m r o d"), (1002, None), (1003, "")]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(rows + odd, "doc_id bigint, text string"), labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scores[1000] >= 0.5 and scores[1001] >= 0.5 and scores[1002] < 0.5 and scores[1003] < 0.5


def test_every_disguised_word_reaches_the_decoder():
    # Disguised words made up for the test.
    words = ["a$$", "idi07", "id€ot", "€di", "di€", "i € i o", "b.a.d.€", "d1m", "soooo", "x y z w", "A$$", "plain"]
    rng = random.Random(4)
    words += ["".join(rng.choices("abI01$€!| .-é", k=rng.randint(1, 9))) for _ in range(3000)]
    found = toxicity._disguised_lines(pa.array(["\n".join(words), *words]))
    matching = {i for i, w in enumerate(words) if toxicity.DISGUISED.search(w.lower())}
    assert set(range(11)) <= matching and 11 not in matching
    assert matching <= found[0] and all(found.get(i + 1) == {0} for i in matching)
    even = np.zeros((27, 27, 27))
    assert toxicity.restore(pa.array(["you a$$", "an id€ot", "b4dd7"]), even).to_pylist() == ["you ass", "an ideot", "baddt"]


def test_licences_are_placed(spark):
    texts = [None, "", "x Under the MIT-License under the mit license", "cc by cc by nc", licence_scan.TEMPLATES["isc-text"].replace("any", "every")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_base, r.first_word, r.last_word, r.labels) for r in licence_scan.scan_licences(rows).collect()}
    assert found == {0: (0, None, None, ""), 1: (0, None, None, ""), 2: (2, 1, 5, "mit"), 3: (1, 2, 2, "cc-by-nc"), 4: (0, None, None, "isc-text")}


def test_audit_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "h" * i) for i in range(50)] + [(3, None, None)], "page_id bigint, url string, html string")
    other = pages.where("page_id != 7").withColumn("html", F.when(F.col("page_id") == 20, "h").otherwise(F.col("html")))
    ours, theirs = (fixity.archive_records(x, 16) for x in (pages, other))
    found = {(r.archive, r.record, r.fault) for r in fixity.damaged_records(ours, theirs, 16, 4).collect()}
    assert found == {(0, 7, "missing"), (1, 4, "changed")}
    assert fixity.damaged_records(ours, ours, 16, 4).isEmpty()


def test_repeated_lines_stay_once(spark):
    line = " ".join(f"word{i}" for i in range(40))
    near = line.replace("word7 ", "word7 word7 ")
    rows = [(1, f"{line}\nshort one"), (2, f"own first line of text here\n{line.upper()}!"), (3, near), (4, None), (5, ""), (6, "short one")]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id bigint, text string, key string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[1] == rows[0][1] and found[2] == "own first line of text here" and found[6] == "short one"
    assert found[3] == "" and found[4] is None and found[5] == ""


def _edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_near_lines_match_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = ["the", "of", "and", "to", *(f"w{i}" for i in range(60))]
    lines = []
    for size in [*range(5, 51), 5, 9, 10, 14, 15, 20]:
        line = rng.choices(vocabulary, k=size)
        lines.append(line)
        for edits in (size // 5, size // 5, (size + 1) // 5, size // 5 + 1):
            other = list(line)
            for _ in range(edits):
                at = rng.randrange(len(other))
                other[at : at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            if len(other) >= 5:
                lines.append(other)
    rng.shuffle(lines)
    group = list(range(len(lines)))
    for i, a in enumerate(lines):
        for j, b in enumerate(lines[:i]):
            longer = max(len(a), len(b))
            if group[i] != group[j] and 5 * abs(len(a) - len(b)) <= longer and 5 * _edits(a, b) <= longer:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id bigint, text string")
    kept = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("text != ''").collect()}
    assert kept == set(group)


def test_lines_that_share_common_words_all_stay(spark):
    # Made-up lines that differ in two of five words, where one edit is allowed.
    rows = [(i, f"x{i} do not know y{i}", 5) for i in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, dropped_lines int")
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == ["doc_id", "text", "dropped_lines"]
    assert left.where("text != '' and dropped_lines = 0").count() == len(rows)


def test_lines_of_common_words_without_a_near_one_have_no_join_keys(spark):
    # Made-up lines: their pairs of words all stand in many places, their longer runs in few.
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=40)) for _ in range(500)]
    rows = [(i, text, 0, 40) for i, text in enumerate([*texts, f"{texts[0]} again"])]
    places = spark.createDataFrame(rows, "hash bigint, text string, line bigint, size bigint")
    keys = line_dedup.join_keys(places, places, places, 5, 80)
    assert keys.select("line_key").distinct().count() == 2
    assert keys.groupBy("join_key").count().where("count > 1").count() > 0


def test_lines_that_share_a_key_meet_across_batches():
    def row(key, line, parity):
        return key, line, 10, parity, 0

    far = (1 << 40) - 1
    long = [row(3, i, 0) for i in range(200)]
    rows = [row(1, 1, 0), row(1, 2, far), row(2, 1, 0), row(2, 2, far), row(2, 3, 1), *long, row(4, 7, 0)]
    names = ["join_key", "line_key", "size", "high", "low"]
    for step in (1, 2, 70, len(rows)):
        batches = [pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows[i : i + step]]) for i in range(0, len(rows), step)]
        found = [(r["join_key"], r["line_key"], r["first"]) for batch in line_dedup._meetings(80)(iter(batches)) for r in batch.to_pylist()]
        assert found == [(2, 1, None), (2, 3, 1), (3, 0, None), *((3, i, 0) for i in range(1, 200))]


def test_only_lines_of_other_words_are_told_apart_before_edits_are_counted():
    # Made-up lines: the second words are edited copies of the first, the third ones all differ.
    rng = random.Random(8)
    pairs = []
    for size in (5, 20, 300):
        line = [f"w{rng.randrange(5_000)}" for _ in range(size)]
        near = list(line)
        for _ in range(size // 5):
            near[rng.randrange(size)] = f"x{rng.randrange(5_000)}"
        pairs += [(line, near), (line, [f"y{i}" for i in range(size)])]
    sides = [pa.RecordBatch.from_pydict({"line_key": range(len(pairs)), "text": [" ".join(p[i]) for p in pairs]}) for i in (0, 1)]
    a, b = (next(line_dedup._one_sign_a_word(iter([side]))) for side in sides)
    batch = pa.RecordBatch.from_arrays([a["line_key"], b["line_key"], a["wording"], b["wording"]], names=["a", "b", "a_text", "b_text"])
    assert [x for left in line_dedup._alike(80)(iter([batch])) for x in left["a"].to_pylist()] == [0, 2, 4]


def test_documents_that_keep_all_lines_are_not_shuffled(spark):
    docs = spark.createDataFrame([(i, f"line number {i} of its own {i}") for i in range(50)], "doc_id bigint, text string")
    plan = line_dedup.drop_repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    _, *first_branch = plan[plan.index("Union") :].split("\n")[:4]
    assert "Join" not in "".join(first_branch)


def test_letters_are_counted_in_little_memory():
    text = "".join(random.Random(2).choices("abc é", k=1_500_000))
    batch = pa.RecordBatch.from_pydict({"text": [text]})
    tracemalloc.start()
    found = next(toxicity._count_characters(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30_000_000
    letters = [c - 96 if 97 <= c <= 122 else 0 for c in text.encode()]
    counts = Counter(zip(letters, letters[1:], letters[2:]))
    assert dict(zip(found["triple"].to_pylist(), found["n"].to_pylist())) == {(x * 27 + y) * 27 + z: n for (x, y, z), n in counts.items()}


def test_very_similar_lines_agree_on_a_block_of_their_simhashes():
    rng = np.random.default_rng(1)
    line = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    near = np.append(line, line[:1])
    other = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    sizes = np.array([400, 401, 400])
    blocks = line_dedup._simhash_blocks(np.concatenate([line, near, other]), np.cumsum(sizes) - sizes, sizes)
    assert (blocks[:, 0] == blocks[:, 1]).any() and not (blocks[:, 0] == blocks[:, 2]).any()


def test_contamination_of_repeated_rows_is_that_of_one(spark):
    passage = " ".join(f"word{i}" for i in range(13))
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    once = [(1, f"so {passage} it goes")]
    results = [phrase_index.contamination(spark.createDataFrame(once * n, "doc_id bigint, text string"), items).collect() for n in (1, 3)]
    assert results[0][0].n_hit == 13 and results[0][0].contaminated
    assert results[1] == results[0] * 3


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert jaccard_groups(none).isEmpty()
    assert score_texts(none.withColumn("held_out", F.lit(False))).isEmpty()
    assert phrase_index.contamination(none, items).isEmpty()
    assert secret_ledger.secret_findings(none).isEmpty()
    assert quality_rules.judge_quality(none, labels).isEmpty()
    assert toxicity.toxicity_scores(none, labels).isEmpty()
    assert licence_scan.scan_licences(none).isEmpty()
    assert line_dedup.drop_repeated_lines(none).isEmpty()
    if "TOKENIZER_DIR" in os.environ:
        assert packing.pack_documents(none).isEmpty()
