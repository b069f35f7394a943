"""Quality rules learned as a decision list and applied as one Spark condition.

Sequential covering: a rule starts empty and gains the threshold that best
separates poor from good texts until it covers poor ones only; it is then
pruned on labelled rows it was not grown on, and the rows it covers are set
aside before the next rule is grown.  Each step is one aggregate over the
labelled statistics, of which only a count per statistic and threshold comes
back.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import WHITE_SPACE, let, words
from reelhouse.llm.stored import stored

SYMBOLS = "#*$%&|<>"
MAX_RULES = 8
MAX_CONDITIONS = 3
CUTS = 32
#: Share of poor texts among those a rule covers, from which it is kept.
LEAST_PRECISION = 0.8

#: Statistics that rules may use, over the columns of :func:`text_statistics`.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "words_per_line": "n_words / n_lines",
    "distinct_word_share": "n_distinct_words / n_words",
}


def _repeated_words(w: Column) -> Column:
    """Number of words inside a window of three words that occurs twice or more."""

    def among(windows: Column) -> Column:
        def marked(ranked: Column) -> Column:
            last = F.size(ranked) - 1
            twice = F.filter(
                F.sequence(F.lit(0), last),
                lambda k: ((k > 0) & (F.get(ranked, k)["h"] == F.get(ranked, k - 1)["h"]))
                | ((k < last) & (F.get(ranked, k)["h"] == F.get(ranked, k + 1)["h"])),
            )
            covered = F.flatten(F.transform(twice, lambda k: let(F.get(ranked, k)["i"], lambda i: F.array(i, i + 1, i + 2))))
            return F.size(F.array_distinct(covered))

        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(ranked, marked)).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) > 3, let(windows, among)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over every whole text of ``docs`` (doc_id, text); null texts count as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"), F.size(F.array_distinct(w)).alias("n_distinct_words"), _repeated_words(w).alias("n_repeat_words")
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    counted = docs.select(
        "doc_id",
        let(words(text, WHITE_SPACE), of_words).alias("w"),
        let(lines, of_lines).alias("l"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    names = ("w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "w.n_distinct_words")
    return counted.select("doc_id", *[F.col(n).cast("bigint").alias(n.split(".")[-1]) for n in names])


def feature(name: str) -> Column:
    """A statistic's value; a share of nothing is 0."""
    over, _, under = FEATURES[name].partition(" / ")
    value = F.try_divide(F.col(over), F.col(under)) if under else F.col(over).cast("double")
    return F.coalesce(value, F.lit(0.0))


def _bin(name: str, cuts: list[float]) -> Column:
    """Number of thresholds that the statistic exceeds."""
    value = feature(name)
    passed = F.size(F.filter(F.array(*map(F.lit, cuts or [0.0])), lambda cut: value > cut))
    return F.struct(F.lit(name).alias("feature"), passed.alias("bin"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = feature(self.feature)
        return value > self.cut if self.above else value <= self.cut


def _all(rule: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def learn_rules(labelled: DataFrame) -> list[list[Condition]]:
    """Rules for poor texts, in order, from statistics with a column ``poor`` (boolean)."""
    rows = stored(
        labelled.where("poor is not null").withColumn("grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0), "labelled_statistics"
    )
    shares = [i / CUTS for i in range(1, CUTS)]
    cuts = rows.groupBy("poor").agg(*[F.percentile_approx(feature(n), shares, 1000).alias(n) for n in FEATURES]).collect()
    thresholds = {n: sorted({x for row in cuts for x in (row[n] or [])}) for n in FEATURES}
    poor = F.sum(F.col("poor").cast("bigint"))
    rules: list[list[Condition]] = []
    while len(rules) < MAX_RULES:
        left = rows.where(~reduce(lambda a, b: a | b, [_all(r) for r in rules], F.lit(False)))
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            bins = [_bin(name, cuts) for name, cuts in thresholds.items()]
            counts = (
                left.where(F.col("grow") & _all(rule))
                .select("poor", F.inline(F.array(*bins)))
                .groupBy("feature", "bin")
                .agg(poor.alias("poor"), F.count(F.lit(1)).alias("n"))
                .collect()
            )
            best = _best_condition(counts, thresholds)
            if best is None:
                break
            rule.append(best)
        if not rule:
            break
        held = left.where(~F.col("grow"))
        tried = held.agg(
            *[F.count_if(_all(rule[:k]) & F.col("poor")).alias(f"p{k}") for k in range(1, len(rule) + 1)],
            *[F.count_if(_all(rule[:k])).alias(f"n{k}") for k in range(1, len(rule) + 1)],
        ).first()
        worth = {k: (2 * tried[f"p{k}"] - tried[f"n{k}"]) / max(1, tried[f"n{k}"]) for k in range(1, len(rule) + 1)}
        size = max(worth, key=lambda k: (worth[k], -k))
        if tried[f"p{size}"] < LEAST_PRECISION * max(1, tried[f"n{size}"]):
            break
        rules.append(rule[:size])
    return rules


def _best_condition(counts: list, thresholds: dict[str, list[float]]) -> Condition | None:
    """The threshold with the greatest information gain for poor texts, None if none gains."""
    best, gain = None, 1e-9
    for name, cuts in thresholds.items():
        rows = sorted((r.bin, r.poor, r.n) for r in counts if r.feature == name)
        all_poor, total = sum(r[1] for r in rows), sum(r[2] for r in rows)
        if not all_poor or all_poor == total:
            return None
        before = math.log2(all_poor / total)
        for k, cut in enumerate(cuts):
            below = [r for r in rows if r[0] <= k]
            p, n = sum(r[1] for r in below), sum(r[2] for r in below)
            for above, poor, size in ((False, p, n), (True, all_poor - p, total - n)):
                found = poor * (math.log2(poor / size) - before) if poor else 0.0
                if found > gain:
                    best, gain = Condition(name, above, cut), found
    return best


def verdict(rules: list[list[Condition]]) -> Column:
    """The list as one ordered condition: false for texts that a rule covers, else true."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(_all(rule), False)
    return out.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict for every row of ``docs``; ``labels`` (doc_id, quality 0 or 1) teach the rules.

    A text fails outright (``base_failed``) with under 50 words or with more
    than half of its words in repeated windows; others are ``kept`` unless a
    learned rule covers them.  Without labels no rule is learned.
    """
    statistics = stored(text_statistics(docs), "text_statistics")
    taught = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.max("quality") == 0).alias("poor"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rules = learn_rules(statistics.where(~failed).join(taught, "doc_id"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )
