"""Secrets in all versions of all files, with each distinct content scanned once.

A file's versions mostly repeat earlier contents.  The ledger names every
content by its SHA-256 and records which version of which rule has seen it, so
a run scans only the pairs it lacks and joins the findings back to every path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import let
from reelhouse.llm.stored import stored


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those for which ``keep`` (if given) does not match are dropped."""

    kind: str
    version: int
    pattern: str
    keep: str | None = None


#: Kinds of secrets, in the order in which spans at one place are listed.
RULES = (
    Rule(
        "assign", 1,
        "(?:(?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]+",
        "^[A-Za-z_]+[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9+/_.=-]{8,}$",
    ),
    Rule("access", 1, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, "[0-9a-f]{32,}"),
    Rule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", 1, "eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+"),
    Rule("host_token", 1, "gh[pousr]_[A-Za-z0-9]{36,}"),
)


def spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end, kind) of the rule's matches, in characters, end exclusive.

    Splitting at a pattern gives the texts between its matches; their lengths
    and those of the matches add up to the places.
    """
    no_spans = F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")

    def placed(found: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        pairs = F.arrays_zip(F.transform(between, F.length).alias("gap"), found.alias("match"))
        start = F.struct(F.lit(0).alias("at"), no_spans.alias("spans"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + pair["gap"]
            end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
            wanted = pair["match"].isNotNull()
            if rule.keep:
                wanted = wanted & pair["match"].rlike(rule.keep)
            span = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            return F.struct(
                end.alias("at"), F.when(wanted, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans")
            )

        return F.aggregate(pairs, start, step, lambda state: state["spans"])

    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.when(text.rlike(rule.pattern), let(found, placed)).otherwise(no_spans)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, kind, version, spans): one ledger row for each blob and rule, findings or not."""
    entries = [
        F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans"))
        for r in rules
    ]
    return blobs.select("blob", F.inline(F.array(*entries)))


def update_ledger(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The ledger rows that ``versions`` (blob, text) need and ``ledger`` lacks.

    A row says that a rule's version has seen a blob, and holds what it found.
    """
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    if ledger is None:
        return scan(blobs, rules)
    new = []
    for rule in rules:
        seen = ledger.where((F.col("kind") == rule.kind) & (F.col("version") == rule.version))
        new.append(scan(versions.join(seen, "blob", "left_anti").groupBy("blob").agg(F.first("text").alias("text")), (rule,)))
    out = new[0]
    for part in new[1:]:
        out = out.unionByName(part)
    return out


def _count(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")


def _listed(found: Column, order: list[str]) -> Column:
    place = F.create_map(*[x for i, kind in enumerate(order) for x in (F.lit(kind), F.lit(i))])
    ranked = F.array_sort(
        F.transform(found, lambda s: F.struct(s["start"], place[s["kind"]].alias("rank"), s["end"], s["kind"]))
    )
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every row of ``docs`` (doc_id, text): n_assign, n_access, n_hex, base_sha256, spans.

    ``spans`` lists kind:start:end of every finding by start; ``base_sha256``
    is the digest of that list for the first three kinds.  Null texts count as
    empty and hold nothing; rows that repeat share one scan.
    """
    text = F.coalesce("text", F.lit(""))
    versions = docs.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    entries = update_ledger(versions.select("blob", "text"), ledger, rules)
    if ledger is not None:
        current = F.concat_ws(":", "kind", "version").isin([f"{r.kind}:{r.version}" for r in rules])
        entries = entries.unionByName(ledger.where(current))
    # Only findings are needed to answer; most blobs have none.
    found = entries.where(F.size("spans") > 0)
    found = stored(found.groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("found")), "secret_findings")
    order = [r.kind for r in rules]
    base = order[:3]
    return (
        versions.select("doc_id", "blob")
        .join(found, "blob", "left")
        .withColumn("found", F.coalesce("found", F.expr("cast(array() as array<struct<start:int,end:int,kind:string>>)")))
        .select(
            "doc_id",
            *[_count(F.col("found"), kind).alias(f"n_{kind}") for kind in base],
            F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(base)), order), 256).alias("base_sha256"),
            _listed(F.col("found"), order).alias("spans"),
        )
    )
