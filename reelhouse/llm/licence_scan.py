"""Licence notices in texts, found with a suffix automaton of licence wordings.

The automaton holds every word sequence of all templates.  Running a text
through it gives, at each word, the longest sequence that ends there and occurs
in a template (its matching statistics).  Long matches that follow each other
in the text and in a template are chained into a span, and a template that is
mostly covered labels the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelhouse.llm.licence_texts import PHRASES, TEMPLATES
from reelhouse.llm.words import ALPHANUMERIC, slices, split_words, word_hashes

#: Words that a match needs to join a chain, and that may lie between two matches.
LEAST_MATCH = 4
GAP = 12
LEAST_COVERED = 0.6


@dataclass
class State:
    length: int
    link: int
    steps: dict[int, int] = field(default_factory=dict)
    ends: set[tuple[int, int]] = field(default_factory=set)
    phrases: list[tuple[int, int]] = field(default_factory=list)


class SuffixAutomaton:
    """Generalised suffix automaton of several token sequences."""

    def __init__(self, sequences: list[list[int]]) -> None:
        self.states = [State(0, -1)]
        for number, sequence in enumerate(sequences):
            last = 0
            for place, token in enumerate(sequence):
                last = self._extend(last, token)
                self.states[last].ends.add((number, place + 1))
        for state in sorted(self.states[1:], key=lambda s: -s.length):
            self.states[state.link].ends |= state.ends

    def _extend(self, last: int, token: int) -> int:
        states = self.states
        if token in states[last].steps:
            after = states[last].steps[token]
            return after if states[after].length == states[last].length + 1 else self._split(last, token, after)
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        at = last
        while at >= 0 and token not in states[at].steps:
            states[at].steps[token] = new
            at = states[at].link
        if at >= 0:
            after = states[at].steps[token]
            states[new].link = after if states[after].length == states[at].length + 1 else self._split(at, token, after)
        return new

    def _split(self, at: int, token: int, after: int) -> int:
        """A copy of ``after`` that ends the shorter sequences only."""
        states, copy = self.states, len(self.states)
        states.append(State(states[at].length + 1, states[after].link, dict(states[after].steps)))
        states[after].link = copy
        while at >= 0 and states[at].steps.get(token) == after:
            states[at].steps[token] = copy
            at = states[at].link
        return copy

    def walk(self, tokens: list[int]) -> Iterator[tuple[int, int]]:
        """(state, length) of the longest known sequence that ends at each token."""
        state, length, states = 0, 0, self.states
        for token in tokens:
            while state and token not in states[state].steps:
                state = states[state].link
                length = states[state].length
            if token in states[state].steps:
                state = states[state].steps[token]
                length += 1
            yield state, length


class LicenceScanner:
    """Phrases and templates, ready to scan texts of word hashes."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]) -> None:
        wordings = pa.array([*phrases, *templates.values()], pa.string())
        self.labels = [*phrases.values(), *templates]
        self.n_phrases = len(phrases)
        words = split_words(wordings, ALPHANUMERIC)
        hashes = word_hashes(words)
        self.vocabulary, codes = np.unique(hashes, return_inverse=True)
        sequences = [codes[a:b].tolist() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        # A state knows the whole phrases that end where it ends: its own, and those of its shorter suffixes.
        states = self.automaton.states
        for state in sorted(states[1:], key=lambda s: s.length):
            shorter = states[state.link]
            whole = [(n, end) for n, end in state.ends if n < self.n_phrases and end == self.sizes[n]]
            state.phrases = [p for p in whole if shorter.length < p[1] <= state.length] + shorter.phrases
        self.shortest = min([LEAST_MATCH, *self.sizes[: self.n_phrases]])

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def matches(self, tokens: list[int], start: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrase places (start, number), and maximal matches (start, end, state), of a run of known words."""
        places, found, before = [], [], (0, 0)
        states = self.automaton.states
        for i, (state, length) in enumerate(self.automaton.walk(tokens)):
            if length <= before[1] and before[1] >= LEAST_MATCH:
                found.append((start + i - before[1], start + i, before[0]))
            places += [(start + i + 1 - size, n) for n, size in states[state].phrases if size <= length]
            before = (state, length)
        if before[1] >= LEAST_MATCH:
            found.append((start + len(tokens) - before[1], start + len(tokens), before[0]))
        return places, found

    def spans(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Template spans (label, first word, end, covered share) chained from a text's matches."""
        chains: dict[int, list[int]] = {}
        done: list[tuple[str, int, int, float]] = []

        def close(n: int) -> None:
            begin, end, _, covered = chains.pop(n)
            if covered >= LEAST_COVERED * self.sizes[n]:
                done.append((self.labels[n], begin, end, covered / self.sizes[n]))

        for begin, end, state in matches:
            options: dict[int, list[int]] = {}
            for n, place in self.automaton.states[state].ends:
                if n >= self.n_phrases:
                    options.setdefault(n, []).append(place)
            for n, places in options.items():
                chain = chains.get(n)
                if chain and begin - chain[1] <= GAP:
                    later = [p for p in places if p > chain[2]]
                    if later:
                        place = min(later)
                        chain[3] += min(end - max(begin, chain[1]), place - chain[2])
                        chain[1:3] = [end, place]
                        continue
                if chain and chain[3] > end - begin and begin - chain[1] <= GAP:
                    continue
                if chain:
                    close(n)
                chains[n] = [begin, end, min(places), end - begin]
        for n in list(chains):
            close(n)
        return sorted(done, key=lambda s: (s[1], s[2], s[0]))


def _scan(phrases: dict[str, str], templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, templates)
        for part in slices(batches):
            words = split_words(part.column("text"), ALPHANUMERIC)
            codes = scanner.codes(word_hashes(words))
            owner = np.repeat(np.arange(len(part)), words.counts)
            known = codes >= 0
            # Words outside all templates end every match, so only runs of known words are walked.
            new = np.flatnonzero(known & np.concatenate([[True], ~known[:-1] | (owner[1:] != owner[:-1])])[: len(known)])
            stop = np.flatnonzero(known & np.concatenate([~known[1:] | (owner[1:] != owner[:-1]), [True]])[: len(known)]) + 1
            long = stop - new >= scanner.shortest
            places: dict[int, list] = {}
            matches: dict[int, list] = {}
            for a, b in zip(new[long].tolist(), stop[long].tolist(), strict=True):
                text = int(owner[a])
                some, more = scanner.matches(codes[a:b].tolist(), a - int(words.first[text]))
                if some:
                    places.setdefault(text, []).extend(some)
                if more:
                    matches.setdefault(text, []).extend(more)
            rows = []
            for text, count in enumerate(words.counts.tolist()):
                base = places.get(text, [])
                spans = scanner.spans(matches.get(text, []))
                base_labels = {scanner.labels[n] for _, n in base}
                starts = [s for s, _ in base]
                rows.append({
                    "n_words": count, "n_base": len(base),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base_labels)),
                    "labels": ",".join(sorted(base_labels | {s[0] for s in spans})),
                    "score": 1.0 if base else min(1.0, max((s[3] for s in spans), default=0.0)),
                    "spans": [dict(zip(("label", "first", "end", "covered"), s, strict=True)) for s in spans],
                })
            out = pa.array(rows, _RESULT)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *out.flatten()], names=["doc_id", *(f.name for f in _RESULT)])

    return run


_SPAN = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("covered", pa.float64())])
_RESULT = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN)),
])


def scan_licences(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None
) -> DataFrame:
    """Licences named or quoted in every row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    whole phrases stand; ``labels`` adds the templates that are mostly
    covered, and ``spans`` says where.  ``score`` is the greatest covered share
    of a template, and 1 for a phrase.  Null, empty and blank texts have no
    words, places or labels; rows that repeat are scanned each.
    """
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _scan(PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates),
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, spans array<struct<label:string,first:bigint,end:bigint,covered:double>>",
    )
