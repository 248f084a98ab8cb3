"""Credentials in texts, by pattern and by learnt format.

Patterns find assignments, access keys and long hexadecimal strings.  From a
sample of all they find a probabilistic automaton is inferred: the prefix tree
of their character classes, with statistically compatible states merged.  Any
other string that looks more like a credential than like ordinary text, by the
likelihood of its format under two such automata, is added.  With too few
examples to learn from, nothing is added.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import Span, Taken, find_spans

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Credentials, and ordinary words, used to learn the formats.
SAMPLE_STRINGS = 600
#: With fewer of either, steps never seen would count as likely.
MIN_EXAMPLES = 50
#: Log-likelihood ratio a character, in nats, from which a string is added.
MIN_RATIO = 0.5


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns by start, then kind."""
    found = [("assign", m.start(), m.end(), False) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [("access", m.start(), m.end(), False) for m in _ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), False) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Unbroken strings of at least 16 characters that mix letters and digits."""
    return [m.span() for m in _CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])]


def classes(string: str) -> str:
    """0 for digits, h for a-f, a for other small and A for capital letters."""
    return "".join("0" if c.isdigit() else "h" if c in "abcdef" else "a" if c.islower() else "A" if c.isupper() else c for c in string)


class Automaton:
    """A deterministic automaton with a probability for every step, inferred
    from example strings.  States of the examples' prefix tree are merged when
    a Hoeffding bound finds no difference between what follows them."""

    def __init__(self, examples: list[str], confidence: float = 0.05):
        self.steps: list[dict[str, int]] = [{}]
        self.counts: list[Counter] = [Counter()]
        for example in examples:
            state = 0
            for symbol in example:
                self.counts[state][symbol] += 1
                if symbol not in self.steps[state]:
                    self.steps[state][symbol] = len(self.steps)
                    self.steps.append({})
                    self.counts.append(Counter())
                state = self.steps[state][symbol]
            self.counts[state][""] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()

    def _merge_states(self) -> None:
        settled, border = [0], [(0, s) for s in sorted(self.steps[0])]
        while border:
            parent, symbol = border.pop(0)
            state = self.steps[parent][symbol]
            if state in settled:
                continue
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
                border += [(state, s) for s in sorted(self.steps[state])]
            else:
                self.steps[parent][symbol] = match
                self._fold(match, state)
                known = set(settled)
                border += [(s, x) for s in settled for x in sorted(self.steps[s]) if self.steps[s][x] not in known and (s, x) not in border]

    def _alike(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > allowed for s in self.counts[a].keys() | self.counts[b].keys()):
                return False
            pairs += [(self.steps[a][s], self.steps[b][s]) for s in self.steps[a].keys() & self.steps[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a subtree to the states its strings now reach."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for symbol, child in self.steps[b].items():
                if symbol in self.steps[a]:
                    pairs.append((self.steps[a][symbol], child))
                else:
                    self.steps[a][symbol] = child

    def log_likelihood(self, string: str) -> float:
        """Of the string's characters; unseen steps get a small probability."""
        total, state = 0.0, 0
        for symbol in string:
            seen = self.counts[state]
            total += math.log((seen[symbol] + 0.1) / (seen.total() + 1))
            state = self.steps[state].get(symbol, 0)
        return total


class FormatModel:
    """How much more a string's format resembles credentials than text; of no
    string anything is said when there are fewer than MIN_EXAMPLES of either."""

    def __init__(self, credentials: list[str], ordinary: list[str]):
        self.learnt = min(len(credentials), len(ordinary)) >= MIN_EXAMPLES
        self.credential = Automaton([classes(x) for x in credentials])
        self.ordinary = Automaton([classes(x) for x in ordinary])

    def ratio(self, string: str) -> float:
        if not self.learnt:
            return -math.inf
        form = classes(string)
        return (self.credential.log_likelihood(form) - self.ordinary.log_likelihood(form)) / max(len(form), 1)


def _rank(string: str) -> int:
    """A random but fixed place of a string among all strings."""
    return int.from_bytes(blake2b(string.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def learn_formats(docs: DataFrame, sample_strings: int = SAMPLE_STRINGS) -> FormatModel:
    """Formats of ``sample_strings`` credentials, drawn evenly by kind from all
    that patterns find in ``docs``, and of as many ordinary long words."""

    def examples(text: str) -> Iterator[tuple[str, str]]:
        for kind, s, e, _ in pattern_spans(text):
            yield kind, re.split(r"""[\s:="']+""", text[s:e])[-1]
        for word in text.split()[::50]:
            if len(word) >= 4 and not any(c.isdigit() for c in word):
                yield "ordinary", word

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The first strings by rank of every task hold the first ones of all.
        first: dict[str, list[tuple[int, str]]] = {}
        for batch in batches:
            found: dict[str, set[str]] = {}
            for kind, string in chain.from_iterable(examples(t) for t in batch["text"] if t):
                if string:
                    found.setdefault(kind, set()).add(string)
            for kind, strings in found.items():
                first[kind] = sorted({*first.get(kind, []), *((_rank(x), x) for x in strings)})[:sample_strings]
        yield pd.DataFrame([(k, *x) for k, ranked in first.items() for x in ranked], columns=["kind", "rank", "string"])

    found = docs.select("text").mapInPandas(mapped, "kind string, rank long, string string").persist()
    take = lambda kind: [r.string for r in found.filter(F.col("kind") == kind).distinct().orderBy("rank", "string").limit(sample_strings).collect()]
    by_kind, ordinary = [take(kind) for kind in KINDS], take("ordinary")
    found.unpersist()
    credentials = dict.fromkeys(x for x in chain.from_iterable(zip_longest(*by_kind)) if x)
    return FormatModel(list(credentials)[:sample_strings], ordinary)


def find_secrets(docs: DataFrame, model: FormatModel | None = None) -> DataFrame:
    """doc_id and the spans of every text of ``docs``, one row per row.  Spans
    of the patterns come as found; those that ``model`` adds do not overlap
    them and have the kind ``format``."""
    model = model or learn_formats(docs)

    def finder(texts: list[str]) -> list[list[Span]]:
        out = []
        for text in texts:
            base = pattern_spans(text)
            taken = Taken([x[1:3] for x in base])
            added = [("format", s, e, True) for s, e in candidates(text) if not taken.overlaps(s, e) and model.ratio(text[s:e]) >= MIN_RATIO]
            out.append(sorted(base + added, key=lambda x: (x[1], (*KINDS, "format").index(x[0]))))
        return out

    return find_spans(docs, finder)
