"""Personal data in texts, by pattern and by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers.  Everything that
looks like one of these, valid or not, becomes a node of a conditional random
field over the document.  Neighbouring nodes share a potential, and so do
distant ones with the same or a similar string; loopy message passing then
settles on labels that agree across the document and adds what the patterns
missed, such as a mistyped card number.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import Span, Taken, find_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
# A run that begins no match is passed over as a whole, as no later part of it
# begins one either; else long runs would take time with their square.
_EMAIL = re.compile(r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+")
_IP = re.compile(r"([0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+))|[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9])*")
_ADDRESS = re.compile(r"([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+)|[A-Za-z0-9._%+-]+")

MIN_PROBABILITY = 0.9
ROUNDS = 8


def luhn(digits: str) -> bool:
    """Whether a number passes the check digit of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns that pass their checks, by kind, then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span(), False) for m in _EMAIL.finditer(text) if m[1]]
    found += [("ip", *m.span(), False) for m in _IP.finditer(text) if m[1] and all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[1].split(".")))]
    found += [("card", *m.span(), False) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span(), False) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def nodes(text: str) -> list[tuple[int, int]]:
    """Spans of numbers and addresses, in order."""
    found = [m.span() for m in _ADDRESS.finditer(text) if m[1]] if "@" in text else []
    addresses = Taken(found)
    found += [m.span() for m in _NUMBER.finditer(text) if not addresses.overlaps(*m.span())]
    return sorted(found)


def shape(string: str) -> str:
    """The string with every digit as 0 and every letter as a."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "0", string))


def features(string: str) -> list[float]:
    """Format features of a node; the check digit is not among them."""
    n, groups = len(_digits(string)), len(re.findall(r"[0-9]+", string))
    flags = ["@" in string, "@" in string and "." in string.split("@")[-1], string[:1] == "+", "(" in string, " " in string, string.count(".") == 3, "." in string, "-" in string]
    sizes = [n < 5, 5 <= n < 9, 9 <= n < 13, 13 <= n < 20, n >= 20]
    return [1.0, *map(float, flags), *map(float, sizes), float(groups == 1), float(groups == 4)]


def known_labels(text: str, places: list[tuple[int, int]], base: list[Span]) -> list[int]:
    """For each node its index in LABELS by the patterns, or -1 for a string
    that only failed a pattern's check, from which nothing is learnt."""
    by_kind = [(LABELS.index(k), Taken([s[1:3] for s in base if s[0] == k])) for k in {s[0] for s in base}]
    labels = []
    for start, end in places:
        string = text[start:end]
        unsure = 9 <= len(_digits(string)) <= 19 or "@" in string
        labels.append(next((k for k, spans in by_kind if spans.overlaps(start, end)), -1 if unsure else 0))
    return labels


@dataclass
class RandomField:
    """Potentials of the field: ``weights`` scores labels by features,
    ``neighbour`` and ``similar`` score pairs of labels along either link."""

    weights: np.ndarray
    neighbour: np.ndarray
    similar: np.ndarray

    def marginals(self, x: np.ndarray, links: np.ndarray, alike: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Label probabilities of every node after loopy message passing.
        ``links`` holds pairs of nodes, ``alike`` which of them are skip links,
        ``known`` a label for nodes that a pattern decided, else -1."""
        own = x @ self.weights
        own[known > 0] = -20.0
        own[known > 0, known[known > 0]] = 20.0
        if not len(links):
            return _normal(own)
        source, target = np.concatenate([links, links[:, ::-1]]).T
        pair = np.where(np.concatenate([alike, alike])[:, None, None], self.similar, self.neighbour)
        back = np.roll(np.arange(len(source)), len(links))
        message = np.zeros((len(source), len(LABELS)))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, message)
            sent = np.log(np.exp((belief[source] - message[back])[:, :, None] + pair - 40).sum(axis=1) + 1e-300)
            message = 0.5 * message + 0.5 * (sent - sent.max(axis=1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, message)
        return _normal(belief)


def _normal(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def link_nodes(strings: list[str], offset: int = 0) -> tuple[list[tuple[int, int]], list[bool]]:
    """Links between neighbours, and from each node to the last earlier one
    with the same digits or the same shape: as many as nodes, at most thrice."""
    pairs, alike, last = [], [], {}
    for i, string in enumerate(strings):
        if i:
            pairs.append((offset + i - 1, offset + i))
            alike.append(False)
        for key in {("digits", _digits(string)), ("shape", shape(string))}:
            if key in last:
                pairs.append((offset + last[key], offset + i))
                alike.append(True)
            last[key] = i
    return pairs, alike


def learn_field(docs: DataFrame) -> RandomField:
    """Fits the field to all that the patterns find in ``docs``.  Features take
    few values, so equal nodes are counted instead of sampled."""

    def mapped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                places, previous = nodes(text or ""), -1
                for (s, e), label in zip(places, known_labels(text, places, pattern_spans(text or "")), strict=True):
                    if label >= 0:
                        counts[tuple(features(text[s:e])), label, previous] += 1
                    previous = label
        yield pd.DataFrame([(list(x), *rest, n) for (x, *rest), n in counts.items()], columns=["x", "label", "previous", "n"])

    found = docs.select("text").mapInPandas(mapped, "x array<double>, label int, previous int, n long")
    seen = pd.DataFrame(sorted(found.groupBy("x", "label", "previous").agg(F.sum("n")).collect()), columns=["x", "label", "previous", "n"])
    n = len(LABELS)
    x = np.array(seen["x"].tolist(), np.float64).reshape(-1, len(features("")))
    y, times = seen["label"].to_numpy(np.int64), seen["n"].to_numpy(np.float64)
    weights = np.zeros((x.shape[1], n))
    balance = times / np.maximum(np.bincount(y, times, minlength=n), 1)[y] / n
    for _ in range(400):
        weights += 5.0 * (x.T @ ((np.eye(n)[y] - _normal(x @ weights)) * balance[:, None]) - 1e-4 * weights)
    both = seen[seen["previous"] >= 0]
    counts = np.ones((n, n))
    np.add.at(counts, (both["previous"].to_numpy(np.int64), both["label"].to_numpy(np.int64)), both["n"].to_numpy(np.float64))
    joint = counts / counts.sum()
    neighbour = 0.5 * np.log(joint / joint.sum(1, keepdims=True) / joint.sum(0, keepdims=True)).clip(-1, 1)
    return RandomField(weights, neighbour, 1.5 * np.eye(n))


def find_personal_data(docs: DataFrame, field: RandomField | None = None) -> DataFrame:
    """doc_id and the spans of every text of ``docs``, one row per row: what
    the patterns find, and what the field adds beside them."""
    field = field or learn_field(docs)

    def finder(texts: list[str]) -> list[list[Span]]:
        bases = [pattern_spans(t) for t in texts]
        x, pairs, alike, known, places = [], [], [], [], []
        for i, text in enumerate(texts):
            spans = nodes(text)
            strings = [text[s:e] for s, e in spans]
            more, skips = link_nodes(strings, len(x))
            pairs, alike = pairs + more, alike + skips
            x += [features(s) for s in strings]
            known += known_labels(text, spans, bases[i])
            places += [(i, s, e) for s, e in spans]
        out, taken = [list(b) for b in bases], [Taken([s[1:3] for s in b]) for b in bases]
        if x:
            p = field.marginals(np.array(x), np.array(pairs, np.int64).reshape(-1, 2), np.array(alike, bool), np.array(known))
            best = p.argmax(axis=1)
            for at in np.flatnonzero((best > 0) & (p.max(axis=1) >= MIN_PROBABILITY)):
                i, s, e = places[at]
                if not taken[i].overlaps(s, e):
                    out[i].append((LABELS[best[at]], s, e, True))
        return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in out]

    return find_spans(docs, finder)
