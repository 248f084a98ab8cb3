"""Rule-based quality filter, built from DataFrame functions only.

``text_statistics`` counts what the rules need; ``plan_cascade`` measures each
rule on a sample and orders the rules by documents rejected per unit of cost;
``apply_rules`` evaluates them in that order and stops at the first failure.
The order changes only how fast a document is judged, never the judgement.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is evaluated once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def count_of(text: Column, characters: str) -> Column:
    """How many of the text's characters are among ``characters``."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def word_list(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACES}]+"), lambda w: w != "")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _covered(positions: Column) -> Column:
    """Words covered by three-word windows at the given sorted positions."""
    return F.aggregate(
        positions,
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda acc, p: F.struct(p.alias("last"), (acc["n"] + F.least(F.lit(3), p - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )


def _repeats(windows: Column) -> Column:
    """Words in windows whose hash occurs at least twice: windows sorted by
    hash stand beside their equals."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(s: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
        twice = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    return _covered(let(placed, positions))


def repeated_words(words: Column) -> Column:
    """Words lying in a three-word window found twice or more in the text."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2))))
    repeats = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_repeats(h)))
    return repeats.cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``statistics``: n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words.  A null text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    of_words = let(word_list(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), repeated_words(w).alias("n_repeat_words")))
    stats = let(
        of_words,
        lambda w: F.struct(
            w["n_words"].alias("n_words"),
            w["word_chars"].alias("word_chars"),
            count_of(text, SYMBOLS).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
        ),
    )
    return docs.withColumn("statistics", stats)


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a document that the rule throws out; it may use
    the columns text and statistics."""

    name: str
    rejects: Column


def too_short_or_repetitive() -> Column:
    """Under 50 words, or more than half the words in repeated windows."""
    s = F.col("statistics")
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def default_rules() -> list[Rule]:
    """Thresholds common for web text; each is far from ordinary prose."""
    s, text = F.col("statistics"), F.coalesce(F.col("text"), F.lit(""))
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    return [
        Rule("many symbols", 10 * s["n_symbols"] > 3 * s["n_words"]),
        Rule("many repeated lines", 10 * s["n_dup_lines"] > 5 * F.size(F.split(text, "\n"))),
        Rule("odd word length", (s["word_chars"] < 2 * s["n_words"]) | (s["word_chars"] > 15 * s["n_words"])),
        Rule("shouting", 10 * count_of(text, "!") > 3 * s["n_words"]),
        Rule("few letters", 10 * letters < 6 * s["word_chars"]),
        Rule("cut-off lines", 10 * F.regexp_count(text, F.lit(r"(\.\.\.|…)[ \t]*(\n|$)")) > 3 * F.size(F.split(text, "\n"))),
    ]


def plan_cascade(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejected documents per second on a sample of about
    ``sample_rows`` rows of ``docs``, best first."""
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = text_statistics(docs.select("text").sample(share, seed=7)).persist()
    try:
        sample.count()

        def timed(condition: Column) -> tuple[float, float]:
            start = time.perf_counter()
            rate = sample.agg(F.avg(F.coalesce(condition, F.lit(False)).cast("int"))).first()[0] or 0.0
            return time.perf_counter() - start, rate

        floor = min(timed(F.lit(True))[0] for _ in range(2))
        gain = {}
        for rule in rules:
            seconds, rate = timed(rule.rejects)
            gain[rule.name] = rate / max(seconds - floor, 1e-3)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -gain[r.name])


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """``measured`` with ``rejected_by``: the first rule in the given order
    that throws the document out, null for a kept one.  Later rules are not
    evaluated for it."""
    verdict = None
    for rule in rules:
        verdict = F.when(rule.rejects, rule.name) if verdict is None else verdict.when(rule.rejects, rule.name)
    return measured.withColumn("rejected_by", F.lit(None).cast("string") if verdict is None else verdict)


def judge(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Every row of ``docs`` with the columns statistics, base_failed,
    rejected_by and kept.  Columns of these names in ``docs`` are replaced.
    Null and empty texts fail; equal rows are judged alike; an empty table
    gives an empty result."""
    ordered = plan_cascade(docs, default_rules() if rules is None else rules)
    base = Rule("too short or repetitive", too_short_or_repetitive())
    judged = apply_rules(text_statistics(docs), [base, *ordered])
    return judged.withColumn("base_failed", base.rejects).withColumn("kept", F.col("rejected_by").isNull())
