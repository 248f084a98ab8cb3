"""Texts that are long, or made to break a pattern or a hash; all are made up."""

import re
import time

import numpy as np

from zonalytics.llm import decontamination, line_dedup, packing, pii, secrets, shingle_join
from zonalytics.llm.text import Hashes

LUHN_CARD = "4111 1111 1111 1111"  # a well-known test number


def thue_morse(a, b, doublings):
    for _ in range(doublings):
        a, b = a + b, b + a
    return a, b


def test_different_long_lines_stay(spark):
    lines = thue_morse("a", "b", 11)
    assert len({int(Hashes(np.frombuffer(x.encode(), np.uint8)).spans(np.array([0]), np.array([len(x)]))[0]) for x in lines}) == 2
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    assert {r.text for r in line_dedup.remove_repeated_lines(docs).collect()} == set(lines)
    assert {r.component_id for r in shingle_join.link_similar(docs).collect()} == {0, 1}


def plain_spans(text):
    """The patterns as stated, tried at every place."""
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    found = [("email", *m.span(), False) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span(), False) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span(), False) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m))]
    return found + [("phone", *m.span(), False) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


def test_patterns_match_where_they_are_stated_to():
    rng = np.random.default_rng(8)
    parts = ["a", "b-c", "@", ".", "x@y.z", "_", "1", "25", "256", "0", " ", "-", "+", "+1 (555) 010-9999", "1.2.3.4", LUHN_CARD, "é"]
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert pii.pattern_spans(text) == plain_spans(text)


def test_long_runs_take_no_time_and_long_numbers_do_not_fail():
    started = time.process_time()
    for text in ("7" * 300_000 + " a@b.c", "a" * 300_000 + "@", "0" * 9000 + "1.2.3.4", "1." * 100_000, "+" * 100_000, "a." * 100_000 + "@b.c"):
        pii.pattern_spans(text)
        pii.nodes(text)
        secrets.pattern_spans(text)
    assert time.process_time() - started < 20
    assert pii.pattern_spans("0" * 9000 + "1.2.3.4") == [("ip", 0, 9007, False)]


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "some words", 5), (None, None, 6)], "doc_id long, text string, found_id int")
    items = spark.createDataFrame([(1, "an item of a benchmark")], "item_id long, text string")
    assert decontamination.remove_contaminated(docs, items).columns == docs.columns


def test_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none).isEmpty() and pii.find_personal_data(none).isEmpty() and secrets.find_secrets(none).isEmpty()
