"""Quality rules, line dedup, repeated strings and similar documents against
brute force on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from zonalytics.llm import line_dedup, quality_rules, repeats, shingle_join
from zonalytics.llm.cuckoo import CuckooFilter
from zonalytics.operators.components import connected_components

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, row string, kept string"


def made_up_words(rng, n):
    return ["".join(chr(97 + int(d)) for d in str(i)) for i in rng.integers(0, 5000, n)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    base = [made_up_words(rng, 120) for _ in range(6)]
    shared = " ".join(made_up_words(rng, 60))
    texts = [None, "", " \t\n ", "one", "One", "a b c d", "word " * 300, "äö" * 150, "äö" * 150]
    for i, words in enumerate(base):
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words[:60] + ["changed"] + words[61:])]
        texts += [" ".join(words[:40]) + "\n" + shared + "\n  A Common Line \n" + " ".join(made_up_words(rng, 30 * i))]
    ids = list(range(len(texts)))
    return [(i, t, "x", "y") for i, t in zip(ids, texts, strict=True)] + [(None, texts[10], "x", "y"), (3, "one", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_statistics_and_columns(docs):
    for r in quality_rules.judge(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(SPACES)]
        expected = (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(covered))
        assert tuple(r.statistics) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and r.row == "x"
        assert r.kept != r.base_failed


def test_rule_order_does_not_change_verdicts(docs):
    measured, rules = quality_rules.text_statistics(docs), quality_rules.default_rules()
    verdicts = [Counter((r.text, r.rejected_by is None) for r in quality_rules.apply_rules(measured, x).collect()) for x in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]


def without_repeats(rows):
    key = lambda line: line.strip(SPACES).lower()
    order = lambda i: (i is None, i)
    first = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), order(i)), order(i))
    keep = lambda i, line: len(key(line)) < 10 or first[key(line)] == order(i)
    return Counter((i, "\n".join(x for x in (t or "").split("\n") if keep(i, x))) for i, t, *_ in rows)


def test_repeated_lines_go(docs, rows):
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == without_repeats(rows)


def test_deleting_documents_brings_lines_back(spark, docs, rows):
    index = line_dedup.LineIndex(spark)
    index.insert(docs.filter("doc_id < 20"))
    index.insert(docs.filter("doc_id >= 20 OR doc_id IS NULL"))
    index.delete(docs.filter("doc_id < 12"))
    left = docs.filter("doc_id >= 12 OR doc_id IS NULL")
    assert Counter((r.doc_id, r.text) for r in index.clean(left).collect()) == without_repeats([r for r in rows if r[0] is None or r[0] >= 12])


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, 60_000, dtype=np.uint64)
    table = CuckooFilter(50_000)
    table.insert(hashes[:50_000])
    assert not table.full and table.contains(hashes[:50_000]).all() and table.contains(hashes[50_000:]).mean() < 0.01
    table.delete(hashes[:1000])
    again = CuckooFilter(state=table.to_bytes())
    assert again.contains(hashes[1000:50_000]).all() and again.contains(hashes[:1000]).mean() < 0.01


def test_repeated_strings_go(spark, docs, rows):
    raw = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen = Counter(b[i : i + 200] for _, b in raw for i in range(len(b) - 199))
    expected = Counter()
    for doc, b in raw:
        gone = {i + k for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for k in range(200)}
        expected[doc, bytes(x for i, x in enumerate(b) if i not in gone), len(gone), len(gone - {i + 1 for i in gone})] += 1
    levels = repeats.SuffixLevels(spark)
    for part in range(4):
        levels.add(docs.filter(f"coalesce(doc_id, 0) % 4 = {part}"))
    assert len(levels.levels) < 4
    for got in (repeats.remove_repeats(docs), repeats.remove_repeats(docs, levels)):
        assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in got.collect()) == expected


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_similar_documents_link(docs, rows):
    sets = [shingles(t) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = defaultdict(list)
    for (i, *_), g in zip(rows, group, strict=True):
        ids[g].append(i)
    smallest = {g: min((x for x in i if x is not None), default=None) for g, i in ids.items()}
    expected = Counter((i, len(s), smallest[g]) for (i, *_), s, g in zip(rows, sets, group, strict=True))
    assert Counter(map(tuple, shingle_join.link_similar(docs).collect())) == expected
    kept = shingle_join.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len({(g, t if not s else "") for g, s, (_, t, *_) in zip(group, sets, rows, strict=True)})


def test_signature_trees_find_every_close_pair():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**62, 80))[:64]
    sketches = [np.sort(np.concatenate([base[rng.permutation(64)[:44]], rng.integers(0, 2**62, 20)])) for _ in range(90)]
    tree = shingle_join.SignatureTree(sketches, np.full(90, 300), np.arange(90))
    found = {frozenset(map(int, p)) for left, right in tree.pairs(tree) for p in zip(left, right, strict=True)}
    assert all(frozenset((i, j)) in found for i in range(90) for j in range(i) if len(np.intersect1d(sketches[i], sketches[j])) >= 26)


def test_parities_never_differ_more_than_the_sets():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 400 * k, 300 * k, dtype=np.uint64)) for k in (1, 1, 2, 3, 5)]
    a, b = np.triu_indices(5, 1)
    found = shingle_join.differences([shingle_join.parities(s) for s in sets], a, b)
    assert all(0 < d <= len(np.setxor1d(sets[i], sets[j])) for d, i, j in zip(found, a, b, strict=True))


@pytest.mark.parametrize("closest_only", [True, False])
def test_pair_with_many_common_tokens_comes_from_one_group(closest_only):
    sets = [np.arange(i, 100 + i, dtype=np.uint64) for i in range(2)]
    rows = [{"token": t, "low": 0, "high": 0, "part": 0, "row": i, "component": i, "n": 100, "sketch": s[:64].tolist(),
             "parities": shingle_join.parities(s).tobytes(), "tokens": [5, 7, 9]} for t in (5, 7, 9) for i, s in enumerate(sets)]
    found = shingle_join._search(closest_only)(iter([pa.RecordBatch.from_pylist(rows)]))
    assert [p for batch in found for p in batch.to_pylist()] == [{"a": 0, "b": 1}]


def test_many_edits_of_one_text_make_few_candidates(spark, monkeypatch):
    """Each edited copy links to the original and hardly any to each other."""
    rng = np.random.default_rng(6)
    words = made_up_words(rng, 54)
    texts = [" ".join(words)] + [" ".join([*words[: i % 54], f"edit{i}", *words[i % 54 + 1 :]]) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(reversed(texts))], "doc_id long, text string")
    candidates, search = [], shingle_join._candidates
    monkeypatch.setattr(shingle_join, "_candidates", lambda *a, **k: candidates.append(search(*a, **k)) or candidates[-1])
    assert {r.component_id for r in shingle_join.link_similar(docs).collect()} == {0}
    assert sum(c.count() for c in candidates) < 4000


def test_documents_without_a_likely_partner_are_searched_once(spark, monkeypatch):
    """All share a passage and so meet in blocks, but only two are near copies."""
    rng = np.random.default_rng(8)
    passage = made_up_words(rng, 60)
    texts = [" ".join(passage + made_up_words(rng, 60)) for _ in range(12)]
    texts.append(texts[3] + " more")
    rows = [*enumerate(texts), (None, texts[5] + " words"), (20, None), (3, texts[3])]
    searched, search = [], shingle_join._candidates
    monkeypatch.setattr(shingle_join, "_candidates", lambda block, *a, **k: searched.append(block.select("row").distinct().count()) or search(block, *a, **k))
    found = {(r.doc_id, r.component_id) for r in shingle_join.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(i, i) for i in range(12)} | {(12, 3), (None, 5), (20, 20)}
    assert searched[0] > 4 and searched[1:] == [4, 4]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in [*range(41), 100]} | {200: 200, 201: 200}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    jobs = [quality_rules.judge, line_dedup.remove_repeated_lines, repeats.remove_repeats, shingle_join.link_similar, shingle_join.keep_one]
    assert [job(none).count() for job in jobs] == [0] * len(jobs)
