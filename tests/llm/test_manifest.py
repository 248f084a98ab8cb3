"""The Merkle manifest against a tree built in one go, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from zonalytics.llm import merkle

SCHEMA = "doc_id long, lang string, text string, row string, steps string"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(digests):
    """The root and every node's siblings on the way to it."""
    siblings, below = [""] * len(digests), [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for i in run:
                for node in below[i]:
                    siblings[node] += "".join(digests[j] for j in run if j != i)
        digests, below = [sha(digests[i] for i in run) for run in runs], [[n for i in run for n in below[i]] for run in runs]
    return digests[0], siblings


def made_up_rows(sizes):
    return [(i * len(sizes) + k, lang, f"Text {i} é" if i % 5 else None, "x", "y") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]


def expected(rows):
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {lang: sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0], leaf(*r[:3]))) for lang in langs}
    trees = {lang: tree([leaf(*r[:3]) for r in members]) for lang, members in groups.items()}
    root, tops = tree([trees[lang][0] for lang in langs])
    return root, sorted((r[0], leaf(*r[:3]), trees[lang][0], s + top) for lang, top in zip(langs, tops, strict=True) for r, s in zip(groups[lang], trees[lang][1], strict=True))


def with_leaf(df):
    return df.withColumn("leaf", merkle.leaf(F.col("doc_id"), F.col("lang"), F.col("text")))


def witnesses(manifest):
    found = manifest.witnesses().select("row.doc_id", "row.leaf", "subroot", merkle.siblings(F.col("steps")), merkle.folded(F.col("row.leaf"), F.col("steps")).alias("root")).collect()
    return {r.root for r in found}, sorted(tuple(r)[:4] for r in found)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 600, None: 8, "": 1, "de": 9, "É": 65}, {"a": 512, "b": 1025}])
def test_witnesses_equal_a_tree_built_in_one_go(spark, sizes):
    rows = made_up_rows(sizes)
    root, proofs = expected([*rows, rows[0]])
    found = witnesses(merkle.Manifest("lang").append(with_leaf(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(5))))
    assert found == ({root}, proofs)


def test_appending_extends_the_tree_and_leaves_closed_blocks_alone(spark):
    rows = made_up_rows({"en": 1100, "de": 30})
    docs = with_leaf(spark.createDataFrame(rows, SCHEMA))
    manifest = merkle.Manifest("lang")
    for low, high in ((0, 900), (900, 1400), (1400, 2300)):
        manifest.append(docs.filter(f"doc_id >= {low} and doc_id < {high}"))
    root, proofs = expected(rows)
    assert witnesses(manifest) == ({root}, proofs)
    assert manifest.open[0].filter("position < 1024 and grp = 'en'").isEmpty()


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = made_up_rows({"en": 20})
    docs = with_leaf(spark.createDataFrame(rows, SCHEMA)).withColumn("received", merkle.leaf(F.col("doc_id"), F.col("lang"), F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))))
    found = merkle.Manifest(order=("doc_id",)).append(docs).witnesses()
    wrong = found.filter(merkle.folded(F.col("row.received"), F.col("steps")) != merkle.folded(F.col("row.leaf"), F.col("steps")))
    assert [r.doc_id for r in wrong.select("row.doc_id").collect()] == [7]


def test_an_empty_table_has_no_witnesses(spark):
    assert merkle.Manifest("lang").append(with_leaf(spark.createDataFrame([], SCHEMA))).witnesses().isEmpty()
