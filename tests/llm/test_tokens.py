"""Token files and the alignment of two tokenizers against the tokenizers
themselves, on texts made up for the tests."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from zonalytics.llm import alignment, packing, token_files
from zonalytics.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, part int, n_tokens string"
TEXTS = [None, "", " ", "One two, three.", "one  two\n\nthree\t", "Ünïcödé 漢字 😀 é", "a ▁ b", "Ends <|endoftext|> here", "<|ENDOFTEXT|>", "\0", "don't can'T",
         "word " * 3000, "x" * 20_000, " " * 300_000 + "a", "One two, three."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", 1, "x"), (95, TEXTS[5], 1, "x")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def word_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def test_files_hold_every_token_in_order(spark, docs):
    path = new_run_dir(spark, "token_test")
    token_files.write_tokens(docs, path)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    expected, start = Counter(), 0
    for r in rows:
        ids = word_ids(r.text)
        expected[r.doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    tokens = token_files.read_tokens(spark, path)
    assert Counter(map(tuple, token_files.checksums(tokens).collect())) == expected
    one = tokens.filter("doc_id = 97").select("doc_id", "ids")
    assert one.first().ids == list(word_ids(TEXTS[3]))
    plan = one._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,97)" in plan


def test_files_have_the_stated_format(spark, docs, tmp_path):
    token_files.write_tokens(docs.repartition(1), str(tmp_path / "tokens"))
    file = pq.ParquetFile(next(f for f in (tmp_path / "tokens").glob("*.parquet") if pq.ParquetFile(f).metadata.num_rows))
    columns = {file.metadata.row_group(0).column(i).path_in_schema: file.metadata.row_group(0).column(i) for i in range(file.metadata.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["first"].encodings
    assert any("DICTIONARY" in e for e in columns["ids.list.element"].encodings)
    assert all(c.has_offset_index for c in columns.values())


def brute_force(rows):
    a_side = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a_side.encode_special_tokens = True
    b_side = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    bytes_a = alignment.BytePairs(FOLDER).bytes
    found = []
    for r in rows:
        text = r.text or ""
        whole = (" " + text).encode()
        a = [(i, bytes_a[i]) for i in a_side.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, p.replace("▁", " ").encode() if not b_side.is_byte(i) else bytes([int(p[3:5], 16)])) for i in (b_side.encode(text) if text else []) for p in [b_side.id_to_piece(i)]]
        if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            a, b = [], []
        spans = [[], []]
        for side, out in ((a, spans[0]), (b, spans[1])):
            at = 0
            for i, t in side:
                out.append((at, at + len(t), i))
                at += len(t)
        links, low = [], 0
        for s, e, i in spans[0]:
            while low < len(spans[1]) and spans[1][low][1] <= s:
                low += 1
            k = low
            while k < len(spans[1]) and spans[1][k][0] < e:
                links.append((i, spans[1][k][2]))
                k += 1
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
            left, right = [], []
            while i < len(spans[0]) and spans[0][i][1] <= end:
                left.append(str(spans[0][i][2]))
                i += 1
            while j < len(spans[1]) and spans[1][j][1] <= end:
                right.append(str(spans[1][j][2]))
                j += 1
            groups.append(",".join(left) + "|" + ",".join(right))
        found.append((r.doc_id, len(a), len(b), links, groups))
    count = Counter(link for *_, links, _ in found for link in links)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return [(doc, na, nb, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), ";".join(groups)) for doc, na, nb, links, groups in found]


def test_alignment_equals_brute_force(docs):
    expected = Counter(brute_force(docs.collect()))
    assert Counter(map(tuple, alignment.align(docs).collect())) == expected
    digests = Counter((*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in expected.elements())
    assert Counter(map(tuple, alignment.align(docs, digest=True).collect())) == digests


def test_words_have_the_tokenizers_ids():
    tokens = packing.WordTokens(os.path.join(FOLDER, "word_bpe_49k.json"))
    assert [tokens.encode(t or "") for t in TEXTS] == [word_ids(t)[:-1].tobytes() for t in TEXTS]


def test_plain_words_go_straight_to_the_model():
    tokens = packing.WordTokens(os.path.join(FOLDER, "word_bpe_49k.json"))
    tokens.tokenizer = None  # would fail if asked
    text = "Plain words naïve straße ÿ zzyzxqwv"
    assert tokens.encode(text) == word_ids(text)[:-1].tobytes()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = new_run_dir(spark, "token_test")
    token_files.write_tokens(none, path)
    assert token_files.read_tokens(spark, path).isEmpty() and alignment.align(none).isEmpty()
