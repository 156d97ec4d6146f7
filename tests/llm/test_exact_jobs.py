"""Exact duplicates, whitening and token alignment against plain single-machine versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.alignment import byte_level_tokens, piece_tokens, token_alignment
from starmart.llm.exact_copies import exact_duplicates
from starmart.llm.whitening import cross_products, whitened_vectors

DOCS = "doc_id long, text string"


# ---------------------------------------------------------------- exact duplicates


def _expected_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_equal_texts_are_found_across_partitions(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "\n\n", "a b", "a \t\nb", "a\x0bb", "a b", "a b ", "A b", "é", "é", "long " * 20_000, "long " * 20_000 + "x"]
    rows = [*enumerate(texts, 100), *((i, "the same line") for i in range(1000, 3000)), *((i, f"text {rng.randrange(400)}") for i in range(5000, 6000))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(7).selectExpr("*", "1 AS digest", "'x' AS part", "true AS kept")
    got = exact_duplicates(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _expected_groups(rows) and len(got) == len(rows)


def test_one_row_stays_where_ids_repeat_or_are_null(spark):
    rows = [(3, "x"), (3, "x"), (None, "x"), (None, "y"), (None, "y"), (4, "x")]
    got = exact_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == 6 and sum(r.kept for r in got) == 2
    assert all(r.keep_id == 3 and r.group_size == 4 for r in got if r.doc_id or r.group_size == 4)
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# ---------------------------------------------------------------- whitening


def test_bit_planes_give_the_exact_products():
    rng = np.random.default_rng(1)
    for spread in (1, 2, 900, 2**40):
        values = rng.integers(-spread, spread, (333, 5)) + 100_000
        exact = values.astype(object)
        assert (cross_products(values) == exact.T @ exact).all()


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 10)) @ rng.normal(size=(10, 10)) * 0.1 + 0.3).astype(np.float32)
    odd = [None, [], [1.0] * 9, [float("nan")] * 10, [None] + [0.1] * 9, [float("inf")] * 10, [1e300] * 10]
    rows = [*((i, [float(v) for v in row]) for i, row in enumerate(vectors)), *((1000 + i, v) for i, v in enumerate(odd))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5).selectExpr("*", "0 AS id", "0 AS component")
    got = whitened_vectors(table).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert len(got) == 8 * n
    for r in got:
        k = -r.component
        expected = (x[r.vec_id] - sums / n) @ directions[:, k] / np.sqrt(values[k])
        assert abs(abs(r.whitened) - abs(expected)) < 1e-6 and r.deviation == deviation[r.vec_id] and r.n == n
        assert abs(r.explained - values[k] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    same = whitened_vectors(spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [0.5, 0.25])], schema)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.n == 3 for r in same)
    assert whitened_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0


# ---------------------------------------------------------------- token alignment


def _plain_alignment(texts, tokenizer_file, model_file):
    tokenizer, model = Tokenizer.from_file(tokenizer_file), SentencePieceProcessor(model_file=model_file)
    tokenizer.encode_special_tokens = True
    sides = byte_level_tokens(tokenizer), piece_tokens(model)
    found, documents = [], Counter()
    for text in texts:
        ids = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids, model.encode(text or "")
        if not text or any(b"".join(side[i] for i in of) != b" " + text.encode() for side, of in zip(sides, ids)):
            found.append(([], [], [], []))
            continue
        spans = []
        for side, of in zip(sides, ids):
            ends = np.cumsum([len(side[i]) for i in of]).tolist()
            spans.append(list(zip([0, *ends], ends, of)))
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        borders = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if a < e <= b) for side in spans) for a, b in zip([0, *borders], borders)]
        found.append((*ids, groups, links))
        documents.update(set(links))
    highest = defaultdict(int)
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    return [
        (len(a), len(b), len(groups), len(links), sum(documents[p] == highest[p[0]] for p in links), sum(documents[p] for p in links), ";".join(groups))
        for a, b, groups, links in found
    ]


def test_alignment_equals_comparing_all_token_pairs(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    rng = random.Random(4)
    parts = ["a", " ", "  ", "\n", "don't", "é", "<|endoftext|>", "<s>", "<0x41>", " the", " there", "12", "!", "wordless", "\x1c", "😀", "\t", "́", "ﬁ"]
    texts = [None, "", " ", "▁ stands for a space", *("".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300))]
    texts += texts[5:9] + ["There is a wordless end. " * 4]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3).selectExpr("*", "0 AS row", "0 AS pairs")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment(docs, *files).collect()}
    assert [got[i] for i in range(len(texts))] == _plain_alignment(texts, *files)
    assert token_alignment(docs.limit(0), *files).count() == 0
