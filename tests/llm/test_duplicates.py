"""Near-duplicates and repeated strings against brute force, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import near_text, near_vectors, repeats
from starmart.llm.decontaminate import without_benchmark
from starmart.llm.near_text import implausible, near_duplicate_texts, sketch, without_near_duplicates
from starmart.llm.near_vectors import near_duplicate_vectors
from starmart.llm.repeats import without_repeats

DOCS = "doc_id long, text string, id string, n long"


def _components(ids, linked):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)} - {()}


def _edited_texts(seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(5, 90))]
        for _ in range(rng.randrange(1, 9)):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_duplicate_texts_match_brute_force(spark):
    rows = [*_edited_texts(), (900, None), (901, ""), (902, "One"), (903, "one"), (904, " \t\n"), (905, "x" * 100_000)]
    sets = {i: _shingles(t, 2) for i, t in rows}
    want = _components(list(sets), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_texts(docs, words=2).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in sets}
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize(("meetings", "block"), [(10**9, 1 << 19), (0, 1 << 19), (0, 4000)])
def test_crowded_buckets_lose_no_link_in_blocks(spark, monkeypatch, meetings, block):
    monkeypatch.setattr(near_text, "MEETINGS", meetings)
    monkeypatch.setattr(near_text, "BLOCK_SHINGLES", block)
    rng = random.Random(9)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    rows = [(i, " ".join(w if rng.random() > i % 7 * 0.02 else f"x{rng.randrange(10**6)}" for w in base)) for i in range(90)]
    sets = {i: _shingles(t, 2) for i, t in rows}
    want = _components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], DOCS)
    assert {r.doc_id: r.component_id for r in near_duplicate_texts(docs, words=2).collect()} == want
    assert 1 < len(set(want.values())) < len(want)


def test_repeated_rows_null_ids_and_empty_tables_of_texts(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(1, text, "a", 1), (1, text, "a", 1), (2, text, "b", 1), (None, text, "c", 1), (3, None, "d", 1)], DOCS)
    got = sorted(map(tuple, near_duplicate_texts(docs).collect()), key=repr)
    assert got == [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True), (None, 3, None, True)]
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 3, None]
    assert near_duplicate_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_a_short_text_alone_in_its_partition_has_one_shingle(spark, text):
    docs = spark.createDataFrame([(1, text, "a", 1)], DOCS).coalesce(1)
    assert [tuple(r) for r in near_duplicate_texts(docs, words=5).collect()] == [(1, 1, 1, True)]
    assert without_near_duplicates(docs).count() == 1


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    text, other = "one two three four five six seven", "quite another text that nothing else is like"
    docs = spark.createDataFrame([(1, text, "a", 1), (2, text, "b", 1), (2, other, "c", 1), (3, other + " x", "d", 1), (3, "", "e", 1)], DOCS)
    assert sorted(r.id for r in without_near_duplicates(docs, words=1).collect()) == ["a", "c", "e"]
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert sorted(r.id for r in without_benchmark(docs, items).collect()) == ["c", "d", "e"]


def test_register_likelihood_tells_similar_from_dissimilar_sets():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    near, far = (pool[:1000], pool[50:1050]), (pool[:1000], pool[900:1900])
    for (a, b), ruled_out in ((near, False), (far, True)):
        registers = sketch(np.concatenate([a, b]), np.array([1000, 1000]))
        assert implausible(registers[:1], registers[1:], np.array([1e3]), np.array([1e3]), 0.8)[0] == ruled_out
    whole = sketch(np.union1d(pool[:1000], pool[900:1900]), np.array([1900]))
    assert (np.maximum(*sketch(np.concatenate(far), np.array([1000, 1000]))) == whole[0]).all()


def test_near_duplicate_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for label in (0, 1):
        for size in (1, 2, 5, 700):
            centre = rng.standard_normal(16)
            for _ in range(size):
                rows.append((len(rows), (centre + rng.standard_normal(16) * 0.12).astype(np.float32).tolist(), label))
    rows += [(5000, rows[0][1], 0), (5001, rows[0][1], 1), (5002, rows[0][1], None)]
    x = np.array([r[1] for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(near, False)
    ids, reached = np.array([r[0] for r in rows]), np.array([r[0] for r in rows])
    for _ in rows:
        lower = np.minimum(reached, np.where(near, reached, 1 << 40).min(1))
        if (lower == reached).all():
            break
        reached = lower
    odd = [(-1, None, 0), (-2, [0.0] * 16, 0), (-3, [float("nan")] * 16, 0), (-4, [None] * 16, 0), (-5, [], 0), (None, rows[0][1], 0)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(vectors).collect()}
    want = {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, near.sum(1), reached, strict=True)}
    assert got == want | {i: (0, i, True) for i in (-1, -2, -3, -4, -5)} | {None: (0, None, True)}
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize(("crowd", "spread", "block"), [(5000, 0, 4096), (1000, 4000, 300)])
def test_vectors_of_a_crowded_label_lose_no_link(spark, monkeypatch, crowd, spread, block):
    monkeypatch.setattr(near_vectors, "CROWD_BLOCK", block)
    rng = np.random.default_rng(7)

    def moved(x, cosine):
        """Unit rows at about this cosine to the rows of ``x``."""
        aside = rng.standard_normal(x.shape)
        aside -= (aside * x).sum(1, keepdims=True) * x
        return cosine * x + np.sqrt(1 - cosine**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)

    centre = np.zeros((crowd, 64))
    centre[:, 0] = 1
    x = moved(centre, 0.95**0.5)
    x = np.concatenate([x, moved(x[:300], 0.981), moved(np.eye(64)[rng.integers(0, 64, spread)], 0.1)]).astype(np.float32)
    exact = x.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    near = exact @ exact.T >= 0.98
    np.fill_diagonal(near, False)
    vectors = spark.createDataFrame([(i, row, 0) for i, row in enumerate(x.tolist())], "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(vectors).collect()}
    a, b = np.nonzero(near)
    reached = near_vectors._smallest_reached(len(x), a, b)
    assert near.sum() >= 600
    assert got == {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(near.sum(1), reached, strict=True))}


def _brute_repeats(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(b[s : s + 200] for b in texts for s in range(len(b) - 199))
    out = []
    for (i, _), b in zip(rows, texts, strict=True):
        gone = np.zeros(len(b) + 2, bool)
        for s in range(len(b) - 199):
            if seen[b[s : s + 200]] > 1:
                gone[s + 1 : s + 201] = True
        left = bytes(x for x, g in zip(b, gone[1:], strict=False) if not g)
        out.append((i, len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(left).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("large_group", [2000, 3])
def test_repeated_strings_match_brute_force(spark, monkeypatch, large_group):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large_group)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefé") for _ in range(rng.randrange(2, 9))) for _ in range(300)]
    shared = [" ".join(rng.choice(words) for _ in range(rng.randrange(30, 90))) for _ in range(6)]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(shared)
            parts += [" ".join(rng.choice(words) for _ in range(rng.randrange(40))), passage[rng.randrange(40) : len(passage) - rng.randrange(60)]]
        rows.append((i, " ".join(parts)))
    rows += [(100, "a" * 900), (101, "ab" * 300), (102, None), (103, ""), (104, "q" * 200), (105, "r" * 201), (None, shared[0] * 2), rows[3]]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in found), key=repr)
    assert got == _brute_repeats(rows)


def test_nothing_repeats_in_an_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
