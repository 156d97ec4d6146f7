"""Benchmark windows against comparing every window with every item; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from starmart.llm.decontaminate import WORDS, benchmark_matches


def _runs(words):
    return [tuple(words[i : i + WORDS]) for i in range(len(words) - WORDS + 1)]


def _best(doc, item):
    """The highest weighted similarity of any window of the item's size."""
    runs, wanted = _runs(doc), Counter(_runs(item))
    size, best = wanted.total(), 0.0
    for start in range(len(runs)):
        window = Counter(runs[start : start + size])
        best = max(best, (window & wanted).total() / (window | wanted).total())
    return best


def test_edited_and_rearranged_items_are_found_like_by_brute_force(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(4)) for _ in range(500)]
    items = [[rng.choice(words) for _ in range(rng.choice([20, 40, 80, 81]))] for _ in range(12)]
    # Items of one size that begin and end alike.
    items += [items[0][:12] + [rng.choice(words) for _ in items[0][12:]], ["again"] * 30]
    docs = []
    for i in range(260):
        part = list(items[i % len(items)])
        if i % 4 == 1:
            half = len(part) // 2
            part = part[half:] + part[:half]
        for _ in range(i % 4 // 2 * rng.randrange(1, 3)):
            at = rng.randrange(len(part))
            part[at : at + 1] = rng.choice([[], ["other"], [part[at], "more"]])
        docs.append([rng.choice(words) for _ in range(rng.randrange(40))] + part + [rng.choice(words) for _ in range(rng.randrange(40))])
    expected = {(d, i): best for d, doc in enumerate(docs) for i, item in enumerate(items) if (best := _best(doc, item)) >= 0.8}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(*tables).collect()}
    assert set(got) <= set(expected) and len(got) >= 0.99 * len(expected) and len(expected) > 150
    assert all(abs(expected[pair] - found) < 1e-9 for pair, found in got.items())
    swapped = {(d, i) for d, i in expected if d % 4 == 1 and i == d % len(items)}
    assert len(swapped) > 20 and swapped <= set(got)
