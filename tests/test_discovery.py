"""Songs played together, songs spelled alike, and text search, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from starmart.operators.baskets import shared_baskets
from starmart.operators.similarity import most_similar, similar_sets
from starmart.plans.discovery import also_played, search_songs, spelling_candidates
from tests.events import event, log_table, song_table


def test_similar_sets_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(2000)]
    left, right = ([sorted(set(rng.choices(words, k=rng.randrange(7)))) for _ in range(250)] for _ in range(2))
    expected = {
        (tuple(a), tuple(b)): len(set(a) & set(b)) / len(set(a) | set(b))
        for a in left for b in right if a and b and len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.5
    }
    tables = [spark.createDataFrame([(s,) for s in side], "words array<string>") for side in (left, right)]
    got = similar_sets(*tables, threshold=0.5).collect()
    assert {(tuple(r.left_words), tuple(r.right_words)): r.similarity for r in got} == expected and len(got) == len(expected)


def test_most_similar_set_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(60)]
    asked, known = ([sorted(set(rng.choices(words, k=rng.randrange(12)))) for _ in range(400)] for _ in range(2))
    expected = {}
    for a in filter(None, asked):
        near = [(-len(set(a) & set(b)) / len(set(a) | set(b)), label) for label, b in enumerate(known) if b]
        if min(near)[0] <= -0.5:
            expected[tuple(a)] = min(near)
    tables = spark.createDataFrame([(a,) for a in asked], "words array<string>"), spark.createDataFrame([(b, i) for i, b in enumerate(known)], "words array<string>, id int")
    # Longer sets than 4 words take the way of the pairs.
    for short in (4, 10):
        got = most_similar(*tables, "id", threshold=0.5, short=short).collect()
        assert {tuple(r.words): (-r.similarity, r.id) for r in got} == expected and len(got) == len(expected)


def test_common_words_do_not_make_pairs_of_short_names(spark):
    songs = spark.range(10).selectExpr("'the live' AS title", "concat('b', id) AS artist_name", "cast(id AS string) AS song_id")
    wanted = spark.range(10).selectExpr("'the live' AS song", "concat('z', id) AS artist")
    found = spelling_candidates(wanted, songs)
    assert {(r.song_id, r.similarity) for r in found.collect()} == {("0", 0.5)}
    # Short names meet by whole sets of common words, of which the catalogue keeps one song each.
    assert re.search(r"Join \[part#\d+\], \[part#\d+\]", found._jdf.queryExecution().executedPlan().toString())


def test_subsets_are_compared_without_their_words(spark):
    known = [(["a", "b"], None), (["a", "b"], "k1"), (["c", "d"], "k3"), (["d", "c"], "k2"), ([], "k0"), (None, "k0")]
    asked = [(["b", "a", "x"],), (["c", "d"],), (["c", "d"],), (["cd"],), ([],), (None,)]
    found = most_similar(spark.createDataFrame(asked, "words array<string>"), spark.createDataFrame(known, "words array<string>, id string"), "id")
    # An unknown label makes no difference to the smallest one, and texts that run together are other words.
    assert sorted((r.words, r.id, r.similarity) for r in found.collect()) == [(["a", "b", "x"], "k1", 2 / 3), (["c", "d"], "k2", 1.0)]
    assert "xxhash64(" in found._jdf.queryExecution().optimizedPlan().toString()
    # A small catalogue has many subsets, which are not broadcast.
    assert re.search(r"SortMergeJoin \[part#", found._jdf.queryExecution().executedPlan().toString())


def test_the_most_similar_song_is_suggested(spark):
    catalog = song_table(spark, [("S3", "Blue Sky", "Éva Lind"), ("S2", "blue sky", "éva lind"), ("S1", "Blue", "Lind"), ("S0", "...", "!!")])
    wanted = spark.createDataFrame([("Blue Skies", "Éva Lind", 4), ("Sky-Blue", "ÉVA (Lind)", 1), ("Other", "Words", 2), ("?", "!", 1)], "song string, artist string, plays long")
    got = {r.song: (r.plays, r.song_id, r.similarity) for r in spelling_candidates(wanted, catalog).collect()}
    assert got == {"Blue Skies": (4, "S2", 0.6), "Sky-Blue": (1, "S2", 1.0), "Other": (2, None, None), "?": (1, None, None)}


def test_partners_are_counted_over_blocks_of_long_sessions(spark):
    rng = random.Random(2)
    sessions = {s: {f"s{rng.randrange(40):02d}" for _ in range(rng.randrange(1, 30))} for s in range(40)} | {99: {"alone"}}
    rows = [(s, song) for s, songs in sessions.items() for song in songs for _ in range(rng.randrange(1, 3))] + [(1, None), (None, "s01")]
    plays = spark.createDataFrame(rows, "session_id int, song_id string")
    pairs = Counter(pair for songs in sessions.values() for a, b in combinations(songs, 2) for pair in ((a, b), (b, a)))
    assert {(r.item, r.partner): r.baskets for r in shared_baskets(plays, "session_id", "song_id", block=7).collect()} == pairs
    held = Counter(song for songs in sessions.values() for song in songs)
    expected = {}
    for song in held:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == song)[:10]
        expected |= {(song, rank): (b, -n, -n / held[song]) for rank, (n, b) in enumerate(best, 1)}
    assert {(r.song_id, r["rank"]): tuple(r)[2:] for r in also_played(plays).collect()} == expected


def test_a_session_with_many_songs_is_many_pieces_of_work(spark):
    plays = spark.range(3000).selectExpr("id DIV 3000 AS session_id", "concat('s', id) AS song_id")
    shared = shared_baskets(plays, "session_id", "song_id", block=500)
    assert shared.count() == 3000 * 2999
    plan = shared._jdf.queryExecution().executedPlan().toString()
    # Both sides are dealt by block, not only by session.
    assert len(re.findall(r"hashpartitioning\(basket#\d+L?, row#\d+, column#\d+", plan)) >= 2
    # A pair is counted, and shuffled, in one direction only.
    assert re.search(r"hashpartitioning\(_groupingexpression|hashpartitioning\(a#|hashpartitioning\(least", plan)


def test_search_takes_every_character_as_it_is(spark):
    catalog = song_table(spark, [("S1", " 100% (live) ", "Guest Star"), ("S2", "A.B", "x")])
    log = log_table(spark, [event(1, song="100% (live)", artist="Guest Star"), event(2, song="AxB", artist=None), event(3, song="AxB", artist=None)])
    got = {tuple(r) for r in search_songs(catalog, log, ["%", "A.B", "Guest ", "guest", "AxB", "%"]).collect()}
    star = "Guest Star", "100% (live)"
    assert got == {
        ("%", *star, False, True, True, 1), ("Guest ", *star, True, False, True, 1),
        ("A.B", "x", "A.B", False, True, True, 0), ("AxB", "", "AxB", False, True, False, 2),
    }
    assert search_songs(catalog, log, []).count() == 0
