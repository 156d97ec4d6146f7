"""Jobs that change stored tables: new song files, erased users, and the comparison of two stars."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F
from starmart.operators.loads import rewrite_table, update_where
from starmart.plans.catalogue_update import CatalogueStore, load_catalogue_star, take_in_songs
from starmart.plans.erasure import UserTables, erase_cancelled_users, load_user_tables
from starmart.plans.star import dim_artist, dim_song
from tests.events import event, log_table, song_table

NOVEMBER, DAY = 1_541_030_400_000, 86_400_000


def _rows(df):
    return Counter(map(tuple, df.collect()))


def _files(folder):
    return {str(p.relative_to(folder)) for p in folder.rglob("*.parquet")}


def test_new_songs_reach_only_plays_that_had_none(spark, tmp_path):
    plays = [("Old", "A"), ("New", "B"), ("Never", "C")]
    log = log_table(spark, [event(NOVEMBER + i, song=s, artist=a) for i, (s, a) in enumerate(plays)] + [event(NOVEMBER + 40 * DAY, song="Old", artist="A")])
    before = song_table(spark, [("S5", "Old", "A")])
    # S1 would win the old play if it were matched again.
    delivery = song_table(spark, [("S1", "Old", "A"), ("S7", " New ", "B")])
    store = CatalogueStore(str(tmp_path / "store"))
    load_catalogue_star(log, before, store)
    december = tmp_path / "store" / "fact_songplays" / "year=2018" / "month=12"
    untouched, scratch = _files(december), _files(tmp_path)
    assert untouched and scratch

    after = take_in_songs(delivery, store)
    got = {r.start_time: (r.song_id, r.artist_id, r.newly_matched) for r in after.collect()}
    assert got == {
        NOVEMBER: ("S5", "ARA", False), NOVEMBER + 1: ("S7", "ARB", True), NOVEMBER + 2: (None, None, False), NOVEMBER + 40 * DAY: ("S5", "ARA", False),
    }
    assert after.count() == 4 and _files(december) == untouched
    whole = before.unionByName(delivery)
    for name, table in (("dim_song", dim_song(whole)), ("dim_artist", dim_artist(whole))):
        assert _rows(spark.read.parquet(store.path(name))) == _rows(table)

    facts = _files(tmp_path / "store" / "fact_songplays")
    again = take_in_songs(delivery, store)
    assert again.filter("newly_matched").count() == 0 and _rows(again.drop("newly_matched")) == _rows(after.drop("newly_matched"))
    assert _files(tmp_path / "store" / "fact_songplays") == facts and spark.read.parquet(store.path("song_files")).count() == 3


def _line(**fields):
    return json.dumps(event(NOVEMBER, **fields))


def test_cancelled_users_leave_every_table(spark, tmp_path):
    # All people and lines are made up for the test.
    events = [
        event(NOVEMBER, userId="1"), event(NOVEMBER + 1, userId="1", auth="Cancelled", page="Cancellation Confirmation"), event(NOVEMBER + 2, userId="1"),
        event(NOVEMBER + 3, userId="2"), event(NOVEMBER + 4, userId="3"), event(NOVEMBER + 4, userId="3"),
        event(NOVEMBER + 5, userId="", firstName=None, auth="Cancelled"), event(NOVEMBER + 6, userId="x1"), event(NOVEMBER + 7, userId=None),
    ]
    texts = [
        _line(userId="2", auth="Cancelled"), _line(userId=2), _line(userId="3"), _line(userId="1").replace("userId", "USERID"),
        _line(userId="1")[:-1], _line(userId="3") + _line(userId="2"), _line(userId="12")[:-1], "no json", None, _line(userId="3"),
    ]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    log, tables = log_table(spark, events), UserTables(str(tmp_path / "tables"))
    load_user_tables(log, lines, song_table(spark, [("S1", "Song", "Artist")]), tables)

    person = {"userId": "", "firstName": None, "lastName": None, "gender": None, "location": None, "userAgent": None, "registration": None}
    expected = _rows(log_table(spark, [e | person if e["userId"] in ("1", "2") else e for e in events]))
    for _ in range(2):
        after = erase_cancelled_users(spark, tables)
        assert after.schema == log.schema and _rows(after) == expected
        assert {r.line_no for r in spark.read.parquet(tables.path("log_lines")).collect()} == {2, 6, 7, 8, 9}
        assert {r.user_id for r in spark.read.parquet(tables.path("dim_user")).collect()} == {3}
        facts = spark.read.parquet(tables.path("fact_songplays")).collect()
        assert Counter((r.user_id, r.location is None, r.user_agent is None, r.song_id) for r in facts) == {(3, False, False, "S1"): 1, (None, True, True, "S1"): 3, (None, False, False, "S1"): 3}
        assert spark.read.parquet(tables.path("users_to_erase")).count() == 0


def test_a_run_that_was_cut_short_is_completed(spark, tmp_path):
    log, tables = log_table(spark, [event(NOVEMBER, userId="1"), event(NOVEMBER, userId="2")]), UserTables(str(tmp_path / "tables"))
    load_user_tables(log, spark.createDataFrame([], "file_name string, line_no long, line string"), song_table(spark, [("S1", "x", "y")]), tables)
    spark.createDataFrame([(2,)], "user_id int").write.parquet(tables.path("users_to_erase"))
    assert sorted(r.userId for r in erase_cancelled_users(spark, tables).collect()) == ["", "1"]


def test_partitions_that_keep_rows_are_rewritten_in_place(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "table")
    spark.createDataFrame([(1, 1, "a"), (2, 1, None), (3, 2, "a"), (4, None, "b"), (4, None, "b")], "id int, part int, v string").write.partitionBy("part").parquet(path)
    before = _files(tmp_path)
    # A second copy of the table would need a folder of its own.
    monkeypatch.setattr("starmart.operators.loads.scratch_dir", None)
    rewrite_table(spark, path, lambda t: update_where(t, F.col("v") == "a", {"v": F.lit(None)}), by=["part"], keeps_partitions=True)
    assert _rows(spark.read.parquet(path).select("id", "part", "v")) == {(1, 1, None): 1, (2, 1, None): 1, (3, 2, None): 1, (4, None, "b"): 2}
    assert not before & _files(tmp_path) and not [p for p in (tmp_path / "table").iterdir() if p.name.startswith(".spark-staging")]
