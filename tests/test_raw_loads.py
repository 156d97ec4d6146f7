"""Loads of raw month folders and late lines, and the census of raw fields; all events are made up."""

from __future__ import annotations

import json
import os

from starmart.plans.late_lines import MergeStore, load_star, merge_late_lines
from starmart.plans.log_ingest import field_census
from starmart.plans.month_folder import load_month_folder, stage_month_folder
from tests.events import event, log_table, song_table

OCTOBER, NOVEMBER, DECEMBER = 1_540_900_000_000, 1_541_500_000_000, 1_544_000_000_000
PATHS = {f: f"$.{f}" for f in event(0) if f not in ("userId", "level", "length")} | {"userId": "$['who'].ids[0]", "level": "$.who.plan.level", "length": "$.track.seconds"}


def _nested(e):
    return json.dumps({k: v for k, v in e.items() if k not in ("userId", "level", "length")} | {
        "who": {"ids": [int(e["userId"])], "plan": {"level": e["level"]}}, "track": {"seconds": e["length"]}})


def _write(root, name, lines):
    target = root / name
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text("\n".join(lines) + "\n")


def _raw(spark, root):
    song = song_table(spark, [("S1", "Song", "Artist")]).drop("file_name").toJSON().collect()
    _write(root, "song_data/A/one.json", song)
    late = event(OCTOBER)
    _write(root, "log_data/2018/11/a.json", [_nested(e) for e in (event(NOVEMBER, song="Other"), late, event(NOVEMBER + 1, page="Home"))] + ["{broken", "[]"])
    _write(root, "log_data/2018/11/deep/b.json", [_nested(late), _nested(event(NOVEMBER + 2, userId="8", level="paid")), '{"page": "NextSong", "TS": 5}'])
    _write(root, "log_data/2018/12/c.json", [_nested(event(DECEMBER, userId="9"))])


def test_month_folder_follows_the_callers_paths(spark, tmp_path):
    _raw(spark, tmp_path)
    out = str(tmp_path / "star")
    for _ in range(2):
        facts = load_month_folder(spark, str(tmp_path), out, 2018, 11, PATHS)
        got = sorted(((r.start_time, r.user_id, r.level, r.song_id, r.month) for r in facts.collect()), key=str)
        assert got == [(OCTOBER, 7, "free", "S1", 10), (NOVEMBER, 7, "free", None, 11), (NOVEMBER + 2, 8, "paid", "S1", 11), (None, None, None, None, None)]
    load_month_folder(spark, str(tmp_path), out, 2018, 12, PATHS)
    assert load_month_folder(spark, str(tmp_path), out, 2017, 1, PATHS).count() == 0
    assert spark.read.parquet(f"{out}/fact_songplays").groupBy("period").count().orderBy("period").collect() == [(201811, 4), (201812, 1)]
    users = spark.read.parquet(max((str(p) for p in (tmp_path / "star" / "dim_user").glob("version=*")), key=lambda p: int(p.split("=")[-1])))
    assert sorted(r.user_id for r in users.collect()) == [7, 8, 9]
    times = spark.read.parquet(f"{out}/dim_time").filter("start_time IS NOT NULL")
    assert sorted(r.start_time for r in times.collect()) == [OCTOBER, NOVEMBER, NOVEMBER + 2, DECEMBER]


def test_only_the_months_files_are_listed(spark, tmp_path):
    _raw(spark, tmp_path)
    staged = stage_month_folder(spark, str(tmp_path), 2018, 11, PATHS)
    assert {os.path.basename(f) for f in staged.inputFiles()} == {"a.json", "b.json"}
    assert stage_month_folder(spark, str(tmp_path), 2018, 10, PATHS).count() == 0


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_late_lines_touch_only_their_months(spark, tmp_path):
    catalog = song_table(spark, [("S1", "Song", "Artist")])
    log = log_table(spark, [event(OCTOBER), event(NOVEMBER), event(NOVEMBER + 1, itemInSession=None), event(DECEMBER)])
    store = MergeStore(str(tmp_path / "star"))
    load_star(log, catalog, store)
    before = _files(store.fact)
    late = [
        event(NOVEMBER, level="paid"), event(NOVEMBER + 1, itemInSession=None), event(DECEMBER, page="Home", itemInSession=9),
        event(NOVEMBER + 9, song="first"), event(NOVEMBER + 9, song="second"), event(NOVEMBER + 10, userId="8"), event(DECEMBER, userId=""),
    ]
    lines = spark.createDataFrame([("late.json", i, json.dumps(e)) for i, e in enumerate(late, 1)], "file_name string, line_no long, line string")
    got = {r.month: tuple(r)[2:] for r in merge_late_lines(lines, catalog, store).collect()}
    assert got == {10: (1, 0, 0, 1), 11: (2, 2, 1, 4), 12: (1, 1, 1, 2)}
    after = _files(store.fact)
    assert before <= after and not any("month=10" in f for f in after - before)
    assert {r.user_id for r in store.users(spark).read().collect()} == {7, 8}
    again = {r.month: tuple(r)[2:] for r in merge_late_lines(lines, catalog, store).collect()}
    assert again == {10: (1, 0, 0, 1), 11: (4, 0, 0, 4), 12: (2, 0, 0, 2)} and _files(store.fact) == after


def test_late_lines_are_read_once(spark, tmp_path):
    # All lines are made up for the test.
    texts = [json.dumps(event(NOVEMBER + i % 3)) for i in range(6)] + ["no json", None]
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.sparkContext.parallelize([("late.json", i, text) for i, text in enumerate(texts)], 2).map(counted)
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    catalog, store = song_table(spark, [("S1", "Song", "Artist")]), MergeStore(str(tmp_path / "star"))
    load_star(log_table(spark, [event(NOVEMBER)]), catalog, store)
    assert [tuple(r) for r in merge_late_lines(lines, catalog, store).collect()] == [(2018, 11, 1, 2, 2, 3)]
    assert read.value == len(texts)


def test_census_shows_keys_nobody_foresaw(spark):
    texts = ['{"ts": 1, "TS": "1", "new": {"a": 1}, "ts": 2}', '{"ts": 1.5, "song": null, "new": [1], "ok": true}', "{}", "[]", "null", "", '{"ts": 1} x', "{'ts': 1}"]
    lines = spark.createDataFrame([(f"f{i}", 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert {tuple(r) for r in field_census(lines).collect()} == {
        ("ts", "number", True, 2, "f0", "f1"), ("TS", "string", True, 1, "f0", "f0"), ("new", "object", False, 1, "f0", "f0"),
        ("new", "array", False, 1, "f1", "f1"), ("song", "null", True, 1, "f1", "f1"), ("ok", "boolean", False, 1, "f1", "f1"),
    }
