"""Whole star loads, period staging and renter corrections, on rows with hand-computed results."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from starmart.plans.jobs import lake_load, row_upsert_load, run_period_staging, warehouse_load
from starmart.plans.maintenance import run_renter_active_fix_stamped, run_renter_key_cascade
from starmart.session import checkpoint_root, scratch_dir
from tests.events import event, log_table, song_table

NOVEMBER, DAY = 1_541_030_400_000, 86_400_000
NOON = dt.datetime(2021, 1, 1, 12)


def _log(spark):
    """Four play rows of which one is delivered twice, a page view and a visitor without an id."""
    later = "log_data/2018/12/b.json"
    events = [
        event(NOVEMBER), event(NOVEMBER, file_name=later), event(NOVEMBER + 1, userId="8", song="Unknown"), event(NOVEMBER + 40 * DAY, level="paid", file_name=later),
        event(NOVEMBER + 2, page="Home"), event(NOVEMBER + 3, page="Home", userId=""),
    ]
    return log_table(spark, events)


def _catalog(spark):
    """Two songs of one artist; a second file repeats the first song under another title."""
    return song_table(spark, [("S1", "Song", "Artist"), ("S2", "Other", "Artist"), ("S1", "Song ", "Artist")])


def test_warehouse_load_counts_and_replaces(spark, tmp_path):
    expected = {"stage_events": 6, "stage_songs": 3, "dim_time": 3, "dim_user": 2, "dim_song": 2, "dim_artist": 1, "fact_songplays": 3, "plays_with_song": 2}
    out = str(tmp_path / "warehouse")
    for _ in range(2):
        assert {r.table_name: r.row_count for r in warehouse_load(spark, _log(spark), _catalog(spark), out, "whole_load_test").collect()} == expected
    users = {r.user_id: r.level for r in spark.read.parquet(f"{out}/dim_user").collect()}
    songs = {(r.user_id, r.song_id) for r in spark.read.parquet(f"{out}/fact_songplays").collect()}
    assert users == {7: "paid", 8: "free"} and songs == {(7, "S1"), (8, None)}
    assert spark.table("whole_load_test.fact_songplays").columns[0] == "songplay_id"


def test_lake_load_reads_json_trees_and_leaves_no_staging(spark, tmp_path):
    songs, logs, out = (str(tmp_path / name) for name in ("songs", "logs", "lake"))
    _catalog(spark).drop("file_name").write.json(f"{songs}/A/B")
    _log(spark).drop("file_name").write.json(f"{logs}/2018/11")
    work = os.path.join(checkpoint_root(spark), "starmart-work")
    before = set(os.listdir(work)) if os.path.exists(work) else set()
    expected = {"dim_song": 2, "dim_artist": 1, "dim_user": 2, "dim_time": 3, "fact_songplays": 3, "plays_with_song": 2}
    for _ in range(2):
        assert {r.table_name: r.row_count for r in lake_load(spark, songs, logs, out).collect()} == expected
    assert set(os.listdir(work)) == before


def test_scratch_folder_goes_after_success_and_stays_after_an_error(spark):
    with scratch_dir(spark, "done") as done:
        spark.range(3).write.parquet(done)
        assert os.path.exists(done)
    assert not os.path.exists(done)
    with pytest.raises(ValueError), scratch_dir(spark, "failed") as failed:
        spark.range(3).write.parquet(failed)
        raise ValueError
    assert os.path.exists(failed)


def test_row_walk_load_keeps_every_play_and_the_last_file(spark, tmp_path):
    out = str(tmp_path / "walk")
    got = {r.table_name: r.row_count for r in row_upsert_load(spark, _log(spark), _catalog(spark), out).collect()}
    assert got == {"songplays": 4, "users": 2, "songs": 2, "artists": 1, "time": 3, "plays_with_song": 3}
    artist = spark.read.parquet(f"{out}/artists").first()
    assert (artist.name, artist.latitude, artist.longitude) == ("Artist", 0.0, 0.0)


def test_period_staging_takes_one_folder_or_all(spark, tmp_path):
    _log(spark).write.parquet(str(tmp_path / "listen_log.parquet"))
    staged = {(y, m): run_period_staging(spark, str(tmp_path), y, m) for y, m in ((2018, 11), (2018, 12), (2019, 1), (None, None))}
    assert {k: v.count() for k, v in staged.items()} == {(2018, 11): 4, (2018, 12): 2, (2019, 1): 0, (None, None): 6}
    assert {r.ts for r in staged[2018, 12].collect()} == {NOVEMBER, NOVEMBER + 40 * DAY}


def _renters(spark, folder):
    # Made-up accounts: the first three share an address but for case and spaces.
    rows = [(3, "A@x.org", True, 1), (1, " a@x.org ", True, 0), (2, "a@X.org", False, None), (4, None, False, 0), (5, None, None, 1), (6, "b@x.org", False, 0)]
    schema = "customer_id long, email string, activebool boolean, active long, last_update timestamp"
    spark.createDataFrame([(*r, NOON) for r in rows], schema).write.parquet(f"{folder}/renter.parquet")


def test_only_corrected_renters_are_stamped(spark, tmp_path):
    _renters(spark, tmp_path)
    now = dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc)
    fixed = run_renter_active_fix_stamped(spark, str(tmp_path), now)
    got = {r.customer_id: (r.active, r.last_update.year) for r in fixed.collect()}
    assert got == {1: (1, 2022), 2: (0, 2022), 3: (1, 2021), 4: (0, 2021), 5: (0, 2022), 6: (0, 2021)} and fixed.count() == 6


def test_rentals_move_to_the_surviving_account(spark, tmp_path):
    _renters(spark, tmp_path)
    rentals = [(i, c) for i, c in enumerate([3, 2, 1, 4, 5, 6, None, 99])]
    for table in ("rental", "payment"):
        spark.createDataFrame(rentals, f"{table}_id long, customer_id long").write.parquet(str(tmp_path / f"{table}.parquet"))
    got = run_renter_key_cascade(spark, str(tmp_path)).orderBy("rental_id").collect()
    assert [r.customer_id for r in got] == [1, 1, 1, 4, 5, 6, None, 99]
