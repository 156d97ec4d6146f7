"""Load jobs: repeatable monthly reloads, backfills, partition replacement and the load checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.loads import VersionedTable
from starmart.plans.jobs import StarStore, backfill, load_periods, monthly_reload, months_between
from starmart.plans.maintenance import replace_month, store_user_batches, upsert_users_by_month
from starmart.plans.star import fact_songplays


def _inputs(spark, folder):
    return spark.read.parquet(f"{folder}/listen_log.parquet"), spark.read.parquet(f"{folder}/song_catalog.parquet")


def _rows(df):
    return sorted(df.collect(), key=repr)


@pytest.fixture(scope="module")
def small(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return _inputs(spark, folder)


def test_monthly_reload_is_repeatable_and_order_free(spark, small, tmp_path):
    log, catalog = small
    a, b = StarStore(str(tmp_path / "a")), StarStore(str(tmp_path / "b"))
    for y, m in [(2018, 11), (2018, 12), (2018, 11)]:
        monthly_reload(spark, log, catalog, a, y, m, fail_on_check=False)
    for y, m in [(2018, 12), (2018, 11)]:
        monthly_reload(spark, log, catalog, b, y, m, fail_on_check=False)
    assert _rows(a.read_fact(spark)) == _rows(b.read_fact(spark))
    assert _rows(a.users(spark).read()) == _rows(b.users(spark).read())


def test_backfill_equals_monthly_reloads_and_reruns_identically(spark, small, tmp_path):
    log, catalog = small
    months = months_between((2018, 10), (2019, 3))
    one, many = StarStore(str(tmp_path / "one")), StarStore(str(tmp_path / "many"))
    first = backfill(spark, log, catalog, one, (2018, 10), (2019, 3), fail_on_check=False).collect()
    again = backfill(spark, log, catalog, one, (2018, 10), (2019, 3), fail_on_check=False).collect()
    assert sorted(first) == sorted(again)
    for y, m in reversed(months):
        monthly_reload(spark, log, catalog, many, y, m, fail_on_check=False)
    assert _rows(one.read_fact(spark)) == _rows(many.read_fact(spark))
    assert _rows(one.users(spark).read()) == _rows(many.users(spark).read())


def test_period_without_log_folder_ends_empty(spark, small, tmp_path):
    log, catalog = small
    store = StarStore(str(tmp_path / "s"))
    rows = backfill(spark, log, catalog, store, (2018, 9), (2018, 10), fail_on_check=False).collect()
    by_month = {(r.year, r.month): r.fact_rows for r in rows}
    assert by_month[(2018, 9)] == 0 and by_month[(2018, 10)] > 0


def test_empty_period_fails_play_count(spark, small, tmp_path):
    log, catalog = small
    report = load_periods(spark, log, catalog, StarStore(str(tmp_path / "e")), [(2017, 1)], fail_on_check=False)
    got = {r.check: r.passed for r in report.collect()}
    assert got["play_count"] is False
    assert len(got) == 11


def test_replace_month_clears_stale_rows_and_keeps_others(spark, small, tmp_path):
    log, catalog = small
    fact = fact_songplays(log, catalog).drop("songplay_id")
    path = str(tmp_path / "fact")
    stale = fact.filter("year = 2018 AND month = 11").limit(3).withColumn("level", F.lit("stale"))
    fact.unionByName(stale).write.partitionBy("year", "month").parquet(path)
    replace_month(path, fact, 2018, 11)
    replace_month(path, fact, 2018, 11)
    back = spark.read.parquet(path).select(*fact.columns)
    assert _rows(back.select(*[F.col(c).cast("string") for c in fact.columns])) == _rows(
        fact.select(*[F.col(c).cast("string") for c in fact.columns])
    )
    replace_month(path, fact.limit(0), 2018, 12)
    assert spark.read.parquet(path).filter("year = 2018 AND month = 12").count() == 0
    assert spark.read.parquet(path).filter("year = 2018 AND month = 11").count() == fact.filter("year = 2018 AND month = 11").count()


def test_user_upserts_are_order_free_and_idempotent(spark, small, tmp_path):
    log, _ = small
    batches = str(tmp_path / "batches")
    months = store_user_batches(log, batches)
    forward = upsert_users_by_month(spark, batches, VersionedTable(spark, str(tmp_path / "f")), months)
    backward = upsert_users_by_month(spark, batches, VersionedTable(spark, str(tmp_path / "b")), list(reversed(months)) + months[:2])
    assert _rows(forward) == _rows(backward)
    from starmart.plans.star import latest_user_plays

    assert _rows(forward.select(*latest_user_plays(log).columns)) == _rows(latest_user_plays(log))


def test_every_check_fails_on_its_own_corruption(spark, small, tmp_path):
    from starmart.plans.checks import CHECKS, star_checks
    from starmart.plans.star import dim_artist, dim_song, dim_time, dim_user, stage_songs

    log, catalog = small
    store = StarStore(str(tmp_path / "all"))
    clean = {r.check: r.passed for r in load_periods(spark, log, catalog, store, [(2018, 11)], fail_on_check=False).collect()}
    assert all(clean.values()), clean
    fact = store.read_fact(spark).filter("year = 2018 AND month = 11")
    staged = log.filter(F.col("file_name").startswith("log_data/2018/11/")).filter(F.col("page") == "NextSong")
    staged = staged.withColumn("_year", F.lit(2018)).withColumn("_month", F.lit(11))

    def drop_one_and_repeat_another(df):
        first_two = df.limit(2).collect()
        gone, twice = first_two[0], first_two[1]
        keep = df.subtract(spark.createDataFrame([gone], df.schema))
        return keep.unionByName(spark.createDataFrame([twice], df.schema))

    # Corrupted copies: each table loses one row and repeats another; the fact also repeats a play.
    songs = drop_one_and_repeat_another(dim_song(catalog))
    artists = drop_one_and_repeat_another(dim_artist(catalog))
    plays_users = staged.select(F.col("userId").try_cast("int").alias("user_id")).distinct()
    users = drop_one_and_repeat_another(dim_user(log).join(plays_users, "user_id", "left_semi"))
    times = drop_one_and_repeat_another(dim_time(log).join(staged.select(F.col("ts").alias("start_time")), "start_time", "left_semi").distinct())
    broken_fact = drop_one_and_repeat_another(fact).unionByName(fact.limit(1)).unionByName(fact.limit(1))
    report = star_checks([(2018, 11)], staged, broken_fact, stage_songs(catalog), songs, artists, users, times)
    failed = {r.check for r in report.filter(~F.col("passed")).collect()}
    assert failed == set(CHECKS)


def test_periods_in_any_order_keep_the_same_user_at_equal_timestamps(spark, small, tmp_path):
    log, catalog = small
    play = log.filter("page = 'NextSong' AND userId = '26'").limit(1).withColumn("ts", F.lit(1_550_000_000_000))
    # Made up: two plays in one millisecond, delivered in different months.
    later = play.withColumns({"sessionId": F.lit(900_000), "level": F.lit("paid"), "file_name": F.lit("log_data/2018/11/x.json")})
    earlier = play.withColumns({"sessionId": F.lit(800_000), "level": F.lit("free"), "file_name": F.lit("log_data/2018/12/x.json")})
    log = later.unionByName(earlier)
    for name, periods in {"up": [(2018, 11), (2018, 12)], "down": [(2018, 12), (2018, 11)]}.items():
        store = StarStore(str(tmp_path / name))
        for period in periods:
            load_periods(spark, log, catalog, store, [period], fail_on_check=False)
        assert [r.level for r in store.users(spark).read().collect()] == ["paid"]
