"""Invariants of the star build that no single SQL statement states."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.time import year_month
from starmart.plans import exports, listening, star
from starmart.plans.star import distinct_plays, fact_songplays, keyed_distinct_plays, with_songplay_ids
from starmart.sources.tables import read_table
from tests.conftest import data_dir


def _tables(spark, folder):
    return spark.read.parquet(f"{folder}/listen_log.parquet"), spark.read.parquet(f"{folder}/song_catalog.parquet")


def test_fact_has_one_row_per_distinct_play_and_unique_ids(spark, table_set):
    folder, con = table_set
    log, catalog = _tables(spark, folder)
    fact = fact_songplays(log, catalog)
    n = fact.count()
    assert n == con.execute(f"SELECT count(*) FROM ({star.DISTINCT_PLAYS_SQL})").fetchone()[0]
    assert fact.select("songplay_id").distinct().count() == n


def test_month_ids_do_not_depend_on_other_months(spark, table_set):
    folder, _ = table_set
    log, _ = _tables(spark, folder)
    y, m = year_month(F.col("ts"))
    months = [(r[0], r[1]) for r in log.filter(star.is_play()).select(y, m).distinct().collect()]
    if not months:
        return
    year, month = months[0]
    whole = with_songplay_ids(keyed_distinct_plays(log)).filter((y == year) & (m == month))
    alone = with_songplay_ids(keyed_distinct_plays(log.filter((y == year) & (m == month))))
    key = ["songplay_id", "ts", "sessionId", "itemInSession", "userId"]
    assert sorted(whole.select(*key).collect(), key=repr) == sorted(alone.select(*key).collect(), key=repr)


def test_written_fact_reads_back_equal(spark, table_set):
    folder, _ = table_set
    log, catalog = _tables(spark, folder)
    back = exports.run_fact_songplays(spark, folder)
    assert back.schema == fact_songplays(log, catalog).schema
    assert sorted(back.collect(), key=repr) == sorted(fact_songplays(log, catalog).collect(), key=repr)


def test_clustered_fact_equals_fact(spark, table_set):
    folder, _ = table_set
    log, catalog = _tables(spark, folder)
    back = exports.run_fact_clustered_write(spark, folder)
    assert sorted(back.collect(), key=repr) == sorted(star.fact_without_ids(log, catalog).collect(), key=repr)


def test_tiered_match_never_adds_rows_and_tier_one_wins(spark, table_set):
    folder, _ = table_set
    m = star.run_song_match_tiered(spark, folder)
    plays = star.distinct_plays(spark.read.parquet(f"{folder}/listen_log.parquet")).count()
    assert m.count() == plays
    assert m.filter(F.col("match_tier").isNull() & F.col("song_id").isNotNull()).count() == 0


def test_approximate_listeners_within_five_percent(spark, table_set):
    folder, con = table_set
    approx = {(r.year, r.month): r.listeners for r in listening.run_approx_monthly_listeners(spark, folder).collect()}
    exact = dict(
        ((y, m), n)
        for y, m, n in con.execute(
            "SELECT year(epoch_ms(ts)), month(epoch_ms(ts)), count(DISTINCT userId) FROM listen_log "
            "WHERE page = 'NextSong' AND userId <> '' GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approximate_quantiles_within_one_percent_of_rank(spark, table_set):
    folder, con = table_set
    got = listening.run_approx_song_length_quantiles(spark, folder).collect()
    for r in got:
        lengths = sorted(
            x[0]
            for x in con.execute(
                f"SELECT length FROM ({star.DISTINCT_PLAYS_SQL}) WHERE length IS NOT NULL "
                f"AND year(epoch_ms(ts)) = {r.year} AND month(epoch_ms(ts)) = {r.month}"
            ).fetchall()
        )
        n = len(lengths)
        for value, q in ((r.median_length, 0.5), (r.p90_length, 0.9)):
            assert value in lengths
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            target = q * n
            assert min(abs(rk - target) for rk in ranks) <= max(0.01 * n, 1)


def test_made_up_log_edge_cases(spark):
    # Made-up events: a repeated delivery in another file, a padded title, an empty user id.
    cols = ("artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
            "length double, level string, location string, method string, page string, registration double, "
            "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string, file_name string")
    base = ["A", "Logged In", "Ann", "F", 0, "Lee", 200.5, "paid", "X, NY-NJ", "PUT", "NextSong", 1.5e12, 9, "Song ",
            200, 1540000000000, '"ua"', "7", "log_data/2018/10/2018-10-20-events.json"]
    again = base[:-1] + ["log_data/2018/10/2018-10-21-events.json"]
    anon = base[:-2] + ["", "log_data/2018/10/2018-10-20-events.json"]
    anon[15] = 1540000001000
    log = spark.createDataFrame([tuple(base), tuple(again), tuple(anon)], cols)
    catalog = spark.createDataFrame(
        [(1, "AR1", None, None, "", "A", "SO1", "Song", 200.5, 0, "song_data/A/B/C/TR1.json")],
        "num_songs bigint, artist_id string, artist_latitude double, artist_longitude double, artist_location string, "
        "artist_name string, song_id string, title string, duration double, year bigint, file_name string",
    )
    fact = fact_songplays(log, catalog).collect()
    assert len(fact) == 2
    assert {r.song_id for r in fact} == {"SO1"}
    assert sorted(r.user_id is None for r in fact) == [False, True]
    assert star.dim_user(log).count() == 1


def test_ids_stay_dense_and_ordered_under_a_hot_minute_and_mass_copies(spark):
    # Made-up plays: 3,000 in one millisecond, one event copied 2,000 times, the rest spread out.
    cols = ("artist string, auth string, firstName string, gender string, itemInSession bigint, lastName string, "
            "length double, level string, location string, method string, page string, registration double, "
            "sessionId bigint, song string, status bigint, ts bigint, userAgent string, userId string, file_name string")
    hot_ts = 1_540_000_000_000

    def row(ts, session, item, user):
        return ("A", "Logged In", "F", "M", item, "L", 100.0, "free", "X, NY", "PUT", "NextSong", 1.5e12,
                session, "S", 200, ts, '"ua"', str(user), "log_data/2018/10/2018-10-20-events.json")

    rows = [row(hot_ts, s, 0, s % 50) for s in range(3000)]
    rows += [row(hot_ts + 5, 1, 1, 7)] * 2000
    rows += [row(hot_ts + 60_000 * k, 9000 + k, 0, 3) for k in range(1, 1500)]
    log = spark.createDataFrame(rows, cols).repartition(8)
    ids = with_songplay_ids(keyed_distinct_plays(log)).select("songplay_id", "ts", "sessionId", "itemInSession", "userId").collect()
    expected = sorted({(r[15], r[12], r[4], r[17]) for r in rows})
    got = sorted(ids, key=lambda r: r.songplay_id)
    assert [r.songplay_id - 201810 * 10**12 for r in got] == list(range(1, len(expected) + 1))
    assert [(r.ts, r.sessionId, r.itemInSession, r.userId) for r in got] == expected


def test_session_length_quantiles_are_observed_values_near_their_rank(spark, table_set):
    folder, con = table_set
    got = listening.run_session_length_distribution(spark, folder).collect()
    sessions = con.execute(listening.SESSION_GAP_SESSIONS_SQL).fetchall()
    assert sum(r.sessions for r in got) == len(sessions)
    for r in got:
        in_month = [s for s in sessions if _month(s[1]) == (r.year, r.month)]
        assert len(in_month) == r.sessions
        for values, picks in (
            (sorted((s[2] - s[1]) / 60000.0 for s in in_month), (r.median_minutes, r.p90_minutes)),
            (sorted(float(s[4]) for s in in_month), (r.median_plays, r.p90_plays)),
        ):
            for value, q in zip(picks, (0.5, 0.9)):
                ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
                assert ranks and min(abs(k - q * len(values)) for k in ranks) <= max(0.01 * len(values), 1)


def _month(ms):
    import datetime as dt

    d = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
    return d.year, d.month


def test_match_policy_is_an_argument(spark, table_set):
    folder, con = table_set
    log, catalog = _tables(spark, folder)
    first = star.fact_without_ids(log, catalog, matcher=star.match_plays_first)
    got = sorted(((r.start_time, r.session_id, r.song_id) for r in first.collect()), key=repr)
    want = sorted(((r[2], r[0], r[3]) for r in con.execute(star.SONG_MATCH_FIRST_SQL).fetchall()), key=repr)
    assert got == want
    untrimmed = star.dim_song(catalog, trim=False).select("title").collect()
    assert {r.title for r in untrimmed} == {r[0] for r in con.execute("SELECT DISTINCT title FROM song_catalog").fetchall()}


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_play_ids_do_not_depend_on_the_plan_around_them(spark, reuse):
    root = os.path.join(data_dir(), "sf0.01")
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        alone = fact_songplays(log, catalog).select("songplay_id", "start_time", "session_id")
        other = distinct_plays(log).select(F.lit(-1).cast("bigint"), "ts", F.lit(0))
        united = alone.union(other).filter("songplay_id > 0")
        plays = distinct_plays(log).count()
        assert united.count() == plays == united.select("songplay_id").distinct().count()
        assert united.exceptAll(fact_songplays(log, catalog).select(*alone.columns)).isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
