"""Physical plan shape: native expressions only, no products, pruned and filtered scans."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from starmart.plans import audits, exports, identity, jobs, listening, log_ingest, query_tables, rental, rental_checks, star

PLANNED = [
    listening.run_plays_per_month, listening.run_plays_by_hour_weekday, listening.run_user_listening_profile,
    listening.run_monthly_downgrades, listening.run_session_gap_sessions, listening.run_top_songs_per_month,
    listening.run_songs_listened, listening.run_artist_monthly_audience, star.run_dim_user, star.run_dim_artist,
    star.run_dim_time, star.run_song_match_tiered, star.run_songplay_surrogate_ids, star.run_song_match_first,
    query_tables.run_session_item, audits.run_table_counts, audits.run_match_coverage, audits.run_source_totals,
    audits.run_log_duplicate_events, log_ingest.run_events_by_json_paths, rental.run_customer_balance,
    rental.run_sales_by_store, rental.run_film_utilization, rental_checks.run_check_foreign_keys_rental,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("run", PLANNED, ids=[f.__name__ for f in PLANNED])
def test_no_python_and_no_cartesian_products(spark, folder, run):
    plan = _plan(run(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_play_filter_and_columns_reach_the_scan(spark, folder):
    plan = _plan(star.run_dim_time(spark, folder))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<page:string,ts:bigint>" in plan


def test_period_prefix_is_pushed_to_the_scan(spark, folder):
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    plan = _plan(jobs.stage_period(log, 2018, 11))
    assert "StringStartsWith(file_name,log_data/2018/11/)" in plan


def test_fact_build_reads_the_log_once(spark, folder):
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    scan = re.compile(r"FileScan parquet \[artist#\d+,auth#")
    assert len(scan.findall(_plan(star.keyed_distinct_plays(log)))) == 1
    # The numbered plays are stored: ids and offsets both read that copy, and no window runs over the plays.
    fact = _plan(star.fact_songplays(log, catalog))
    assert not scan.search(fact) and "Scan ExistingRDD" in fact
    assert "Window [row_number" not in fact


def test_latest_user_needs_no_window(spark, folder):
    plan = _plan(star.run_dim_user(spark, folder))
    assert "Window" not in plan


@pytest.mark.parametrize("song", ["S1", None])
def test_clustered_write_splits_a_frequent_song(spark, tmp_path, song):
    plays = spark.range(4000).select(
        F.when(F.col("id") % 10 == 0, F.concat(F.lit("S"), F.col("id"))).otherwise(F.lit(song)).alias("song_id"),
        F.col("id").alias("start_time"), F.lit(1).alias("user_id"), F.lit(1).alias("session_id"),
    )
    exports.write_fact_clustered(plays, str(tmp_path / "f"), partitions=8)
    back = spark.read.parquet(str(tmp_path / "f")).groupBy(F.input_file_name().alias("file")).agg(F.count_if(F.col("song_id").eqNullSafe(F.lit(song))).alias("n"))
    sizes = [r.n for r in back.collect()]
    assert len(sizes) == 8 and sum(sizes) == 3600 and max(sizes) < 1000


def test_session_lookups_filter_in_the_scan(spark, folder):
    for run in (query_tables.run_session_item, query_tables.run_session_playlist, listening.run_session_songs_star):
        assert "EqualTo(sessionId,5)" in _plan(run(spark, folder)), run.__name__


def test_components_use_no_products(spark, folder):
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    plan = _plan(identity.artist_memberships(catalog))
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("run", PLANNED, ids=[f.__name__ for f in PLANNED])
def test_no_window_without_partition_keys(spark, folder, run):
    plan = _plan(run(spark, folder))
    for line in plan.split("\n"):
        if line.strip().lstrip("+-: ").startswith("Window ["):
            assert "], [], [" not in line, line


def test_results_do_not_depend_on_partition_counts(spark, folder):
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            fact = star.fact_songplays(log.repartition(int(n)), catalog)
            users = star.dim_user(log.repartition(int(n)))
            results.append((sorted(fact.collect(), key=repr), sorted(users.collect(), key=repr)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
