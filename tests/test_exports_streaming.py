"""Exact CSV round trips, partitioned writes, and streaming results equal to the batch results."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starmart.plans import exports, listening, star
from starmart.sources.files import read_csv_quoted, scan_csv_folder, write_csv_quoted
from starmart.streaming.plays import (
    monthly_play_counts_stream,
    play_facts_stream,
    read_monthly_play_counts,
    read_play_facts,
    read_session_activity,
    session_activity_stream,
)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_quoted_csv_round_trip_is_exact(spark, table_set):
    folder, _ = table_set
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    back = exports.run_events_quoted_csv_roundtrip(spark, folder)
    assert back.schema == log.schema
    assert _sorted(back.collect()) == _sorted(log.collect())


def test_csv_keeps_padding_quotes_commas_and_null_versus_empty(spark, tmp_path):
    # Made-up values exercising every CSV hazard.
    rows = [(' pad ', 'say "hi", ok', '', None, 1.25), (None, 'a\nb', '  ', ',', None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e double")
    write_csv_quoted(df, str(tmp_path / "x"))
    assert _sorted(read_csv_quoted(spark, str(tmp_path / "x"), df.schema).collect()) == _sorted(df.collect())


def test_songs_partitioned_by_year_read_back_whole(spark, table_set):
    folder, _ = table_set
    per_year = {r.year: r.rows for r in exports.run_songs_partitioned_write(spark, folder).collect()}
    songs = star.dim_song(spark.read.parquet(f"{folder}/song_catalog.parquet"))
    want = {r["year"]: r["count"] for r in songs.groupBy("year").count().collect()}
    assert per_year == want


def _arrive(spark, log, inbox, files, start=0):
    """Write each log file's rows as its own Parquet file in ``inbox`` (modification time in name order)."""
    os.makedirs(inbox, exist_ok=True)
    for i, name in enumerate(files, start):
        target = os.path.join(inbox, f"{i:05d}")
        log.filter(F.col("file_name") == name).coalesce(1).write.parquet(target)
        for root, _, fs in os.walk(target):
            for f in fs:
                os.utime(os.path.join(root, f), (1_000_000 + i, 1_000_000 + i))


def test_streams_equal_batch_results_across_a_restart(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    log = spark.read.parquet(f"{folder}/listen_log.parquet")
    catalog = spark.read.parquet(f"{folder}/song_catalog.parquet")
    # One file of the first day comes last, months after its events.
    first, *files = sorted(r[0] for r in log.select("file_name").distinct().collect())
    files.append(first)
    half = len(files) // 2
    inbox = str(tmp_path / "inbox")
    counts, sessions, facts = (str(tmp_path / n) for n in ("counts", "sessions", "facts"))

    def run_all():
        src = inbox + "/*"
        monthly_play_counts_stream(spark, src, str(tmp_path / "c1"), counts, files_per_batch=7)
        session_activity_stream(spark, src, str(tmp_path / "c2"), sessions, files_per_batch=7)
        play_facts_stream(spark, src, catalog, str(tmp_path / "c3"), facts, files_per_batch=7)

    _arrive(spark, log, inbox, files[:half])
    run_all()
    _arrive(spark, log, inbox, files[half:], start=half)
    run_all()

    batch_counts = listening.plays_per_month(log).collect()
    assert _sorted(read_monthly_play_counts(spark, counts).collect()) == _sorted(batch_counts)
    assert _sorted(read_play_facts(spark, facts).collect()) == _sorted(star.fact_without_ids(log, catalog).collect())
    events = star.distinct_events(log)
    want_sessions = events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.max(star.numeric_user_id()).alias("user_id"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(star.is_play()).alias("plays"),
        F.count_if(F.col("auth") == "Logged Out").alias("logged_out_events"),
    )
    got_sessions = read_session_activity(spark, sessions).select(*want_sessions.columns)
    assert _sorted(got_sessions.collect()) == _sorted(want_sessions.collect())


def test_the_text_of_the_null_marker_is_kept_apart_from_null(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\Nothing", "", None, "N", "a\nb", '"\\N"', " x "]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_csv_quoted(df, str(tmp_path / "marked"), rows_per_file=2)
    assert sorted(map(tuple, read_csv_quoted(spark, str(tmp_path / "marked"), df.schema).collect())) == list(enumerate(texts))
    (tmp_path / "foreign.csv").write_text('t\n"\\N"\n')
    assert [r.t for r in scan_csv_folder(spark, str(tmp_path / "foreign.csv")).collect()] == ["\\N"]
