"""Whole load jobs: period staging, monthly reloads, backfills and full star loads.

A *load period* is a ``log_data/YYYY/MM/`` folder of the activity log; late
rows belong to the folder they were delivered in.  The fact table is
partitioned by load period, so reloading a period replaces exactly one
partition, and ids (``yyyymm * 10^12 + position``) never collide between
periods.  The user dimension keeps which play each row was taken from, and only a
later play replaces it, so periods can be replayed in any order.  All jobs write under a folder given by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.time import calendar_parts
from starmart.operators.loads import VersionedTable, replace_partition, reset_tables
from starmart.operators.matching import match_first
from starmart.operators.profiling import counts_table
from starmart.operators.quality import raise_on_failure
from starmart.operators.survivorship import last_per_key
from starmart.plans.checks import star_checks
from starmart.plans.star import (
    dim_artist,
    dim_song,
    dim_time,
    dim_user,
    fact_songplays,
    is_play,
    latest_user_plays,
    latest_user_rows,
    numeric_user_id,
    stage_events,
    stage_songs,
)
from starmart.session import scratch_dir, work_dir
from starmart.sources.files import many_small_files, scan_json_tree, write_parquet, write_parquet_partitioned
from starmart.sources.tables import read_table

_PERIOD_PATTERN = r"^log_data/(\d{4})/(\d{2})/"


def period_prefix(year: int, month: int) -> str:
    """Folder prefix of a load period, month zero-padded."""
    return f"log_data/{year:04d}/{month:02d}/"


def months_between(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Every (year, month) from ``first`` to ``last`` inclusive."""
    out, (y, m) = [], first
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def load_period(file_name: Column) -> Column:
    """``yyyymm`` of the folder a log file sits in (null outside ``log_data/YYYY/MM/``)."""
    y = F.regexp_extract(file_name, _PERIOD_PATTERN, 1)
    m = F.regexp_extract(file_name, _PERIOD_PATTERN, 2)
    return F.when(y != "", y.cast("int") * 100 + m.cast("int"))


def stage_period(log: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Log rows of one load period (all rows without a period), repeats kept.

    The prefix test is a ``startsWith`` filter on ``file_name``, which Parquet
    scans evaluate as a pushed filter.
    """
    if year is None or month is None:
        return log
    return log.filter(F.col("file_name").startswith(period_prefix(year, month)))


def run_period_staging(spark: SparkSession, root: str, year: int | None = 2018, month: int | None = 11) -> DataFrame:
    """Stage one period's log rows as typed events, replacing earlier staging; returns them."""
    staged = stage_events(stage_period(read_table(spark, root, "listen_log"), year, month))
    path = work_dir(spark, "stage_events")
    write_parquet(staged, path)
    return spark.read.parquet(path).select(*staged.columns)


# ---------------------------------------------------------------- star store


@dataclass(frozen=True)
class StarStore:
    """Locations of the star tables under one folder."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_songplays"

    def dim(self, name: str) -> str:
        return f"{self.root}/{name}"

    def users(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/dim_user")

    def read_fact(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.fact)


FACT_READ_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent", "start_date", "year", "month", "songplay_id",
]


def _typed_fact(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.col("year").cast("smallint")).withColumn("month", F.col("month").cast("smallint")).select(*FACT_READ_COLUMNS)


def _reload_dimensions(
    store: StarStore, users: VersionedTable, log: DataFrame, catalog: DataFrame, staged: DataFrame
) -> None:
    """Rewrite song, artist and time; upsert users from the staged plays without rolling back."""
    write_parquet(dim_song(catalog), store.dim("dim_song"))
    write_parquet(dim_artist(catalog), store.dim("dim_artist"))
    write_parquet_partitioned(dim_time(log), store.dim("dim_time"), ["year", "month"])
    batch = latest_user_plays(staged)
    current = users.read()
    users.write(batch if current is None else latest_user_rows(current.unionByName(batch)))


def _dims_for_checks(spark: SparkSession, store: StarStore, user_table: VersionedTable, no_users: DataFrame) -> dict[str, DataFrame]:
    users = user_table.read()
    return {
        "dim_song": spark.read.parquet(store.dim("dim_song")),
        "dim_artist": spark.read.parquet(store.dim("dim_artist")),
        "dim_user": no_users if users is None else users,
        "dim_time": spark.read.parquet(store.dim("dim_time")),
    }


def _staged_plays_with_period(staged: DataFrame) -> DataFrame:
    p = load_period(F.col("file_name"))
    return staged.filter(is_play()).withColumn("_year", (p / 100).cast("int")).withColumn("_month", (p % 100).cast("int"))


def load_periods(
    spark: SparkSession,
    log: DataFrame,
    catalog: DataFrame,
    store: StarStore,
    periods: Sequence[tuple[int, int]],
    fail_on_check: bool = True,
) -> DataFrame:
    """Reload the fact partitions of ``periods`` from their folders, reload dimensions once, check every period.

    Returns the check report (year, month, check, value, passed).  Partitions
    outside ``periods`` are untouched; a period without plays ends with an
    empty partition.  With ``fail_on_check`` the job raises once, after all
    checks ran, if any check failed.
    """
    in_periods = reduce(or_, (F.col("file_name").startswith(period_prefix(y, m)) for y, m in periods))
    with scratch_dir(spark, "staged_periods") as path:
        write_parquet(log.filter(in_periods), path)
        report = _load_staged(spark, spark.read.parquet(path), log, catalog, store, periods)
    if fail_on_check:
        raise_on_failure(report)
    return report


def _load_staged(
    spark: SparkSession, staged: DataFrame, log: DataFrame, catalog: DataFrame, store: StarStore, periods: Sequence[tuple[int, int]]
) -> DataFrame:
    """Load and check the periods from their staged log rows; returns the stored report."""
    wanted = [y * 100 + m for y, m in periods]
    period = load_period(F.col("file_name"))
    fact = fact_songplays(staged, catalog, load_period=period)
    if len(periods) == 1:
        y, m = periods[0]
        replace_partition(fact, store.fact, {"year": y, "month": m})
    else:
        # The fact build leaves the rows in order of their periods, so they are written as they lie.
        fact.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(store.fact)
        # Periods without plays wrote no partition; clear whatever an earlier run left there.
        with_plays = {r[0] for r in staged.filter(is_play()).select(period).distinct().collect()}
        for y, m in periods:
            if y * 100 + m not in with_plays:
                replace_partition(fact.limit(0), store.fact, {"year": y, "month": m})

    users = store.users(spark)
    _reload_dimensions(store, users, log, catalog, staged)
    dims = _dims_for_checks(spark, store, users, latest_user_plays(staged).limit(0))
    fact_now = _typed_fact(store.read_fact(spark)).filter(
        (F.col("year").cast("int") * 100 + F.col("month").cast("int")).isin(*wanted)
    )
    report = star_checks(
        periods, _staged_plays_with_period(staged), fact_now, stage_songs(catalog),
        dims["dim_song"], dims["dim_artist"], dims["dim_user"], dims["dim_time"],
    )
    report_path = f"{store.root}/check_reports/" + "_".join(f"{y:04d}{m:02d}" for y, m in periods[:1]) + f"_{len(periods)}"
    write_parquet(report, report_path)
    return spark.read.parquet(report_path)


def monthly_reload(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, store: StarStore, year: int, month: int,
    fail_on_check: bool = True,
) -> DataFrame:
    """The monthly job for one period; returns that fact partition as stored after the job."""
    load_periods(spark, log, catalog, store, [(year, month)], fail_on_check)
    fact = _typed_fact(store.read_fact(spark))
    return fact.filter((F.col("year") == year) & (F.col("month") == month))


def backfill(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, store: StarStore,
    first: tuple[int, int], last: tuple[int, int], fail_on_check: bool = True,
) -> DataFrame:
    """Reload every period from ``first`` to ``last`` in one job; per month: fact rows and failed checks."""
    periods = months_between(first, last)
    report = load_periods(spark, log, catalog, store, periods, fail_on_check)
    fact = _typed_fact(store.read_fact(spark))
    rows = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("fact_rows"))
    failed = report.groupBy("year", "month").agg(F.count_if(~F.col("passed")).cast("int").alias("checks_failed"))
    months = spark.createDataFrame(
        [(y, m) for y, m in periods], T.StructType([T.StructField("year", T.ShortType()), T.StructField("month", T.ShortType())])
    )
    return (
        months.join(rows, ["year", "month"], "left")
        .join(failed, ["year", "month"], "left")
        .select("year", "month", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                F.coalesce("checks_failed", F.lit(0)).cast("int").alias("checks_failed"))
    )


def _store(spark: SparkSession, name: str) -> StarStore:
    return StarStore(work_dir(spark, name))


def run_monthly_reload_checked(spark: SparkSession, root: str, year: int = 2018, month: int = 11) -> DataFrame:
    """Monthly job for one period into a fresh store; returns the period's fact partition.

    The data carries known defects (repeated catalogue files), so some checks
    fail by design; this runner records the report next to the tables instead
    of raising.  ``monthly_reload`` raises by default.
    """
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return monthly_reload(spark, log, catalog, _store(spark, "monthly"), year, month, fail_on_check=False)


def run_star_quality_checks(spark: SparkSession, root: str, year: int = 2018, month: int = 11) -> DataFrame:
    """Run the eleven load checks for one period; one row per check with value and outcome."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    report = load_periods(spark, log, catalog, _store(spark, "checked"), [(year, month)], fail_on_check=False)
    return report.select("check", "value", "passed")


def run_backfill_month_range(
    spark: SparkSession, root: str, first: tuple[int, int] = (2018, 10), last: tuple[int, int] = (2019, 3)
) -> DataFrame:
    """Backfill a range of months in one job into a fresh store; per month: rows and failed checks."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return backfill(spark, log, catalog, _store(spark, "backfill"), first, last, fail_on_check=False)


# ---------------------------------------------------------------- whole loads


def _read_counts(spark: SparkSession, tables: Sequence[tuple[str, str]], fact_path: str) -> DataFrame:
    frames = [(name, spark.read.parquet(path)) for name, path in tables]
    frames.append(("plays_with_song", spark.read.parquet(fact_path).filter(F.col("song_id").isNotNull())))
    return counts_table(frames).select("table_name", "row_count")


def warehouse_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str, namespace: str = "starmart") -> DataFrame:
    """Stage typed copies, then write time, user, song, artist and fact tables; returns row counts.

    The target tables are first reset (dropped and recreated, typed and
    commented, in ``namespace``); each load then replaces a table's files.
    Time is written before user.
    """
    paths = {n: f"{out}/{n}" for n in ["stage_events", "stage_songs", "dim_time", "dim_user", "dim_song", "dim_artist", "fact_songplays"]}
    staged_events, staged_songs = stage_events(log), stage_songs(catalog)
    time_dim, user_dim = dim_time(log), dim_user(log)
    song_dim, artist_dim, fact = dim_song(catalog), dim_artist(catalog), fact_songplays(log, catalog)
    reset_tables(spark, namespace, {
        "stage_events": (staged_events.schema, "Every activity-log row, typed"),
        "stage_songs": (staged_songs.schema, "Every song file, typed"),
        "dim_time": (time_dim.schema, "One row per distinct play millisecond"),
        "dim_user": (user_dim.schema, "Users as of their latest play"),
        "dim_song": (song_dim.schema, "Distinct songs with trimmed titles"),
        "dim_artist": (artist_dim.schema, "Most complete variant per artist"),
        "fact_songplays": (fact.schema, "One row per distinct play"),
    }, out)
    write_parquet(staged_events, paths["stage_events"])
    write_parquet(staged_songs, paths["stage_songs"])
    write_parquet(time_dim, paths["dim_time"])
    write_parquet(user_dim, paths["dim_user"])
    write_parquet(song_dim, paths["dim_song"])
    write_parquet(artist_dim, paths["dim_artist"])
    write_parquet_partitioned(fact, paths["fact_songplays"], ["year", "month"], in_order=True)
    return _read_counts(spark, [(n, p) for n, p in paths.items()], paths["fact_songplays"])


def run_warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Whole warehouse load into a fresh folder; returns the eight row counts."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return warehouse_load(spark, log, catalog, work_dir(spark, "warehouse"))


# Declared schema of one song file object (wire names and types).
SONG_FILE_SCHEMA = T.StructType([
    T.StructField("num_songs", T.LongType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.LongType()),
])

# Declared schema of one activity-log event (wire names and types).
LOG_EVENT_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.LongType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])


def lake_load(spark: SparkSession, song_root: str, log_root: str, out: str) -> DataFrame:
    """Read song and log JSON trees with declared schemas, write the five star tables, return counts.

    Each tree is parsed once and kept as Parquet until the tables are written.  Songs
    are partitioned by year; time and facts by year and month.  Each write replaces
    earlier output, so reruns return the same counts.
    """
    paths = {n: f"{out}/{n}" for n in ["dim_song", "dim_artist", "dim_user", "dim_time", "fact_songplays"]}
    with scratch_dir(spark, "parsed_trees") as parsed:
        with many_small_files(spark):
            write_parquet(scan_json_tree(spark, song_root, SONG_FILE_SCHEMA), f"{parsed}/songs")
        write_parquet(scan_json_tree(spark, log_root, LOG_EVENT_SCHEMA).filter(is_play()), f"{parsed}/plays")
        songs, plays = spark.read.parquet(f"{parsed}/songs"), spark.read.parquet(f"{parsed}/plays")
        write_parquet_partitioned(dim_song(songs), paths["dim_song"], ["year"])
        write_parquet(dim_artist(songs), paths["dim_artist"])
        write_parquet(dim_user(plays), paths["dim_user"])
        write_parquet_partitioned(dim_time(plays), paths["dim_time"], ["year", "month"])
        write_parquet_partitioned(fact_songplays(plays, songs), paths["fact_songplays"], ["year", "month"], in_order=True)
    return _read_counts(spark, list(paths.items()), paths["fact_songplays"])


def row_upsert_load(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Row-walk semantics as one set-based job: last file wins, one fact per play row.

    Songs and artists: the catalogue row of the last file (by name) per id,
    untrimmed, missing coordinates as 0.0.  Users: the last play in walk order
    (file name, ts, sessionId, itemInSession).  Time: distinct play ts with
    Sunday-based weeks.  Facts: every play row, matched on exact untrimmed
    title, artist name and duration (lowest song_id).
    """
    songs = last_per_key(catalog, ["song_id"], ["file_name"], ["title", "artist_id", "year", "duration"])
    artists = last_per_key(
        catalog.select("artist_id", "file_name", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
                       F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")),
        ["artist_id"], ["file_name"], ["name", "location", "latitude", "longitude"],
    ).withColumn("latitude", F.coalesce("latitude", F.lit(0.0))).withColumn("longitude", F.coalesce("longitude", F.lit(0.0)))
    plays = log.filter(is_play())
    users = last_per_key(
        plays.select(numeric_user_id().alias("user_id"), "file_name", "ts", "sessionId", "itemInSession",
                     F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
        .filter(F.col("user_id").isNotNull()),
        ["user_id"], ["file_name", "ts", "sessionId", "itemInSession"], ["first_name", "last_name", "gender", "level"],
    )
    parts = calendar_parts(F.col("start_time"), week="sunday")
    time = plays.select(F.col("ts").alias("start_time")).distinct().select(
        "start_time", *[parts[k].alias(k) for k in ["hour", "day", "week", "month", "year", "weekday"]]
    )
    facts = match_first(plays, catalog, F.col("song"), F.col("artist"), F.col("length")).select(
        F.col("ts").alias("start_time"), numeric_user_id().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
    )
    paths = {n: f"{out}/{n}" for n in ["songplays", "users", "songs", "artists", "time"]}
    for name, df in [("songplays", facts), ("users", users), ("songs", songs), ("artists", artists), ("time", time)]:
        write_parquet(df, paths[name])
    return _read_counts(spark, list(paths.items()), paths["songplays"])


def run_row_upsert_star_load(spark: SparkSession, root: str) -> DataFrame:
    """Row-walk load semantics into a fresh folder; returns the six counts."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return row_upsert_load(spark, log, catalog, work_dir(spark, "row_upsert"))
