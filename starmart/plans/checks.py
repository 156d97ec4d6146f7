"""The eleven star-schema load checks, evaluated for one or many load periods at once.

Each check yields a number of violations; a check passes when that number is
0.  Checks that depend on the period (play counts, uniqueness in the fact
partition, users and times loaded) are grouped by period in one pass; checks
on whole dimensions are computed once and repeated for every period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import union_all
from starmart.plans.star import numeric_user_id

CHECKS = [
    "play_count", "play_unique", "duration_total", "songs_loaded", "songs_unique",
    "artists_loaded", "artists_unique", "users_loaded", "users_unique", "times_loaded", "times_unique",
]

VALUE = "decimal(38,6)"


def _for_periods(periods: Sequence[tuple[int, int]], check: str, value: DataFrame) -> DataFrame:
    """Repeat a one-row, one-column value for every period."""
    arr = F.array(*[F.struct(F.lit(y).cast("smallint").alias("year"), F.lit(m).cast("smallint").alias("month")) for y, m in periods])
    return value.select(F.explode(arr).alias("_p"), F.col(value.columns[0]).cast(VALUE).alias("value")).select(
        "_p.year", "_p.month", F.lit(check).alias("check"), "value"
    )


def _per_period(periods: Sequence[tuple[int, int]], check: str, counts: DataFrame) -> DataFrame:
    """Per-period counts (year, month, n) completed with 0 for periods without rows."""
    arr = F.array(*[F.struct(F.lit(y).cast("smallint").alias("year"), F.lit(m).cast("smallint").alias("month"), F.lit(0).cast("bigint").alias("n")) for y, m in periods])
    zeros = counts.sparkSession.range(1).select(F.explode(arr).alias("_p")).select("_p.*")
    total = counts.select("year", "month", F.col("n").cast("bigint")).unionByName(zeros)
    return total.groupBy("year", "month").agg(F.sum("n").cast(VALUE).alias("value")).select(
        "year", "month", F.lit(check).alias("check"), "value"
    )


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _dups(df: DataFrame, *keys: str) -> DataFrame:
    return _count(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1))


def star_checks(
    periods: Sequence[tuple[int, int]],
    staged_plays: DataFrame,
    fact: DataFrame,
    staged_songs: DataFrame,
    dim_song: DataFrame,
    dim_artist: DataFrame,
    dim_user: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """(year, month, check, value, passed) for every period and check.

    ``staged_plays`` are play rows (wire names) with ``_year``/``_month`` of
    their load period; ``fact`` holds the periods' partitions (``year``,
    ``month`` columns); ``staged_songs`` is the typed catalogue staging table.
    """
    plays = staged_plays.select(
        F.col("_year").cast("smallint").alias("year"), F.col("_month").cast("smallint").alias("month"),
        "ts", "userId", "sessionId", "firstName", "lastName", "gender",
    )
    in_periods = fact.select("year", "month", "start_time", "user_id")

    staged_keys = plays.select("year", "month", "ts", "userId", "sessionId").distinct().groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    fact_rows = in_periods.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    play_count = (
        _per_period(periods, "_staged", staged_keys).select("year", "month", F.col("value").alias("_s"))
        .join(_per_period(periods, "_fact", fact_rows).select("year", "month", F.col("value").alias("_f")), ["year", "month"])
        .select("year", "month", F.lit("play_count").alias("check"), (F.col("_s") - F.col("_f")).cast(VALUE).alias("value"),
                (F.col("_s") > 0).alias("_nonempty"))
    )

    dup_pairs = (
        in_periods.groupBy("year", "month", "start_time", "user_id").agg(F.count(F.lit(1)).alias("_c"))
        .filter(F.col("_c") > 1).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    )
    staged_users = plays.select(
        "year", "month", numeric_user_id().alias("user_id"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender",
    ).filter(F.col("user_id").isNotNull()).distinct()
    user_cols = ["user_id", "first_name", "last_name", "gender"]
    loaded_users = dim_user.select(*[F.col(c).alias(f"_d_{c}") for c in user_cols]).distinct()
    users_missing = staged_users.join(
        loaded_users, [F.col(c).eqNullSafe(F.col(f"_d_{c}")) for c in user_cols], "left_anti",
    ).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    times_missing = (
        plays.select("year", "month", "ts").distinct()
        .join(dim_time.select(F.col("start_time").alias("ts")), "ts", "left_anti")
        .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    )

    staged_sum = staged_songs.agg(F.sum("duration").alias("s"))
    dim_sum = dim_song.agg(F.sum("duration").alias("d"))
    duration_total = staged_sum.unionByName(dim_sum.withColumnRenamed("d", "s").select((-F.col("s")).alias("s")))
    duration_value = duration_total.agg(
        F.when(F.count("s") == 2, F.sum("s")).alias("v")
    )
    songs_missing = _count(
        staged_songs.select("song_id", F.trim("title").alias("title"), "duration", "year", "artist_id")
        .subtract(dim_song.select("song_id", "title", "duration", "year", "artist_id"))
    )
    artists_missing = _count(staged_songs.select("artist_id").subtract(dim_artist.select("artist_id")))

    parts = [
        play_count.drop("_nonempty"),
        _per_period(periods, "play_unique", dup_pairs),
        _for_periods(periods, "duration_total", duration_value),
        _for_periods(periods, "songs_loaded", songs_missing),
        _for_periods(periods, "songs_unique", _dups(dim_song, "song_id")),
        _for_periods(periods, "artists_loaded", artists_missing),
        _for_periods(periods, "artists_unique", _dups(dim_artist, "artist_id")),
        _per_period(periods, "users_loaded", users_missing),
        _for_periods(periods, "users_unique", _dups(dim_user, "user_id")),
        _per_period(periods, "times_loaded", times_missing),
        _for_periods(periods, "times_unique", _dups(dim_time, "start_time")),
    ]
    report = union_all(parts)
    nonempty = play_count.select("year", "month", "_nonempty")
    passed: Column = F.coalesce(F.col("value") == 0, F.lit(False)) & (
        (F.col("check") != "play_count") | F.col("_nonempty")
    )
    return report.join(nonempty, ["year", "month"]).select(
        "year", "month", "check", "value", passed.alias("passed")
    )
