"""Listening analytics over distinct plays and the star schema.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns a lazy DataFrame.  Aggregations are written so the heavy
side is combined map-side before any shuffle: counts per month, per
(weekday, hour), per user and per artist all shrink to one row per group in
each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import calendar_parts, year_month
from starmart.operators.sequences import gap_session_numbers, with_previous
from starmart.plans.star import (
    DIM_ARTIST_SQL,
    DIM_SONG_SQL,
    DIM_USER_SQL,
    DISTINCT_EVENTS_SQL,
    DISTINCT_PLAYS_SQL,
    FACT_ROWS_SQL,
    dim_artist,
    dim_song,
    dim_time,
    dim_user,
    distinct_events,
    distinct_plays,
    fact_without_ids,
    is_play,
    numeric_user_id,
)
from starmart.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


# ---------------------------------------------------------------- plays


def plays_per_month(log: DataFrame) -> DataFrame:
    """Distinct plays per UTC calendar month, newest month first."""
    y, m = year_month(F.col("ts"))
    return (
        distinct_plays(log, ["ts"])
        .groupBy(y.alias("year"), m.alias("month"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy(F.col("year").desc(), F.col("month").desc())
    )


def run_plays_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Number of song plays per calendar month, newest month first."""
    return plays_per_month(_log(spark, root))


def run_plays_by_hour_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Plays per (weekday Sunday=0, UTC hour)."""
    parts = calendar_parts(F.col("ts"))
    return (
        distinct_plays(_log(spark, root), ["ts"])
        .groupBy(parts["weekday"].alias("weekday"), parts["hour"].alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def run_plays_rollup_level_gender(spark: SparkSession, root: str) -> DataFrame:
    """Plays by (level, gender) with level subtotals and a grand total."""
    plays = distinct_plays(_log(spark, root), ["level", "gender"])
    return plays.rollup("level", "gender").agg(
        F.count(F.lit(1)).alias("plays"),
        (2 - F.grouping("level") - F.grouping("gender")).cast("int").alias("depth"),
    ).select("level", "gender", "depth", "plays")


def run_user_listening_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-user plays, distinct songs, sessions, seconds, paid share, first and last play."""
    columns = ["userId", "song", "artist", "sessionId", "length", "level", "ts"]
    plays = distinct_plays(_log(spark, root), columns).withColumn("user_id", numeric_user_id()).filter(
        F.col("user_id").isNotNull()
    )
    return plays.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.struct("song", "artist")).alias("songs"),
        F.count_distinct("sessionId").alias("sessions"),
        F.sum(F.col("length").cast("double")).alias("seconds"),
        (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).cast("double").alias("paid_share"),
        F.min("ts").alias("first_play"),
        F.max("ts").alias("last_play"),
    )


def run_plays_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per region code parsed from the location text."""
    plays = distinct_plays(_log(spark, root), ["location", "userId"])
    loc = F.col("location")
    region = F.when(loc.contains(","), F.trim(F.substring_index(loc, ",", -1)))
    codes = F.when(region.isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.array_distinct(F.split(region, "-"))
    )
    exploded = plays.select(F.explode(codes).alias("region"), "userId")
    return exploded.groupBy("region").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"),
    )


def _minute_bucket():
    """Sequence bucket: the minute of ``ts``.  Windows run per (user, minute); the
    boundary table has one row per user and active minute, bounded by the time span."""
    return F.floor(F.col("ts") / 60_000)


def run_monthly_downgrades(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per month with a paid → free change between consecutive events.

    The previous event of each user comes from windows over (user, minute)
    plus a per-minute boundary table, so a very active account is spread over
    many tasks.  Only (user, ts, session, item, level) matter for a level change,
    so repeats are removed on that narrow projection: copies collapse as with
    whole-row equality, events that differ elsewhere but agree on all five
    cannot form a paid → free pair, and the shuffle carries a few dozen bytes
    per event instead of the whole row.
    """
    events = (
        _log(spark, root)
        .select(numeric_user_id().alias("user_id"), "ts", "sessionId", "itemInSession", "level")
        .filter(F.col("user_id").isNotNull())
        .dropDuplicates()
    )
    paired = with_previous(events, "user_id", ["ts", "sessionId", "itemInSession"], _minute_bucket(), ["level"])
    y, m = year_month(F.col("ts"))
    changes = paired.filter((F.col("prev_level") == "paid") & (F.col("level") == "free"))
    return changes.groupBy(y.alias("year"), m.alias("month")).agg(
        F.count_distinct("user_id").alias("users")
    )


def run_users_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Users seen at more than one level, with first paid and first free times."""
    events = _log(spark, root).select(numeric_user_id().alias("user_id"), "level", "ts").filter(
        F.col("user_id").isNotNull()
    )
    return (
        events.groupBy("user_id")
        .agg(
            F.count_distinct("level").alias("levels"),
            F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_seen_paid"),
            F.min(F.when(F.col("level") == "free", F.col("ts"))).alias("first_seen_free"),
        )
        .filter(F.col("levels") > 1)
    )


def run_paying_users(spark: SparkSession, root: str) -> DataFrame:
    """Users in the user dimension and how many of them are at level 'paid'."""
    return dim_user(_log(spark, root)).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("level") == "paid").alias("paying_users"),
    )


def run_user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users per (first-play month cohort, months after)."""
    plays = (
        _log(spark, root).filter(is_play())
        .select(numeric_user_id().alias("user_id"), "ts")
        .filter(F.col("user_id").isNotNull())
    )
    y, m = year_month(F.col("ts"))
    monthly = plays.select("user_id", (y.cast("int") * 12 + m.cast("int") - 1).alias("_mi")).distinct()
    cohorts = monthly.groupBy("user_id").agg(F.min("_mi").alias("_cohort"))
    return (
        monthly.join(cohorts, "user_id")
        .groupBy(
            (F.floor(F.col("_cohort") / 12)).cast("int").alias("cohort_year"),
            (F.col("_cohort") % 12 + 1).cast("int").alias("cohort_month"),
            (F.col("_mi") - F.col("_cohort")).cast("int").alias("months_after"),
        )
        .agg(F.count(F.lit(1)).alias("users"))
    )


def run_session_gap_sessions(spark: SparkSession, root: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Sessions rebuilt from activity gaps longer than ``gap_ms`` per user."""
    events = distinct_events(_log(spark, root), ["userId", "ts", "page"]).select(
        numeric_user_id().alias("user_id"), "ts", is_play().alias("_play")
    ).filter(F.col("user_id").isNotNull())
    numbered = gap_session_numbers(events, "user_id", "ts", gap_ms, _minute_bucket())
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("_play").alias("plays"),
    ).drop("session_no")


def run_session_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per month of session start: gap-based sessions and approximate median and 90th
    percentile of session minutes and of plays per session (engagement tracking)."""
    sessions = run_session_gap_sessions(spark, root)
    y, m = year_month(F.col("session_start"))
    minutes = ((F.col("session_end") - F.col("session_start")) / 60000.0).alias("_minutes")
    q = [0.5, 0.9]
    return (
        sessions.select(y.alias("year"), m.alias("month"), minutes, F.col("plays").cast("double").alias("_plays"))
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.percentile_approx("_minutes", q, 10000).alias("_m"),
            F.percentile_approx("_plays", q, 10000).alias("_p"),
        )
        .select(
            "year", "month", "sessions",
            F.col("_m")[0].alias("median_minutes"), F.col("_m")[1].alias("p90_minutes"),
            F.col("_p")[0].alias("median_plays"), F.col("_p")[1].alias("p90_plays"),
        )
    )


def run_approx_monthly_listeners(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per month (about 1% error)."""
    plays = _log(spark, root).filter(is_play() & (F.col("userId") != "")).select("ts", "userId")
    y, m = year_month(F.col("ts"))
    return plays.groupBy(y.alias("year"), m.alias("month")).agg(
        F.approx_count_distinct("userId", rsd=0.01).cast("double").alias("listeners")
    )


def run_approx_song_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of played length per month."""
    plays = distinct_plays(_log(spark, root), ["length", "ts"]).filter(F.col("length").isNotNull())
    y, m = year_month(F.col("ts"))
    q = F.percentile_approx("length", [0.5, 0.9], 10000)
    return plays.groupBy(y.alias("year"), m.alias("month")).agg(q.alias("_q")).select(
        "year", "month", F.col("_q")[0].alias("median_length"), F.col("_q")[1].alias("p90_length")
    )


# ---------------------------------------------------------------- through the star


def run_matched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows matched to both a song and an artist."""
    fact = fact_without_ids(_log(spark, root), _catalog(spark, root))
    return fact.filter(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull())


def run_artist_monthly_audience(spark: SparkSession, root: str) -> DataFrame:
    """Plays and distinct listeners per matched artist and month."""
    fact = fact_without_ids(_log(spark, root), _catalog(spark, root)).filter(F.col("artist_id").isNotNull())
    return fact.groupBy("artist_id", "year", "month").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
    )


def run_top_songs_per_month(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` most played matched songs of each month (rank by plays, then song_id)."""
    fact = fact_without_ids(_log(spark, root), _catalog(spark, root)).filter(F.col("song_id").isNotNull())
    counts = fact.groupBy("year", "month", "song_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("year", "month", F.col("rank").cast("int"), "song_id", "plays")
    )


def run_songs_listened(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (title, artist name) of matched plays."""
    log, catalog = _log(spark, root), _catalog(spark, root)
    fact = fact_without_ids(log, catalog).filter(F.col("song_id").isNotNull())
    pairs = fact.select("song_id", "artist_id").distinct()
    return (
        pairs.join(dim_song(catalog).select("song_id", "title"), "song_id")
        .join(dim_artist(catalog).select("artist_id", "name"), "artist_id")
        .select("title", "name")
        .distinct()
    )


def session_songs_star(log: DataFrame, catalog: DataFrame, user_id: int, session_id: int) -> DataFrame:
    """One session's matched plays through the star, in time order.

    Only the user's name needs more of the log than the session itself.
    """
    session = log.filter(F.col("sessionId") == session_id)
    fact = fact_without_ids(session, catalog).filter(
        (F.col("user_id") == user_id) & (F.col("session_id") == session_id)
    )
    return (
        fact.join(dim_song(catalog).select("song_id", "title"), "song_id")
        .join(dim_artist(catalog).select("artist_id", "name"), "artist_id")
        .join(dim_user(log).select("user_id", "first_name", "last_name"), "user_id")
        .join(dim_time(session).select("start_time"), "start_time")
        .select("start_time", "title", "name", "first_name", "last_name")
        .orderBy("start_time", "title", "name")
    )


# Default lookup: a session of the most active account (user 26) in the sample log.
DEFAULT_USER_ID = 26
DEFAULT_SESSION_ID = 5


def run_session_songs_star(
    spark: SparkSession, root: str, user_id: int = DEFAULT_USER_ID, session_id: int = DEFAULT_SESSION_ID
) -> DataFrame:
    """Matched plays of one user's session through the star schema."""
    return session_songs_star(_log(spark, root), _catalog(spark, root), user_id, session_id)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables stating what the reports above return.

PLAYS_PER_MONTH_SQL = f"""
SELECT year(epoch_ms(ts))::SMALLINT AS year, month(epoch_ms(ts))::SMALLINT AS month, count(*) AS plays
FROM ({DISTINCT_PLAYS_SQL}) GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC
"""

PLAYS_BY_HOUR_WEEKDAY_SQL = f"""
SELECT dayofweek(epoch_ms(ts))::SMALLINT AS weekday, hour(epoch_ms(ts))::SMALLINT AS hour, count(*) AS plays
FROM ({DISTINCT_PLAYS_SQL}) GROUP BY 1, 2
"""

PLAYS_ROLLUP_LEVEL_GENDER_SQL = f"""
SELECT level, gender, (2 - grouping(level) - grouping(gender))::INT AS depth, count(*) AS plays
FROM ({DISTINCT_PLAYS_SQL}) GROUP BY ROLLUP (level, gender)
"""

USER_LISTENING_PROFILE_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, count(*) AS plays,
       count(DISTINCT (song, artist)) AS songs, count(DISTINCT sessionId) AS sessions,
       sum(length)::DOUBLE AS seconds, (count(*) FILTER (WHERE level = 'paid') / count(*))::DOUBLE AS paid_share,
       min(ts) AS first_play, max(ts) AS last_play
FROM ({DISTINCT_PLAYS_SQL}) WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL GROUP BY 1
"""

PLAYS_BY_STATE_SQL = f"""
WITH p AS (SELECT *, CASE WHEN location LIKE '%,%' THEN trim(split_part(location, ',', -1)) END AS r
           FROM ({DISTINCT_PLAYS_SQL})),
x AS (SELECT userId, unnest(CASE WHEN r IS NULL THEN [NULL::VARCHAR] ELSE list_distinct(string_split(r, '-')) END) AS region FROM p)
SELECT region, count(*) AS plays, count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM x GROUP BY region
"""

MONTHLY_DOWNGRADES_SQL = f"""
WITH e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, level,
                  lag(level) OVER (PARTITION BY TRY_CAST(userId AS INTEGER) ORDER BY ts, sessionId, itemInSession) AS prev
           FROM ({DISTINCT_EVENTS_SQL}) WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT year(epoch_ms(ts))::SMALLINT AS year, month(epoch_ms(ts))::SMALLINT AS month, count(DISTINCT user_id) AS users
FROM e WHERE prev = 'paid' AND level = 'free' GROUP BY 1, 2
"""

USERS_LEVEL_CHANGES_SQL = """
SELECT TRY_CAST(userId AS INTEGER) AS user_id, count(DISTINCT level) AS levels,
       min(ts) FILTER (WHERE level = 'paid') AS first_seen_paid, min(ts) FILTER (WHERE level = 'free') AS first_seen_free
FROM listen_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT level) > 1
"""

PAYING_USERS_SQL = f"""
SELECT count(*) AS users, count(*) FILTER (WHERE level = 'paid') AS paying_users FROM ({DIM_USER_SQL})
"""

USER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id,
                  year(epoch_ms(ts)) * 12 + month(epoch_ms(ts)) - 1 AS mi
           FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
c AS (SELECT user_id, min(mi) AS cohort FROM m GROUP BY 1)
SELECT (c.cohort // 12)::INT AS cohort_year, (c.cohort % 12 + 1)::INT AS cohort_month,
       (m.mi - c.cohort)::INT AS months_after, count(*) AS users
FROM m JOIN c USING (user_id) GROUP BY 1, 2, 3
"""

SESSION_GAP_SESSIONS_SQL = f"""
WITH e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, page FROM ({DISTINCT_EVENTS_SQL})
           WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
f AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS st FROM e),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY user_id, sno
"""

MATCHED_PLAYS_SQL = f"SELECT * FROM ({FACT_ROWS_SQL}) WHERE song_id IS NOT NULL AND artist_id IS NOT NULL"

ARTIST_MONTHLY_AUDIENCE_SQL = f"""
SELECT artist_id, year, month, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({FACT_ROWS_SQL}) WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_SONGS_PER_MONTH_SQL = f"""
SELECT year, month, rank::INT AS rank, song_id, plays FROM (
  SELECT year, month, song_id, count(*) AS plays,
         row_number() OVER (PARTITION BY year, month ORDER BY count(*) DESC, song_id) AS rank
  FROM ({FACT_ROWS_SQL}) WHERE song_id IS NOT NULL GROUP BY 1, 2, 3)
WHERE rank <= 10
"""

SONGS_LISTENED_SQL = f"""
SELECT DISTINCT s.title, a.name
FROM ({FACT_ROWS_SQL}) f JOIN ({DIM_SONG_SQL}) s USING (song_id) JOIN ({DIM_ARTIST_SQL}) a ON f.artist_id = a.artist_id
WHERE f.song_id IS NOT NULL
"""

SESSION_SONGS_STAR_SQL = f"""
SELECT f.start_time, s.title, a.name, u.first_name, u.last_name
FROM ({FACT_ROWS_SQL}) f
JOIN ({DIM_SONG_SQL}) s ON f.song_id = s.song_id
JOIN ({DIM_ARTIST_SQL}) a ON f.artist_id = a.artist_id
JOIN ({DIM_USER_SQL}) u ON f.user_id = u.user_id
WHERE f.user_id = {DEFAULT_USER_ID} AND f.session_id = {DEFAULT_SESSION_ID}
ORDER BY f.start_time, s.title, a.name
"""
