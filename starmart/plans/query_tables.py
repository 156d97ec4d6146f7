"""Query-shaped tables: one denormalised table per lookup question.

Each table is unique on its lookup key and stored clustered by the key's
leading part and sorted by the rest, so a lookup reads one small slice.
Duplicate key rows are resolved by an explicit order with an aggregate (no
per-key window), which keeps hot sessions and users balanced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.matching import DURATION
from starmart.operators.survivorship import asc, desc, first_per_key
from starmart.plans.star import numeric_user_id
from starmart.session import work_dir
from starmart.sources.files import write_clustered
from starmart.sources.tables import read_table


def with_artist(log: DataFrame) -> DataFrame:
    """Log rows that name an artist (neither null nor empty)."""
    return log.filter(F.col("artist").isNotNull() & (F.col("artist") != ""))


def session_item_table(log: DataFrame) -> DataFrame:
    """(session_id, item_in_session) → artist, song, length; latest ts wins, then smallest values."""
    rows = with_artist(log).select(
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        "ts", "artist", "song",
        F.col("length").try_cast(DURATION).alias("length"),
    )
    return first_per_key(
        rows, ["session_id", "item_in_session"],
        [desc("ts"), asc("artist"), asc("song"), asc("length")],
        ["artist", "song", "length"],
    )


def user_session_table(log: DataFrame) -> DataFrame:
    """(user_id, session_id, item_in_session) → names, artist, song; latest ts wins."""
    rows = with_artist(log).select(
        numeric_user_id().alias("user_id"),
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        "ts",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "artist", "song",
    ).filter(F.col("user_id").isNotNull())
    values = ["first_name", "last_name", "artist", "song"]
    return first_per_key(
        rows, ["user_id", "session_id", "item_in_session"],
        [desc("ts")] + [asc(v) for v in values], values,
    )


def song_listener_table(log: DataFrame) -> DataFrame:
    """(song, user_id) → the user's names from their latest row for that song."""
    rows = with_artist(log).select(
        "song", numeric_user_id().alias("user_id"), "ts",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
    ).filter(F.col("user_id").isNotNull())
    return first_per_key(
        rows, ["song", "user_id"],
        [desc("ts"), asc("first_name"), asc("last_name")], ["first_name", "last_name"],
    )


def _store(spark: SparkSession, df: DataFrame, name: str, order: list[str]) -> DataFrame:
    path = work_dir(spark, name)
    write_clustered(df, path, order, order)
    return spark.read.parquet(path).select(*df.columns)


def run_session_item_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the session-item table, clustered by session and ordered by item."""
    df = session_item_table(read_table(spark, root, "listen_log"))
    return _store(spark, df.select("session_id", "item_in_session", "artist", "song", "length"),
                  "session_item_table", ["session_id", "item_in_session"])


def run_user_session_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the user-session table, clustered by user and session, ordered by item."""
    df = user_session_table(read_table(spark, root, "listen_log"))
    return _store(spark, df, "user_session_table", ["user_id", "session_id", "item_in_session"])


def run_song_listener_table(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the song-listener table, clustered by song."""
    df = song_listener_table(read_table(spark, root, "listen_log"))
    return _store(spark, df, "song_listener_table", ["song", "user_id"])


# Default lookup parameters: a session of the most active account in the sample log.
DEFAULT_SESSION_ID = 5
DEFAULT_ITEM = 1
DEFAULT_USER_ID = 26
DEFAULT_SONG = "Stér Pethalo Olarekzél Lorek"


def _session_rows(spark: SparkSession, root: str, session_id: int) -> DataFrame:
    """One session's log rows; the filter is on the stored column, so the scan skips what it can."""
    return read_table(spark, root, "listen_log").filter(F.col("sessionId") == session_id)


def run_session_item(
    spark: SparkSession, root: str, session_id: int = DEFAULT_SESSION_ID, item_in_session: int = DEFAULT_ITEM
) -> DataFrame:
    """Artist, song and length at one position of one session."""
    t = session_item_table(_session_rows(spark, root, session_id))
    return t.filter((F.col("session_id") == session_id) & (F.col("item_in_session") == item_in_session)).select(
        "artist", "song", "length"
    )


def run_session_playlist(
    spark: SparkSession, root: str, user_id: int = DEFAULT_USER_ID, session_id: int = DEFAULT_SESSION_ID
) -> DataFrame:
    """One user's session in item order with artist, song and the user's name."""
    t = user_session_table(_session_rows(spark, root, session_id))
    return (
        t.filter((F.col("user_id") == user_id) & (F.col("session_id") == session_id))
        .select("item_in_session", "artist", "song", "first_name", "last_name")
        .orderBy("item_in_session")
    )


def run_song_listeners(spark: SparkSession, root: str, song: str = DEFAULT_SONG) -> DataFrame:
    """Names of everyone who played an exact song title (one row per user)."""
    t = song_listener_table(read_table(spark, root, "listen_log"))
    return t.filter(F.col("song") == song).select("first_name", "last_name")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw log stating what the tables and lookups above return.

SESSION_ITEM_TABLE_SQL = """
SELECT session_id, item_in_session, artist, song, length FROM (
  SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
         artist, song, CAST(length AS DECIMAL(10,6)) AS length,
         row_number() OVER (PARTITION BY sessionId, itemInSession
                            ORDER BY ts DESC, artist, song NULLS FIRST, CAST(length AS DECIMAL(10,6)) NULLS FIRST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '')
WHERE rn = 1
"""

USER_SESSION_TABLE_SQL = """
SELECT user_id, session_id, item_in_session, first_name, last_name, artist, song FROM (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(sessionId AS INTEGER) AS session_id,
         CAST(itemInSession AS INTEGER) AS item_in_session, firstName AS first_name, lastName AS last_name, artist, song,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER), sessionId, itemInSession
                            ORDER BY ts DESC, firstName NULLS FIRST, lastName NULLS FIRST, artist, song NULLS FIRST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
WHERE rn = 1
"""

SONG_LISTENER_TABLE_SQL = """
SELECT song, user_id, first_name, last_name FROM (
  SELECT song, TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS INTEGER)
                            ORDER BY ts DESC, firstName NULLS FIRST, lastName NULLS FIRST) AS rn
  FROM listen_log WHERE artist IS NOT NULL AND artist <> '' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
WHERE rn = 1
"""

SESSION_ITEM_SQL = f"""
SELECT artist, song, length FROM ({SESSION_ITEM_TABLE_SQL})
WHERE session_id = {DEFAULT_SESSION_ID} AND item_in_session = {DEFAULT_ITEM}
"""

SESSION_PLAYLIST_SQL = f"""
SELECT item_in_session, artist, song, first_name, last_name FROM ({USER_SESSION_TABLE_SQL})
WHERE user_id = {DEFAULT_USER_ID} AND session_id = {DEFAULT_SESSION_ID} ORDER BY item_in_session
"""

SONG_LISTENERS_SQL = f"""
SELECT first_name, last_name FROM ({SONG_LISTENER_TABLE_SQL}) WHERE song = '{DEFAULT_SONG}'
"""
