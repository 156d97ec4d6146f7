"""Continuous loads from arriving activity-log files (Structured Streaming).

The log arrives as files; each micro-batch reads the next files.  Events that were
delivered before, in any file and however long ago, are recognised by comparing a
fingerprint with the stored rows of the same month (``starmart.streaming.arrivals``),
so no event is too late and none counts twice.  Progress lives in the checkpoint
folder: a job stopped at any point goes on where it left off.

Every job consumes what has arrived and stops.  Scheduling it repeatedly gives a
continuously maintained result.  Summaries are stored as one part per batch and
combined when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.matching import match_with_lookup
from starmart.plans.log_ingest import classify_lines, staged_fields
from starmart.plans.star import LOG_FIELDS, is_play, numeric_user_id, tiered_song_lookup
from starmart.session import checkpoint_root
from starmart.sources.files import read_if_present
from starmart.streaming.arrivals import ArrivedRows, process_arrivals, write_part

# Schema of arriving log files (the activity log's wire fields plus the file name).
LOG_FILE_SCHEMA = T.StructType([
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
    T.StructField("file_name", T.StringType()),
])


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of log events from Parquet files arriving under ``source`` (oldest first)."""
    reader = spark.readStream.schema(LOG_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def event_fingerprint() -> Column:
    """SHA-256 of every wire field: equal exactly for repeated deliveries of one event."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in LOG_FIELDS])), 256))


def _seen(table: str) -> ArrivedRows:
    return ArrivedRows(f"{table}/seen", "key binary, ts bigint")


# ---------------------------------------------------------------- plays per month


def monthly_play_counts_stream(spark: SparkSession, source: str, checkpoint: str, table: str, files_per_batch: int | None = None) -> None:
    """Keep the number of plays per UTC month current in ``table`` from the arriving log."""
    plays = read_log_stream(spark, source, files_per_batch).filter(is_play()).select(event_fingerprint().alias("key"), "ts")

    def count(batch: DataFrame, name: str) -> None:
        new = _seen(table).add(batch, name)
        write_part(new.groupBy("year", "month").agg(F.count(F.lit(1)).alias("plays")), f"{table}/counts", name)

    process_arrivals(plays, checkpoint, count)


def read_monthly_play_counts(spark: SparkSession, table: str) -> DataFrame:
    """Plays per UTC month of everything that has arrived."""
    parts = read_if_present(spark, f"{table}/counts", "year smallint, month smallint, plays bigint")
    return parts.groupBy("year", "month").agg(F.sum("plays").alias("plays"))


# ---------------------------------------------------------------- sessions

_SESSION_PARTS = "session_id bigint, user_id int, first_ts bigint, last_ts bigint, events bigint, plays bigint, logged_out_events bigint"


def session_activity_stream(spark: SparkSession, source: str, checkpoint: str, table: str, files_per_batch: int | None = None) -> None:
    """Keep a summary of every logged session current in ``table`` from the arriving log."""
    events = read_log_stream(spark, source, files_per_batch).select(
        event_fingerprint().alias("key"), "ts", F.col("sessionId").alias("session_id"), numeric_user_id().alias("user_id"),
        is_play().alias("play"), (F.col("auth") == "Logged Out").alias("logged_out"),
    )

    def summarise(batch: DataFrame, name: str) -> None:
        details = batch.dropDuplicates(["key"]).checkpoint()
        new = _seen(table).add(details.select("key", "ts"), name)
        parts = details.join(new.select("key"), "key", "left_semi").groupBy("session_id").agg(
            F.max("user_id").alias("user_id"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.count(F.lit(1)).alias("events"), F.count_if("play").alias("plays"), F.count_if("logged_out").alias("logged_out_events"),
        )
        write_part(parts, f"{table}/sessions", name)

    process_arrivals(events, checkpoint, summarise)


def read_session_activity(spark: SparkSession, table: str) -> DataFrame:
    """One row per session with everything that has arrived of it."""
    return read_if_present(spark, f"{table}/sessions", _SESSION_PARTS).groupBy("session_id").agg(
        F.max("user_id").alias("user_id"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        *[F.sum(c).alias(c) for c in ("events", "plays", "logged_out_events")],
    )


# ---------------------------------------------------------------- play facts

FACT_STREAM_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent", "start_date", "year", "month",
]


def _facts(table: str) -> ArrivedRows:
    return ArrivedRows(
        table, "key binary, ts bigint, user_id int, level string, song_id string, artist_id string, session_id int, location string, user_agent string"
    )


def play_facts_stream(
    spark: SparkSession, source: str, catalog: DataFrame, checkpoint: str, table: str, files_per_batch: int | None = None
) -> None:
    """Append new plays, matched to the catalogue, to a Parquet fact table partitioned by year and month.

    The catalogue side of the match is prepared once and checkpointed, so each batch
    only joins it (broadcast when small) instead of deriving it again.
    """
    checkpoint_root(spark)
    lookup = tiered_song_lookup(catalog).checkpoint()

    plays = read_log_stream(spark, source, files_per_batch).filter(is_play()).select(
        event_fingerprint().alias("key"), "ts", numeric_user_id().alias("user_id"), "level", F.col("sessionId").try_cast("int").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), "song", "artist", "length",
    )

    def with_song(new: DataFrame) -> DataFrame:
        return match_with_lookup(new, lookup, F.trim("song"), F.trim("artist"), F.col("length")).drop("song", "artist", "length", "match_tier")

    process_arrivals(plays, checkpoint, lambda batch, name: _facts(table).add(batch, name, with_song))


def read_play_facts(spark: SparkSession, table: str) -> DataFrame:
    """One row per distinct play that has arrived."""
    facts = _facts(table).read(spark).withColumnRenamed("ts", "start_time")
    return facts.withColumn("start_date", epoch_ms_to_timestamp(F.col("start_time"))).select(*FACT_STREAM_COLUMNS)


# ---------------------------------------------------------------- raw log files

_LATEST = "ts", "sessionid", "iteminsession", "level", "firstname", "lastname", "gender"
_PLAY_SCHEMA = (
    "key binary, ts bigint, userid int, sessionid int, iteminsession int, level string, firstname string, lastname string, gender string, "
    "artist string, song string, length decimal(10,6), location string, useragent string"
)
_USER_PARTS = (
    "user_id int, plays bigint, first_ts bigint, latest struct<ts: bigint, sessionid: int, iteminsession: int, "
    "level: string, firstname: string, lastname: string, gender: string>"
)


def log_files_stream(spark: SparkSession, source: str, checkpoint: str, out: str, files_per_batch: int | None = None) -> None:
    """Load raw JSON log files as they arrive anywhere under ``source``.

    * ``out/plays``: new plays of numeric users by year and month.  Lines with equal
      text are one event, in whatever file and batch they come; no line is too late.
    * ``out/rejected``: lines that are no events, with file and reason.
    * ``out/users``: what each batch adds to the users' rows (``read_listeners``).
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(source).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    plays = ArrivedRows(f"{out}/plays", _PLAY_SCHEMA)

    def load(batch: DataFrame, name: str) -> None:
        checked = classify_lines(batch)
        write_part(checked.filter(F.col("reason").isNotNull()).select("file_name", "line", "reason"), f"{out}/rejected", name)
        staged = checked.filter(F.col("reason").isNull()).select(F.unhex(F.sha2("line", 256)).alias("key"), *staged_fields(F.col("_obj")))
        of_users = staged.filter(is_play() & F.col("userid").isNotNull())
        new = plays.add(of_users.select(*[c.split()[0] for c in _PLAY_SCHEMA.split(", ")]), name)
        write_part(new.groupBy(F.col("userid").alias("user_id")).agg(
            F.count(F.lit(1)).alias("plays"), F.min("ts").alias("first_ts"), F.max(F.struct(*_LATEST)).alias("latest")
        ), f"{out}/users", name)

    process_arrivals(lines, checkpoint, load)


def read_listeners(spark: SparkSession, out: str) -> DataFrame:
    """One row per user: plays, their first and last time, and name, gender and level as of the latest play."""
    users = read_if_present(spark, f"{out}/users", _USER_PARTS).groupBy("user_id").agg(
        F.sum("plays").alias("plays"), F.min("first_ts").alias("first_ts"), F.max("latest").alias("latest")
    )
    return users.select(
        "user_id", F.col("latest.firstname").alias("first_name"), F.col("latest.lastname").alias("last_name"),
        "latest.gender", "latest.level", "plays", "first_ts", F.col("latest.ts").alias("last_ts"),
    )


def read_rejected_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines set aside so far, with their file and the reason."""
    return read_if_present(spark, f"{out}/rejected", "file_name string, line string, reason string")
