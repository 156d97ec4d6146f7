"""Table exports: partitioned and clustered Parquet, fully quoted CSV and CSV consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.star import dim_song, fact_songplays, fact_without_ids
from starmart.session import work_dir
from starmart.sources.files import (
    read_csv_quoted,
    scan_csv_folder,
    write_clustered,
    write_csv_quoted,
    write_parquet_partitioned,
)
from starmart.sources.tables import read_table

# Columns of the compact event CSV, in output order.
COMPACT_EVENT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]


def run_fact_songplays(spark: SparkSession, root: str) -> DataFrame:
    """Build the songplays fact and write it partitioned by year and month; returns it as read back."""
    fact = fact_songplays(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))
    path = work_dir(spark, "fact_songplays")
    write_parquet_partitioned(fact, path, ["year", "month"], in_order=True)
    back = spark.read.parquet(path)
    return back.select(
        *[F.col(c).cast("smallint").alias(c) if c in ("year", "month") else F.col(c) for c in fact.columns]
    )


def run_songs_partitioned_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the song dimension partitioned by year; rows and songs per partition as read back."""
    songs = dim_song(read_table(spark, root, "song_catalog"))
    path = work_dir(spark, "dim_song")
    write_parquet_partitioned(songs, path, ["year"])
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("smallint").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("song_id").alias("songs")
    )


def write_fact_clustered(fact: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the fact distributed by song and sorted by start_time, song_id, user_id, session_id.

    Plays of a very popular song, and those without a song, are spread over several
    files by their time.
    """
    order = ["start_time", "song_id", "user_id", "session_id"]
    write_clustered(fact, path, ["song_id", "start_time", "user_id", "session_id"], order, partitions)


def run_fact_clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the fact clustered by song and ordered by time; returns it as read back."""
    fact = fact_without_ids(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))
    path = work_dir(spark, "fact_clustered")
    write_fact_clustered(fact, path)
    return spark.read.parquet(path).select(*fact.columns)


def run_events_quoted_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the log as fully quoted CSV and read it back with the log's schema."""
    log = read_table(spark, root, "listen_log")
    path = work_dir(spark, "events_csv")
    write_csv_quoted(log, path)
    return read_csv_quoted(spark, path, log.schema)


def consolidate_event_csv(spark: SparkSession, source: str, target: str, marked_nulls: bool = False) -> DataFrame:
    """Read every headed event CSV under ``source``, keep rows naming an artist, write the compact CSV.

    All fields stay text, exactly as in the source; ``marked_nulls`` is as in ``scan_csv_folder``.  Returns the compact rows as
    read back from ``target``.
    """
    events = scan_csv_folder(spark, source, marked_nulls=marked_nulls)
    compact = events.filter(F.col("artist").isNotNull() & (F.col("artist") != "")).select(*COMPACT_EVENT_COLUMNS)
    write_csv_quoted(compact, target)
    return read_csv_quoted(spark, target, compact.schema)
