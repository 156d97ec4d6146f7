"""Adding late-delivered log lines to a star that is already loaded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp, year_month
from starmart.operators.loads import VersionedTable, append_missing
from starmart.operators.survivorship import asc, first_per_key
from starmart.plans.log_ingest import ingest_lines
from starmart.plans.star import LOG_FIELDS, dim_time, distinct_plays, is_play, latest_user_plays, latest_user_rows, match_plays_tiered, numeric_user_id
from starmart.session import checkpoint_root, work_dir
from starmart.sources.files import write_parquet_partitioned
from starmart.sources.tables import read_table

# What identifies a play that is delivered again in another form; null equals null.
PLAY_KEY = ["start_time", "user_id", "session_id", "item_in_session"]


@dataclass(frozen=True)
class MergeStore:
    """The tables that late lines are added to: facts and times by UTC month, and users."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/fact_songplays"

    @property
    def time(self) -> str:
        return f"{self.root}/dim_time"

    def users(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/dim_user")


def keyed_facts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays in wire columns as fact rows that keep their position in the session."""
    year, month = year_month(F.col("ts"))
    return match_plays_tiered(plays, catalog).select(
        F.col("ts").alias("start_time"), numeric_user_id().alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"), F.col("itemInSession").try_cast("int").alias("item_in_session"),
        "location", F.col("userAgent").alias("user_agent"), epoch_ms_to_timestamp(F.col("ts")).alias("start_date"), year.alias("year"), month.alias("month"),
    )


def load_star(log: DataFrame, catalog: DataFrame, store: MergeStore) -> None:
    """Fill the store from the activity log."""
    write_parquet_partitioned(keyed_facts(distinct_plays(log), catalog), store.fact, ["year", "month"])
    write_parquet_partitioned(dim_time(log), store.time, ["year", "month"])
    store.users(log.sparkSession).write(latest_user_plays(log))


def _as_log(staged: DataFrame) -> DataFrame:
    """Staged lines under the wire names of the log."""
    return staged.select("file_name", "line_no", *[F.col(f.lower()).alias(f) for f in LOG_FIELDS])


def merge_late_lines(lines: DataFrame, catalog: DataFrame, store: MergeStore) -> DataFrame:
    """Add the plays of late lines that the star lacks; returns per month what changed.

    A play is known if the fact table holds one with equal time, user, session and
    item.  Of several new ones that are equal in these, the first line of the first
    file counts.  Plays go to the month of their own time.  Months without new plays
    are neither read nor written, and running the job again adds nothing.  Users and
    times are brought up to date.

    Returns year, month, plays_before, plays_added, matched_added and plays_after.
    """
    spark = lines.sparkSession
    plays = _as_log(ingest_lines(lines)).filter(is_play())
    keyed = plays.withColumns({"_user": numeric_user_id(), "_session": F.col("sessionId"), "_item": F.col("itemInSession"), "_ts": F.col("ts")})
    # Facts, users and times are all made of these plays, so the lines are parsed and sorted out only once.
    checkpoint_root(spark)
    first = first_per_key(keyed, ["_ts", "_user", "_session", "_item"], [asc("file_name"), asc("line_no")], LOG_FIELDS).select(*LOG_FIELDS).checkpoint()
    added = append_missing(keyed_facts(first, catalog), store.fact, PLAY_KEY, ["year", "month"])

    # All late plays count here: a run that ended between the writes is completed by the next one.
    users = store.users(spark)
    batch, current = latest_user_plays(first), users.read()
    users.write(batch if current is None else latest_user_rows(current.unionByName(batch, allowMissingColumns=False)))
    append_missing(dim_time(first), store.time, ["start_time"], ["year", "month"])

    new = added.groupBy("year", "month").agg(F.count(F.lit(1)).alias("plays_added"), F.count("song_id").alias("matched_added"))
    after = spark.read.parquet(store.fact).groupBy(F.col("year").cast("smallint").alias("year"), F.col("month").cast("smallint").alias("month")).agg(
        F.count(F.lit(1)).alias("plays_after")
    )
    joined = after.join(new, ["year", "month"], "left").fillna(0, ["plays_added", "matched_added"])
    return joined.select("year", "month", (F.col("plays_after") - F.col("plays_added")).alias("plays_before"), "plays_added", "matched_added", "plays_after")


def run_late_lines_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load the star from the log, then add the late lines; returns per month what they changed."""
    log, lines, catalog = (read_table(spark, root, t) for t in ("listen_log", "log_lines", "song_catalog"))
    store = MergeStore(work_dir(spark, "late_lines"))
    load_star(log, catalog, store)
    return merge_late_lines(lines, catalog, store)
