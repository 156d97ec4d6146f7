"""Who listens: active listeners over rolling periods, and accounts that several people use at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_timestamp
from starmart.operators.matching import as_duration
from starmart.operators.sequences import span_changes, with_next, with_running_total
from starmart.plans.star import is_play, numeric_user_id
from starmart.sources.tables import read_table

# The days that each figure looks back on, its own day included.
ROLLING_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}

_HOUR = 3_600_000_000  # microseconds


def active_listeners(log: DataFrame, periods: Mapping[str, int] = ROLLING_DAYS) -> DataFrame:
    """For each UTC day the exact number of users with a play in each period ending with it.

    Days run from the first to the last play; those whose longest period is without plays
    have no row.  A user counts from a day with plays until the period is over or the next
    such day takes over, so each of their days adds one and later takes one away, and no
    row is made for every day that it counts on.
    """
    days = log.filter(is_play()).select(numeric_user_id().alias("user_id"), F.to_date(epoch_ms_to_timestamp(F.col("ts"))).alias("day"))
    days = days.filter("user_id IS NOT NULL AND day IS NOT NULL").distinct()
    # A user has one row a day, so their window is as long as the time that the log covers.
    following = days.withColumn("next", F.lead("day").over(Window.partitionBy("user_id").orderBy("day")))

    def change(day, amounts: Mapping[str, int], played: int = 0):
        return F.struct(day.alias("day"), *[F.lit(amounts.get(p, 0)).alias(p) for p in periods], F.lit(played).alias("played"))

    ends = [change(F.least(F.date_add("day", n), F.col("next")), {p: -1}) for p, n in periods.items()]
    changes = following.select(F.inline(F.array(change(F.col("day"), dict.fromkeys(periods, 1), played=1), *ends)))
    by_day = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in (*periods, "played")])
    # From here on there is one row for each day, however large the log is.
    reach = F.sequence("day", F.date_add("day", max(periods.values()) - 1))
    quiet = by_day.filter("played > 0").select(F.explode(reach).alias("day"), *[F.lit(0).alias(c) for c in (*periods, "played")])
    calendar = by_day.unionByName(quiet).groupBy("day").agg(*[F.sum(c).alias(c) for c in (*periods, "played")])
    all_days = Window.partitionBy(F.lit(0))
    so_far = all_days.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = calendar.select("day", *[F.sum(p).over(so_far).alias(p) for p in periods], F.max(F.when(F.col("played") > 0, F.col("day"))).over(all_days).alias("last"))
    longest = max(periods, key=periods.get)
    return counted.filter((F.col("day") <= F.col("last")) & (F.col(longest) > 0)).drop("last")


def shared_accounts(log: DataFrame) -> DataFrame:
    """Users whose songs play in two or more sessions at the same time, and for how long.

    A play lasts for its length, or until the next later play of its session.  Returns
    user_id, sessions (those that play at some shared moment), most_at_once,
    shared_seconds (each moment once) and first_shared (epoch ms).  Plays without a
    numeric user, session, time or length above 0 count for nothing.
    """
    hour = F.floor(F.col("at") / _HOUR)
    micros = (as_duration(F.col("length")) * 1_000_000).cast("bigint")
    plays = log.filter(is_play()).select(numeric_user_id().alias("user_id"), F.col("sessionId").alias("session_id"), (F.col("ts") * 1000).alias("at"), micros.alias("micros"))
    plays = plays.filter("user_id IS NOT NULL AND session_id IS NOT NULL AND at IS NOT NULL AND micros > 0")
    plays = plays.groupBy("user_id", "session_id", "at").agg(F.max("micros").alias("micros"))
    lasting = with_next(plays, ["user_id", "session_id"], "at", hour, "next")
    turns = span_changes(lasting, ["user_id", "session_id"], F.col("at"), F.least(F.col("at") + F.col("micros"), F.col("next")))

    by_user = turns.groupBy("user_id", "at").agg(F.sum("change").alias("change"))
    playing = with_next(with_running_total(by_user, ["user_id"], "at", hour, "change", "playing"), ["user_id"], "at", hour, "next")
    shared = playing.withColumn("shared", F.when(F.col("playing") > 1, F.col("next") - F.col("at")).otherwise(F.lit(0)))
    users = shared.groupBy("user_id").agg(
        F.max("playing").cast("int").alias("most_at_once"), F.sum("shared").alias("micros"),
        F.min(F.when(F.col("playing") > 1, F.col("at"))).alias("first"),
    ).filter("most_at_once > 1")

    # The shared time of a session is what the user's total grows by between its starts and ends.
    clock = with_running_total(shared.select("user_id", "at", "shared"), ["user_id"], "at", hour, "shared", "total")
    clock = clock.select("user_id", "at", (F.col("total") - F.col("shared")).alias("before"))
    within = turns.join(clock, ["user_id", "at"]).groupBy("user_id", "session_id").agg(F.sum(-F.col("change") * F.col("before")).alias("micros"))
    sessions = within.filter("micros > 0").groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))
    seconds = (F.col("micros").cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")
    return users.join(sessions, "user_id").select(
        "user_id", "sessions", "most_at_once", seconds.alias("shared_seconds"), F.floor(F.col("first") / 1000).cast("bigint").alias("first_shared")
    )


def run_active_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly active listeners."""
    return active_listeners(read_table(spark, root, "listen_log"))


def run_shared_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that play in several sessions at once."""
    return shared_accounts(read_table(spark, root, "listen_log"))
