"""Users over time: versions of their attributes, and the way to a paid account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import year_month
from starmart.operators.survivorship import last_per_key
from starmart.plans.star import USER_ATTRS, is_play, numeric_user_id, user_plays
from starmart.session import work_dir
from starmart.sources.files import write_parquet
from starmart.sources.tables import read_table

DAY_MS = 86_400_000


def _changes(rows: DataFrame, *within: str | Column) -> DataFrame:
    """The rows whose attributes differ from those of the user's row before, and the first row."""
    before = Window.partitionBy("user_id", *within).orderBy("ts")
    values = F.struct(*USER_ATTRS)
    return rows.withColumn("_before", F.lag(values).over(before)).filter(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before"))).drop("_before")


def user_history(log: DataFrame) -> DataFrame:
    """One row per user and unbroken run of plays with the same name, gender and level.

    Of plays in the same millisecond the one with the highest session, item and
    attributes counts (nulls lowest).  A version lasts until the next one begins, so a
    user's versions have no gaps.  The history is built from all plays at once: the
    order in which months were loaded, late rows and repeats do not matter.

    Changes are first found within each user's days, so a busy account is spread over
    many tasks; only those few rows are then put in one order per user.
    """
    plays = user_plays(log).withColumnRenamed("last_seen_ts", "ts")
    order = ["last_session", "last_item", "level", "first_name", "last_name", "gender"]
    counted = last_per_key(plays, ["user_id", "ts"], order, USER_ATTRS)
    starts = _changes(_changes(counted, F.floor(F.col("ts") / DAY_MS)))
    in_time = Window.partitionBy("user_id").orderBy("ts")
    return starts.select(
        "user_id", F.row_number().over(in_time).alias("version"), *USER_ATTRS, F.col("ts").alias("valid_from"), F.lead("ts").over(in_time).alias("valid_to")
    )


def run_dim_user_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the user dimension with history; returns it as stored."""
    path = work_dir(spark, "dim_user_history")
    write_parquet(user_history(read_table(spark, root, "listen_log")), path)
    return spark.read.parquet(path)


UPGRADE_STEPS = ["free_play", "upgrade_page", "upgrade_submitted", "paid_play"]


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Per UTC month, how many users reach each step from a free play to a paid one, in that order.

    Each step must come strictly after the one before.  A user reaches a step as early
    as possible, so per user and month one time is enough to look for the next step:
    the first free play, the first page after it, the first submission after that; and
    the last paid play tells whether one follows.
    """
    year, month = year_month(F.col("ts"))
    is_free_play, is_paid_play = is_play() & (F.col("level") == "free"), is_play() & (F.col("level") == "paid")
    events = log.select(
        numeric_user_id().alias("user_id"), year.alias("year"), month.alias("month"), "ts",
        F.when(is_free_play, 1).when(F.col("page") == "Upgrade", 2).when(F.col("page") == "Submit Upgrade", 3).when(is_paid_play, 4).alias("step"),
    ).filter(F.col("user_id").isNotNull())
    key = ["year", "month", "user_id"]
    users = events.groupBy(*key).agg(F.min(F.when(F.col("step") == 1, F.col("ts"))).alias("t1"), F.max(F.when(F.col("step") == 4, F.col("ts"))).alias("last_paid"))
    reached = users
    for step in (2, 3):
        before = f"t{step - 1}"
        later = events.filter(F.col("step") == step).join(reached.select(*key, before), key).filter(F.col("ts") > F.col(before))
        reached = reached.join(later.groupBy(*key).agg(F.min("ts").alias(f"t{step}")), key, "left")
    reached = reached.withColumn("t4", F.when(F.col("last_paid") > F.col("t3"), F.col("last_paid")))
    counts = reached.groupBy("year", "month").agg(*[F.count(f"t{i}").alias(f"n{i}") for i in range(1, 5)])
    steps = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(name).alias("step_name"), F.col(f"n{i}").alias("users")) for i, name in enumerate(UPGRADE_STEPS, 1)))
    return counts.select("year", "month", F.inline(steps))


def run_upgrade_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Monthly funnel from free to paid listening."""
    return upgrade_funnel(read_table(spark, root, "listen_log"))
