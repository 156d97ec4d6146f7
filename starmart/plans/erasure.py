"""Erasing users who cancelled their account from every stored table.

Their plays stay for statistics, as plays of nobody.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.loads import rewrite_table, update_where
from starmart.plans.log_ingest import field_ignoring_case, ingest_lines, parse_object, typed
from starmart.plans.star import dim_user, fact_songplays, numeric_user_id
from starmart.session import checkpoint_root, work_dir
from starmart.sources.files import read_if_present, write_parquet, write_parquet_partitioned
from starmart.sources.tables import read_table

# What the log and the fact table hold about a person besides the user id.
PERSONAL_LOG_FIELDS = ["firstName", "lastName", "gender", "location", "userAgent", "registration"]
PERSONAL_FACT_FIELDS = ["user_id", "location", "user_agent"]

CANCELLED = "Cancelled"

# A user id in a line that is not one JSON object, such as a line that was cut off.
_USER_IN_TEXT = r'(?i)"userId"\s*:\s*"?\s*([0-9]+)'


@dataclass(frozen=True)
class UserTables:
    """The stored tables that hold personal data: listen_log, log_lines, dim_user and fact_songplays."""

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def load_user_tables(log: DataFrame, lines: DataFrame, catalog: DataFrame, tables: UserTables) -> None:
    """Store the activity log, the raw lines, and the users and facts made from the log."""
    write_parquet(log, tables.path("listen_log"))
    write_parquet(lines, tables.path("log_lines"))
    write_parquet(dim_user(log), tables.path("dim_user"))
    write_parquet_partitioned(fact_songplays(log, catalog), tables.path("fact_songplays"), ["year", "month"], in_order=True)


def cancelled_users(log: DataFrame, lines: DataFrame) -> DataFrame:
    """(user_id) of everyone who cancelled, by the activity log or by a valid raw line."""
    logged = log.filter(F.col("auth") == CANCELLED).select(numeric_user_id().alias("user_id"))
    late = ingest_lines(lines).filter(F.col("auth") == CANCELLED).select(F.col("userid").alias("user_id"))
    return logged.unionByName(late).filter("user_id IS NOT NULL").distinct()


def without_lines_of(lines: DataFrame, users: DataFrame) -> DataFrame:
    """Raw lines that name none of the users.  Lines that are not one JSON object are searched for ids."""
    parsed = parse_object(F.col("line"))
    stated = F.array(typed(field_ignoring_case(parsed, "userId"), "int"))
    named = F.when(parsed.isNotNull(), stated).otherwise(F.transform(F.regexp_extract_all("line", F.lit(_USER_IN_TEXT), F.lit(1)), lambda u: u.try_cast("int")))
    theirs = lines.select("line", F.explode(named).alias("user_id")).join(users, "user_id", "left_semi").select("line").distinct()
    return lines.join(theirs, "line", "left_anti").select(*lines.columns)


def without_person(rows: DataFrame, user_id, users: DataFrame, cleared: dict) -> DataFrame:
    """``rows`` with the ``cleared`` columns set where ``user_id`` is one of the users; all else stays.

    Rows of nobody are spread by a hash of the row, so that they do not meet in one task.
    """
    nobody = F.lit(2**32) + F.pmod(F.xxhash64(*rows.columns), F.lit(2**32))
    keyed = rows.withColumn("_user", F.coalesce(user_id.cast("bigint"), nobody))
    marked = keyed.join(users.select(F.col("user_id").cast("bigint").alias("_user"), F.lit(True).alias("_erase")), "_user", "left")
    return update_where(marked, F.col("_erase"), cleared).select(*rows.columns)


def erase_cancelled_users(spark: SparkSession, tables: UserTables) -> DataFrame:
    """Remove the personal data of users who cancelled from all tables; returns the activity log.

    Users leave ``dim_user``, and their raw lines are deleted.  In the log their rows look
    like those of logged-out visitors, before and after the cancellation; in the fact table
    user, location and user agent are null.  No row of either is lost.

    The ids are listed beside the tables until all of them are rewritten, so a run that
    was cut short is completed by the next one.  Running the job again changes nothing.
    """
    checkpoint_root(spark)
    listed, log_path = tables.path("users_to_erase"), tables.path("listen_log")
    found = cancelled_users(spark.read.parquet(log_path), spark.read.parquet(tables.path("log_lines")))
    found.write.mode("append").parquet(listed)
    users = read_if_present(spark, listed, "user_id int").distinct().checkpoint()
    if users.isEmpty():
        return spark.read.parquet(log_path)

    nothing = F.lit(None)
    log_fields = {"userId": F.lit("")} | dict.fromkeys(PERSONAL_LOG_FIELDS, nothing)
    rewrite_table(spark, tables.path("dim_user"), lambda t: t.join(users, "user_id", "left_anti"))
    rewrite_table(
        spark, tables.path("fact_songplays"), lambda t: without_person(t, F.col("user_id"), users, dict.fromkeys(PERSONAL_FACT_FIELDS, nothing)),
        by=["year", "month"], keeps_partitions=True,
    )
    rewrite_table(spark, tables.path("log_lines"), lambda t: without_lines_of(t, users))
    rewrite_table(spark, log_path, lambda t: without_person(t, numeric_user_id(), users, log_fields))
    write_parquet(spark.createDataFrame([], "user_id int"), listed)
    return spark.read.parquet(log_path)


def run_user_data_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables, then erase the users who cancelled; returns the activity log afterwards."""
    tables = UserTables(work_dir(spark, "user_tables"))
    load_user_tables(*(read_table(spark, root, t) for t in ("listen_log", "log_lines", "song_catalog")), tables)
    return erase_cancelled_users(spark, tables)
