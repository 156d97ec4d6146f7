"""Incremental maintenance jobs: user upserts, renter corrections, key merges, defaults.

Each job computes the next state of a table from its current state and a
batch, then writes it as a new version; applying a job twice gives the same
table.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.time import year_month
from starmart.operators.loads import (
    VersionedTable,
    apply_defaults,
    cascade_key_update,
    key_map_from_duplicates,
    replace_partition,
    stamp_updates,
)
from starmart.plans.star import latest_user_rows, user_plays
from starmart.session import scratch_dir, work_dir
from starmart.sources.files import write_parquet, write_parquet_partitioned
from starmart.sources.tables import read_table


def store_user_batches(log: DataFrame, path: str) -> list[tuple[int, int]]:
    """Store each UTC month's latest play per user, partitioned by month; returns the months, a small list.

    The log is read once, whatever the number of months.
    """
    y, m = year_month(F.col("last_seen_ts"))
    batches = latest_user_rows(user_plays(log).withColumns({"year": y, "month": m}), ["year", "month"])
    write_parquet_partitioned(batches, path, ["year", "month"])
    return sorted((r.year, r.month) for r in log.sparkSession.read.parquet(path).select("year", "month").distinct().collect())


def upsert_users_by_month(spark: SparkSession, batches: str, table: VersionedTable, months: list[tuple[int, int]]) -> DataFrame:
    """Apply the monthly user batches stored under ``batches`` in the given order, writing the table after each.

    A stored row is replaced only by a later play, so any order of months and any
    number of replays give the same final table.
    """
    stored = spark.read.parquet(batches)
    for year, month in months:
        batch = stored.filter((F.col("year") == year) & (F.col("month") == month)).drop("year", "month")
        current = table.read()
        table.write(batch if current is None else latest_user_rows(current.unionByName(batch)))
    return table.read()


def run_upsert_users_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every month's latest play per user into a fresh user table; returns the final table."""
    table = VersionedTable(spark, work_dir(spark, "dim_user_monthly"))
    with scratch_dir(spark, "user_batches") as batches:
        months = store_user_batches(read_table(spark, root, "listen_log"), batches)
        out = upsert_users_by_month(spark, batches, table, months)
    return out.select("user_id", "first_name", "last_name", "gender", "level", "last_seen_ts")


def active_flag_fixes(renter: DataFrame) -> DataFrame:
    """Renter rows whose ``active`` is null or disagrees with ``activebool``, corrected."""
    expected = F.when(F.col("activebool"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return renter.filter(F.col("active").isNull() | (F.col("active") != expected)).withColumn("active", expected)


def run_renter_active_fix_stamped(
    spark: SparkSession, root: str, now: dt.datetime = dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Upsert active-flag corrections into the renter table, stamping updated rows; returns the table."""
    renter = read_table(spark, root, "renter")
    fixed = stamp_updates(renter, active_flag_fixes(renter), ["customer_id"], "last_update", F.lit(now))
    path = work_dir(spark, "renter")
    write_parquet(fixed, path)
    return spark.read.parquet(path).select(*renter.columns)


def renter_key_map(renter: DataFrame) -> DataFrame:
    """Duplicate accounts (same email ignoring case and edge spaces) → smallest customer_id."""
    return key_map_from_duplicates(renter, "customer_id", F.trim(F.lower(F.col("email"))))


def run_renter_key_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite rental and payment customer keys to surviving accounts; returns the rentals."""
    renter, rental, payment = (read_table(spark, root, t) for t in ("renter", "rental", "payment"))
    key_map = renter_key_map(renter)
    out = work_dir(spark, "renter_cascade")
    write_parquet(cascade_key_update(payment, "customer_id", key_map), f"{out}/payment")
    write_parquet(cascade_key_update(rental, "customer_id", key_map), f"{out}/rental")
    return spark.read.parquet(f"{out}/rental").select(*rental.columns)


# Declared column defaults of the film table.
FILM_DEFAULTS = {
    "rental_duration": 3,
    "rental_rate": Decimal("4.99"),
    "replacement_cost": Decimal("19.99"),
}

FILM_SCHEMA = T.StructType([
    T.StructField("film_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("release_year", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("original_language", T.StringType()),
    T.StructField("rental_duration", T.LongType()),
    T.StructField("rental_rate", T.DecimalType(4, 2)),
    T.StructField("length", T.DoubleType()),
    T.StructField("replacement_cost", T.DecimalType(5, 2)),
    T.StructField("rating", T.StringType()),
    T.StructField("special_features", T.ArrayType(T.StringType())),
    T.StructField("last_update", T.TimestampType()),
])


def load_films_with_defaults(source: DataFrame, now: dt.datetime) -> DataFrame:
    """Conform a film source to the film schema, filling declared defaults for absent columns only."""
    defaults = {k: F.lit(v) for k, v in FILM_DEFAULTS.items()}
    defaults["last_update"] = F.lit(now)
    return apply_defaults(source, FILM_SCHEMA, defaults)


def replace_month(fact_path: str, new_rows: DataFrame, year: int, month: int) -> None:
    """Replace the (year, month) partition of a fact table with ``new_rows`` (possibly empty)."""
    rows = new_rows.filter((F.col("year") == year) & (F.col("month") == month))
    replace_partition(rows, fact_path, {"year": year, "month": month})
