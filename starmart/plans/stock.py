"""Copies of films over time: how many are out day by day, and when a film has none left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.sequences import span_changes, with_next, with_running_total
from starmart.sources.tables import read_table

_MONTH = 30 * 86_400_000_000  # microseconds


def days_out(rental: DataFrame) -> DataFrame:
    """(inventory_id, first, after): the unbroken stretches of days at whose end a copy is out.

    ``after`` is the first day at whose end it is back, null while it is still out.
    Rentals of a copy that overlap or touch are one stretch.
    """
    # A rental returned on the day it began is never out at the end of a day.
    spans = rental.select(
        "inventory_id", F.to_date("rental_date").alias("first"), F.coalesce(F.to_date("return_date"), F.lit("9999-12-31").cast("date")).alias("after")
    ).filter(F.col("first") < F.col("after"))
    # One row per copy and day at most, however often it is rented.
    spans = spans.groupBy("inventory_id", "first").agg(F.max("after").alias("after"))
    in_time = Window.partitionBy("inventory_id").orderBy("first")
    reached = F.max("after").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") > F.col("reached"), F.lit(True)).cast("int")
    numbered = spans.withColumn("reached", reached).withColumn("stretch", F.sum(begins).over(in_time))
    merged = numbered.groupBy("inventory_id", "stretch").agg(F.min("first").alias("first"), F.max("after").alias("after"))
    return merged.select("inventory_id", "first", F.when(F.col("after") < "9999-12-31", F.col("after")).alias("after"))


def copies_out_daily(rental: DataFrame, inventory: DataFrame, store: DataFrame) -> DataFrame:
    """Per store and UTC day the copies out at its end, and the day's rentals and returns.

    Every day from the first to the last rental has a row for each store.  Copies are
    counted by adding one where a stretch begins and taking one away where it ends, so
    no row is made for each copy and day.  Rentals of unknown copies are left out.
    """
    shelf = inventory.select("inventory_id", "store_id")
    stretches, known = days_out(rental).join(shelf, "inventory_id"), rental.join(shelf, "inventory_id")

    def changes(rows: DataFrame, day: str, out: int = 0, rented: int = 0, returned: int = 0) -> DataFrame:
        counts = F.lit(out).alias("out"), F.lit(rented).alias("rented"), F.lit(returned).alias("returned")
        return rows.select("store_id", F.to_date(day).alias("day"), *counts).filter(F.col("day").isNotNull())

    changed = (
        changes(stretches, "first", out=1).unionByName(changes(stretches, "after", out=-1))
        .unionByName(changes(known, "rental_date", rented=1)).unionByName(changes(known, "return_date", returned=1))
        .groupBy("store_id", "day").agg(*[F.sum(c).alias(c) for c in ("out", "rented", "returned")])
    )
    days = rental.agg(F.min(F.to_date("rental_date")).alias("first"), F.max(F.to_date("rental_date")).alias("last")).filter("first IS NOT NULL")
    # One row of first and last day meets each store.
    spine = store.select("store_id", F.lit(1).alias("one")).join(F.broadcast(days.withColumn("one", F.lit(1))), "one")
    spine = spine.select("store_id", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("store_id").orderBy("day")
    filled = spine.join(changed, ["store_id", "day"], "left").fillna(0, ["out", "rented", "returned"])
    return filled.select("store_id", "day", F.sum("out").over(so_far).alias("copies_out"), "rented", "returned")


def film_stockouts(inventory: DataFrame, rental: DataFrame, as_of: str) -> DataFrame:
    """Per film and store, how often and how long every copy was out at once before ``as_of`` (UTC).

    A copy is out from the start of a rental until just before its return; one without a
    return stays out, and one rented again at the moment of its return was never in.
    Rentals that end before they begin, and rentals of unknown copies, count for nothing.

    Returns film_id, store_id, copies, stockouts (unbroken periods), seconds_out and
    out_now (whether the last period lasts until ``as_of``).
    """
    now = F.unix_micros(F.lit(as_of).cast("timestamp"))
    month = F.floor(F.col("at") / _MONTH)
    spans = rental.select("inventory_id", F.unix_micros("rental_date").alias("start"), F.unix_micros("return_date").alias("end"))
    spans = spans.filter(F.col("inventory_id").isNotNull() & (F.col("start") < now) & (F.col("end").isNull() | (F.col("end") > F.col("start"))))
    rented = span_changes(spans, ["inventory_id"], F.col("start"), F.when(F.col("end") < now, F.col("end")))
    held = with_running_total(rented, ["inventory_id"], "at", month, "change", "rentals")
    # A copy leaves when its first open rental begins and is back when none is open.
    moves = held.select("inventory_id", "at", ((F.col("rentals") > 0).cast("int") - (F.col("rentals") > F.col("change")).cast("int")).alias("change")).filter("change != 0")

    shelf = ["film_id", "store_id"]
    changes = moves.join(inventory.select("inventory_id", *shelf).dropna(), "inventory_id").groupBy(*shelf, "at").agg(F.sum("change").alias("change")).filter("change != 0")
    out = with_next(with_running_total(changes, shelf, "at", month, "change", "out"), shelf, "at", month, "until")
    copies = inventory.groupBy(*shelf).agg(F.count(F.lit(1)).alias("copies"))
    none_left = out.join(copies, shelf).filter(F.col("out") == F.col("copies")).groupBy(*shelf).agg(
        F.count(F.lit(1)).alias("stockouts"), F.sum(F.coalesce("until", now) - F.col("at")).alias("micros"), F.max(F.col("until").isNull()).alias("out_now")
    )
    seconds = (F.coalesce("micros", F.lit(0)).cast("decimal(20,0)") / 1_000_000).cast("decimal(20,6)")
    return copies.join(none_left, shelf, "left").select(
        *shelf, "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"), seconds.alias("seconds_out"), F.coalesce("out_now", F.lit(False)).alias("out_now")
    )


def run_film_stockouts(spark: SparkSession, root: str, as_of: str = "2022-01-31 00:00:00") -> DataFrame:
    """Films that a store ran out of, up to a given time."""
    return film_stockouts(*(read_table(spark, root, t) for t in ("inventory", "rental")), as_of)


def run_copies_out_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stock history per store and day."""
    return copies_out_daily(*(read_table(spark, root, t) for t in ("rental", "inventory", "store")))
