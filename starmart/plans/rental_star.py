"""The rental shop's star schema: a sales fact with date, customer, film and store dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import QualityCheckError, orphans
from starmart.session import work_dir
from starmart.sources.files import write_parquet, write_parquet_partitioned
from starmart.sources.tables import read_table

SALES_COLUMNS = ["payment_id", "date_key", "customer_id", "film_id", "store_id", "staff_id", "rental_id", "amount"]

# Columns of each dimension besides its key.
CUSTOMER_ATTRS = ["first_name", "last_name", "email", "activebool", "create_date", "city", "country"]
FILM_ATTRS = ["title", "release_year", "language", "rating", "length", "rental_duration", "rental_rate"]
STORE_ATTRS = ["manager_staff_id", "address", "city", "country"]


def date_key(moment: Column) -> Column:
    """The UTC date as a number ``yyyymmdd``."""
    return (F.year(moment) * 10_000 + F.month(moment) * 100 + F.dayofmonth(moment)).cast("int")


def sales_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per payment row, with the film and the store of the rented copy where they are known."""
    rented = rental.select("rental_id", "inventory_id").join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
    sales = payment.join(rented.select("rental_id", "film_id", "store_id"), "rental_id", "left")
    return sales.withColumn("date_key", date_key(F.col("payment_date"))).select(*SALES_COLUMNS)


def with_missing_keys(table: DataFrame, key: str, attrs: list[str], fact: DataFrame) -> DataFrame:
    """The dimension, with a row for each key that only the fact knows; its attributes are null."""
    keys = table.select(key).unionByName(fact.select(key)).filter(F.col(key).isNotNull()).distinct()
    return keys.join(table.select(key, *attrs), key, "left")


def date_dimension(fact: DataFrame) -> DataFrame:
    """One row per date of the fact, with its calendar parts."""
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return fact.select("date_key").filter(F.col("date_key").isNotNull()).distinct().select(
        "date_key", day.alias("date"), F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"), F.dayofweek(day).alias("weekday"),
    )


def load_rental_star(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame, renter: DataFrame, store: DataFrame, out: str
) -> DataFrame:
    """Write the fact by month and the four dimensions under ``out``; returns the fact as stored.

    Every table is replaced, so a second run gives the same rows.  All keys of the fact
    are in their dimensions, also those that the operational tables lack; the stored
    tables are checked for it, and one error names every dimension that fails.
    """
    spark = payment.sparkSession
    month = (F.col("date_key") / 100).cast("int")
    write_parquet_partitioned(sales_fact(payment, rental, inventory).withColumn("sales_month", month), f"{out}/sales", ["sales_month"])
    fact = spark.read.parquet(f"{out}/sales")
    dimensions = {
        "date_key": ("dim_date", date_dimension(fact)),
        "customer_id": ("dim_customer", with_missing_keys(renter, "customer_id", CUSTOMER_ATTRS, fact)),
        "film_id": ("dim_film", with_missing_keys(film, "film_id", FILM_ATTRS, fact)),
        "store_id": ("dim_store", with_missing_keys(store, "store_id", STORE_ATTRS, fact)),
    }
    failed = []
    for key, (name, rows) in dimensions.items():
        write_parquet(rows, f"{out}/{name}")
        if orphans(fact, key, spark.read.parquet(f"{out}/{name}"), key).first().orphan_rows:
            failed.append(name)
    if failed:
        raise QualityCheckError(f"keys of the sales fact are missing from {', '.join(failed)}")
    return fact.select(*SALES_COLUMNS)


def run_rental_sales_star(spark: SparkSession, root: str) -> DataFrame:
    """Build the rental shop's star schema in a fresh folder; returns its sales fact."""
    tables = (read_table(spark, root, t) for t in ("payment", "rental", "inventory", "film", "renter", "store"))
    return load_rental_star(*tables, out=work_dir(spark, "rental_star"))
