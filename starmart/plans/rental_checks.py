"""Integrity audits of the rental model: declared keys, references, domains, nulls.

The rental schema declares primary keys, unique indexes, foreign keys, column
domains and NOT NULL columns.  Parquet enforces none of them, so each is
re-expressed as an audit returning its violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.quality import domain_violations, key_duplicates, null_profile, orphans, union_all
from starmart.sources.tables import read_table

RENTAL_TABLES = ["film", "actor", "film_actor", "film_category", "inventory", "renter", "rental", "payment", "store", "staff"]

# Columns declared NOT NULL in the rental schema, per table.
REQUIRED_COLUMNS = {
    "film": ["film_id", "language", "last_update", "rental_duration", "rental_rate", "replacement_cost", "title"],
    "actor": ["actor_id", "first_name", "last_name", "last_update"],
    "film_actor": ["actor_id", "film_id", "last_update"],
    "film_category": ["category_id", "film_id", "last_update", "name"],
    "inventory": ["film_id", "inventory_id", "last_update", "store_id"],
    "renter": ["activebool", "address", "city", "country", "create_date", "customer_id", "district",
               "first_name", "last_name", "last_update", "phone", "store_id"],
    "rental": ["customer_id", "inventory_id", "last_update", "rental_date", "rental_id", "staff_id"],
    "payment": ["amount", "customer_id", "payment_date", "payment_id", "rental_id", "staff_id"],
    "store": ["address", "city", "country", "district", "last_update", "manager_staff_id", "phone", "store_id"],
    "staff": ["active", "address", "city", "country", "district", "first_name", "last_name", "last_update",
              "phone", "staff_id", "store_id", "username"],
}

# Foreign keys of the rental schema: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("inventory", "store_id", "store", "store_id"),
    ("renter", "store_id", "store", "store_id"),
    ("staff", "store_id", "store", "store_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
]

# Primary keys and unique indexes of the rental schema: (table, key columns).
UNIQUE_KEYS = [
    ("actor", ["actor_id"]),
    ("film", ["film_id"]),
    ("film_actor", ["actor_id", "film_id"]),
    ("film_category", ["film_id", "category_id"]),
    ("inventory", ["inventory_id"]),
    ("renter", ["customer_id"]),
    ("rental", ["rental_id"]),
    ("rental", ["rental_date", "inventory_id", "customer_id"]),
    ("payment", ["payment_id"]),
    ("store", ["store_id"]),
    ("staff", ["staff_id"]),
]

# Allowed film ratings (the schema's rating enum).
FILM_RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in RENTAL_TABLES}


def foreign_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        orphans(tables[c], cc, tables[p], pc).select(
            F.lit(f"{c}.{cc}").alias("child"), F.lit(f"{p}.{pc}").alias("parent"), "orphan_rows", "orphan_keys"
        )
        for c, cc, p, pc in FOREIGN_KEYS
    ]
    return union_all(parts)


def run_check_foreign_keys_rental(spark: SparkSession, root: str) -> DataFrame:
    """Orphan child rows and keys for every foreign key of the rental model."""
    return foreign_key_report(_tables(spark, root))


def unique_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        key_duplicates(tables[t], cols).select(
            F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
            "duplicated_keys", "rows_in_duplicates",
        )
        for t, cols in UNIQUE_KEYS
    ]
    return union_all(parts)


def run_check_unique_keys_rental(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values of every primary key and unique index of the rental model."""
    return unique_key_report(_tables(spark, root))


def film_domain_violations(film: DataFrame) -> DataFrame:
    c = F.col
    rules = [
        ("rating", "rating", c("rating").isNotNull() & ~c("rating").isin(*FILM_RATINGS)),
        ("release_year", "release_year", ~c("release_year").between(1901, 2155)),
        ("rental_duration", "rental_duration", ~c("rental_duration").between(1, 32767)),
        ("length", "length", c("length") <= 0),
    ]
    return domain_violations(film, "film_id", rules)


def run_check_domains_film(spark: SparkSession, root: str) -> DataFrame:
    """Films breaking the rating, release year, rental duration or length domains."""
    return film_domain_violations(read_table(spark, root, "film"))


def run_column_null_profile_rental(spark: SparkSession, root: str) -> DataFrame:
    """Null and empty-text counts for every column of the rental tables."""
    tables = _tables(spark, root)
    return union_all([null_profile(tables[t], t, REQUIRED_COLUMNS[t]) for t in RENTAL_TABLES])


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the rental tables stating what the audits above return.

CHECK_FOREIGN_KEYS_RENTAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent, count(*) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_keys
FROM {c} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"""
    for c, cc, p, pc in FOREIGN_KEYS
)

CHECK_UNIQUE_KEYS_RENTAL_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{",".join(cols)}' AS key_columns, count(*) AS duplicated_keys,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_in_duplicates
FROM (SELECT count(*) AS n FROM {t} WHERE {" AND ".join(f"{k} IS NOT NULL" for k in cols)}
      GROUP BY {", ".join(cols)} HAVING count(*) > 1)"""
    for t, cols in UNIQUE_KEYS
)

CHECK_DOMAINS_FILM_SQL = """
SELECT film_id, 'rating' AS rule, rating AS value FROM film
  WHERE rating IS NOT NULL AND rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')
UNION ALL SELECT film_id, 'release_year', CAST(release_year AS VARCHAR) FROM film WHERE release_year NOT BETWEEN 1901 AND 2155
UNION ALL SELECT film_id, 'rental_duration', CAST(rental_duration AS VARCHAR) FROM film WHERE rental_duration NOT BETWEEN 1 AND 32767
UNION ALL SELECT film_id, 'length', CAST(length AS VARCHAR) FROM film WHERE length <= 0
"""
