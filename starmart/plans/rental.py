"""Film-rental reports: directories, catalogue lists, stock, balances and sales.

Functions that a database would answer for one id per call (is this copy in
stock, what does this customer owe) answer for every id in one job here;
filtering the result recovers the single-id form.  Sales roll-ups aggregate
payments by the narrow key first (rental, copy or store) and attach labels
afterwards, so the wide label joins see one row per group, not per payment.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import capitalize_first, full_name, null_safe_amount, search_terms
from starmart.functions.time import month_end, month_start, overdue_days
from starmart.operators.survivorship import first_per_key, desc
from starmart.sources.tables import read_table

MONEY = "decimal(15,2)"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ---------------------------------------------------------------- directories


def customer_list(renter: DataFrame) -> DataFrame:
    """Directory rows: full name (null if a part is null), address, store and an active note."""
    return renter.select(
        F.col("customer_id").alias("id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def run_customer_list(spark: SparkSession, root: str) -> DataFrame:
    """Customer directory with full name, address and active note."""
    return customer_list(_t(spark, root, "renter"))


def run_staff_list(spark: SparkSession, root: str) -> DataFrame:
    """Staff directory with full name and address."""
    staff = _t(spark, root, "staff")
    return staff.select(
        F.col("staff_id").alias("id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip_code"),
        "phone", "city", "country",
        F.col("store_id").alias("sid"),
    )


# ---------------------------------------------------------------- catalogue lists


def actor_info(actor: DataFrame, film_actor: DataFrame, film_category: DataFrame, film: DataFrame) -> DataFrame:
    """Per actor, 'Category: title, title' entries joined with ', ' (null when none)."""
    entries = (
        film_actor.select("actor_id", "film_id").distinct()
        .join(film_category.select("film_id", F.col("name").alias("category")), "film_id")
        .join(film.select("film_id", "title"), "film_id")
        .groupBy("actor_id", "category")
        .agg(F.array_join(F.array_sort(F.collect_list("title")), ", ").alias("_titles"))
        .select("actor_id", F.concat(F.col("category"), F.lit(": "), F.col("_titles")).alias("_entry"))
        .groupBy("actor_id")
        .agg(F.array_join(F.array_sort(F.collect_set("_entry")), ", ").alias("film_info"))
    )
    return actor.select("actor_id", "first_name", "last_name").join(entries, "actor_id", "left")


def run_actor_info(spark: SparkSession, root: str) -> DataFrame:
    """Films of every actor grouped by category."""
    return actor_info(
        _t(spark, root, "actor"), _t(spark, root, "film_actor"),
        _t(spark, root, "film_category"), _t(spark, root, "film"),
    )


def film_list(film: DataFrame, film_category: DataFrame, film_actor: DataFrame, actor: DataFrame, capitalised: bool) -> DataFrame:
    """One row per (film, category) with the cast as one text, ordered by the cast text."""
    if capitalised:
        name = F.concat(capitalize_first(F.col("first_name")), capitalize_first(F.col("last_name")))
    else:
        name = full_name(F.col("first_name"), F.col("last_name"))
    cast = (
        film_actor.select("film_id", "actor_id")
        .join(actor.select("actor_id", name.alias("_actor")), "actor_id")
        .groupBy("film_id")
        .agg(F.array_join(F.array_sort(F.collect_list("_actor")), ", ").alias("actors"))
    )
    return (
        film.select(
            F.col("film_id").alias("fid"), "title", "description",
            F.col("rental_rate").alias("price"), "length", "rating",
        )
        .join(film_category.select(F.col("film_id").alias("fid"), F.col("name").alias("category")), "fid")
        .join(cast.withColumnRenamed("film_id", "fid"), "fid")
        .select("fid", "title", "description", "category", "price", "length", "rating", "actors")
    )


def run_film_list(spark: SparkSession, root: str) -> DataFrame:
    """Film catalogue per film and category with the cast."""
    return film_list(_t(spark, root, "film"), _t(spark, root, "film_category"),
                     _t(spark, root, "film_actor"), _t(spark, root, "actor"), capitalised=False)


def run_film_list_capitalized(spark: SparkSession, root: str) -> DataFrame:
    """Film catalogue with capitalised, space-less actor names."""
    return film_list(_t(spark, root, "film"), _t(spark, root, "film_category"),
                     _t(spark, root, "film_actor"), _t(spark, root, "actor"), capitalised=True)


def run_film_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct search terms of every film from title and description."""
    film = _t(spark, root, "film")
    return film.select("film_id", search_terms(F.col("title"), F.col("description")).alias("terms"))


# ---------------------------------------------------------------- stock


def open_rentals(rental: DataFrame) -> DataFrame:
    """Rentals whose copy has not come back."""
    return rental.filter(F.col("return_date").isNull())


def inventory_in_stock(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Every copy with ``in_stock``: false while any of its rentals is open."""
    out = open_rentals(rental).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    return inventory.select("inventory_id").join(out, "inventory_id", "left").select(
        "inventory_id", F.col("_out").isNull().alias("in_stock")
    )


def run_inventory_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Whether every copy is in stock (never rented or all rentals returned)."""
    return inventory_in_stock(_t(spark, root, "inventory"), _t(spark, root, "rental"))


def run_film_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Copies available to rent, for every film and store."""
    inv, rental = _t(spark, root, "inventory"), _t(spark, root, "rental")
    out = open_rentals(rental).select("inventory_id")
    return inv.join(out, "inventory_id", "left_anti").select("film_id", "store_id", "inventory_id")


def run_film_not_in_stock(spark: SparkSession, root: str) -> DataFrame:
    """Copies currently out, for every film and store."""
    inv, rental = _t(spark, root, "inventory"), _t(spark, root, "rental")
    out = open_rentals(rental).select("inventory_id")
    return inv.join(out, "inventory_id", "left_semi").select("film_id", "store_id", "inventory_id")


def run_inventory_holder(spark: SparkSession, root: str) -> DataFrame:
    """The customer holding each copy now (latest open rental), or null."""
    inv, rental = _t(spark, root, "inventory"), _t(spark, root, "rental")
    holder = first_per_key(
        open_rentals(rental).select("inventory_id", F.unix_micros("rental_date").alias("_at"), "rental_id", "customer_id"),
        ["inventory_id"], [desc("_at"), desc("rental_id")], ["customer_id"],
    )
    return inv.select("inventory_id").join(holder, "inventory_id", "left")


# ---------------------------------------------------------------- money


def customer_balance(renter, rental, inventory, film, payment, as_of: dt.datetime) -> DataFrame:
    """Fees plus one per overdue day minus payments, per renter, as of ``as_of``."""
    cutoff = F.lit(as_of).cast("timestamp")
    priced = (
        rental.filter(F.col("rental_date") <= cutoff)
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id")
    )
    late = overdue_days(F.col("rental_date"), F.col("return_date"), F.col("rental_duration"))
    fees = priced.groupBy("customer_id").agg(
        F.sum("rental_rate").alias("_fees"), F.sum(late).alias("_late")
    )
    paid = payment.filter(F.col("payment_date") <= cutoff).groupBy("customer_id").agg(
        F.sum("amount").alias("_paid")
    )
    balance = null_safe_amount(F.col("_fees"), F.col("_late") * F.lit(Decimal("1.00"))) - F.coalesce(F.col("_paid"), F.lit(0))
    return (
        renter.select("customer_id").distinct()
        .join(fees, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select("customer_id", balance.cast(MONEY).alias("balance"))
    )


# Default moment for balances and overdue reports: the end of the sample rental period.
DEFAULT_AS_OF = dt.datetime(2022, 1, 31, tzinfo=dt.timezone.utc)


def run_customer_balance(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every customer's balance at ``as_of``."""
    return customer_balance(
        _t(spark, root, "renter"), _t(spark, root, "rental"), _t(spark, root, "inventory"),
        _t(spark, root, "film"), _t(spark, root, "payment"), as_of,
    )


def rewards_report(payment: DataFrame, renter: DataFrame, min_count: int, min_amount: Decimal, today: dt.date) -> DataFrame:
    """Renters whose payments in the month three months before ``today`` exceed both minimums."""
    if not min_count or not min_amount:
        raise ValueError("min_count and min_amount must both be non-zero")
    day = F.lit(today).cast("date")
    start, end = month_start(day, 3), month_end(day, 3)
    pay_day = F.to_date("payment_date")
    qualifying = (
        payment.filter((pay_day >= start) & (pay_day <= end))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum"))
        .filter((F.col("_n") > min_count) & (F.col("_sum") > F.lit(min_amount)))
        .select("customer_id")
    )
    return renter.join(qualifying, "customer_id", "left_semi").select(
        "customer_id", "store_id", "first_name", "last_name", "email", "activebool", "create_date", "active"
    )


# Default report parameters: more than 1 payment and more than 5.00 in the month three months back.
DEFAULT_MIN_COUNT = 1
DEFAULT_MIN_AMOUNT = Decimal("5.00")
DEFAULT_TODAY = dt.date(2021, 12, 15)


def run_rewards_report(
    spark: SparkSession, root: str,
    min_count: int = DEFAULT_MIN_COUNT, min_amount: Decimal = DEFAULT_MIN_AMOUNT, today: dt.date = DEFAULT_TODAY,
) -> DataFrame:
    """Customers qualifying for rewards in the month three months before ``today``."""
    return rewards_report(_t(spark, root, "payment"), _t(spark, root, "renter"), min_count, min_amount, today)


def _payments_by_rental(payment: DataFrame) -> DataFrame:
    """Payment totals per rental: the narrow pre-aggregate every sales roll-up starts from."""
    return payment.groupBy("rental_id").agg(F.sum("amount").alias("_amount"))


def run_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Payment totals per film category, highest first."""
    payment, rental = _t(spark, root, "payment"), _t(spark, root, "rental")
    inventory, film_category = _t(spark, root, "inventory"), _t(spark, root, "film_category")
    per_film = (
        _payments_by_rental(payment)
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id").agg(F.sum("_amount").alias("_amount"))
    )
    return (
        per_film.join(film_category.select("film_id", F.col("name").alias("category")), "film_id")
        .groupBy("category")
        .agg(F.sum("_amount").cast(MONEY).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("category"))
    )


def _payments_with_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    return (
        payment.join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
    )


def run_sales_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Payment totals per store of the rented copy, with location and manager labels."""
    payment, rental, inventory = _t(spark, root, "payment"), _t(spark, root, "rental"), _t(spark, root, "inventory")
    store, staff = _t(spark, root, "store"), _t(spark, root, "staff")
    per_store = (
        _payments_by_rental(payment)
        .join(rental.select("rental_id", "inventory_id"), "rental_id")
        .join(inventory.select("inventory_id", "store_id"), "inventory_id")
        .groupBy("store_id").agg(F.sum("_amount").cast(MONEY).alias("total_sales"))
    )
    labels = store.select(
        "store_id", "city", "country", "manager_staff_id",
        F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
    ).join(
        staff.select(F.col("staff_id").alias("manager_staff_id"),
                     full_name(F.col("first_name"), F.col("last_name")).alias("manager")),
        "manager_staff_id", "left",
    )
    return (
        per_store.join(labels, "store_id", "left")
        .orderBy("country", "city", "store_id")
        .select("store_id", "store", "manager", "total_sales")
    )


def run_store_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments per store of the rented copy and calendar month."""
    payment, rental, inventory = _t(spark, root, "payment"), _t(spark, root, "rental"), _t(spark, root, "inventory")
    linked = _payments_with_store(payment, rental, inventory)
    return linked.groupBy(
        "store_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(
        F.sum("amount").cast(MONEY).alias("total"),
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("customers"),
    )


def run_film_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per film: copies, idle copies, rentals, distinct renters and revenue."""
    film, inventory = _t(spark, root, "film"), _t(spark, root, "inventory")
    rental, payment = _t(spark, root, "rental"), _t(spark, root, "payment")
    rentals = rental.select("rental_id", "inventory_id", "customer_id").join(
        inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    per_copy = rentals.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("_r"))
    copies = inventory.select("inventory_id", "film_id").join(per_copy, "inventory_id", "left").groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("_r").isNull()).alias("idle_copies"),
    )
    usage = rentals.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("renters")
    )
    revenue = (
        _payments_by_rental(payment)
        .join(rentals.select("rental_id", "film_id"), "rental_id")
        .groupBy("film_id").agg(F.sum("_amount").alias("revenue"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        film.select("film_id")
        .join(copies, "film_id", "left")
        .join(usage, "film_id", "left")
        .join(revenue, "film_id", "left")
        .select(
            "film_id",
            F.coalesce("copies", zero).alias("copies"),
            F.coalesce("idle_copies", zero).alias("idle_copies"),
            F.coalesce("rentals", zero).alias("rentals"),
            F.coalesce("renters", zero).alias("renters"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        )
    )


def overdue_rentals(rental: DataFrame, inventory: DataFrame, film: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rentals overdue at ``as_of``: still out past the allowance, or returned late."""
    cutoff = F.lit(as_of).cast("timestamp")
    r = (
        rental.filter(F.col("rental_date") <= cutoff)
        .join(inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(film.select("film_id", "rental_duration"), "film_id")
    )
    due = F.col("rental_date") + F.make_dt_interval(days=F.col("rental_duration").cast("int"))
    returned = F.col("return_date").isNotNull() & (F.col("return_date") <= cutoff)
    end = F.when(returned, F.col("return_date")).otherwise(cutoff)
    return (
        r.select("rental_id", "customer_id", "film_id", "rental_date", "return_date", due.alias("due"), end.alias("_end"))
        .filter(F.col("_end") > F.col("due"))
        .select(
            "rental_id", "customer_id", "film_id", "rental_date", "due",
            (~returned).alias("still_out"),
            F.floor((F.unix_micros("_end") - F.unix_micros("due")) / F.lit(86_400_000_000)).cast("int").alias("days_overdue"),
        )
    )


def run_overdue_rentals(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rentals overdue at ``as_of``."""
    return overdue_rentals(_t(spark, root, "rental"), _t(spark, root, "inventory"), _t(spark, root, "film"), as_of)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the rental tables stating what the reports above return.

CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city,
       country, CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""

STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, address, postal_code AS zip_code, phone, city,
       country, store_id AS sid
FROM staff
"""

ACTOR_INFO_SQL = """
WITH e AS (
  SELECT fa.actor_id, fc.name || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS entry
  FROM (SELECT DISTINCT actor_id, film_id FROM film_actor) fa
  JOIN film_category fc ON fc.film_id = fa.film_id JOIN film f ON f.film_id = fa.film_id
  GROUP BY fa.actor_id, fc.name),
i AS (SELECT actor_id, string_agg(DISTINCT entry, ', ' ORDER BY entry) AS film_info FROM e GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info FROM actor a LEFT JOIN i USING (actor_id)
"""


def _film_list_sql(actor_text: str) -> str:
    return f"""
WITH c AS (SELECT fa.film_id, string_agg({actor_text}, ', ' ORDER BY {actor_text}) AS actors
           FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id)
SELECT f.film_id AS fid, f.title, f.description, fc.name AS category, f.rental_rate AS price, f.length, f.rating,
       c.actors
FROM film f JOIN film_category fc ON fc.film_id = f.film_id JOIN c ON c.film_id = f.film_id
"""


FILM_LIST_SQL = _film_list_sql("a.first_name || ' ' || a.last_name")

FILM_LIST_CAPITALIZED_SQL = _film_list_sql(
    "upper(a.first_name[1]) || lower(a.first_name[2:]) || upper(a.last_name[1]) || lower(a.last_name[2:])"
)

INVENTORY_IN_STOCK_SQL = """
SELECT i.inventory_id, NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL) AS in_stock
FROM inventory i
"""

FILM_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

FILM_NOT_IN_STOCK_SQL = """
SELECT film_id, store_id, inventory_id FROM inventory i
WHERE EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id AND r.return_date IS NULL)
"""

INVENTORY_HOLDER_SQL = """
SELECT i.inventory_id, h.customer_id FROM inventory i LEFT JOIN (
  SELECT inventory_id, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS rn
    FROM rental WHERE return_date IS NULL) WHERE rn = 1) h USING (inventory_id)
"""

CUSTOMER_BALANCE_SQL = """
WITH r AS (
  SELECT r.customer_id, sum(f.rental_rate) AS fees,
         sum(greatest(floor(epoch_us(r.return_date) / 86400000000.0 - epoch_us(r.rental_date) / 86400000000.0) - f.rental_duration, 0)) AS late
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMPTZ '2022-01-31 00:00:00+00' GROUP BY 1),
p AS (SELECT customer_id, sum(amount) AS paid FROM payment WHERE payment_date <= TIMESTAMPTZ '2022-01-31 00:00:00+00' GROUP BY 1)
SELECT c.customer_id,
       CAST(coalesce(r.fees, 0) + coalesce(r.late, 0) * 1.00 - coalesce(p.paid, 0) AS DECIMAL(15,2)) AS balance
FROM (SELECT DISTINCT customer_id FROM renter) c LEFT JOIN r USING (customer_id) LEFT JOIN p USING (customer_id)
"""

REWARDS_REPORT_SQL = f"""
SELECT customer_id, store_id, first_name, last_name, email, activebool, create_date, active FROM renter
WHERE customer_id IN (
  SELECT customer_id FROM payment
  WHERE CAST(payment_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2021-09-01' AND DATE '2021-09-30'
  GROUP BY customer_id HAVING count(*) > {DEFAULT_MIN_COUNT} AND sum(amount) > {DEFAULT_MIN_AMOUNT})
"""

SALES_BY_CATEGORY_SQL = """
SELECT fc.name AS category, CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment p JOIN rental r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film_category fc ON fc.film_id = i.film_id
GROUP BY fc.name ORDER BY total_sales DESC, category
"""

SALES_BY_STORE_SQL = """
SELECT i.store_id, s.city || ',' || s.country AS store, m.first_name || ' ' || m.last_name AS manager,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS total_sales
FROM payment p JOIN rental r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
LEFT JOIN store s ON s.store_id = i.store_id LEFT JOIN staff m ON m.staff_id = s.manager_staff_id
GROUP BY i.store_id, s.city, s.country, m.first_name, m.last_name
ORDER BY s.country, s.city, i.store_id
"""

STORE_MONTHLY_REVENUE_SQL = """
SELECT i.store_id, year(p.payment_date AT TIME ZONE 'UTC')::INT AS year, month(p.payment_date AT TIME ZONE 'UTC')::INT AS month,
       CAST(sum(p.amount) AS DECIMAL(15,2)) AS total, count(*) AS payments, count(DISTINCT p.customer_id) AS customers
FROM payment p JOIN rental r USING (rental_id) JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2, 3
"""

FILM_UTILIZATION_SQL = """
WITH rr AS (SELECT r.rental_id, r.customer_id, i.film_id FROM rental r JOIN inventory i USING (inventory_id))
SELECT f.film_id,
       (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id) AS copies,
       (SELECT count(*) FROM inventory i WHERE i.film_id = f.film_id
          AND NOT EXISTS (SELECT 1 FROM rental r WHERE r.inventory_id = i.inventory_id)) AS idle_copies,
       (SELECT count(*) FROM rr WHERE rr.film_id = f.film_id) AS rentals,
       (SELECT count(DISTINCT customer_id) FROM rr WHERE rr.film_id = f.film_id) AS renters,
       CAST(coalesce((SELECT sum(p.amount) FROM payment p JOIN rr USING (rental_id) WHERE rr.film_id = f.film_id), 0)
            AS DECIMAL(15,2)) AS revenue
FROM film f
"""

OVERDUE_RENTALS_SQL = """
WITH r AS (
  SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date, r.return_date,
         r.rental_date + to_days(CAST(f.rental_duration AS INTEGER)) AS due,
         CASE WHEN r.return_date IS NOT NULL AND r.return_date <= TIMESTAMPTZ '2022-01-31 00:00:00+00'
              THEN r.return_date ELSE TIMESTAMPTZ '2022-01-31 00:00:00+00' END AS e
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)
  WHERE r.rental_date <= TIMESTAMPTZ '2022-01-31 00:00:00+00')
SELECT rental_id, customer_id, film_id, rental_date, due,
       NOT (return_date IS NOT NULL AND return_date <= TIMESTAMPTZ '2022-01-31 00:00:00+00') AS still_out,
       floor((epoch_us(e) - epoch_us(due)) / 86400000000.0)::INT AS days_overdue
FROM r WHERE e > due
"""
