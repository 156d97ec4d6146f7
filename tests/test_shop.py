"""Stock history, the sales star and caller-given checks of the rental shop, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from starmart.plans.rental_star import CUSTOMER_ATTRS, FILM_ATTRS, SALES_COLUMNS, STORE_ATTRS, load_rental_star
from starmart.plans.stock import copies_out_daily, film_stockouts


def _at(day, hour=12):
    return dt.datetime(2021, 3, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


def test_copies_out_equal_looking_at_every_copy_and_day(spark):
    rng = random.Random(7)
    rentals = []
    for i in range(200):
        start, length = rng.randrange(30), rng.choice([0, 0, 1, 3, 8, 60, None])
        rentals.append((i, _at(start, rng.choice([0, 12, 23])), rng.randrange(25), None if length is None and i % 5 else _at(start + (length or 0), rng.choice([0, 23]))))
    shelf = [(i, 1 + i % 2) for i in range(20)]
    rental = spark.createDataFrame(rentals, "rental_id long, rental_date timestamp, inventory_id long, return_date timestamp")
    inventory, store = spark.createDataFrame(shelf, "inventory_id long, store_id long"), spark.createDataFrame([(1,), (2,), (3,)], "store_id long")
    store_of, expected = dict(shelf), {}
    first, last = min(r[1] for r in rentals).date(), max(r[1] for r in rentals).date()
    for s in (1, 2, 3):
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(days=n)
            midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
            mine = [r for r in rentals if store_of.get(r[2]) == s]
            out = {r[2] for r in mine if r[1] < midnight and (r[3] is None or r[3] >= midnight)}
            expected[s, day] = len(out), sum(r[1].date() == day for r in mine), sum(r[3] is not None and r[3].date() == day for r in mine)
    got = copies_out_daily(rental, inventory, store).collect()
    assert {(r.store_id, r.day): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert copies_out_daily(rental.limit(0), inventory, store).count() == 0


def _columns(spark, key, attrs, ids):
    return spark.createDataFrame([(i, *(["x"] * len(attrs))) for i in ids], f"{key} long, " + ", ".join(f"{a} string" for a in attrs))


def test_every_sale_finds_its_dimension_rows(spark, tmp_path):
    sales = [(1, 10, 1, 100, "2.50", 0), (1, 10, 1, 100, "2.50", 0), (2, 77, 1, 101, "0.00", 40), (3, 10, 2, 999, "1.00", 40)]
    payment = spark.createDataFrame(
        [(p, c, s, r, Decimal(a), _at(d)) for p, c, s, r, a, d in sales],
        "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(5,2), payment_date timestamp",
    )
    rental = spark.createDataFrame([(100, 5), (101, 6)], "rental_id long, inventory_id long")
    inventory = spark.createDataFrame([(5, 50, 1)], "inventory_id long, film_id long, store_id long")
    dimensions = _columns(spark, "film_id", FILM_ATTRS, [51]), _columns(spark, "customer_id", CUSTOMER_ATTRS, [10, 11]), _columns(spark, "store_id", STORE_ATTRS, [1])
    for _ in range(2):
        fact = load_rental_star(payment, rental, inventory, *dimensions, out=str(tmp_path / "star"))
        assert fact.columns == SALES_COLUMNS
        rows = sorted((r.payment_id, r.date_key, r.film_id, r.store_id, r.amount) for r in fact.collect())
        assert rows == [(1, 20210301, 50, 1, Decimal("2.50"))] * 2 + [(2, 20210410, None, None, Decimal("0.00")), (3, 20210410, None, None, Decimal("1.00"))]
    customers = {r.customer_id: r.city for r in spark.read.parquet(str(tmp_path / "star" / "dim_customer")).collect()}
    films = {r.film_id: r.title for r in spark.read.parquet(str(tmp_path / "star" / "dim_film")).collect()}
    assert customers == {10: "x", 11: "x", 77: None} and films == {50: None, 51: "x"}


def test_stockouts_equal_looking_at_every_hour(spark):
    rng = random.Random(3)
    rentals = []
    for i in range(260):
        start, length = rng.randrange(0, 2400), rng.choice([-5, 0, 1, 24, 100, 300, None])
        rentals.append((rng.randrange(14), start, None if length is None and i % 9 == 0 else start + (length or 30)))
    shelf = [(i, i % 3, i % 2) for i in range(12)] + [(20, 9, 1)]
    as_of = 2000
    expected = {}
    for film, store in {s[1:] for s in shelf}:
        copies = [i for i, f, s in shelf if (f, s) == (film, store)]
        gone = [all(any(r[0] == c and r[1] <= h and (r[2] is None or r[2] > h) for r in rentals) for c in copies) for h in range(as_of)]
        starts = sum(now and not before for before, now in zip([False, *gone], gone))
        expected[film, store] = len(copies), starts, Decimal(3600 * sum(gone)), gone[-1]
    rows = [(c, _at(0, 0) + dt.timedelta(hours=a), None if b is None else _at(0, 0) + dt.timedelta(hours=b)) for c, a, b in rentals]
    rental = spark.createDataFrame(rows, "inventory_id long, rental_date timestamp, return_date timestamp")
    inventory = spark.createDataFrame(shelf, "inventory_id long, film_id long, store_id long")
    got = film_stockouts(inventory, rental, str((_at(0, 0) + dt.timedelta(hours=as_of)).replace(tzinfo=None))).collect()
    assert {(r.film_id, r.store_id): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)
    assert sum(e[1] for e in expected.values()) > 5
