"""Generic operators on small made-up rows, including nulls and repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import capitalize_first, full_name, search_terms
from starmart.functions.time import calendar_parts, week_sunday
from starmart.operators.loads import (
    apply_defaults,
    cascade_key_update,
    key_map_from_duplicates,
    reset_tables,
    stamp_updates,
    update_from_join,
    update_where,
    upsert_by_key,
    upsert_if_newer,
)
from starmart.operators.survivorship import asc, desc, first_per_key, last_per_key, most_complete_per_key


def test_upserts_replace_whole_rows_and_respect_versions(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, ver int")
    batch = spark.createDataFrame([(2, None, 15), (3, "c", 5)], "k int, v string, ver int")
    assert sorted(upsert_by_key(target, batch, ["k"]).collect()) == [(1, "a", 10), (2, None, 15), (3, "c", 5)]
    guarded = upsert_if_newer(target, batch, ["k"], "ver").collect()
    assert sorted(guarded, key=lambda r: r.k) == [(1, "a", 10), (2, "b", 20), (3, "c", 5)]


def test_stamp_marks_every_touched_row(spark):
    target = spark.createDataFrame([(1, "x", dt.datetime(2020, 1, 1)), (2, "y", dt.datetime(2020, 1, 1))], "k int, v string, ts timestamp")
    batch = spark.createDataFrame([(2, "y", dt.datetime(2020, 1, 1))], "k int, v string, ts timestamp")
    now = dt.datetime(2022, 2, 1)
    out = {r.k: r.ts for r in stamp_updates(target, batch, ["k"], "ts", F.lit(now)).collect()}
    assert out == {1: dt.datetime(2020, 1, 1), 2: now}


def test_updates_keep_row_counts(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (None, "z")], "k int, v string")
    lookup = spark.createDataFrame([(2, "B"), (2, "B")], "k int, nv string")
    out = update_from_join(df, lookup, ["k"], {"v": "nv"})
    assert sorted(out.collect(), key=repr) == sorted([(1, "a"), (2, "B"), (2, "B"), (None, "z")], key=repr)
    flagged = update_where(df, F.col("k") == 1, {"flag": F.lit(True)})
    assert flagged.filter("flag").count() == 1 and flagged.count() == 4


def test_key_cascade_rewrites_duplicates_only(spark):
    # Made-up accounts: 1 and 3 share an email up to case and spaces; 4 has none.
    renter = spark.createDataFrame([(1, "A@x.org"), (2, "b@x.org"), (3, " a@X.org"), (4, None)], "id long, email string")
    key_map = key_map_from_duplicates(renter, "id", F.trim(F.lower("email")))
    assert key_map.collect() == [(3, 1)]
    child = spark.createDataFrame([(10, 3), (11, 2), (12, None)], "rid long, id long")
    assert sorted(cascade_key_update(child, "id", key_map).collect(), key=repr) == sorted([(10, 1), (11, 2), (12, None)], key=repr)


def test_defaults_apply_to_absent_columns_only(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    src = spark.createDataFrame([(1, None)], "k long, a long")
    out = apply_defaults(src, schema, {"a": F.lit(7), "b": F.lit("dflt")}).collect()
    assert out == [(1, None, "dflt")]


def test_survivorship_orders_and_nulls(spark):
    df = spark.createDataFrame(
        [("u", 1, "old"), ("u", 3, "new"), ("u", 3, "alt"), ("v", None, "x"), ("v", 2, "y")], "k string, ts int, val string"
    )
    got = {r.k: r.val for r in first_per_key(df, ["k"], [desc("ts"), asc("val")], ["val"]).collect()}
    assert got == {"u": "alt", "v": "y"}
    last = {r.k: r.val for r in last_per_key(df.na.fill(0, ["ts"]), ["k"], ["ts"], ["val"]).collect()}
    assert last == {"u": "new", "v": "y"}
    variants = spark.createDataFrame(
        [("a", "n", None, None), ("a", "n", "", None), ("a", None, "loc", 1.0), ("b", None, None, None)],
        "id string, name string, loc string, lat double",
    )
    best = {r.id: (r.name, r.loc, r.lat) for r in most_complete_per_key(variants, "id", ["name", "loc", "lat"]).collect()}
    assert best == {"a": ("n", "", None), "b": (None, None, None)}


def test_calendar_parts(spark):
    # 2018-12-31 is a Monday in ISO week 1; Sunday-based weeks put days before the first Sunday in week 0.
    df = spark.createDataFrame([(1546214400000,), (1514764800000,), (1542412944796,)], "ms long")
    iso = calendar_parts(F.col("ms"))
    sun = F.from_unixtime(F.col("ms") / 1000).cast("timestamp")
    rows = df.select(iso["week"].alias("w"), iso["weekday"].alias("d"), iso["year"].alias("y"), week_sunday(sun).alias("ws")).collect()
    assert [(r.w, r.d, r.y) for r in rows] == [(1, 1, 2018), (1, 1, 2018), (46, 6, 2018)]
    assert [r.ws for r in rows] == [52, 0, 45]


def test_text_functions(spark):
    df = spark.createDataFrame([("mary ann", "O'NEIL", "The Ála 2 of a TITLE-x"), (None, "X", None)], "f string, l string, t string")
    rows = df.select(
        capitalize_first(F.col("f")).alias("c"), full_name(F.col("f"), F.col("l")).alias("n"), search_terms(F.col("t")).alias("s")
    ).collect()
    assert rows[0].c == "Mary ann" and rows[0].n == "mary ann O'NEIL"
    assert rows[0].s == ["2", "title", "x", "ála"]
    assert rows[1].n is None and rows[1].s == []


def test_reset_tables_creates_typed_commented_tables(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    reset_tables(spark, "starmart_test", {"things": (schema, "Made-up test table")}, str(tmp_path))
    spark.createDataFrame([(1, "a")], schema).write.mode("overwrite").parquet(str(tmp_path / "things"))
    spark.sql("REFRESH TABLE starmart_test.things")
    assert spark.table("starmart_test.things").collect() == [(1, "a")]
    reset_tables(spark, "starmart_test", {"things": (schema, "Made-up test table")}, str(tmp_path))
    assert spark.table("starmart_test.things").count() == 0


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    from starmart.operators.loads import VersionedTable

    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.read() is None
    table.write(spark.createDataFrame([(1, "a")], "k int, v string"))
    table.write(spark.createDataFrame([(1, "b")], "k int, v string"))
    # Simulate a write cut short: a version folder with data but no commit marker.
    spark.createDataFrame([(1, "partial")], "k int, v string").write.parquet(str(tmp_path / "t" / "version=3"))
    (tmp_path / "t" / "version=3" / "_SUCCESS").unlink()
    fresh = VersionedTable(spark, str(tmp_path / "t"))
    assert fresh.latest_version() == 2 and fresh.read().collect() == [(1, "b")]
    fresh.write(spark.createDataFrame([(1, "c")], "k int, v string"))
    assert VersionedTable(spark, str(tmp_path / "t")).read().collect() == [(1, "c")]
