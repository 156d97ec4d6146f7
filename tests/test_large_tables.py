"""What keeps the jobs fit for large tables: rows that are moved once, files that are opened once.

All events and songs are made up for the tests.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from starmart.operators.loads import rewrite_table
from starmart.plans import jobs, month_folder, star
from starmart.plans.star import fact_songplays
from starmart.sources.files import many_small_files, scan_json_inferred
from starmart.streaming.arrivals import ArrivedRows
from tests.events import event, log_table, song_table

NOVEMBER, DAY = 1_541_030_400_000, 86_400_000


@contextmanager
def _setting(spark, key, value):
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def _log(spark):
    events = [event(NOVEMBER + i * DAY // 4, song=f"Song {i % 7}", sessionId=i % 5) for i in range(400)]
    return log_table(spark, events + events[:50])


def _songs(spark):
    return song_table(spark, [(f"S{i}", f"Song {i}", "Artist") for i in range(5)])


def test_open_plays_keep_their_texts(spark):
    fact = fact_songplays(_log(spark), _songs(spark), keep_open_texts=True)
    assert fact.filter(F.col("song_id").isNull() == F.col("song").isNull()).count() == 0


def test_types_are_inferred_from_lines_and_settings_are_restored(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.json").write_text('{"n": 1, "t": "x"}\n')
    (tmp_path / "a" / "2.json").write_text('{"n": 2.5}\n\n')
    (tmp_path / "a" / "notes.txt").write_text("no song\n")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    found = scan_json_inferred(spark, str(tmp_path))
    assert dict(found.dtypes)["n"] == "double" and found.count() == 2 and found.select("_file").distinct().count() == 2
    with many_small_files(spark):
        assert spark.conf.get("spark.sql.files.openCostInBytes") != before
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before


def test_song_files_are_opened_once_and_read_as_they_are(spark, tmp_path):
    lines = ['\ufeff{"n": 1, "a.b": "x"}', '[{"n": 2}, {"n": 3}]', "[]", " ", "{broken"]
    for i, line in enumerate(lines):
        (tmp_path / f"{i}.json").write_text(line + "\n", encoding="utf-8")
    found = scan_json_inferred(spark, str(tmp_path))
    assert not [f for f in found.inputFiles() if f.endswith(".json")]
    rows = {(r["n"], r["a.b"], r["_corrupt_record"], r["_file"][-6:]) for r in found.collect()}
    assert rows == {(1, "x", None, "0.json"), (2, None, None, "1.json"), (3, None, None, "1.json"), (None, None, "{broken", "4.json")}


def test_tasks_do_not_send_lists_of_small_files(spark, tmp_path):
    for i in range(40):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "song.json").write_text("{}\n")
    spark.sparkContext.setJobGroup("small-files", "listing")
    try:
        with many_small_files(spark):
            files = spark.read.option("recursiveFileLookup", "true").text(str(tmp_path))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("small-files")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert files.count() == 40


def test_rewritten_partitions_are_not_shuffled(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(90).withColumn("part", F.col("id") % 3).write.partitionBy("part").parquet(path)
    seen = []
    rewrite_table(spark, path, lambda t: seen.append(t) or t.withColumn("id", F.col("id") + 1), by=["part"])
    back = spark.read.parquet(path)
    assert len(seen) == 1 and back.agg(F.sum("id")).first()[0] == sum(range(1, 91)) and back.filter("(id - 1) % 3 = part").count() == 90


def test_only_new_rows_are_completed(spark, tmp_path):
    table = ArrivedRows(str(tmp_path / "rows"), "key string, ts bigint, seen boolean")
    rows = [("a", 1), ("b", 2)]
    seen = []

    def complete(new):
        seen.append(sorted(r.key for r in new.collect()))
        return new.withColumn("seen", F.lit(True))

    table.add(spark.createDataFrame(rows[:1], "key string, ts bigint"), "run-1", complete)
    table.add(spark.createDataFrame(rows, "key string, ts bigint"), "run-2", complete)
    assert seen == [["a"], ["b"]] and table.read(spark).filter("seen").count() == 2


def test_song_files_are_parsed_once(spark, tmp_path, monkeypatch):
    scans = []
    for module in (month_folder, jobs):
        monkeypatch.setattr(module, "write_parquet", lambda df, path, write=module.write_parquet: (scans.append(len([f for f in df.inputFiles() if "song_data" in f])), write(df, path))[1])
    _songs(spark).drop("file_name").repartition(3).write.json(str(tmp_path / "raw" / "song_data"))
    month_folder.load_month_folder(spark, str(tmp_path / "raw"), str(tmp_path / "out"), 2018, 11, {"ts": "$.ts"})
    assert sum(n > 0 for n in scans) == 1
    assert spark.read.parquet(str(tmp_path / "out" / "dim_song")).count() == 5


def test_loads_write_facts_as_they_lie(spark, tmp_path):
    store = jobs.StarStore(str(tmp_path / "star"))
    rows = jobs.backfill(spark, _log(spark), _songs(spark), store, (2018, 11), (2018, 12), fail_on_check=False).collect()
    assert {(r.month, r.fact_rows) for r in rows} == {(11, 400), (12, 0)}
    assert store.read_fact(spark).select("songplay_id").distinct().count() == 400


def test_facts_lie_in_order_of_months_after_a_shuffled_match(spark):
    with _setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        fact = fact_songplays(_log(spark), _songs(spark))
        places = fact.select(F.spark_partition_id().alias("task"), "year", "month").distinct().collect()
    assert fact.count() == 400 and fact.filter("song_id IS NULL").count() == sum(i % 7 > 4 for i in range(400))
    assert len(places) <= len({p.task for p in places}) + len({(p.year, p.month) for p in places}) - 1


def test_a_fact_that_is_used_again_is_not_matched_again(spark):
    fact = fact_songplays(_log(spark), _songs(spark))
    assert "_k_title" not in fact._jdf.queryExecution().executedPlan().toString()


def test_one_sort_orders_facts_and_removes_copies(spark, monkeypatch):
    seen, number = [], star._numbered_ranges
    monkeypatch.setattr(star, "_numbered_ranges", lambda ranges: seen.append(ranges) or number(ranges))
    assert fact_songplays(_log(spark), _songs(spark)).count() == 400
    after_shuffle = seen[0]._jdf.queryExecution().executedPlan().toString().split("rangepartitioning")[0]
    assert "Aggregate" not in after_shuffle and after_shuffle.count("Sort [") == 1
