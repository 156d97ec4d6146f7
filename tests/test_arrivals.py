"""Raw log files that arrive late, twice or broken, over several runs of the stream.

All names and events are made up for the tests.
"""

from __future__ import annotations

import json

from starmart.streaming.arrivals import ArrivedRows
from starmart.streaming.plays import log_files_stream, read_listeners, read_rejected_lines


def _line(ts, user="7", session=1, item=0, **other):
    event = {"ts": ts, "userId": user, "sessionId": session, "itemInSession": item, "page": "NextSong", "level": "free", "firstName": "Ada", "lastName": "Lo", "gender": "F"}
    return json.dumps(event | other)


def _deliver(folder, name, *lines):
    target = folder / "log_data" / name
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text("\n".join(lines) + "\n")


def _listeners(spark, out):
    return {r.user_id: tuple(r)[1:] for r in read_listeners(spark, out).collect()}


def test_late_lines_count_once_across_restarts(spark, tmp_path):
    inbox, checkpoint, out = tmp_path / "inbox", str(tmp_path / "checkpoint"), str(tmp_path / "out")

    def run():
        log_files_stream(spark, str(inbox), checkpoint, out, files_per_batch=1)
        return _listeners(spark, out)

    november, may, year_9000 = 1_541_000_000_000, 1_525_500_000_000, 221_845_392_000_000
    repeated = _line(november)
    _deliver(inbox, "2018/11/a.json", repeated, repeated, "not an event", "", _line(november + 5, level="paid"))
    assert run() == {7: ("Ada", "Lo", "F", "paid", 2, november, november + 5)}
    # A time far ahead must not shut out what comes after it.
    _deliver(inbox, "2018/11/b.json", _line(year_9000, user="8"), _line(10**18, user="9"), repeated, _line(november, page="Home"))
    run()
    _deliver(inbox, "2018/11/c.json", _line(may, gender=None), repeated, _line(november + 5, item=3, level="free"), _line(5, user=""))
    expected = {
        7: ("Ada", "Lo", "F", "free", 4, may, november + 5),
        8: ("Ada", "Lo", "F", "free", 1, year_9000, year_9000),
        9: ("Ada", "Lo", "F", "free", 1, 10**18, 10**18),
    }
    assert run() == expected
    assert run() == expected
    assert sorted((r.line, r.reason) for r in read_rejected_lines(spark, out).collect()) == [("", "not_json"), ("not an event", "not_json")]

    # Lost progress: every file is read anew, and nothing is added.
    checkpoint = str(tmp_path / "another_checkpoint")
    assert run() == expected
    months = spark.read.parquet(f"{out}/plays").groupBy("year", "month").count().collect()
    assert {(r.year, r.month): r["count"] for r in months} == {(2018, 10): 3, (2018, 5): 1, (9000, 1): 1, (None, None): 1}


def test_a_repeated_batch_replaces_what_it_wrote(spark, tmp_path):
    table = ArrivedRows(str(tmp_path / "rows"), "key string, ts bigint")
    assert table.read(spark).count() == 0
    first = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], table.schema)
    more = spark.createDataFrame([("b", 2), ("c", 10**13)], table.schema)
    for _ in range(2):
        assert sorted(r.key for r in table.add(first, "run-1").collect()) == ["a", "b"]
    for _ in range(2):
        assert [r.key for r in table.add(more, "run-2").collect()] == ["c"]
    assert sorted((r.key, r.batch) for r in table.read(spark).collect()) == [("a", "run-1"), ("b", "run-1"), ("c", "run-2")]
