"""Events are told apart by every field, also where only some fields are kept."""

from __future__ import annotations

import re

from starmart.plans.audits import run_log_duplicate_events
from starmart.plans.star import LOG_FIELDS, distinct_plays, fact_without_ids
from tests.events import event, log_table


def test_kept_columns_do_not_merge_events(spark):
    differing = [event(1), event(1, song=None), event(1, artist=None), event(1, song=None, artist=None, length=None), event(1, song="", artist=None)]
    differing += [event(1, song="Artist", artist="Song"), event(1, length=0.0), event(1, registration=5.0)]
    log = log_table(spark, differing + differing[:5] + [event(1, length=-0.0)])
    assert distinct_plays(log, ["ts"]).count() == len(differing) == distinct_plays(log).count()
    # Only the key and the kept column are grouped and sent on.
    plan = distinct_plays(log, ["ts"])._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"HashAggregate\(keys=\[(.*?)\]", plan)[1]
    assert "ts#" in keys and not any(f"{c}#" in keys for c in LOG_FIELDS if c != "ts")


def test_copies_are_counted_by_event_and_file(spark, tmp_path):
    rows = [event(1, file_name=f) for f in ("b", "a", "b")] + [event(1, song=None, file_name="a"), event(2, file_name="a")]
    log_table(spark, rows).write.parquet(f"{tmp_path}/listen_log.parquet")
    copies = run_log_duplicate_events(spark, str(tmp_path))
    assert [(r.ts, r.copies, r.files, r.first_file, r.last_file) for r in copies.collect()] == [(1, 3, 2, "a", "b")]
    assert "userAgent#" not in "".join(re.findall(r"keys=\[(.*?)\]", copies._jdf.queryExecution().executedPlan().toString()))
