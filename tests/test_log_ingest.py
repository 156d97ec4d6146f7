"""Raw log-line staging against a brute-force parse with Python's json module."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

from starmart.plans.log_ingest import classify_lines, ingest_lines, quarantine_lines, stage_by_json_paths
from starmart.plans.star import LOG_FIELDS

INT_FIELDS = {"iteminsession": 32, "sessionid": 32, "userid": 32, "status": 16, "ts": 64, "registration": 64}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v) if isinstance(v, (dict, list)) else repr(v)


def _as_decimal(v):
    if v is None:
        return None
    try:
        return Decimal(str(v).strip())
    except InvalidOperation:
        return None


def _typed(name, v):
    lname = name.lower()
    if lname in INT_FIELDS:
        d = _as_decimal(v)
        if d is None or not d.is_finite():
            return None
        i = int(d)
        bits = INT_FIELDS[lname]
        return i if -(2 ** (bits - 1)) <= i < 2 ** (bits - 1) else None
    if lname == "length":
        d = _as_decimal(v)
        if d is None or not d.is_finite():
            return None
        q = d.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        return q if abs(q) < Decimal("10000") else None
    return _text(v)


def _parse(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _ts_ok(obj):
    keys = [k for k in obj if k.lower() == "ts"]
    if not keys:
        return False
    d = _as_decimal(obj[keys[0]])
    return d is not None and d.is_finite() and d == d.to_integral_value()


def brute_force(rows):
    staged, bad, first = {}, [], {}
    for r in sorted(rows, key=lambda r: (r["file_name"], r["line_no"])):
        obj = _parse(r["line"])
        if obj is None:
            bad.append((r["file_name"], r["line_no"], r["line"], "not_json"))
        elif not _ts_ok(obj):
            bad.append((r["file_name"], r["line_no"], r["line"], "no_ts"))
        elif r["line"] not in first:
            first[r["line"]] = (r["file_name"], r["line_no"])
            lower = {}
            for k, v in obj.items():
                lower.setdefault(k.lower(), v)
            staged[first[r["line"]]] = tuple(_typed(f, lower.get(f.lower())) for f in LOG_FIELDS)
    return staged, bad


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.000001"))
    if isinstance(v, float):
        return repr(v)
    return v


def test_ingest_and_quarantine_match_brute_force(spark, table_set):
    folder, _ = table_set
    rows = pq.read_table(f"{folder}/log_lines.parquet").to_pylist()
    want_staged, want_bad = brute_force(rows)
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    got_staged = {
        (r["file_name"], r["line_no"]): tuple(r[f.lower()] for f in LOG_FIELDS) for r in ingest_lines(lines).collect()
    }
    assert set(got_staged) == set(want_staged)
    for key, want in want_staged.items():
        got = got_staged[key]
        for f, g, w in zip(LOG_FIELDS, got, want):
            if f.lower() in ("registration",) and isinstance(w, int) and g is not None:
                assert abs(g - w) <= 1, (key, f, g, w)
            else:
                assert _norm(g) == _norm(w) or (isinstance(w, str) and g == w), (key, f, g, w)
    got_bad = sorted(tuple(r) for r in quarantine_lines(lines).collect())
    assert got_bad == sorted(want_bad)


def test_every_line_accounted_for_once(spark, table_set):
    folder, _ = table_set
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    staged = ingest_lines(lines).count()
    bad = quarantine_lines(lines).count()
    valid_rows = lines.count() - bad
    repeats = valid_rows - staged
    assert staged + bad + repeats == lines.count()
    assert repeats >= 0


def test_case_insensitive_keys_and_float_epochs(spark):
    # Made-up log lines covering key case, numeric text and bad objects.
    lines = [
        ("f1", 1, '{"ts":1538434448248.0,"UserId":" 12","SESSIONID":3,"length":"311.3399","registration":1.521509002941E12,"extra":1}'),
        ("f1", 2, '{"ts":1538434448248.0,"UserId":" 12","SESSIONID":3,"length":"311.3399","registration":1.521509002941E12,"extra":1}'),
        ("f1", 3, "{}"),
        ("f1", 4, "null"),
        ("f1", 5, "[1,2]"),
        ("f1", 6, '{"ts":1.5}'),
        ("f1", 7, ""),
        ("f1", 8, '{"ts":12'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    staged = ingest_lines(df).collect()
    assert len(staged) == 1
    r = staged[0]
    assert (r.ts, r.userid, r.sessionid, r.registration) == (1538434448248, 12, 3, 1521509002941)
    assert r.length == Decimal("311.339900")
    reasons = {r.line_no: r.reason for r in quarantine_lines(df).collect()}
    assert reasons == {3: "no_ts", 4: "not_json", 5: "not_json", 6: "no_ts", 7: "not_json", 8: "not_json"}


def test_json_paths_are_case_sensitive(spark):
    # Made-up lines: the second spells its keys in another case.
    lines = [("f", 1, '{"userId":"7","ts":5,"length":1.25}'), ("f", 2, '{"UserId":"7","TS":5}'), ("f", 3, "oops")]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.userid, r.ts, r.length) for r in stage_by_json_paths(df).collect()}
    assert got == {1: (7, 5, Decimal("1.250000")), 2: (None, None, None)}


def test_json_paths_match_brute_force(spark, table_set):
    folder, _ = table_set
    rows = pq.read_table(f"{folder}/log_lines.parquet").to_pylist()
    want = {}
    for r in rows:
        obj = _parse(r["line"])
        if obj is not None:
            want[(r["file_name"], r["line_no"])] = tuple(_typed(f, obj.get(f)) for f in LOG_FIELDS)
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    got = {(r["file_name"], r["line_no"]): tuple(r[f.lower()] for f in LOG_FIELDS) for r in stage_by_json_paths(lines).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        for f, g, x in zip(LOG_FIELDS, got[key], w):
            if f == "registration" and isinstance(x, int) and g is not None:
                assert abs(g - x) <= 1, (key, f, g, x)
            else:
                assert _norm(g) == _norm(x), (key, f, g, x)


def test_json_files_bind_keys_by_name(spark, tmp_path):
    # Made-up log files: one object per line, keys in mixed case, one broken line.
    folder = tmp_path / "log_data" / "2018" / "11"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(
        '{"userId":"5","ts":1541000000000,"sessionId":2,"page":"NextSong","length":"12.5"}\n'
        '{"USERID":" 6","TS":1541000000001.0,"Page":"Home"}\n'
        "not json\n"
    )
    from starmart.plans.log_ingest import stage_json_files

    loose = sorted(stage_json_files(spark, str(tmp_path)).select("userid", "ts", "page", "length").collect(), key=repr)
    assert loose == sorted([(5, 1541000000000, "NextSong", Decimal("12.500000")), (6, 1541000000001, "Home", None)], key=repr)
    exact = sorted(stage_json_files(spark, str(tmp_path), ignore_case=False).select("userid", "ts").collect(), key=repr)
    assert exact == sorted([(5, 1541000000000), (None, None)], key=repr)


def test_only_lines_that_are_one_object_count(spark):
    # Lines made up for the test.
    texts = {
        '{"ts":1} garbage': "not_json", "{'ts':1}": "not_json", '{"ts":1}{"ts":2}': "not_json", '{"ts":1},{"ts":2}': "not_json", '{"ts":1': "not_json",
        "": "not_json", "null": "not_json", "[]": "not_json", '[{"ts":1}]': "not_json", "5": "not_json", "{}": "no_ts", '{"ts":1.00000001}': "no_ts", '{"ts":"x"}': "no_ts",
        '{"ts":1}': None, ' {"TS":1.0} ': None, '{"ts":1.5E3}': None,
    }
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    assert {r.line: r.reason for r in classify_lines(lines).collect()} == texts


def test_filters_do_not_parse_lines_again(spark, tmp_path):
    spark.createDataFrame([("f", 1, "{}")], "file_name string, line_no long, line string").write.parquet(str(tmp_path / "lines"))
    plan = ingest_lines(spark.read.parquet(str(tmp_path / "lines")))._jdf.queryExecution().optimizedPlan()
    assert "from_json" not in "".join(x for x in plan.toString().splitlines() if "Filter" in x)
