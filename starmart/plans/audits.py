"""Reconciliation, profiling and audit reports over the raw inputs and the star.

These answer "did the load take everything, and what is dirty in the
sources?": table sizes, staged-versus-loaded totals, catalogue coverage of the
log, padded text, repeated ids and events, late deliveries and field rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import file_date, year_month
from starmart.operators.profiling import (
    counts_table,
    distinct_count,
    duplicate_keys,
    metric_row,
    padded_values,
    row_count,
    rule_counts,
)
from starmart.operators.survivorship import rank_variants
from starmart.plans.star import (
    DIM_ARTIST_SQL,
    DIM_SONG_SQL,
    DIM_TIME_SQL,
    DIM_USER_SQL,
    FACT_ROWS_SQL,
    TIERED_MATCH_SQL,
    artist_attributes,
    distinct_plays,
    event_key,
    match_plays_tiered,
    dim_artist,
    dim_song,
    dim_time,
    dim_user,
    fact_without_ids,
    is_play,
    numeric_user_id,
)
from starmart.plans.jobs import load_period
from starmart.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")


def table_counts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(count, table) for the five star tables plus plays matched to a song.

    The fact is aggregated once for both of its counts.
    """
    fact = fact_without_ids(log, catalog).agg(
        F.count(F.lit(1)).alias("songplays"), F.count("song_id").alias("plays_with_song")
    )
    fact_rows = fact.select(
        F.explode(F.array(
            F.struct(F.col("songplays").alias("count"), F.lit("songplays").alias("table")),
            F.struct(F.col("plays_with_song").alias("count"), F.lit("plays_with_song").alias("table")),
        )).alias("_c")
    ).select("_c.count", "_c.table")
    dims = counts_table(
        [
            ("users", dim_user(log)),
            ("songs", dim_song(catalog)),
            ("artists", dim_artist(catalog)),
            ("time", dim_time(log)),
        ],
        count_col="count",
        name_col="table",
    ).select("count", "table")
    return fact_rows.unionByName(dims)


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the star tables and of plays matched to a song."""
    return table_counts(*_inputs(spark, root))


def run_source_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row reconciling staged sources against the dimensions."""
    log, catalog = _inputs(spark, root)
    plays = log.filter(is_play())
    return metric_row(
        [
            ("play_times", distinct_count(plays, "ts"), "bigint"),
            ("play_users", distinct_count(plays.select(numeric_user_id().alias("u")), "u"), "bigint"),
            ("song_artist_pairs", distinct_count(catalog, "song_id", "artist_id"), "bigint"),
            ("song_ids", distinct_count(catalog.filter(F.col("song_id").isNotNull()), "song_id"), "bigint"),
            ("artist_ids", distinct_count(catalog.filter(F.col("artist_id").isNotNull()), "artist_id"), "bigint"),
            ("staged_duration", catalog.agg(F.sum(F.col("duration").try_cast("decimal(10,6)"))), "decimal(38,6)"),
            ("dim_duration", dim_song(catalog).agg(F.sum("duration")), "decimal(38,6)"),
        ]
    )


def run_warehouse_totals(spark: SparkSession, root: str) -> DataFrame:
    """One-row size report of the dimensions, staging tables and matched facts."""
    log, catalog = _inputs(spark, root)
    fact = fact_without_ids(log, catalog)
    return metric_row(
        [
            ("artists", row_count(dim_artist(catalog)), "bigint"),
            ("songs", row_count(dim_song(catalog)), "bigint"),
            ("users", row_count(dim_user(log)), "bigint"),
            ("times", row_count(dim_time(log)), "bigint"),
            ("stage_events", row_count(log), "bigint"),
            ("stage_songs", row_count(catalog), "bigint"),
            ("facts_with_song", row_count(fact.filter(F.col("song_id").isNotNull())), "bigint"),
        ]
    )


def run_match_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Events with titles or artists unknown to the catalogue, and facts missing an id."""
    log, catalog = _inputs(spark, root)
    titles = dim_song(catalog).select(F.col("title").alias("_t")).distinct()
    names = dim_artist(catalog).select(F.col("name").alias("_n")).distinct()
    # Events are counted by text first, so neither a hot song nor the events without one meet in a task.
    texts = log.groupBy(F.trim("song").alias("_s")).agg(F.count(F.lit(1)).alias("_events"))
    artists = log.groupBy(F.trim("artist").alias("_a")).agg(F.count(F.lit(1)).alias("_events"))
    events = F.coalesce(F.sum("_events"), F.lit(0))
    unknown_title = texts.join(titles, F.col("_s") == F.col("_t"), "left_anti").agg(events)
    unknown_artist = artists.join(names, F.col("_a") == F.col("_n"), "left_anti").agg(events)
    fact = fact_without_ids(log, catalog)
    return metric_row(
        [
            ("unknown_title", unknown_title, "bigint"),
            ("unknown_artist", unknown_artist, "bigint"),
            ("facts_missing_id", row_count(fact.filter(F.col("song_id").isNull() | F.col("artist_id").isNull())), "bigint"),
        ]
    )


def run_unmatched_plays(spark: SparkSession, root: str) -> DataFrame:
    """Play rows whose untrimmed title is not a catalogue title."""
    log, catalog = _inputs(spark, root)
    titles = catalog.select(F.col("title").alias("_t")).distinct()
    return (
        log.filter(is_play())
        .join(titles, F.col("song") == F.col("_t"), "left_anti")
        .select("ts", "userId", "sessionId", "itemInSession", "song", "artist", "length")
    )


def run_whitespace_audit(spark: SparkSession, root: str) -> DataFrame:
    """Padded values in catalogue titles and names and in logged songs and artists."""
    log, catalog = _inputs(spark, root)
    parts = [
        padded_values(catalog, "title", "song_catalog.title"),
        padded_values(catalog, "artist_name", "song_catalog.artist_name"),
        padded_values(log, "song", "listen_log.song"),
        padded_values(log, "artist", "listen_log.artist"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_duplicate_song_ids(spark: SparkSession, root: str) -> DataFrame:
    """Song ids found in more than one catalogue file."""
    catalog = read_table(spark, root, "song_catalog")
    return duplicate_keys(catalog, ["song_id"], [F.count_distinct("duration").alias("durations")]).select(
        "song_id", F.col("rows").alias("files"), "durations"
    )


def run_artist_variant_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every untrimmed artist variant with completeness score and rank within the artist."""
    catalog = read_table(spark, root, "song_catalog")
    ranked = rank_variants(artist_attributes(catalog, trim_name=False), "artist_id", ["name", "location", "latitude", "longitude"])
    return ranked.select(
        "artist_id", "name", "location", "latitude", "longitude",
        F.col("score").cast("int"), F.col("position").cast("int"),
    )


def run_log_duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    """Events delivered more than once, with copies, files and first/last file.

    Rows are first counted per (event, file) with a map-side partial
    aggregate, so copies collapse inside each task before any shuffle even
    when one event makes up a large share of the log; the second aggregate
    sees one row per file of an event and needs no distinct-count expansion.
    """
    log = read_table(spark, root, "listen_log")
    event = ["ts", "userId", "sessionId", "itemInSession", "page"]
    keyed = log.withColumns({f"_event{i}": key for i, key in enumerate(event_key())})
    per_file = keyed.groupBy("_event0", "_event1", *event, "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy("_event0", "_event1", *event)
        .agg(
            F.sum("_n").alias("copies"),
            F.count(F.lit(1)).alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter(F.col("copies") > 1)
        .select("ts", "userId", "sessionId", "itemInSession", "page", "copies", "files", "first_file", "last_file")
    )


def run_late_log_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows sitting in a file dated after their event day, and whether the month differs."""
    log = read_table(spark, root, "listen_log")
    fd = file_date(F.col("file_name"))
    ed = F.to_date(F.timestamp_millis(F.col("ts")))
    return (
        log.select("file_name", "ts", "userId", "sessionId", "itemInSession", fd.alias("_fd"), ed.alias("_ed"))
        .filter(F.col("_fd") > F.col("_ed"))
        .select(
            "file_name", "ts", "userId", "sessionId", "itemInSession",
            F.datediff("_fd", "_ed").cast("int").alias("days_late"),
            (F.date_format("_fd", "yyyyMM") != F.date_format("_ed", "yyyyMM")).alias("other_month"),
        )
    )


def run_plays_by_load_period(spark: SparkSession, root: str) -> DataFrame:
    """Distinct plays per load folder and event month: how many plays each monthly load
    carries for other months (late deliveries)."""
    log = read_table(spark, root, "listen_log")
    period = load_period(F.col("file_name"))
    y, m = year_month(F.col("ts"))
    plays = distinct_plays(log.withColumn("_p", period), ["_p", "ts"])
    return plays.groupBy(
        (F.col("_p") / 100).cast("smallint").alias("load_year"), (F.col("_p") % 100).cast("smallint").alias("load_month"),
        y.alias("event_year"), m.alias("event_month"),
    ).agg(F.count(F.lit(1)).alias("plays"))


def run_match_tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per event month, distinct plays matched in tier 1, in tier 2 and not at all, and the matched share."""
    log, catalog = _inputs(spark, root)
    matched = match_plays_tiered(distinct_plays(log, ["ts", "song", "artist", "length"]), catalog)
    y, m = year_month(F.col("ts"))
    return matched.groupBy(y.alias("year"), m.alias("month")).agg(
        F.count_if(F.col("match_tier") == 1).alias("tier1"),
        F.count_if(F.col("match_tier") == 2).alias("tier2"),
        F.count_if(F.col("match_tier").isNull()).alias("unmatched"),
        (F.count_if(F.col("match_tier").isNotNull()) / F.count(F.lit(1))).cast("double").alias("matched_share"),
    )


def log_rules(log: DataFrame) -> DataFrame:
    """Violations of the activity log's field rules, one row per rule."""
    c = F.col
    play = c("page") == "NextSong"
    rules = [
        ("level_value", ~c("level").isin("free", "paid")),
        ("user_id_format", (c("userId") != "") & ~c("userId").rlike("^[0-9]+$")),
        ("logged_out_with_user", (c("auth") == "Logged Out") & (c("userId") != "")),
        ("play_without_song", play & (c("song").isNull() | c("artist").isNull() | c("length").isNull())),
        ("song_on_non_play", ~play & c("song").isNotNull()),
        ("negative_length", c("length") <= 0),
        ("item_negative", c("itemInSession") < 0),
        ("ts_after_file_date", F.to_date(F.timestamp_millis(c("ts"))) > file_date(c("file_name"))),
    ]
    return rule_counts(log, rules)


def run_log_domain_checks(spark: SparkSession, root: str) -> DataFrame:
    """Counts of activity-log rows breaking each field rule."""
    return log_rules(read_table(spark, root, "listen_log"))


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables stating what the reports above return.

_DIM_ARTIST, _DIM_SONG, _DIM_TIME, _DIM_USER, _FACT = DIM_ARTIST_SQL, DIM_SONG_SQL, DIM_TIME_SQL, DIM_USER_SQL, FACT_ROWS_SQL

TABLE_COUNTS_SQL = f"""
SELECT count(*) AS count, 'songplays' AS "table" FROM ({_FACT})
UNION ALL SELECT count(*), 'users' FROM ({_DIM_USER})
UNION ALL SELECT count(*), 'songs' FROM ({_DIM_SONG})
UNION ALL SELECT count(*), 'artists' FROM ({_DIM_ARTIST})
UNION ALL SELECT count(*), 'time' FROM ({_DIM_TIME})
UNION ALL SELECT count(*), 'plays_with_song' FROM ({_FACT}) WHERE song_id IS NOT NULL
"""

SOURCE_TOTALS_SQL = f"""
SELECT (SELECT count(DISTINCT ts) FROM listen_log WHERE page = 'NextSong') AS play_times,
       (SELECT count(*) FROM (SELECT DISTINCT TRY_CAST(userId AS INTEGER) FROM listen_log WHERE page = 'NextSong')) AS play_users,
       (SELECT count(*) FROM (SELECT DISTINCT song_id, artist_id FROM song_catalog)) AS song_artist_pairs,
       (SELECT count(DISTINCT song_id) FROM song_catalog) AS song_ids,
       (SELECT count(DISTINCT artist_id) FROM song_catalog) AS artist_ids,
       (SELECT sum(CAST(duration AS DECIMAL(10,6)))::DECIMAL(38,6) FROM song_catalog) AS staged_duration,
       (SELECT sum(duration)::DECIMAL(38,6) FROM ({_DIM_SONG})) AS dim_duration
"""

WAREHOUSE_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({_DIM_ARTIST})) AS artists, (SELECT count(*) FROM ({_DIM_SONG})) AS songs,
       (SELECT count(*) FROM ({_DIM_USER})) AS users, (SELECT count(*) FROM ({_DIM_TIME})) AS times,
       (SELECT count(*) FROM listen_log) AS stage_events, (SELECT count(*) FROM song_catalog) AS stage_songs,
       (SELECT count(*) FROM ({_FACT}) WHERE song_id IS NOT NULL) AS facts_with_song
"""

MATCH_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM listen_log l WHERE NOT EXISTS
          (SELECT 1 FROM ({_DIM_SONG}) s WHERE s.title = trim(l.song))) AS unknown_title,
       (SELECT count(*) FROM listen_log l WHERE NOT EXISTS
          (SELECT 1 FROM ({_DIM_ARTIST}) a WHERE a.name = trim(l.artist))) AS unknown_artist,
       (SELECT count(*) FROM ({_FACT}) WHERE song_id IS NULL OR artist_id IS NULL) AS facts_missing_id
"""

UNMATCHED_PLAYS_SQL = """
SELECT ts, userId, sessionId, itemInSession, song, artist, length FROM listen_log l
WHERE page = 'NextSong' AND NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.title = l.song)
"""

WHITESPACE_AUDIT_SQL = """
WITH v AS (
  SELECT 'song_catalog.title' AS source, title AS value FROM song_catalog
  UNION ALL SELECT 'song_catalog.artist_name', artist_name FROM song_catalog
  UNION ALL SELECT 'listen_log.song', song FROM listen_log
  UNION ALL SELECT 'listen_log.artist', artist FROM listen_log)
SELECT source, value, length(value)::INT AS length, length(trim(value))::INT AS trimmed_length,
       trim(value) AS trimmed, count(*) AS rows
FROM v WHERE value IS NOT NULL AND length(value) <> length(trim(value)) GROUP BY source, value
"""

DUPLICATE_SONG_IDS_SQL = """
SELECT song_id, count(*) AS files, count(DISTINCT duration) AS durations
FROM song_catalog WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
"""

ARTIST_VARIANT_RANKING_SQL = """
SELECT artist_id, name, location, latitude, longitude, score::INT AS score,
       row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, name ASC NULLS LAST, location ASC NULLS LAST,
                          latitude ASC NULLS LAST, longitude ASC NULLS LAST)::INT AS position
FROM (SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
             artist_longitude AS longitude,
             (artist_name IS NOT NULL)::INT + (artist_location IS NOT NULL)::INT
             + (artist_latitude IS NOT NULL)::INT + (artist_longitude IS NOT NULL)::INT AS score
      FROM song_catalog)
"""

LOG_DUPLICATE_EVENTS_SQL = """
SELECT ts, userId, sessionId, itemInSession, page, count(*) AS copies, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM listen_log
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING count(*) > 1
"""

LATE_LOG_ROWS_SQL = """
SELECT file_name, ts, userId, sessionId, itemInSession, (fd - ed)::INT AS days_late,
       strftime(fd, '%Y%m') <> strftime(ed, '%Y%m') AS other_month
FROM (SELECT *, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd,
             CAST(epoch_ms(ts) AS DATE) AS ed FROM listen_log)
WHERE fd > ed
"""

LOG_DOMAIN_CHECKS_SQL = """
WITH l AS (SELECT *, CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd FROM listen_log)
SELECT 'level_value' AS rule, count(*) FILTER (WHERE level NOT IN ('free', 'paid')) AS violations FROM l
UNION ALL SELECT 'user_id_format', count(*) FILTER (WHERE userId <> '' AND NOT regexp_matches(userId, '^[0-9]+$')) FROM l
UNION ALL SELECT 'logged_out_with_user', count(*) FILTER (WHERE auth = 'Logged Out' AND userId <> '') FROM l
UNION ALL SELECT 'play_without_song', count(*) FILTER (WHERE page = 'NextSong' AND (song IS NULL OR artist IS NULL OR length IS NULL)) FROM l
UNION ALL SELECT 'song_on_non_play', count(*) FILTER (WHERE page <> 'NextSong' AND song IS NOT NULL) FROM l
UNION ALL SELECT 'negative_length', count(*) FILTER (WHERE length <= 0) FROM l
UNION ALL SELECT 'item_negative', count(*) FILTER (WHERE itemInSession < 0) FROM l
UNION ALL SELECT 'ts_after_file_date', count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) > fd) FROM l
"""

PLAYS_BY_LOAD_PERIOD_SQL = """
SELECT CAST(regexp_extract(file_name, '^log_data/(\\d{4})/(\\d{2})/', 1) AS SMALLINT) AS load_year,
       CAST(regexp_extract(file_name, '^log_data/(\\d{4})/(\\d{2})/', 2) AS SMALLINT) AS load_month,
       year(epoch_ms(ts))::SMALLINT AS event_year, month(epoch_ms(ts))::SMALLINT AS event_month, count(*) AS plays
FROM (SELECT DISTINCT regexp_extract(file_name, '^log_data/(\\d{4}/\\d{2})/', 0) AS file_name,
             artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
             registration, sessionId, song, status, ts, userAgent, userId
      FROM listen_log WHERE page = 'NextSong')
GROUP BY 1, 2, 3, 4
"""

MATCH_TIER_MIX_SQL = f"""
SELECT year(epoch_ms(ts))::SMALLINT AS year, month(epoch_ms(ts))::SMALLINT AS month,
       count(*) FILTER (WHERE match_tier = 1) AS tier1, count(*) FILTER (WHERE match_tier = 2) AS tier2,
       count(*) FILTER (WHERE match_tier IS NULL) AS unmatched,
       (count(*) FILTER (WHERE match_tier IS NOT NULL) / count(*))::DOUBLE AS matched_share
FROM ({TIERED_MATCH_SQL}) GROUP BY 1, 2
"""
