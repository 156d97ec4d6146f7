"""The listening star schema: staging copies, four dimensions and the songplays fact.

Inputs are the raw activity log (one row per JSON event, wire field names) and
the song catalogue (one row per song file).  Design choices that hold at any
scale:

* A *play* is a log event with ``page = 'NextSong'``.  Log files are delivered
  more than once, so events equal in every field but the file name count once.
* Survivorship (latest play per user, most complete artist variant) is an
  aggregate over a struct, not a window, so hot keys are combined map-side.
* Surrogate ids are ``yyyymm * 10^12 + position in month``.  Positions come
  from range partitions of the play order plus per-partition offsets, so no
  task ever holds a whole month (or a whole busy minute), and reloading one
  month never changes another month's ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.time import calendar_parts, epoch_ms_to_timestamp, year_month
from starmart.operators.matching import DURATION, match_tiered
from starmart.operators.survivorship import desc, first_per_key, most_complete_per_key
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

# Fields of an activity-log event, in wire order.
LOG_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

PLAY_PAGE = "NextSong"
MONTH_ID_SCALE = 10**12


# ---------------------------------------------------------------- events


def is_play(page: Column | None = None) -> Column:
    return (F.col("page") if page is None else page) == PLAY_PAGE


def numeric_user_id(col: Column | None = None) -> Column:
    """``userId`` text as int; null when empty or not a whole number."""
    return (F.col("userId") if col is None else col).try_cast("int")


def event_key() -> list[Column]:
    """Two columns, 128 bits together, that tell events apart by every wire field, nulls included."""
    fields = [F.col(c) for c in LOG_FIELDS]
    nulls = F.array(*[c.isNull() for c in fields])
    return [F.xxhash64(F.lit(i), nulls, *fields).alias(f"_event{i}") for i in range(2)]


def distinct_events(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Log events with repeated deliveries removed (equality on every wire field).

    The deduplication aggregates map-side first, so even an event copied into
    a large share of all rows leaves each task as a single row before the
    shuffle.  With ``columns`` only those are kept: events are then told apart by
    their ``event_key``, so that neither memory nor shuffles hold the other fields.
    """
    if columns is None:
        return log.select(*LOG_FIELDS).dropDuplicates(LOG_FIELDS)
    return log.select(*event_key(), *columns).distinct().select(*columns)


def distinct_plays(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct play events; the page filter runs before the shuffle and reaches the scan."""
    return distinct_events(log.filter(is_play()), columns)


# ---------------------------------------------------------------- staging


def stage_events(log: DataFrame) -> DataFrame:
    """Typed staging copy of the log: lower-case names, safe casts, every row kept."""
    c = F.col
    return log.select(
        c("artist"), c("auth"), c("firstName").alias("firstname"), c("gender"),
        c("itemInSession").try_cast("int").alias("iteminsession"),
        c("lastName").alias("lastname"),
        c("length").try_cast(DURATION).alias("length"),
        c("level"), c("location"), c("method"), c("page"),
        c("registration").try_cast("bigint").alias("registration"),
        c("sessionId").try_cast("int").alias("sessionid"),
        c("song"),
        c("status").try_cast("smallint").alias("status"),
        c("ts").try_cast("bigint").alias("ts"),
        c("userAgent").alias("useragent"),
        numeric_user_id().alias("userid"),
        c("file_name"),
    )


def stage_songs(catalog: DataFrame) -> DataFrame:
    """Typed staging copy of the catalogue, one row per song file, exact decimals."""
    c = F.col
    return catalog.select(
        c("num_songs").try_cast("int").alias("num_songs"),
        c("artist_id"),
        c("artist_latitude").try_cast("decimal(9,6)").alias("artist_latitude"),
        c("artist_longitude").try_cast("decimal(9,6)").alias("artist_longitude"),
        c("artist_location"), c("artist_name"), c("song_id"), c("title"),
        c("duration").try_cast(DURATION).alias("duration"),
        c("year").try_cast("smallint").alias("year"),
    )


# ---------------------------------------------------------------- dimensions


def dim_song(catalog: DataFrame, trim: bool = True) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) of the catalogue; titles trimmed unless ``trim`` is off."""
    return catalog.select(
        "song_id",
        (F.trim("title") if trim else F.col("title")).alias("title"),
        "artist_id",
        F.col("year").try_cast("smallint").alias("year"),
        F.col("duration").try_cast(DURATION).alias("duration"),
    ).distinct()


def artist_attributes(catalog: DataFrame, trim_name: bool) -> DataFrame:
    name = F.trim("artist_name") if trim_name else F.col("artist_name")
    return catalog.select(
        "artist_id",
        name.alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


ARTIST_ATTRS = ["name", "location", "latitude", "longitude"]


def dim_artist(catalog: DataFrame) -> DataFrame:
    """One row per artist: the most complete variant (trimmed name), coordinates decimal(9,6)."""
    best = most_complete_per_key(artist_attributes(catalog, trim_name=True), "artist_id", ARTIST_ATTRS)
    return best.select(
        "artist_id", "name", "location",
        F.col("latitude").try_cast("decimal(9,6)").alias("latitude"),
        F.col("longitude").try_cast("decimal(9,6)").alias("longitude"),
    )


def dim_artist_variants(catalog: DataFrame) -> DataFrame:
    """Every distinct untrimmed artist variant, without survivorship."""
    return artist_attributes(catalog, trim_name=False).distinct()


USER_ATTRS = ["first_name", "last_name", "gender", "level"]


def _play_users(log: DataFrame) -> DataFrame:
    return log.filter(is_play()).select(
        numeric_user_id().alias("user_id"),
        "ts", "sessionId", "itemInSession",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    ).filter(F.col("user_id").isNotNull())


# The play that a user's row was taken from, in the order that decides which play is the latest.
LAST_SEEN = ["last_seen_ts", "last_session", "last_item"]


def latest_user_rows(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per user (and value of ``within``): the one last seen, by time, session and item; ties go to the smallest attributes.

    The rule does not depend on how the rows were collected, so rows of several loads
    can be put together and reduced again, in any order and any number of times.
    """
    return first_per_key(rows, ["user_id", *within], [desc(c) for c in LAST_SEEN], [*USER_ATTRS, *LAST_SEEN])


def user_plays(log: DataFrame) -> DataFrame:
    """Every play of a numeric user as a candidate row of the user table."""
    return _play_users(log).select(
        "user_id", *USER_ATTRS, F.col("ts").alias("last_seen_ts"), F.col("sessionId").alias("last_session"), F.col("itemInSession").alias("last_item")
    )


def latest_user_plays(log: DataFrame) -> DataFrame:
    """Per user, attributes of the latest play, with the ``LAST_SEEN`` columns that date it."""
    return latest_user_rows(user_plays(log))


def dim_user(log: DataFrame) -> DataFrame:
    """One row per numeric user id with name, gender and level of the latest play."""
    return latest_user_plays(log).drop(*LAST_SEEN)


def dim_user_variants(log: DataFrame) -> DataFrame:
    """Every distinct (user_id, names, gender, level) seen on plays."""
    return _play_users(log).select("user_id", *USER_ATTRS).distinct()


def dim_time(log: DataFrame, week: str = "iso") -> DataFrame:
    """One row per distinct play millisecond with its UTC calendar parts."""
    ts = log.filter(is_play()).select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts(F.col("start_time"), week=week)
    return ts.select("start_time", *[parts[k].alias(k) for k in ["hour", "day", "week", "month", "year", "weekday"]])


# ---------------------------------------------------------------- matching


def song_candidates(catalog: DataFrame) -> DataFrame:
    """dim_song rows paired with their artist's dim_artist name."""
    return dim_song(catalog).join(dim_artist(catalog).select("artist_id", "name"), "artist_id").select(
        "song_id", "artist_id", "title", "name", "duration"
    )


def match_plays_first(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``song_id``, ``artist_id`` by the untrimmed first-hit match on title, name and duration."""
    from starmart.operators.matching import match_first

    return match_first(plays, catalog, F.col("song"), F.col("artist"), F.col("length"))


def tiered_song_lookup(catalog: DataFrame) -> DataFrame:
    """The prepared two-tier lookup of the catalogue (one row per trimmed title and name)."""
    from starmart.operators.matching import tiered_lookup

    return tiered_lookup(song_candidates(catalog))


def match_plays_tiered(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``song_id``, ``artist_id``, ``match_tier`` to plays by the two-tier trimmed match."""
    return match_tiered(
        plays, song_candidates(catalog), F.trim("song"), F.trim("artist"), F.col("length")
    )


def match_plays_title_artist(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``song_id``, ``artist_id`` of every song with the play's untrimmed title and artist name; can add rows."""
    from starmart.operators.matching import match_title_artist

    songs = catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = catalog.select(
        "artist_id", F.col("artist_name").alias("name"),
        "artist_location", "artist_latitude", "artist_longitude",
    ).distinct()
    return match_title_artist(plays, songs, artists, F.col("song"), F.col("artist"))


# ---------------------------------------------------------------- surrogate ids


def _with_month_key(df: DataFrame) -> DataFrame:
    if "_yyyymm" not in df.columns:
        y, m = year_month(F.col("ts"))
        df = df.withColumn("_yyyymm", y.cast("int") * 100 + m.cast("int"))
    return df


def _play_order() -> list[Column]:
    first = ["ts", "sessionId", "itemInSession", "userId"]
    rest = [f for f in LOG_FIELDS if f not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_songplay_ids(plays: DataFrame) -> DataFrame:
    """Add ``songplay_id = yyyymm * 10^12 + position`` to distinct plays.

    ``yyyymm`` is the UTC month of ``ts`` unless the plays carry a ``_yyyymm``
    load period.  Position (from 1) orders a month's plays by ts, sessionId,
    itemInSession, userId and then every other wire field.

    The plays are range-partitioned on (month, full play order), so partition
    sizes follow sampled quantiles of the data: a busy minute, day or month is
    split across tasks like any other range.
    """
    keyed = _with_month_key(plays)
    order = [F.col("_yyyymm").asc(), *_play_order()]
    return _numbered_ranges(keyed.repartitionByRange(*order).sortWithinPartitions(*order))


def _numbered_ranges(ranges: DataFrame) -> DataFrame:
    """Add ``songplay_id`` to plays in range partitions that are sorted by ``_yyyymm`` and play order.

    The rows of a partition are numbered by ``monotonically_increasing_id``.  The numbered rows are
    checkpointed, so ids do not depend on the plan around them; a small table of
    per-(partition, month) counts (its size bounded by the partition count)
    turns those local numbers into positions within the month.
    """
    checkpoint_root(ranges.sparkSession)
    # Rows and offsets must see the same partitions, so the numbered rows are stored before either is read.
    seq = ranges.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _PARTITION_SHIFT)
    seq = seq.withColumn("_part", part).withColumn("_local", F.col("_mid") - F.shiftleft(part, _PARTITION_SHIFT))
    per_part = seq.groupBy("_part", "_yyyymm").agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_yyyymm").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_yyyymm", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        seq.join(F.broadcast(offsets), ["_part", "_yyyymm"])
        .withColumn(
            "songplay_id",
            F.col("_yyyymm").cast("bigint") * F.lit(MONTH_ID_SCALE)
            + F.col("_offset") + (F.col("_local") - F.col("_first")) + 1,
        )
        .drop("_mid", "_part", "_local", "_first", "_offset")
    )


def keyed_distinct_plays(log: DataFrame) -> DataFrame:
    """Distinct plays keyed by ``_yyyymm``, the UTC month of ``ts``.

    Copies are removed with a map-side partial aggregate before any shuffle, so a
    heavily repeated event cannot pile into one task.
    """
    return _with_month_key(log.filter(is_play()).select(*LOG_FIELDS)).dropDuplicates(["_yyyymm", *LOG_FIELDS])


# ---------------------------------------------------------------- fact

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent", "start_date", "year", "month",
]


# What a fact row is made of, and what its song is found by.
_FACT_FIELDS = ["ts", "sessionId", "itemInSession", "userId", "level", "location", "userAgent"]
_SONG_TEXTS = ["song", "artist", "length"]


def fact_songplays(
    log: DataFrame, catalog: DataFrame, matcher=None, load_period: Column | None = None, keep_open_texts: bool = False
) -> DataFrame:
    """One row per distinct play with matched ids and a month-stable surrogate id.

    ``matcher(plays, catalog)`` adds ``song_id`` and ``artist_id``; the default
    is the two-tier trimmed match (``match_plays_first`` is the untrimmed
    first-hit policy).  Both never add rows.

    ``load_period`` (an int ``yyyymm`` column) groups plays by the period they were
    loaded in instead of the UTC month of ``ts``; plays are then distinct within a
    period.  With ``keep_open_texts`` the plays without a song keep their song, artist
    and length.

    Songs are found first, so that their texts go no further.  The plays are then
    shuffled once, into ranges of month and play order: copies meet there, ids follow
    the order, and each range can be written to its month as it is.  One sort serves both
    the order and the copies, which lie next to each other in it.
    """
    period = [] if load_period is None else [load_period.cast("int").alias("_yyyymm")]
    plays = log.filter(is_play()).select(*event_key(), *period, *_FACT_FIELDS, *_SONG_TEXTS)
    matched = _with_month_key((matcher or match_plays_tiered)(plays, catalog))
    texts = [F.when(F.col("song_id").isNull(), F.col(c)).alias(c) for c in _SONG_TEXTS] if keep_open_texts else []
    order = ["_yyyymm", "ts", "sessionId", "itemInSession", "userId"]
    ranges = matched.select("_yyyymm", "_event0", "_event1", *_FACT_FIELDS, "song_id", "artist_id", *texts).repartitionByRange(*order)
    rest = ["level", "location", "userAgent", "_event0", "_event1"]
    event = F.struct("_event0", "_event1")
    before = F.lag(event).over(Window.partitionBy(*order).orderBy(*rest))
    ranked = ranges.withColumn("_copy", event.eqNullSafe(before)).filter(~F.col("_copy")).sortWithinPartitions(*order, *rest)
    return _numbered_ranges(ranked.drop("itemInSession", "_event0", "_event1", "_copy")).select(
        "songplay_id",
        F.col("ts").alias("start_time"),
        numeric_user_id().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        epoch_ms_to_timestamp(F.col("ts")).alias("start_date"),
        (F.col("_yyyymm") / 100).cast("smallint").alias("year"),
        (F.col("_yyyymm") % 100).cast("smallint").alias("month"),
        *(_SONG_TEXTS if keep_open_texts else []),
    )


def fact_without_ids(log: DataFrame, catalog: DataFrame, matcher=None) -> DataFrame:
    """The fact's rows without ``songplay_id`` (cheaper when ids are not needed)."""
    plays = distinct_plays(log, ["ts", "userId", "level", "song", "artist", "length", "sessionId", "location", "userAgent"])
    matched = (matcher or match_plays_tiered)(plays, catalog)
    y, m = year_month(F.col("ts"))
    return matched.select(
        F.col("ts").alias("start_time"),
        numeric_user_id().alias("user_id"),
        "level", "song_id", "artist_id",
        F.col("sessionId").try_cast("int").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        epoch_ms_to_timestamp(F.col("ts")).alias("start_date"),
        y.alias("year"),
        m.alias("month"),
    )


# ---------------------------------------------------------------- runners


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listen_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_catalog")


def run_stage_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging copy of the activity log."""
    return stage_events(_log(spark, root))


def run_stage_songs(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging copy of the song catalogue."""
    return stage_songs(_catalog(spark, root))


def run_dim_song(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension."""
    return dim_song(_catalog(spark, root))


def run_dim_artist(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, most complete variant per artist."""
    return dim_artist(_catalog(spark, root))


def run_dim_artist_variants(spark: SparkSession, root: str) -> DataFrame:
    """All artist variants (no survivorship)."""
    return dim_artist_variants(_catalog(spark, root))


def run_dim_user(spark: SparkSession, root: str) -> DataFrame:
    """User dimension from each user's latest play."""
    return dim_user(_log(spark, root))


def run_dim_user_variants(spark: SparkSession, root: str) -> DataFrame:
    """All user attribute combinations seen on plays."""
    return dim_user_variants(_log(spark, root))


def run_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension of play milliseconds."""
    return dim_time(_log(spark, root))


def run_songplay_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Month-stable surrogate ids of distinct plays."""
    ids = with_songplay_ids(keyed_distinct_plays(_log(spark, root)))
    return ids.select(
        "songplay_id",
        F.col("ts").alias("start_time"),
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
    )


def _play_keys(df: DataFrame, *extra: str) -> DataFrame:
    return df.select(
        F.col("sessionId").try_cast("int").alias("session_id"),
        F.col("itemInSession").try_cast("int").alias("item_in_session"),
        F.col("ts").alias("start_time"),
        *extra,
    )


def run_song_match_tiered(spark: SparkSession, root: str) -> DataFrame:
    """Two-tier trimmed match of distinct plays."""
    matched = match_plays_tiered(distinct_plays(_log(spark, root)), _catalog(spark, root))
    return _play_keys(matched, "song_id", "artist_id", "match_tier")


def run_song_match_first(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed exact match of distinct plays, first hit only."""
    from starmart.operators.matching import match_first

    matched = match_first(
        distinct_plays(_log(spark, root)), _catalog(spark, root),
        F.col("song"), F.col("artist"), F.col("length"),
    )
    return _play_keys(matched, "song_id", "artist_id")


def run_song_match_exact(spark: SparkSession, root: str) -> DataFrame:
    """Plain left join of every play row to the raw catalogue."""
    from starmart.operators.matching import match_exact

    plays = _log(spark, root).filter(is_play())
    matched = match_exact(plays, _catalog(spark, root), F.col("song"), F.col("artist"), F.col("length"))
    return _play_keys(matched, "song_id", "artist_id")


def run_song_match_title_artist(spark: SparkSession, root: str) -> DataFrame:
    """Title-and-name join of every play row through distinct songs and artist variants."""
    matched = match_plays_title_artist(_log(spark, root).filter(is_play()), _catalog(spark, root))
    return _play_keys(matched, "song_id", "artist_id")


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables (views named as the tables) stating
# what the functions above return; the tests compare both.

_WIRE = (
    "artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, "
    "page, registration, sessionId, song, status, ts, userAgent, userId"
)

DISTINCT_PLAYS_SQL = f"SELECT DISTINCT {_WIRE} FROM listen_log WHERE page = 'NextSong'"

DISTINCT_EVENTS_SQL = f"SELECT DISTINCT {_WIRE} FROM listen_log"

STAGE_EVENTS_SQL = """
SELECT artist, auth, firstName AS firstname, gender, TRY_CAST(itemInSession AS INTEGER) AS iteminsession,
       lastName AS lastname, TRY_CAST(length AS DECIMAL(10,6)) AS length, level, location, method, page,
       TRY_CAST(registration AS BIGINT) AS registration, TRY_CAST(sessionId AS INTEGER) AS sessionid, song,
       TRY_CAST(status AS SMALLINT) AS status, ts, userAgent AS useragent,
       TRY_CAST(userId AS INTEGER) AS userid, file_name
FROM listen_log
"""

STAGE_SONGS_SQL = """
SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       CAST(artist_latitude AS DECIMAL(9,6)) AS artist_latitude, CAST(artist_longitude AS DECIMAL(9,6)) AS artist_longitude,
       artist_location, artist_name, song_id, title, CAST(duration AS DECIMAL(10,6)) AS duration,
       CAST(year AS SMALLINT) AS year
FROM song_catalog
"""

DIM_SONG_SQL = """
SELECT DISTINCT song_id, trim(title) AS title, artist_id, CAST(year AS SMALLINT) AS year,
       CAST(duration AS DECIMAL(10,6)) AS duration
FROM song_catalog
"""

ARTIST_VARIANTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog
"""

DIM_ARTIST_SQL = """
SELECT artist_id, name, location, CAST(latitude AS DECIMAL(9,6)) AS latitude, CAST(longitude AS DECIMAL(9,6)) AS longitude
FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY score DESC, name ASC NULLS LAST,
         location ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM (
    SELECT DISTINCT artist_id, trim(artist_name) AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude,
           (artist_name IS NOT NULL)::INT + (artist_location IS NOT NULL)::INT
           + (artist_latitude IS NOT NULL)::INT + (artist_longitude IS NOT NULL)::INT AS score
    FROM song_catalog))
WHERE rn = 1
"""

DIM_USER_SQL = """
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM (
  SELECT TRY_CAST(userId AS INTEGER) AS user_id, *,
         row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                            ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rn
  FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
WHERE rn = 1
"""

DIM_USER_VARIANTS_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

DIM_TIME_SQL = """
SELECT ts AS start_time, hour(t)::SMALLINT AS hour, day(t)::SMALLINT AS day, weekofyear(t)::SMALLINT AS week,
       month(t)::SMALLINT AS month, year(t)::SMALLINT AS year, dayofweek(t)::SMALLINT AS weekday
FROM (SELECT DISTINCT ts, epoch_ms(ts) AS t FROM listen_log WHERE page = 'NextSong')
"""

TIERED_MATCH_SQL = f"""
WITH plays AS ({DISTINCT_PLAYS_SQL}),
songs AS ({DIM_SONG_SQL}),
artists AS ({DIM_ARTIST_SQL}),
cand AS (SELECT s.song_id, s.artist_id, s.title, a.name, s.duration FROM songs s JOIN artists a USING (artist_id)),
tier1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, name, duration ORDER BY song_id, artist_id) AS rn FROM cand) WHERE rn = 1),
tier2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title, name ORDER BY song_id, artist_id) AS rn FROM cand) WHERE rn = 1)
SELECT p.*,
       coalesce(t1.song_id, t2.song_id) AS song_id,
       coalesce(t1.artist_id, t2.artist_id) AS artist_id,
       CASE WHEN t1.song_id IS NOT NULL THEN 1 WHEN t2.song_id IS NOT NULL THEN 2 END AS match_tier
FROM plays p
LEFT JOIN tier1 t1 ON trim(p.song) = t1.title AND trim(p.artist) = t1.name
                   AND CAST(p.length AS DECIMAL(10,6)) = t1.duration
LEFT JOIN tier2 t2 ON trim(p.song) = t2.title AND trim(p.artist) = t2.name
"""

SONG_MATCH_TIERED_SQL = f"""
SELECT CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session,
       ts AS start_time, song_id, artist_id, match_tier
FROM ({TIERED_MATCH_SQL})
"""

FACT_ROWS_SQL = f"""
SELECT ts AS start_time, TRY_CAST(userId AS INTEGER) AS user_id, level, song_id, artist_id,
       CAST(sessionId AS INTEGER) AS session_id, location, userAgent AS user_agent,
       epoch_ms(ts) AS start_date, year(epoch_ms(ts))::SMALLINT AS year, month(epoch_ms(ts))::SMALLINT AS month
FROM ({TIERED_MATCH_SQL})
"""

SONG_MATCH_FIRST_SQL = f"""
WITH plays AS ({DISTINCT_PLAYS_SQL}),
hit AS (SELECT * FROM (SELECT title, artist_name, CAST(duration AS DECIMAL(10,6)) AS d, song_id, artist_id,
        row_number() OVER (PARTITION BY title, artist_name, CAST(duration AS DECIMAL(10,6)) ORDER BY song_id, artist_id) AS rn
        FROM song_catalog) WHERE rn = 1)
SELECT CAST(p.sessionId AS INTEGER) AS session_id, CAST(p.itemInSession AS INTEGER) AS item_in_session,
       p.ts AS start_time, h.song_id, h.artist_id
FROM plays p LEFT JOIN hit h
  ON p.song = h.title AND p.artist = h.artist_name AND CAST(p.length AS DECIMAL(10,6)) = h.d
"""

SONG_MATCH_EXACT_SQL = """
SELECT CAST(p.sessionId AS INTEGER) AS session_id, CAST(p.itemInSession AS INTEGER) AS item_in_session,
       p.ts AS start_time, c.song_id, c.artist_id
FROM listen_log p LEFT JOIN song_catalog c
  ON p.song = c.title AND p.artist = c.artist_name AND CAST(p.length AS DECIMAL(10,6)) = CAST(c.duration AS DECIMAL(10,6))
WHERE p.page = 'NextSong'
"""

SONG_MATCH_TITLE_ARTIST_SQL = """
WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog),
pairs AS (SELECT s.song_id, s.title, s.artist_id, a.artist_name FROM songs s JOIN artists a USING (artist_id))
SELECT CAST(p.sessionId AS INTEGER) AS session_id, CAST(p.itemInSession AS INTEGER) AS item_in_session,
       p.ts AS start_time, x.song_id, x.artist_id
FROM listen_log p LEFT JOIN pairs x ON p.song = x.title AND p.artist = x.artist_name
WHERE p.page = 'NextSong'
"""

SONGPLAY_SURROGATE_IDS_SQL = f"""
SELECT (year(epoch_ms(ts)) * 100 + month(epoch_ms(ts)))::BIGINT * 1000000000000
       + row_number() OVER (PARTITION BY year(epoch_ms(ts)), month(epoch_ms(ts))
           ORDER BY ts, sessionId, itemInSession, userId, artist NULLS FIRST, auth NULLS FIRST,
                    firstName NULLS FIRST, gender NULLS FIRST, lastName NULLS FIRST, length NULLS FIRST,
                    level NULLS FIRST, location NULLS FIRST, method NULLS FIRST, page NULLS FIRST,
                    registration NULLS FIRST, song NULLS FIRST, status NULLS FIRST, userAgent NULLS FIRST) AS songplay_id,
       ts AS start_time, CAST(sessionId AS INTEGER) AS session_id, CAST(itemInSession AS INTEGER) AS item_in_session
FROM ({DISTINCT_PLAYS_SQL})
"""
