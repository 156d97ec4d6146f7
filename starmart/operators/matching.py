"""Look up catalogue ids for log events by text and duration keys.

Four matching policies are offered.  The two that must never add rows
(``match_first`` and ``match_tiered``) first reduce the catalogue side to one
row per match key with an aggregate, then left-join, so the result has exactly
one row per event.  The catalogue side is small next to the log; the planner
broadcasts it when its measured size is under the broadcast threshold and
otherwise shuffles both sides on the match key (with adaptive skew splitting
of hot keys on the log side).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DURATION = "decimal(10,6)"


def as_duration(c: Column) -> Column:
    """Seconds as ``decimal(10,6)``, the exact type used for duration keys."""
    return c.try_cast(DURATION)


def _left_lookup(
    events: DataFrame, event_keys: Sequence[Column], lookup: DataFrame, lookup_keys: Sequence[str]
) -> DataFrame:
    cond = None
    for ek, lk in zip(event_keys, lookup_keys):
        term = ek == lookup[lk]
        cond = term if cond is None else cond & term
    return events.join(lookup, cond, "left")


def match_first(
    events: DataFrame, catalogue: DataFrame, title: Column, artist: Column, seconds: Column
) -> DataFrame:
    """Add ``song_id``, ``artist_id`` from the catalogue row equal on title, artist name and duration.

    When several catalogue rows match, the lowest ``song_id`` (then
    ``artist_id``) wins; unmatched events get nulls.  Never adds rows.
    """
    lookup = (
        catalogue.select(
            F.col("title").alias("_k_title"),
            F.col("artist_name").alias("_k_artist"),
            as_duration(F.col("duration")).alias("_k_dur"),
            F.struct("song_id", "artist_id").alias("_hit"),
        )
        .groupBy("_k_title", "_k_artist", "_k_dur")
        .agg(F.min("_hit").alias("_hit"))
    )
    out = _left_lookup(events, [title, artist, as_duration(seconds)], lookup, ["_k_title", "_k_artist", "_k_dur"])
    return out.withColumn("song_id", F.col("_hit.song_id")).withColumn(
        "artist_id", F.col("_hit.artist_id")
    ).drop("_k_title", "_k_artist", "_k_dur", "_hit")


def match_exact(
    events: DataFrame, catalogue: DataFrame, title: Column, artist: Column, seconds: Column
) -> DataFrame:
    """Left join to every catalogue row equal on title, artist name and duration.

    Repeated catalogue entries multiply the event, as a plain SQL left join does.
    """
    lookup = catalogue.select(
        F.col("title").alias("_k_title"),
        F.col("artist_name").alias("_k_artist"),
        as_duration(F.col("duration")).alias("_k_dur"),
        F.col("song_id"),
        F.col("artist_id"),
    )
    out = _left_lookup(events, [title, artist, as_duration(seconds)], lookup, ["_k_title", "_k_artist", "_k_dur"])
    return out.drop("_k_title", "_k_artist", "_k_dur")


def match_title_artist(
    events: DataFrame, songs: DataFrame, artists: DataFrame, title: Column, artist: Column
) -> DataFrame:
    """Left join to (song, artist variant) pairs on title and artist name; duration is ignored.

    ``songs`` holds ``song_id, title, artist_id``; ``artists`` holds
    ``artist_id, name``.  Every matching pair yields a row.
    """
    pairs = songs.select("song_id", F.col("title").alias("_k_title"), "artist_id").join(
        artists.select("artist_id", F.col("name").alias("_k_artist")), "artist_id"
    )
    out = _left_lookup(events, [title, artist], pairs, ["_k_title", "_k_artist"])
    return out.drop("_k_title", "_k_artist")


def tiered_lookup(candidates: DataFrame) -> DataFrame:
    """One row per (title, name) holding the tier-2 winner and a duration → tier-1 winner map.

    ``candidates`` has ``song_id, artist_id, title, name, duration`` (decimal).
    Packing tier 1 into a map keyed by duration lets one join on (title, name)
    answer both tiers, so the log is shuffled at most once.
    """
    pick = F.struct("song_id", "artist_id")
    per_duration = candidates.groupBy("title", "name", "duration").agg(F.min(pick).alias("_hit"))
    return per_duration.groupBy(F.col("title").alias("_k_title"), F.col("name").alias("_k_artist")).agg(
        F.min("_hit").alias("_tier2"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("duration").isNotNull(), F.struct(F.col("duration"), F.col("_hit"))))
        ).alias("_tier1"),
    )


def match_tiered(
    events: DataFrame, candidates: DataFrame, title: Column, artist: Column, seconds: Column
) -> DataFrame:
    """Two-tier match; adds ``song_id``, ``artist_id`` and ``match_tier`` (1, 2 or null).

    Tier 1 needs title, artist name and duration to agree; tier 2, for events
    without a tier-1 match, title and artist name only.  Within a tier the
    lowest ``song_id`` (then ``artist_id``) wins.  Keys are compared as given:
    callers pass trimmed columns when trimming is wanted.  Never adds rows.
    """
    return match_with_lookup(events, tiered_lookup(candidates), title, artist, seconds)


def match_with_lookup(
    events: DataFrame, lookup: DataFrame, title: Column, artist: Column, seconds: Column
) -> DataFrame:
    """The two-tier match against a prepared ``tiered_lookup`` (reusable across batches)."""
    joined = _left_lookup(events, [title, artist], lookup, ["_k_title", "_k_artist"])
    t1 = F.try_element_at(F.col("_tier1"), as_duration(seconds))
    hit = F.coalesce(t1, F.col("_tier2"))
    tier = F.when(t1.isNotNull(), F.lit(1)).when(F.col("_tier2").isNotNull(), F.lit(2))
    return (
        joined.withColumn("song_id", hit["song_id"])
        .withColumn("artist_id", hit["artist_id"])
        .withColumn("match_tier", tier.cast("int"))
        .drop("_k_title", "_k_artist", "_tier1", "_tier2")
    )
