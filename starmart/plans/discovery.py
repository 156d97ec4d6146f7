"""Finding songs: by what was played together, by similar spelling, and by parts of names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.baskets import shared_baskets, top_partners
from starmart.operators.similarity import most_similar, words_of
from starmart.plans.models import numbered
from starmart.plans.star import distinct_plays, is_play, match_plays_tiered
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table


def also_played(plays: DataFrame, n: int = 10) -> DataFrame:
    """For every song the ``n`` songs that share the most sessions with it.

    ``plays`` hold ``session_id`` and ``song_id``; how often a session plays a song does
    not matter.  ``share`` is the part of the song's sessions that the partner is in.
    """
    checkpoint_root(plays.sparkSession)
    held = plays.select("session_id", "song_id").dropna().distinct().checkpoint()
    # Pairs are many, so they hold numbers, in the order of the ids.
    songs = numbered(held.groupBy("song_id").agg(F.count(F.lit(1)).alias("all")), [F.col("song_id")], "item")
    top = top_partners(shared_baskets(held.join(songs, "song_id"), "session_id", "item"), n)
    partners = songs.select(F.col("item").alias("partner"), F.col("song_id").alias("partner_id"))
    return top.join(songs, "item").join(partners, "partner").select(
        "song_id", "rank", "partner_id", F.col("baskets").alias("sessions"), (F.col("baskets") / F.col("all")).alias("share")
    )


def run_also_played_songs(spark: SparkSession, root: str) -> DataFrame:
    """For every song, the ten songs most often played in the same listening sessions."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    songs = log.filter(is_play()).select("sessionId", "song", "artist", "length").distinct()
    matched = match_plays_tiered(songs, catalog).filter(F.col("song_id").isNotNull())
    return also_played(matched.select(F.col("sessionId").try_cast("int").alias("session_id"), "song_id"))


def spelling_candidates(wanted: DataFrame, catalog: DataFrame, threshold: float = 0.5) -> DataFrame:
    """For each (song, artist) of ``wanted`` the catalogue song that shares most of its words.

    Adds ``song_id`` and ``similarity``, both null if no song reaches ``threshold``; ties
    go to the lowest song id.
    """
    checkpoint_root(wanted.sparkSession)
    # Both are read several times, and the asked names may come from a whole log.
    asked = wanted.withColumn("words", F.array_sort(words_of(F.col("song"), F.col("artist")))).checkpoint()
    songs = catalog.select(words_of(F.col("title"), F.col("artist_name")).alias("words"), "song_id").checkpoint()
    return asked.join(most_similar(asked, songs, "song_id", threshold), "words", "left").select(*wanted.columns, "song_id", "similarity")


def run_unmatched_song_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each played song that the catalogue lacks, the catalogue song spelled most like it."""
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    unmatched = match_plays_tiered(distinct_plays(log, ["song", "artist", "length"]).dropna(subset=["song", "artist"]), catalog).filter(F.col("song_id").isNull())
    pairs = unmatched.groupBy(F.trim("song").alias("song"), F.trim("artist").alias("artist")).agg(F.count(F.lit(1)).alias("plays"))
    return spelling_candidates(pairs, catalog)


def search_songs(catalog: DataFrame, plays: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Which artists and songs contain each of the ``texts``, in the catalogue or among the plays.

    Case matters, and every character stands for itself.  All texts are looked up in
    one pass over the distinct pairs of artist and song.  ``plays`` hold one row per play.
    """
    def pair(artist: str, song: str) -> list:
        return [F.trim(F.coalesce(F.col(c), F.lit(""))).alias(name) for c, name in ((artist, "artist"), (song, "song"))]

    known = catalog.select(*pair("artist_name", "title"), F.lit(True).alias("known"), F.lit(0).alias("played"))
    played = plays.select(*pair("artist", "song"), F.lit(False).alias("known"), F.lit(1).alias("played"))
    entries = known.unionByName(played).groupBy("artist", "song").agg(F.max("known").alias("in_catalog"), F.sum("played").alias("plays"))
    wanted = F.array(*map(F.lit, dict.fromkeys(texts))) if texts else F.array().cast("array<string>")
    hits = F.filter(wanted, lambda text: F.contains("artist", text) | F.contains("song", text))
    return entries.select(F.explode(hits).alias("search"), "artist", "song", "in_catalog", "plays").select(
        "search", "artist", "song", F.contains("artist", "search").alias("in_artist"), F.contains("song", "search").alias("in_song"), "in_catalog", "plays"
    )


def run_catalog_search(spark: SparkSession, root: str, texts: Sequence[str] = ("ster", "Guest ", " (live)", "feat.", "%")) -> DataFrame:
    """Artists and songs that contain one of the texts, whether the catalogue knows them, and how often they were played."""
    return search_songs(read_table(spark, root, "song_catalog"), distinct_plays(read_table(spark, root, "listen_log"), ["artist", "song"]), texts)
