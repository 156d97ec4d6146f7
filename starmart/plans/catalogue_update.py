"""Taking new song files into a star that is already loaded."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.loads import in_partitions_of
from starmart.plans.star import FACT_COLUMNS, dim_artist, dim_song, fact_songplays, match_plays_tiered
from starmart.session import checkpoint_root, scratch_dir
from starmart.sources.files import write_parquet, write_parquet_partitioned

MONTH = ["year", "month"]
PARTS = [*MONTH, "settled"]


@dataclass(frozen=True)
class CatalogueStore:
    """The song files taken in so far, the tables made of them, and the facts.

    ``fact_songplays`` is stored by month and by ``settled``: whether a play had its song when
    it was loaded.  The others keep title, artist and length while they have none, so that a
    later catalogue can be searched for them; ``given_by`` names the run that found their song.
    """

    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def _write_dimensions(catalog: DataFrame, store: CatalogueStore) -> None:
    write_parquet(dim_song(catalog), store.path("dim_song"))
    write_parquet(dim_artist(catalog), store.path("dim_artist"))


def load_catalogue_star(log: DataFrame, catalog: DataFrame, store: CatalogueStore) -> None:
    """Fill the store from the activity log and a first catalogue."""
    write_parquet(catalog, store.path("song_files"))
    _write_dimensions(catalog, store)
    facts = fact_songplays(log, catalog, keep_open_texts=True)
    stored = facts.withColumns({"given_by": F.lit(None).cast("string"), "settled": F.col("song_id").isNotNull()})
    write_parquet_partitioned(stored, store.path("fact_songplays"), PARTS, in_order=True)


def take_in_songs(delivery: DataFrame, store: CatalogueStore) -> DataFrame:
    """Add new song files to the catalogue and give stored plays the songs they lacked.

    Files that the store knows by name are not added again.  Plays without a song are
    matched against the whole catalogue; those with one keep it.  Only the months of newly
    matched plays are rewritten, without the plays that are settled, and a second run changes nothing.

    Returns the fact rows, with ``newly_matched`` for those that this run gave a song.
    """
    spark = delivery.sparkSession
    checkpoint_root(spark)
    stored = spark.read.parquet(store.path("song_files"))
    known = stored.select(F.col("file_name").alias("known")).distinct()
    delivery.join(known, F.col("file_name").eqNullSafe(F.col("known")), "left_anti").checkpoint().write.mode("append").parquet(store.path("song_files"))
    catalog = spark.read.parquet(store.path("song_files"))
    _write_dimensions(catalog, store)

    fact, run = store.path("fact_songplays"), uuid.uuid4().hex
    late = spark.read.parquet(fact).filter(~F.col("settled").cast("boolean"))
    searched = match_plays_tiered(late.filter("song_id IS NULL").drop("song_id", "artist_id"), catalog)
    has_song = F.col("song_id").isNotNull()
    searched = searched.withColumns({"given_by": F.when(has_song, run)} | {c: F.when(~has_song, F.col(c)) for c in ("song", "artist", "length")})
    with scratch_dir(spark, "searched_plays") as staged:
        write_parquet(late.filter(has_song).unionByName(searched.select(*late.columns)), staged)
        rows = spark.read.parquet(staged)
        touched = in_partitions_of(rows.filter(F.col("given_by") == run), MONTH)
        if touched is not None:
            months = rows.filter(touched).hint("rebalance", *MONTH).write.mode("overwrite")
            months.option("partitionOverwriteMode", "dynamic").partitionBy(*PARTS).parquet(fact)
    after = spark.read.parquet(fact).withColumns({c: F.col(c).cast("smallint") for c in MONTH})
    return after.select(*[c for c in FACT_COLUMNS if c != "songplay_id"], F.col("given_by").eqNullSafe(run).alias("newly_matched"))
