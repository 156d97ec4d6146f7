"""Artist identity resolution: artist ids that are probably one artist.

Two artist ids are linked when catalogue rows of each share a normalised
artist name, or a normalised title together with the same duration.  Clusters
are the connected components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalise_name
from starmart.operators.graph import connected_components
from starmart.sources.tables import read_table


def artist_memberships(catalog: DataFrame) -> DataFrame:
    """(artist_id, group) for every shared-name and shared-recording key of each artist."""
    by_name = catalog.select(
        "artist_id", F.concat(F.lit("n:"), normalise_name(F.col("artist_name"))).alias("group")
    )
    by_recording = catalog.select(
        "artist_id",
        F.concat(F.lit("r:"), normalise_name(F.col("title")), F.lit("\u0001"), F.col("duration").cast("string")).alias("group"),
    )
    lone = catalog.select("artist_id", F.lit(None).cast("string").alias("group"))
    return by_name.unionByName(by_recording).unionByName(lone).filter(F.col("artist_id").isNotNull())


def artist_clusters(catalog: DataFrame) -> DataFrame:
    """(artist_id, cluster_id, cluster_size) with cluster_id the smallest artist id of the component."""
    comp = connected_components(artist_memberships(catalog), "artist_id", "group")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "artist_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def run_artist_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of artist ids linked by shared names or shared recordings."""
    return artist_clusters(read_table(spark, root, "song_catalog"))
