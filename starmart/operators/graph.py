"""Connected components of linked entities, for links of any depth.

Links are rewired in alternating passes until every component is a star around
its smallest id: one pass hangs the larger neighbours of a node on the smallest
id it has seen, the next does so for the smaller ones.  The number of passes
grows with the logarithm of the longest chain, and there is no limit on it.
Both passes are an aggregate (combined map-side) joined back to the links, so a
node with very many links is split by the planner like any skewed join key.
Each pass is checkpointed to the shared checkpoint folder, which cuts the
lineage and survives executor loss.  The links left are counted in each pass, and
few of them are kept in few files, however many shuffle partitions there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root

LINKS_PER_TASK = 200_000


def _smallest_neighbour(links: DataFrame, tasks: int) -> DataFrame:
    """(u, m): the smallest id among u and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks).checkpoint()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def components_of_links(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that has a link; component is its smallest reachable id.

    Links are undirected; repeated links, links to oneself and links with a
    null end are ignored.  An empty input gives an empty result.
    """
    checkpoint_root(links.sparkSession)
    star = (
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
        .checkpoint()
    )
    before = _digest(star)
    while before[0]:
        tasks = before[0] // LINKS_PER_TASK + 1
        star = star.coalesce(tasks)
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(_smallest_neighbour(both, tasks), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        smallest = _smallest_neighbour(large, tasks)
        star = (
            large.join(smallest, "u")
            .filter(F.col("v") != F.col("m"))
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
            .coalesce(tasks)
            .distinct()
            .coalesce(tasks)
            .checkpoint()
        )
        after = _digest(star)
        if after == before:
            break
        before = after
    roots = star.select(F.col("v").alias("node")).distinct()
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def connected_components(memberships: DataFrame, entity: str, group: str) -> DataFrame:
    """(entity, component) where component is the smallest entity id of its component.

    ``memberships`` holds (entity, group) pairs: entities sharing a group are
    linked, through the group's smallest member rather than pair by pair.  An
    entity without groups forms its own component when it appears with a null
    group.
    """
    checkpoint_root(memberships.sparkSession)
    pairs = memberships.select(F.col(entity).alias("e"), F.col(group).alias("g")).distinct()
    grouped = pairs.filter(F.col("g").isNotNull())
    hubs = grouped.groupBy("g").agg(F.min("e").alias("hub")).checkpoint()
    found = components_of_links(grouped.join(hubs, "g"), "e", "hub")
    return (
        pairs.select("e").distinct()
        .join(found, F.col("e") == F.col("node"), "left")
        .select(F.col("e").alias(entity), F.coalesce("component", "e").alias("component"))
    )
