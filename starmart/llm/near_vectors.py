"""Near-duplicate embedding vectors by sorted projection passes.

In each pass every vector gets a key of concatenated random hashes: the sides of
64 random hyperplanes on which it lies.  Vectors are sorted by that key, and each
is compared with a bounded window of neighbours by exact cosine.  Close vectors
agree on long key prefixes, so they stand near each other in most passes; links
verified in any pass are united into components.

Where vectors crowd together, far more of them share a long key prefix than a
window holds.  Such a crowd is compared in blocks of bounded size, leaving out
pairs that are already in one component.  If the crowds of a label would take more
comparisons than the whole label, that is compared instead, once.

A window sees only some of the links inside a dense component.  The number of
links per vector is therefore counted inside each component afterwards, in
blocks of bounded size whose results are counts, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import components_of_links
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

BLOCK = 512
#: Vectors on each side of a block in which a crowd is compared.
CROWD_BLOCK = 4096
#: The chance that a pair at the threshold shares the prefix that makes a crowd in no pass.
MISSED = 1e-4


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as double-precision rows of length one."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _prefix_bits(cosine: float, passes: int) -> int:
    """The longest key prefix on which all but MISSED of the pairs at the threshold agree in some pass."""
    agree = 1 - np.arccos(min(cosine, 1 - 1e-9)) / np.pi
    return int(np.clip(np.log(1 - MISSED ** (1 / passes)) / np.log(agree), 1, 63))


def _keys(passes: int, seed: int, with_vectors: bool = True):
    """One row per vector and pass, with the vector's key in that pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)
        for batch in batches:
            table = pa.table(batch)
            lengths = pa.compute.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(lengths):
                part = table.filter(pa.array(lengths == size)).combine_chunks()
                rows = _unit_rows(part["vector"].chunk(0))
                part = part if with_vectors else part.drop_columns(["vector"])
                for k in range(passes):
                    planes = np.random.default_rng([seed, k, int(size)]).standard_normal((int(size), 64))
                    key = ((rows @ planes > 0) * weights).sum(1, dtype=np.uint64) ^ (np.uint64(1) << np.uint64(63))
                    keyed = part.append_column("pass", pa.array(np.full(len(rows), k, np.int32)))
                    yield from keyed.append_column("key", pa.array(key.view(np.int64))).to_batches()

    return run


def _smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n-1 under links a-b, the smallest node that each reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after


def _window_links(cosine: float, window: int):
    """Links between sorted neighbours, reduced to one per vector and batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = None
        for batch in batches:
            table = pa.table(batch)
            if carried is not None:
                table = pa.concat_tables([carried, table])
            table = table.combine_chunks()
            carried = table.slice(max(0, len(table) - window))
            if len(table) < 2:
                continue
            ids, vectors = table["id"], table["vector"].chunk(0)
            lengths = pa.compute.list_value_length(vectors).to_numpy()
            run_of = np.stack([table["pass"].to_numpy(), table["label"].to_numpy(), lengths])
            edges = np.flatnonzero(np.append(True, np.diff(lengths) != 0))
            a, b = [], []
            for low, high in zip(edges, np.append(edges[1:], len(lengths)), strict=True):
                rows = _unit_rows(vectors.slice(int(low), int(high - low)))
                for step in range(1, min(window, len(rows) - 1) + 1):
                    near = np.einsum("ij,ij->i", rows[:-step], rows[step:]) >= cosine
                    near &= (run_of[:, low : high - step] == run_of[:, low + step : high]).all(0)
                    at = np.flatnonzero(near) + low
                    a.append(at)
                    b.append(at + step)
            if not a:
                continue
            reached = _smallest_reached(len(table), np.concatenate(a), np.concatenate(b))
            moved = np.flatnonzero(reached != np.arange(len(table)))
            yield from pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(reached[moved]))}).to_batches()

    return run


def _crowd_links(cosine: float, step: int = 512):
    """Links between the components that meet in a block, one for each pair of components."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        rows = _unit_rows(block["vector"].chunk(0))
        parts = block["part"].combine_chunks().dictionary_encode()
        code, size = parts.indices.to_numpy().astype(np.int64), len(parts.dictionary)
        outside = block["outside"].to_numpy()
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        links = [np.zeros(0, np.int64)]
        for first in range(0, len(left), step):
            some = left[first : first + step]
            near = (rows[some] @ rows[right].T >= cosine) & (code[some][:, None] != code[right][None, :])
            a, b = np.nonzero(near)
            links.append(np.unique(code[some[a]] * size + code[right[b]]))
        found = np.unique(np.concatenate(links))
        return pa.table({"a": parts.dictionary.take(pa.array(found // size)), "b": parts.dictionary.take(pa.array(found % size))})

    return run


def _links_in_crowds(labelled: DataFrame, parts: DataFrame, cosine: float, passes: int, window: int, seed: int) -> DataFrame | None:
    """Links (a, b) between components, from all pairs that share a key prefix with more vectors than a window holds."""
    id_type = labelled.schema["id"].dataType.simpleString()
    crowd = ["label", "length", "pass", "prefix"]
    keyed = (
        labelled.mapInArrow(_keys(passes, seed, with_vectors=False), f"id {id_type}, label long, length int, pass int, key long")
        .select("id", "label", "length", "pass", F.shiftright("key", 64 - _prefix_bits(cosine, passes)).alias("prefix"))
    )
    crowds = keyed.groupBy(*crowd).agg(F.count(F.lit(1)).alias("size")).filter(F.col("size") > window + 1).select(*crowd).checkpoint()
    if crowds.isEmpty():
        return None
    whole = labelled.join(crowds.select("label", "length").distinct(), ["label", "length"]).select(
        "id", "label", "length", F.lit(-1).alias("pass"), F.lit(0).cast("long").alias("prefix")
    )
    members = (
        keyed.join(crowds, crowd).unionByName(whole).join(parts, F.col("id") == F.col("node"), "left")
        .select(*crowd, "id", F.coalesce("component", "id").alias("part")).checkpoint()
    )
    groups = (
        members.groupBy(*crowd, "part").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*crowd).agg(F.max_by("part", "n").alias("main"), F.sum("n").alias("size"), (F.sum("n") - F.max("n")).alias("others"))
        .filter("others > 0").checkpoint()
    )
    meetings, is_whole = F.col("size") * F.col("others"), F.col("pass") < 0
    costs = groups.groupBy("label", "length").agg(
        F.sum(F.when(is_whole, meetings)).alias("at_once"), F.coalesce(F.sum(F.when(~is_whole, meetings)), F.lit(0)).alias("by_crowd")
    )
    chosen = groups.join(costs, ["label", "length"]).filter(is_whole == (F.col("at_once") <= F.col("by_crowd"))).select(
        *crowd, "main", F.ceil(F.col("size") / CROWD_BLOCK).alias("blocks"), F.ceil(F.col("others") / CROWD_BLOCK).alias("other_blocks")
    )
    sides = members.join(chosen, crowd)
    at = F.xxhash64("id")
    outside = sides.filter("part != main").select(
        *crowd, F.pmod(at, "other_blocks").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"), F.lit(True).alias("outside"), "id", "part"
    )
    everyone = sides.select(
        *crowd, F.explode(F.sequence(F.lit(0).cast("long"), F.col("other_blocks") - 1)).alias("i"), F.pmod(at, "blocks").alias("j"), F.lit(False).alias("outside"), "id", "part"
    )
    return (
        outside.unionByName(everyone).join(labelled.select("id", "vector"), "id")
        .groupBy(*crowd, "i", "j").applyInArrow(_crowd_links(cosine), f"a {id_type}, b {id_type}")
    )


def _count_links(cosine: float):
    """Links of each vector of one pair of blocks, weighted by the copies of the other."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"].to_numpy()).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        copies, ids = rows["copies"].to_numpy(), rows["id"]
        if rows["i"].iat[0] == rows["j"].iat[0]:
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
            return pd.DataFrame({"id": ids, "links": near @ copies})
        left = (rows["block"] == rows["i"]).to_numpy()
        near = vectors[left] @ vectors[~left].T >= cosine
        counts = np.zeros(len(rows), np.int64)
        counts[left], counts[~left] = near @ copies[~left], near.T @ copies[left]
        return pd.DataFrame({"id": ids, "links": counts})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    cosine: float = 0.98, passes: int = 20, window: int = 32, seed: int = 11,
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors with the same label and length are linked at a cosine of at least
    ``cosine``, computed in double precision.  n_links counts the other vectors
    linked directly, component_id is the smallest id reachable, and kept marks
    that vector.

    Rows whose vector is null, zero, or holds null or non-finite values, and rows
    with a null label or id, link with nothing and are kept.  Equal vectors are
    one entry in the comparison and count each other as links; so do repeated
    rows.  An empty table gives an empty result; other columns are not looked at.

    A pair at the threshold disagrees on a hash with probability 0.064, so it
    shares the first 15 in about three of eight passes, and in none of 20 with a
    probability below 1e-4; closer pairs are missed far less often.  All vectors
    that share them are compared, in a window or as a crowd, so this holds however
    the vectors are spread.  A crowded label takes time with the square of its size.
    """
    checkpoint_root(vectors.sparkSession)
    id_type = vectors.schema[id_col].dataType.simpleString()
    vector = F.col(vector_col)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.when(_usable(vector) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.xxhash64(F.lit(1), vector)).alias("same_a"),
        F.xxhash64(F.lit(2), vector).alias("same_b"),
    )
    entries = (
        rows.filter("same_a is not null").groupBy("label", "same_a", "same_b")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"))
        .checkpoint()
    )
    labelled = entries.select("id", F.xxhash64("label").alias("label"), F.size("vector").alias("length"), "vector")
    vector_type = vectors.schema[vector_col].dataType.simpleString()
    keyed = labelled.mapInArrow(_keys(passes, seed), f"id {id_type}, label long, length int, vector {vector_type}, pass int, key long")
    links = (
        keyed.repartitionByRange("pass", "label", "length", "key", "id")
        .sortWithinPartitions("pass", "label", "length", "key", "id")
        .drop("length")
        .mapInArrow(_window_links(cosine, window), f"a {id_type}, b {id_type}")
    )
    parts = components_of_links(links, "a", "b").checkpoint()
    crowded = _links_in_crowds(labelled, parts, cosine, passes, window, seed)
    if crowded is not None:
        parts = components_of_links(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(crowded), "a", "b").checkpoint()
    blocks = parts.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).checkpoint()
    placed = (
        parts.join(blocks, "component").join(entries, F.col("node") == F.col("id"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "id", "copies", "vector")
    )
    counted = (
        placed.groupBy("component", "i", "j").applyInPandas(_count_links(cosine), f"id {id_type}, links long")
        .groupBy(F.col("id").alias("node")).agg(F.sum("links").alias("links"))
    )
    found = (
        entries.select("id", "label", "same_a", "same_b", "copies")
        .join(parts.join(counted, "node"), F.col("id") == F.col("node"), "left")
        .select(
            "label", "same_a", "same_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
        .checkpoint()
    )
    return (
        rows.drop("vector").join(found, ["label", "same_a", "same_b"], "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def run_near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label whose cosine is at least 0.98, with their links and components."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
