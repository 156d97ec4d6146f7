"""Near-duplicate documents by SetSketch registers.

Each document's shingle set is reduced to a sketch of truncated minima on an
exponential scale.  Register values are cut into bands; documents that agree on
a whole band meet in a bucket.  Meetings are judged by the joint likelihood of
all registers, and only links that hold on the full shingle sets count.

Buckets may hold any number of documents, and no bucket is compared pair by
pair.  Documents with equal sets are one entry from the start.  Every entry is
first compared with the smallest member of each of its buckets; what that links
becomes a component.  Then only meetings between *different* components are
left, and all of those are compared, so no link between components is missed.
Few meetings in a bucket are compared one by one; where there are many, blocks of
whole sets are multiplied, and only the links found leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small
from starmart.llm.shingles import mix, shingle_sets
from starmart.operators.graph import components_of_links
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

REGISTERS = 128
BAND = 4
SCALE = 1.001
#: Buckets with more meetings than this are compared in blocks instead of one by one.
MEETINGS = 1000
#: Shingles in a block, with an allowance for each set that bounds the number of sets.
BLOCK_SHINGLES = 1 << 19
SET_ALLOWANCE = 256


def sketch(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Registers of several sets at once: for each, floor(1 - log_SCALE(smallest point)).

    Every element deals its points in rising order, one to each register, and
    stops as soon as no register of its set can still be lowered, so the work is
    close to one point per element.
    """
    n_sets, mask = len(counts), np.uint64(REGISTERS - 1)
    lowest = np.full((n_sets, REGISTERS), np.inf)
    owner = np.repeat(np.arange(n_sets), counts)
    stride = (values >> np.uint64(32)) | np.uint64(1)
    point = np.zeros(len(values))
    for k in range(REGISTERS):
        if not len(values):
            break
        draw = mix(values + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        point = point - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / (REGISTERS - k)
        register = ((values + np.uint64(k) * stride) & mask).astype(np.int64)
        np.minimum.at(lowest.reshape(-1), owner * REGISTERS + register, point)
        alive = point < lowest.max(axis=1)[owner]
        values, owner, stride, point = values[alive], owner[alive], stride[alive], point[alive]
    empty = np.isinf(lowest)
    return np.where(empty, 0, np.clip(np.floor(30000 - np.log(np.where(empty, 1, lowest)) / np.log(SCALE)), 1, 65535)).astype(np.uint16)


def implausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the registers rule out that two sets are as similar as ``similarity``.

    Compares the joint likelihood of the counts of larger, smaller and equal
    registers at that similarity with the best over all lower ones, and gives up
    a pair only at odds beyond e^20.
    """
    larger, smaller = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - larger - smaller
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    def likelihood(j: float) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return larger * np.log(more) + smaller * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-9, 1))

    best = np.maximum.reduce([likelihood(j) for j in np.arange(0, similarity, 0.05)])
    at_least = np.maximum.reduce([likelihood(j) for j in np.linspace(similarity, 1, 5)])
    return best - at_least > 20


def _features(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, counts in shingle_sets(batch.column(1), words):
                edges = np.append(0, np.cumsum(counts))
                total = np.append(np.uint64(0), np.cumsum(values))
                other = np.append(np.uint64(0), np.cumsum(mix(values)))
                registers = sketch(values, counts)
                bands = mix(registers.view(np.uint64) + np.arange(1, REGISTERS // BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                size = REGISTERS // BAND
                yield pa.record_batch({
                    "id": batch.column(0).slice(first, len(counts)),
                    "n": pa.array(counts),
                    "set_a": pa.array((total[edges[1:]] - total[edges[:-1]]).view(np.int64)),
                    "set_b": pa.array((other[edges[1:]] - other[edges[:-1]]).view(np.int64)),
                    "registers": pa.array([r.tobytes() for r in registers], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.arange(0, size * len(counts) + 1, size, dtype=np.int32), pa.array(bands.view(np.int64).reshape(-1))),
                })

    return run


def _plausible(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("reg_a", "reg_b"))
            n_a, n_b = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
            keep = pa.array(~implausible(a, b, n_a, n_b, similarity))
            yield batch.select(["a", "b"]).filter(keep)

    return run


def _linked(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for name in ("text_a", "text_b"):
                own: list[np.ndarray] = []
                for _, values, counts in shingle_sets(batch.column(name), words):
                    own += np.split(values, np.cumsum(counts)[:-1])
                sets.append(own)
            keep = []
            for a, b in zip(*sets, strict=True):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shared_counts(values: np.ndarray, counts: np.ndarray, left: np.ndarray, step: int = 2048) -> np.ndarray:
    """Shared shingles of each left set with each other one, by products over ``step`` shingles at a time."""
    owner = np.repeat(np.arange(len(counts)), counts)
    vocabulary = np.intersect1d(values[left[owner]], values[~left[owner]])
    known = np.isin(values, vocabulary)
    owner, place = owner[known], np.searchsorted(vocabulary, values[known])
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((int(left.sum()), int((~left).sum())), np.int32)
    for first in range(0, len(vocabulary), step):
        part = slice(*np.searchsorted(place, [first, first + step]))
        holds = np.zeros((len(counts), step), np.float32)
        holds[owner[part], place[part] - first] = 1
        shared += (holds[left] @ holds[~left].T).astype(np.int32)
    return shared


def _linked_in_block(words: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        left = block["minor"].to_numpy()
        found = [(values, counts) for chunk in block["text"].chunks for _, values, counts in shingle_sets(chunk, words)]
        values, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        shared = _shared_counts(values, counts, left).astype(np.int64)
        total = counts[left][:, None] + counts[~left][None, :] - shared
        parts = block["part"].combine_chunks().dictionary_encode()
        code = parts.indices.to_numpy()
        linked = (shared > 0) & (100 * shared >= percent * total) & (code[left][:, None] != code[~left][None, :])
        row, column = np.nonzero(linked)
        # One link from a document to each component is enough.
        links = np.unique(np.flatnonzero(left)[row] * len(parts.dictionary) + code[~left][column])
        return pa.table({
            "a": block["entry"].take(pa.array(links // len(parts.dictionary))),
            "b": parts.dictionary.take(pa.array(links % len(parts.dictionary))),
        })

    return run


def _in_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of crowded buckets, copied to each block that compares documents outside the main component with all."""
    sides = members.join(groups.select("band", "blocks", "minor_blocks"), "band")
    at = F.xxhash64("entry")
    outside = sides.filter("part != main").select(
        "band", F.pmod(at, "minor_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"),
        F.lit(True).alias("minor"), "entry", "part",
    )
    everyone = sides.select(
        "band", F.explode(F.sequence(F.lit(0), F.col("minor_blocks") - 1)).alias("i"), F.pmod(at, "blocks").alias("j"),
        F.lit(False).alias("minor"), "entry", "part",
    )
    return outside.unionByName(everyone)


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` hundredths.  component_id is
    the smallest id reachable by links, and kept marks that document.

    Null and empty texts have an empty set and link with nothing.  Rows with a
    null id link with nothing and are kept.  Repeated rows each come back, in the
    same component; rows that share an id but not a text count as one document
    that is similar to whatever either text is similar to.  An empty table gives
    an empty result, and other columns of ``docs`` are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = texts.mapInArrow(
        _features(words), f"id {id_type}, n long, set_a long, set_b long, registers binary, bands array<long>"
    ).checkpoint()
    entries = (
        features.filter("n > 0 and id is not null").groupBy("set_a", "set_b", "n")
        .agg(F.min("id").alias("entry"), F.any_value("registers").alias("registers"), F.any_value("bands").alias("bands"))
        .checkpoint()
    )
    # A set with fewer elements cannot differ from another and still be similar enough.
    smallest = -(-percent // max(1, 100 - percent))
    keys = entries.filter(F.col("n") >= smallest).select("entry", "n", F.explode("bands").alias("band"))
    hubs = keys.groupBy("band").agg(F.min("entry").alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1").checkpoint()
    met = keys.join(hubs, "band").select("band", "entry", "n", "hub").checkpoint()
    needed = met.select(F.col("entry").alias("id")).distinct()
    texts = texts.join(needed, "id", "left_semi").checkpoint()

    def verified(pairs: DataFrame) -> DataFrame:
        with_texts = (
            pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
        )
        return with_texts.mapInArrow(_linked(words, percent), f"a {id_type}, b {id_type}")

    sketches = entries.select("entry", "n", "registers")

    def plausible(pairs: DataFrame) -> DataFrame:
        with_sketches = (
            pairs.join(sketches.select(F.col("entry").alias("a"), F.col("n").alias("n_a"), F.col("registers").alias("reg_a")), "a")
            .join(sketches.select(F.col("entry").alias("b"), F.col("n").alias("n_b"), F.col("registers").alias("reg_b")), "b")
            .filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .select("a", "b", "n_a", "n_b", "reg_a", "reg_b")
        )
        return with_sketches.mapInArrow(_plausible(percent / 100), f"a {id_type}, b {id_type}")

    with_hubs = met.filter("entry != hub").select(F.col("entry").alias("a"), F.col("hub").alias("b")).distinct()
    found = components_of_links(verified(plausible(with_hubs)), "a", "b")

    placed = met.join(found, F.col("entry") == F.col("node"), "left").select("band", "entry", "n", F.coalesce("component", "entry").alias("part")).checkpoint()
    parts = placed.groupBy("band", "part").agg(F.count(F.lit(1)).alias("size"))
    mixed = parts.groupBy("band").agg(F.max_by("part", "size").alias("main"), F.count(F.lit(1)).alias("parts")).filter("parts > 1").select("band", "main").checkpoint()
    members = placed.join(mixed, "band").checkpoint()
    outside, weight = F.col("part") != F.col("main"), F.col("n") + SET_ALLOWANCE
    groups = members.groupBy("band").agg(
        (F.count_if(outside) * F.count(F.lit(1))).alias("meetings"),
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).alias("blocks"),
        F.ceil(F.sum(F.when(outside, weight)) / BLOCK_SHINGLES).alias("minor_blocks"),
    ).checkpoint()
    sparse = members.join(groups.filter(F.col("meetings") <= MEETINGS).select("band"), "band")
    minor = sparse.filter(outside).select("band", F.col("entry").alias("a"), F.col("part").alias("part_a"))
    across = (
        minor.join(sparse, "band")
        .filter((F.col("part") != F.col("part_a")) & ((F.col("part") == F.col("main")) | (F.col("a") < F.col("entry"))))
        .select("a", F.col("entry").alias("b")).distinct()
    )
    crowded = (
        _in_blocks(members, groups.filter(F.col("meetings") > MEETINGS))
        .join(texts.select(F.col("id").alias("entry"), "text"), "entry")
        .groupBy("band", "i", "j").applyInArrow(_linked_in_block(words, percent), f"a {id_type}, b {id_type}")
    )
    links = (
        found.select(F.col("node").alias("a"), F.col("component").alias("b"))
        .unionByName(verified(plausible(across))).unionByName(crowded)
    )
    component = components_of_links(links, "a", "b")
    placed_sets = entries.join(component, F.col("entry") == F.col("node"), "left").select(
        "set_a", "set_b", "n", F.coalesce("component", "entry").alias("component")
    ).checkpoint()
    return (
        features.select("id", "n", "set_a", "set_b").join(placed_sets, ["set_a", "set_b", "n"], "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(
            F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    The document with the smallest id stays, and of equal rows, one.  Rows that
    share an id but not a text are judged each by its own text.  Rows with a null id
    stay.
    """
    row = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col), F.col(text_col)))
    # The caller's columns travel as one, so that no name can clash.
    keyed = docs.select(row.alias("_row"), F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.struct("*").alias("_columns"))
    found = near_duplicate_texts(keyed, "_row", "_text", words, percent).filter("_row is not null").select("_row", "component_id").checkpoint()
    copied = found.filter("component_id != _row").select("component_id").distinct()
    members = (
        found.distinct().join(copied, "component_id")
        .join(keyed.select("_row", "_id").distinct(), "_row").checkpoint()
    )
    first = members.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first"))
    dropped = members.join(first, "component_id").filter(F.col("_row") != F.col("first._row")).select("_row")
    unique = keyed.join(broadcast_if_small(dropped), "_row", "left_anti")
    shared = found.groupBy("_row").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("_row").checkpoint()
    if shared.isEmpty():
        return unique.select("_columns.*")
    shared = broadcast_if_small(shared)
    several = unique.join(shared, "_row", "left_semi").dropDuplicates(["_row"])
    return unique.join(shared, "_row", "left_anti").unionByName(several).select("_columns.*")


def run_near_duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicate_texts(read_table(spark, root, "documents"), words=2)
