"""Exact duplicates by sorting the contents.

Texts are dealt to partitions by ranges whose borders Spark samples, and sorted
there with an external sort, so equal texts stand next to each other.  Each text is
then compared in full with the one before it.  The borders are taken from the first
characters, the digest and the id of a text: they stay small however long the texts
are, and a text that a third of the corpus repeats is spread over many partitions.
Only the first and the last run of a partition can go on in another one; those few
are put together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import stored
from starmart.sources.tables import read_table


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _starts_of_runs(texts: pa.Array, before: pa.Scalar | None) -> np.ndarray:
    """Whether each text differs from the one before it."""
    starts = np.ones(len(texts), bool)
    starts[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    starts[0] = before is None or before.as_py() != texts[0].as_py()
    return starts


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and digests in order, with the run of equal texts that each row belongs to.

    Holds the ids and digests of one partition, but never more than two batches of texts.
    """
    kept: list[pa.RecordBatch] = []
    starts: list[np.ndarray] = []
    before = None
    for batch in batches:
        if batch.num_rows:
            texts = batch.column("text")
            starts.append(_starts_of_runs(texts, before))
            # A copy of the last text alone, so that the batch can be freed.
            before = pa.scalar(texts[-1].as_py(), texts.type)
            kept.append(batch.drop_columns(["text"]))
    if not kept:
        return
    start = np.concatenate(starts)
    run = np.cumsum(start) - 1
    sizes = np.bincount(run)
    first_rows = np.flatnonzero(start)
    ids = pa.chunked_array([b.column("id") for b in kept])
    keep_ids = ids.take(pa.array(first_rows)).combine_chunks()
    part, done = TaskContext.get().partitionId(), 0
    for batch in kept:
        here = slice(done, done + batch.num_rows)
        runs = run[here]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"), batch.column("digest"), keep_ids.take(pa.array(runs)), pa.array(sizes[runs]),
                pa.array(start[here]), pa.array((runs == 0) | (runs == run[-1])), pa.array(np.full(len(runs), part, np.int32)),
            ],
            names=["id", "digest", "keep_id", "group_size", "first", "border", "part"],
        )
        done += batch.num_rows


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical once every run of white space is one
    space.  Of equal texts the row with the smallest id is kept, and exactly one row
    even where an id repeats; null ids come last.  Null texts count as empty, and
    empty texts are equal to each other.  An empty table gives an empty result.
    Columns other than the two named are not looked at.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    keyed = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("head", F.substring("text", 1, 32))
    last = F.col("id").asc_nulls_last()
    placed = keyed.repartitionByRange("head", "digest", last).sortWithinPartitions("head", "digest", "text", last)
    rows = stored(
        placed.select("id", "digest", "text").mapInArrow(
            _runs, f"id {id_type}, digest binary, keep_id {id_type}, group_size long, first boolean, border boolean, part int"
        ),
        "runs_of_equal_texts",
    )
    # At most two runs of each partition reach this table.
    across = rows.filter("border and first").groupBy("digest").agg(
        F.min_by("keep_id", "part").alias("_keep_id"), F.min("part").alias("_part"), F.sum("group_size").alias("_group_size")
    )
    joined = rows.join(F.broadcast(across), "digest", "left")
    whole = F.col("_part").isNotNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.when(whole, F.col("_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("_group_size", "group_size").alias("group_size"),
        (F.col("first") & (F.coalesce("_part", "part") == F.col("part"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another one word for word, and which one of each group stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
