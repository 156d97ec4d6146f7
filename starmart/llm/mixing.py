"""Mixing sources to target weights by Poisson replication.

A source that should take up more of the mixture than it does is repeated, one
that should take up less is thinned.  How often a document appears is a Poisson
number whose mean is the source's repetition rate, found by inverting the
distribution at a uniform number hashed from the document and a seed.  The same
seed therefore gives the same mixture however the data are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

#: The distributions of all sources are broadcast up to this many numbers (8 MB), and joined by a shuffle beyond.
BROADCAST_NUMBERS = 1_000_000


def _uniform(*parts: Column) -> Column:
    """A number above 0 and below 1, hashed from the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) * F.lit(2.0**-53)


def _last_step(rate: Column) -> Column:
    return F.ceil(rate + 9 * F.sqrt(rate) + 30).cast("int")


def _poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson distribution at 0, 1, 2, ... as far as doubles tell it from 1.

    Terms are computed in logarithms, so high rates do not underflow.
    """
    start = F.struct((-rate).alias("log_term"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(state: Column, k: Column) -> Column:
        log_term = state["log_term"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_term)
        return F.struct(log_term.alias("log_term"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), _last_step(rate)), start, step, lambda state: state["steps"])


def repetition_rates(docs: DataFrame, source_col: str = "source", text_col: str = "text", weights: DataFrame | None = None, flatten: float = 0.7) -> DataFrame:
    """(source, rate): how often a document of each source should appear on average.

    ``weights`` holds (source, weight); weights are relative, and a source that
    is not named has weight 0.  Without them a source's weight is its size to the
    power ``flatten``, which lifts small sources.  Size is bytes of text, and the
    rates keep the total size of the corpus.
    """
    checkpoint_root(docs.sparkSession)
    size = F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("double")
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(size.alias("size")).checkpoint()
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = weights.groupBy(F.col("source").alias("given")).agg(F.sum("weight").cast("double").alias("weight"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    if not totals["all_weight"]:
        return weighted.select("source", F.lit(0.0).alias("rate"))
    return weighted.select("source", (F.col("weight") / totals["all_weight"] * totals["all_size"] / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: DataFrame | None = None, flatten: float = 0.7, seed: int = 5,
) -> DataFrame:
    """``docs`` repeated or thinned to the target weights, with a copy number, in random order.

    All columns of ``docs`` are kept; the added column is ``copy`` (``copy_`` and
    so on when the name is taken), from 1.  Rows are dealt to partitions and
    sorted within them by a hash of document, copy and seed, which shuffles the
    corpus globally.

    Null sources form a source of their own.  A row with a null id is told apart
    by its text, and repeated rows are drawn alike.  An empty table gives an
    empty result.
    """
    rates = repetition_rates(docs, source_col, text_col, weights, flatten)
    steps = rates.filter("rate > 0").select(F.col("source").alias("_rate_source"), _poisson_steps(F.col("rate")).alias("_steps"))
    numbers = rates.agg(F.sum(_last_step(F.col("rate")))).first()[0] or 0
    if numbers <= BROADCAST_NUMBERS:
        steps = F.broadcast(steps)
    copy = "copy"
    while copy.lower() in {c.lower() for c in docs.columns}:
        copy += "_"
    identity = F.coalesce(F.xxhash64(F.when(F.col(id_col).isNull(), F.col(text_col)), F.col(id_col)), F.lit(0))
    # The caller's columns travel as one, so that no name can clash.
    keyed = docs.select(F.col(source_col).alias("_source"), identity.alias("_identity"), F.struct("*").alias("_columns"))
    drawn = keyed.join(steps, F.col("_source").eqNullSafe(F.col("_rate_source")))
    times = F.size(F.filter("_steps", lambda p: p < _uniform(F.lit(seed), F.col("_identity"))))
    repeated = (
        drawn.withColumn("_times", times).filter("_times > 0")
        .select("_columns", "_identity", F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy"))
        .withColumn("_place", F.xxhash64(F.lit(seed + 1), "_identity", "_copy"))
    )
    return repeated.repartition("_place").sortWithinPartitions("_place").select("_columns.*", F.col("_copy").alias(copy))


def run_mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """All documents, mixed so that small sources weigh more than their size."""
    return mix_sources(read_table(spark, root, "documents"))
