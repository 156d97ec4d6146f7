"""From raw documents to a training corpus, in five stages.

Toxic documents are rejected, one document of each group of near-duplicates
stays, documents that hold benchmark items go, personal data are replaced by
their kind, and the sources are mixed to their target weights.  Each stage is
written before the next one reads it, so a lost executor costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.decontaminate import without_benchmark
from starmart.llm.mixing import mix_sources
from starmart.llm.near_text import without_near_duplicates
from starmart.llm.personal_data import redacted
from starmart.llm.toxicity import fit_toxicity, held_out, without_toxic
from starmart.session import work_dir
from starmart.sources.tables import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the model, learned from the labelled ones, does not find toxic."""
    model = fit_toxicity(docs, read_table(spark, root, "labels").filter(~held_out()))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose runs of five words are at least 80 % alike."""
    return without_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by their kind."""
    return redacted(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or thinned so that small sources weigh more, in random order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training corpus made from the documents stored under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
