"""The corpus pipeline on a small made-up corpus with odd rows, and column names that could clash."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm.decontaminate import without_benchmark
from starmart.llm.mixing import mix_sources
from starmart.llm.near_text import without_near_duplicates
from starmart.llm.personal_data import redacted
from starmart.llm.toxicity import ToxicityModel, without_toxic

OWN_NAMES = ["_row", "_identity", "_times", "_place", "_steps", "_spans", "row_key", "_rejected", "_columns", "_text", "_source", "copy", "id", "text_"]


def _prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.mark.parametrize("job", [
    lambda d, items: without_toxic(d, ToxicityModel()), lambda d, items: without_near_duplicates(d), without_benchmark,
    lambda d, items: redacted(d), lambda d, items: mix_sources(d),
], ids=["toxicity", "near duplicates", "benchmark", "personal data", "mixing"])
def test_columns_of_the_caller_come_back_as_they_were(spark, job):
    docs = spark.createDataFrame([(i, _prose(i), "web") for i in range(20)], "doc_id long, text string, source string")
    docs = docs.select("*", *(F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in OWN_NAMES))
    items = spark.createDataFrame([(1, _prose(99))], "item_id long, text string")
    out = job(docs, items)
    assert out.columns[: len(docs.columns)] == docs.columns and out.count() > 0
    assert all(r[name] == f"{name} {r.doc_id}" for r in out.collect() for name in OWN_NAMES)


def test_every_stage_takes_effect(spark, tmp_path):
    near = _prose(2).split()
    near[7] = "other"
    texts = {
        1: _prose(1), 2: _prose(2), 3: _prose(2), 4: " ".join(near), 5: _prose(5) + " I will kill you. Kill them all!",
        6: _prose(6, 20) + " " + _prose(100) + " " + _prose(7, 20), 8: _prose(8) + " mail ann@example.com now", 9: None, 10: "", 11: None,
    }
    rows = [(i, text, "en", None if i == 1 else f"source {i % 2}", i) for i, text in texts.items()] + [(None, _prose(12), "en", "source 0", 0)] * 2
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row int"),
        "labels": spark.createDataFrame([(1, 0), (5, None)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, _prose(100)), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, left = tables["documents"], {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == tables["documents"].columns
        left[name] = {r.doc_id for r in docs.collect()}
    empty = {9, 10, 11, None}
    assert left["toxicity"] == {1, 2, 3, 4, 6, 8} | empty
    assert left["near_duplicates"] == {1, 2, 6, 8} | empty
    assert left["benchmark_leaks"] == left["personal_data"] == {1, 2, 8} | empty
    assert "[email]" in docs.filter("doc_id = 8").first().text
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*docs.columns, "copy"] and {r.doc_id for r in mixed.collect()} <= left["personal_data"]
