"""Token counts of whole texts under a public tokenizer file.

Encoding runs in Arrow functions that return lengths only.  Texts are cut at
single spaces between two visible characters, where a byte-level tokenizer
always starts a new word, so the counts of the pieces add up to the count of the
whole text.  Each distinct piece is encoded once per worker, in batches balanced
by bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.sources.tables import read_table

SAFE_BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BATCH_BYTES = 1 << 20
REMEMBERED = 1_000_000


def safe_pieces(text: str) -> list[str]:
    """The text cut before each single space between visible characters."""
    first, *rest = SAFE_BOUNDARY.split(text)
    return [first, *(" " + piece for piece in rest)]


def byte_batches(pieces: Iterable[str], batch_bytes: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The pieces in order, in lists of about ``batch_bytes`` each."""
    batch: list[str] = []
    size = 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceCounter:
    """Counts tokens of texts, remembering the counts of a bounded number of pieces."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        cut = [safe_pieces(text) for text in texts]
        if len(self._counts) > REMEMBERED:
            self._counts = {}
        counts = self._counts
        new = {piece for pieces in cut for piece in pieces if piece not in counts}
        for batch in byte_batches(new):
            encoded = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            counts.update(zip(batch, map(len, encoded), strict=True))
        return [sum(map(counts.__getitem__, pieces)) for pieces in cut]


def _counter(tokenizer_json):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(tokenizer_json.value)
        for batch in batches:
            tokens: list[int] = []
            texts = (text or "" for text in batch.column("text").to_pylist())
            for part in byte_batches(texts):
                tokens += counter.count(part)
            yield batch.drop_columns(["text"]).append_column("n_tokens", pa.array(tokens, pa.int64()))

    return run


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the
    tokenizers library; it is read once where the job is planned and sent to the
    workers.  No begin, end or other special tokens are added, and nothing is
    truncated; strings in a text that name a special token count as the library
    counts them by default.  Null and empty texts have no bytes and no tokens.
    Repeated rows and null ids come back as they are, and other columns are not
    looked at.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    counted = rows.mapInArrow(_counter(tokenizer_json), f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document under the byte-level vocabulary in the folder TOKENIZER_DIR."""
    return token_counts(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
