"""Token alignment: which tokens of one tokenizer cover which tokens of another.

Both tokenizers write the same bytes, so their tokens are two ways to tile one text.
For each batch, an as-of merge finds the token of the other side that covers the
start of each token.  Both directions together give every pair of tokens that
overlap, and places where tokens of both sides start cut the text into groups.

A text is cut at single spaces between visible characters, where both tokenizers
always start a new token, and each distinct piece is encoded once per worker.  How
often a pair of ids is linked in the corpus is counted by Spark from the distinct
pairs of each document.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.joins import broadcast_if_small, stored
from starmart.llm.token_counts import SAFE_BOUNDARY, byte_batches
from starmart.sources.tables import read_table

#: Texts are aligned together up to this size, which bounds the memory of a worker.
BATCH_BYTES = 2 << 20
REMEMBERED = 400_000
#: Bits that hold a token id of the second tokenizer, and of either one.
ID_BITS = 20


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, have
    the characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer."""
    byte_of = _printable_bytes()
    vocabulary = {i: token for token, i in tokenizer.get_vocab().items()}
    return [
        bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token in (vocabulary.get(i, "") for i in range(max(vocabulary) + 1))
    ]


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    return [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]


class EncodedPieces:
    """Token ids of numbered pieces under one tokenizer, in one flat array."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self._encode = encode
        self._tokens = tokens
        self.token_bytes = np.array([len(t) for t in tokens])
        self.names = {end: np.array([f"{i}{end}" for i in range(len(tokens))], object) for end in ",|;"}
        self.clear()

    def clear(self) -> None:
        self.ids, self.first, self.count, self.whole = (np.empty(0, t) for t in (np.int32, np.int64, np.int64, bool))

    def add(self, pieces: list[str]) -> None:
        """Encode more pieces, noting whether their tokens write exactly a space and the piece."""
        encoded = self._encode(pieces)
        whole = [b"".join(map(self._tokens.__getitem__, ids)) == b" " + p.encode() for p, ids in zip(pieces, encoded, strict=True)]
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
        self.ids = np.concatenate([self.ids, *(np.array(ids, np.int32) for ids in encoded)])
        self.count = np.concatenate([self.count, count])
        self.whole = np.concatenate([self.whole, np.array(whole, bool)])

    def tokens_of(self, pieces: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """The tokens of the pieces in order, with document, id, and start among all bytes of the batch."""
        count = self.count[pieces]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(self.first[pieces] - before, count) + np.arange(count.sum())]
        sizes = self.token_bytes[ids]
        return pd.DataFrame({"doc": np.repeat(docs, count), "start": np.cumsum(sizes) - sizes, "id": ids})


def covering(tokens: pd.DataFrame, others: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each token the place of the other side's token that covers its start, and whether both start there."""
    right = pd.DataFrame({"doc": others.doc, "start": others.start, "place": np.arange(len(others)), "at": others.start})
    found = pd.merge_asof(tokens[["doc", "start"]], right, on="start", by="doc")
    return found.place.to_numpy(np.int64), (found["at"] == found.start).to_numpy()


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, new_a: np.ndarray, new_b: np.ndarray, names_a: dict, names_b: dict) -> np.ndarray:
    """Each token's id and the sign after it, in the order of the groups: first the ids of one side, then of the other."""
    first_a, first_b = np.append(np.flatnonzero(new_a), len(a)), np.append(np.flatnonzero(new_b), len(b))
    group_a, group_b = np.cumsum(new_a) - 1, np.cumsum(new_b) - 1
    last_a, last_b = np.append(new_a[1:], True), np.append(new_b[1:], True)
    out = np.empty(len(a) + len(b), object)
    out[np.arange(len(a)) + first_b[group_a]] = np.where(last_a, names_a["|"][a.id], names_a[","][a.id])
    out[np.arange(len(b)) + first_a[group_b + 1]] = np.where(last_b, names_b[";"][b.id], names_b[","][b.id])
    return out


class Aligner:
    """Aligns texts under two tokenizers, remembering a bounded number of pieces."""

    def __init__(self, tokenizer_json: str, model: bytes):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pieces = SentencePieceProcessor(model_proto=model)
        self._a = EncodedPieces(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
            byte_level_tokens(tokenizer),
        )
        self._b = EncodedPieces(lambda texts: pieces.encode(texts, num_threads=1), piece_tokens(pieces))
        if max(len(self._a.token_bytes), len(self._b.token_bytes)) >= 1 << ID_BITS:
            raise ValueError(f"token ids of more than {ID_BITS} bits")
        self._number: dict[str, int] = {}

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        if len(self._number) > REMEMBERED:
            self._number = {}
            self._a.clear()
            self._b.clear()
        new = list({p: None for p in pieces if p not in self._number})
        for batch in byte_batches(new):
            self._number.update(zip(batch, range(len(self._number), len(self._number) + len(batch)), strict=True))
            self._a.add(batch)
            self._b.add(batch)
        return np.fromiter(map(self._number.__getitem__, pieces), np.int64, len(pieces))

    def align(self, texts: Sequence[str | None], digest: bool) -> dict[str, pa.Array]:
        """Counts, groups and linked id pairs of each text."""
        cut = [SAFE_BOUNDARY.split(text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers, docs = self._numbers([p for pieces in cut for p in pieces]), np.repeat(np.arange(len(cut)), sizes)
        broken = np.bincount(docs[~(self._a.whole & self._b.whole)[numbers]], minlength=len(cut)) > 0
        numbers, docs = numbers[~broken[docs]], docs[~broken[docs]]
        a, b = self._a.tokens_of(numbers, docs), self._b.tokens_of(numbers, docs)

        b_of_a, new_a = covering(a, b)
        a_of_b, new_b = covering(b, a)
        # Tokens that start together find each other from both sides and count once.
        link_a = np.concatenate([a.id.to_numpy(), a.id.to_numpy()[a_of_b[~new_b]]]).astype(np.int64)
        link_b = np.concatenate([b.id.to_numpy()[b_of_a], b.id.to_numpy()[~new_b]]).astype(np.int64)
        link_doc = np.concatenate([a.doc.to_numpy(), b.doc.to_numpy()[~new_b]]).astype(np.int64)
        links = np.sort(link_doc << 2 * ID_BITS | link_a << ID_BITS | link_b)
        distinct = np.flatnonzero(np.diff(links, prepend=-1))
        times = np.diff(distinct, append=len(links))
        ends = np.searchsorted(links[distinct] >> 2 * ID_BITS, np.arange(len(cut) + 1))

        def per_text(of: np.ndarray) -> np.ndarray:
            return np.bincount(of, minlength=len(cut))

        n_a, n_b = per_text(a.doc), per_text(b.doc)
        words = _group_texts(a, b, new_a, new_b, self._a.names, self._b.names).tolist()
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(words[start:stop])[:-1] for start, stop in zip([0, *stops], stops)]
        if digest:
            groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
        pairs = pa.StructArray.from_arrays([pa.array(links[distinct] & (1 << 2 * ID_BITS) - 1), pa.array(times.astype(np.int32))], ["pair", "times"])
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(per_text(a.doc[new_a])), "n_links": pa.array(per_text(link_doc)),
            "groups": pa.array(groups, pa.string()), "pairs": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pairs),
        }


def _aligner(tokenizer_json, model, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(tokenizer_json.value, model.value)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for texts in byte_batches((text or "" for text in batch.column("text").to_pylist()), BATCH_BYTES):
                ids = batch.column("id").slice(done, len(texts))
                rows = pa.array(np.arange(row, row + len(texts)))
                yield pa.RecordBatch.from_pydict({"row": rows, "id": ids} | aligner.align(texts, digest))
                done, row = done + len(texts), row + len(texts)

    return run


def token_alignment(
    docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False,
) -> DataFrame:
    """How the tokens of two tokenizers overlap in every text of ``docs``, one row per row.

    ``tokenizer_file`` is a byte-level tokenizer in the JSON format of the tokenizers
    library, ``model_file`` a sentencepiece model that puts a space before a text;
    the first one is given the same space.  Strings that name special tokens are
    plain text.  Columns:

    * ``n_a``, ``n_b``: tokens of each tokenizer; ``n_groups``: the shortest stretches
      that end with a token on both sides; ``n_links``: pairs of tokens that share a byte.
    * ``groups``: the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``, or with ``digest``
      the SHA-256 of that text in hexadecimal digits.
    * ``n_best``: links whose pair of ids is linked in more documents than any other
      pair of the same first id, ties included; ``count_sum``: that number of documents, over all links.

    Null and empty texts, and texts that the tokens of either side do not write back
    exactly, have no tokens: zeros and an empty ``groups``.  Repeated rows count as
    documents of their own, and null ids come back as they are.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = context.broadcast(file.read())
    with open(model_file, "rb") as file:
        model = context.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    aligned = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            _aligner(tokenizer_json, model, digest),
            f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, times: int>>",
        ),
        "token_alignment",
    )
    links = aligned.select("row", F.inline("pairs"))
    linked = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # One window holds the partners of one id: at most the other vocabulary.
    of_first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    counts = linked.withColumn("best", F.col("documents") == F.max("documents").over(of_first))
    totals = links.join(broadcast_if_small(counts, rows=PAIRS_SENT), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return aligned.drop("pairs").join(totals, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups",
    )


#: Pairs of ids that are sent to every executor with their counts, about 50 bytes each; more are joined by a shuffle.
PAIRS_SENT = 2_000_000


def run_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a piece vocabulary in the folder TOKENIZER_DIR split the same documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment(
        read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), digest=True
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")
