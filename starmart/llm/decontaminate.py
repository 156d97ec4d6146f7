"""Finding benchmark items inside documents, by DataFrame functions only.

Documents and items are read as runs of five words.  Windows of every item's size are
laid over a document wherever a run of some item begins: the best window can always
be moved to such a place.  Windows and items get a 64-bit SimHash of their runs.  The
fingerprints are cut into eight blocks, and each item is indexed under every value
that differs in up to two bits of a block.  Two fingerprints within the radius of 23
bits differ in no more than two bits of some block, so the join on blocks loses none
of them.  What it finds is verified by the exact weighted similarity of the runs, each
weighted by its occurrences.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

WORDS = 5
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS
#: Bits in which the values of one block may differ.
PROBED = 2
RADIUS = BLOCKS * (PROBED + 1) - 1


def word_runs(text: Column) -> Column:
    """Hashes of all runs of five words, in order; letters are lowered and punctuation is ignored."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    runs = F.regexp_extract_all(plain, F.lit(rf"(?=([^ ]++(?: [^ ]++){{{WORDS - 1}}}))[^ ]++ ?"), F.lit(1))
    return F.transform(runs, lambda run: F.xxhash64(run))


def _fingerprint(run: Column) -> Column:
    """SimHash of grouped runs: each bit is what most of them have there.

    Four bits are counted at once, in the quarters of a long, which hold windows of
    up to 65,535 runs.
    """
    lanes, quarter = F.lit(0x0001000100010001), 0xFFFF
    total = F.count(run)
    bits = F.lit(0).cast("long")
    for place in range(16):
        counts = F.sum(F.shiftrightunsigned(run, place).bitwiseAND(lanes))
        for lane in range(4):
            count = F.shiftrightunsigned(counts, 16 * lane).bitwiseAND(F.lit(quarter))
            bits = bits.bitwiseOR(F.when(count * 2 > total, F.shiftleft(F.lit(1).cast("long"), place + 16 * lane)).otherwise(F.lit(0).cast("long")))
    return bits


def _blocks(fingerprint: Column) -> list[Column]:
    """(block number, bits) of the fingerprint."""
    return [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, k * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).alias("bits"))
        for k in range(BLOCKS)
    ]


def _probes(fingerprint: Column) -> Column:
    """Every block of the fingerprint with up to PROBED of its bits turned."""
    flips = F.array(*(F.lit(sum(1 << bit for bit in bits)).cast("long") for n in range(PROBED + 1) for bits in combinations(range(BLOCK_BITS), n)))

    def turned(block: Column) -> Column:
        return F.transform(flips, lambda flip: F.struct(block["block"].alias("block"), block["bits"].bitwiseXOR(flip).alias("bits")))

    return F.flatten(F.array(*map(turned, _blocks(fingerprint))))


def _windows(docs: DataFrame, item_runs: DataFrame, sizes: DataFrame, similarity: float) -> DataFrame:
    """(row, windows): where to look in each document, as (start, size).

    Each window begins with a run of an item of its size.  Those in which too few
    runs belong to any item to reach the similarity are left out.
    """
    known = broadcast_if_small(item_runs.join(sizes, "item_id").groupBy("run").agg(F.array_sort(F.collect_set("size")).alias("sizes")), items="sizes")
    hits = docs.select("row", F.posexplode(word_runs(F.col("text"))).alias("place", "run")).join(known, "run")
    by_place = hits.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("place", "sizes"))).alias("hits"))

    def from_here(hit: Column, i: Column) -> Column:
        needed = lambda size: F.ceil(size * similarity - 1e-9).cast("int")
        enough = F.filter(hit["sizes"], lambda size: F.try_element_at("hits", i + needed(size))["place"] < hit["place"] + size)
        return F.transform(enough, lambda size: F.struct(hit["place"].alias("start"), size.alias("size")))

    return by_place.select("row", F.flatten(F.transform("hits", from_here)).alias("windows")).filter(F.size("windows") > 0)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """(doc_id, item_id, first_run, n_runs, similarity): the best window of each document for each item it holds.

    first_run is the window's place in the document, counted in words from 0.
    Items of fewer than five words are no evidence of a leak and match nothing;
    neither do null and empty texts, nor rows with a null id.  Repeated rows and
    rows that share an id are reported once.  Empty tables give an empty result,
    and other columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    item_runs = items.select(F.col(item_col).alias("item_id"), F.posexplode(word_runs(F.col(item_text_col))).alias("at", "run")).filter("item_id is not null").distinct().checkpoint()
    known = item_runs.groupBy("item_id", "run").agg(F.count(F.lit(1)).alias("known"))
    sizes = item_runs.groupBy("item_id").agg((F.max("at") + 1).alias("size"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).filter("doc_id is not null").withColumn("row", F.xxhash64("doc_id", "text"))

    places = broadcast_if_small(_windows(texts, item_runs, sizes, similarity), items="windows")
    held = (
        texts.join(places, "row").select("row", "doc_id", word_runs(F.col("text")).alias("runs"), "windows")
        .select("row", "doc_id", "runs", F.inline("windows"))
        .select("row", "doc_id", "start", "size", F.slice("runs", F.col("start") + 1, F.col("size")).alias("inside"))
        .dropDuplicates(["row", "start", "size"]).checkpoint()
    )
    window = ["row", "start", "size"]
    prints = held.select(*window, F.explode("inside").alias("run")).groupBy(*window).agg(_fingerprint(F.col("run")).alias("fingerprint"))
    item_prints = item_runs.join(sizes, "item_id").groupBy("item_id", "size").agg(_fingerprint(F.col("run")).alias("item_print"))
    index = broadcast_if_small(item_prints.select("item_id", "size", "item_print", F.explode(_probes(F.col("item_print"))).alias("key")))
    near = (
        prints.select("*", F.explode(F.array(*_blocks(F.col("fingerprint")))).alias("key")).join(index, ["size", "key"])
        .filter(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS).select(*window, "item_id").distinct()
    )
    compared = [*window, "doc_id", "item_id"]
    counted = held.join(near, window).select(*compared, F.explode("inside").alias("run")).groupBy(*compared, "run").agg(F.count(F.lit(1)).alias("times"))
    verified = (
        counted.join(known, ["item_id", "run"], "left").groupBy(*compared)
        .agg(F.sum("times").alias("own"), F.sum(F.least("times", F.coalesce("known", F.lit(0)))).alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("own") + F.col("size") - F.col("shared"))).filter(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "own"))
    return verified.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        F.col("doc_id").alias(id_col), "item_id", (-F.col("best.start")).alias("first_run"), F.col("best.own").alias("n_runs"), "best.similarity"
    )


def without_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns; rows with a null id stay."""
    row = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col), F.col(text_col)))
    # The caller's columns travel as one, so that no name can clash.
    keyed = docs.select(row.alias("_row"), F.col(text_col).alias("_text"), F.struct("*").alias("_columns"))
    found = benchmark_matches(keyed, items, id_col="_row", text_col="_text", **options).select("_row").distinct()
    return keyed.join(broadcast_if_small(found), "_row", "left_anti").select("_columns.*")


def run_benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
