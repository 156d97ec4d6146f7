"""Removing long strings that a corpus repeats, by sorting suffixes.

Every string of 200 bytes that starts at more than one place is removed wherever
it stands.  Sorting all suffixes of a corpus is not needed for that.  Each string has
one anchor, the 64 bytes inside it with the lowest hash, so equal strings have equal
anchors.  Only where an anchor's bytes occur again can a string repeat.

Anchors whose strings are all equal too are settled by counting, which covers
the inside of copies and shared passages.  The others lie near the ends of what
is shared.  Their suffixes are sorted deep-shallow: a multikey sort over the
first 32 bytes, then a blind trie, which looks only at the depths where the
members of a group branch.  Suffixes still together at 200 bytes are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small, stored
from starmart.llm.shingles import mix, row_blocks, text_bytes
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

LENGTH = 200
GRAM = 64
SHALLOW = 32
#: Groups of more surroundings than this are settled by counting their strings across tasks.
LARGE_GROUP = 8000

_REACH = LENGTH - GRAM
#: Low bits of a hash that give way to a place, so that the lowest hash also says where it stands.
_PLACE_BITS = 31
_BASE = np.array([0x9E3779B97F4A7C15 | 1], np.uint64)
_INVERSE = np.array([pow(int(_BASE[0]), -1, 1 << 64)], np.uint64)


class RangeHashes:
    """Hashes of any range of a byte string, each in constant time."""

    def __init__(self, data: np.ndarray):
        steps = np.ones(len(data) + 1, np.uint64)
        steps[1:] = _BASE
        powers = np.multiply.accumulate(steps)
        steps[1:] = _INVERSE
        self._inverse = np.multiply.accumulate(steps)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values from every place on."""
    padded = np.full(-(-(len(values) + width) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: len(values)], ahead[width - 1 : width - 1 + len(values)])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(owner, place, left, right, gram, around): anchors, and a hash of the bytes that their strings reach."""
    low_bits = np.uint64((1 << _PLACE_BITS) - 1)
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for first, last in row_blocks(bounds):
            own, edges = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            place = np.arange(len(own))
            starts = np.flatnonzero(place + LENGTH <= np.repeat(edges[1:], np.diff(edges)))
            if not len(starts):
                continue
            hashes = RangeHashes(own)
            grams = hashes.of(place[: 1 - GRAM], place[GRAM - 1 :] + 1)
            lowest = _sliding_minimum((grams & ~low_bits) | place[: len(grams)].astype(np.uint64), _REACH + 1)
            # The anchor never moves back from one string to the next, so its strings stand in a row.
            at, from_, strings = np.unique((lowest[starts] & low_bits).astype(np.int64), return_index=True, return_counts=True)
            low, high = starts[from_], starts[from_ + strings - 1] + LENGTH
            row = np.searchsorted(edges, at, "right") - 1
            yield pa.record_batch({
                "owner": batch.column("owner").slice(first, last - first).take(pa.array(row)), "place": pa.array(at - edges[row]),
                "left": pa.array((at - low).astype(np.int32)), "right": pa.array((high - at).astype(np.int32)),
                "gram": pa.array(grams[at].view(np.int64)), "around": pa.array(hashes.of(low, high).view(np.int64)),
            })


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that the strings of each anchor reach, in two parts with a key each.

    Strings with little before the anchor share what comes after it, and the others
    share what comes before, so equal strings meet under a key of 132 bytes.
    """
    half = _REACH // 2
    schema = pa.schema([("key", pa.int64()), ("owner", pa.int64()), ("start", pa.int64()), ("copied", pa.bool_()), ("bytes", pa.binary())])
    for batch in batches:
        for text, owner, anchors in zip(batch.column("text"), batch.column("owner").to_pylist(), batch.column("anchors").to_pylist(), strict=True):
            whole, rows = text.as_py().encode(), []
            for a in anchors:
                place, low, high = a["place"], a["place"] - a["left"], a["place"] + a["right"] - LENGTH
                for side, first, last, from_, to in (
                    (0, max(low, place - half), high, place, place + GRAM + half), (1, low, min(high, place - half - 1), place - half, place + GRAM),
                ):
                    if first <= last:
                        key = hashlib.blake2b(whole[from_:to], digest_size=8, salt=bytes([side])).digest()
                        rows.append((int.from_bytes(key, "big", signed=True), owner, first, a["copied"], whole[first : last + LENGTH]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def _suffixes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the surroundings, and the row and place of each 200-byte string in them."""
    data, bounds = text_bytes(table["bytes"].combine_chunks() if isinstance(table["bytes"], pa.ChunkedArray) else table["bytes"])
    number = np.diff(bounds) - LENGTH + 1
    row = np.repeat(np.arange(len(number)), number)
    place = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    return data, row, bounds[:-1][row] + place


def deep_shallow_groups(data: np.ndarray, place: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share 200 bytes with another of their group: their indices, and a number per shared string."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)).view(">u8").reshape(-1).astype(np.uint64)
    active = np.arange(len(place))
    _, group = np.unique(group, return_inverse=True)
    for depth in range(0, LENGTH, 8):
        if not len(active):
            break
        word = words[place[active] + depth]
        leader = np.zeros(int(group.max()) + 1, np.int64)
        leader[group[::-1]] = np.arange(len(group))[::-1]
        if depth < SHALLOW:
            branching = np.ones(len(group), bool)
        else:
            branches = np.zeros(len(leader), bool)
            branches[group[word != word[leader[group]]]] = True
            branching = branches[group]
        if not branching.any():
            continue
        at = np.flatnonzero(branching)
        at = at[np.lexsort((word[at], group[at]))]
        new = np.append(True, (np.diff(group[at]) != 0) | (word[at][1:] != word[at][:-1]))
        group[at] = len(leader) + np.cumsum(new)
        _, group, size = np.unique(group, return_inverse=True, return_counts=True)
        shared = size[group] > 1
        active, group = active[shared], group[shared]
    return active, group


def _repeated_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(owner, start, end) of repeated strings among surroundings that arrive sorted by key."""
    waiting = None

    def settle(table: pa.Table) -> Iterator[pa.RecordBatch]:
        _, key, rows = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
        table = table.filter(pa.array(rows[key] > 1)).combine_chunks()
        if not len(table):
            return
        data, row, place = _suffixes(table)
        bounds = text_bytes(table["bytes"].combine_chunks())[1]
        found, string = deep_shallow_groups(data, place, table["key"].to_numpy()[row])
        if not len(found):
            return
        row, place = row[found], place[found]
        owner, start = table["owner"].to_numpy()[row], table["start"].to_numpy()[row] + place - bounds[:-1][row]
        order = np.lexsort((start, owner, string))
        new_string = np.append(True, np.diff(string[order]) != 0)
        new_start = new_string | np.append(True, (np.diff(owner[order]) != 0) | (np.diff(start[order]) != 0))
        number = np.cumsum(new_string) - 1
        places = np.bincount(number, new_start) + np.bincount(number, table["copied"].to_numpy(zero_copy_only=False)[row][order])
        kept = order[places[number] > 1]
        kept = kept[np.lexsort((start[kept], row[kept]))]
        if len(kept):
            first = np.flatnonzero(np.append(True, np.diff(row[kept]) != 0))
            last = np.append(first[1:], len(kept)) - 1
            yield pa.record_batch({"owner": pa.array(owner[kept][first]), "start": pa.array(start[kept][first]), "end": pa.array(start[kept][last] + LENGTH)})

    for batch in batches:
        table = pa.Table.from_batches([batch] if waiting is None else [*waiting.to_batches(), batch])
        keys = table["key"].to_numpy()
        open_from = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        waiting = table.slice(open_from)
        for start in _key_ranges(keys[:open_from]):
            yield from settle(table.slice(start[0], start[1] - start[0]).combine_chunks())
    if waiting is not None and len(waiting):
        yield from settle(waiting.combine_chunks())


def _key_ranges(keys: np.ndarray, rows: int = 2000) -> Iterator[tuple[int, int]]:
    """Ranges of about ``rows`` sorted keys that keep equal ones together."""
    start = 0
    while start < len(keys):
        end = int(np.searchsorted(keys, keys[min(start + rows, len(keys)) - 1], "right"))
        yield start, end
        start = end


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string_a, string_b, owner, start, copied): every 200-byte string through the anchors, as a hash."""
    for batch in batches:
        for low in range(0, len(batch), 2000):
            table = pa.Table.from_batches([batch.slice(low, 2000)]).combine_chunks()
            data, row, place = _suffixes(table)
            if not len(row):
                continue
            bounds = text_bytes(table["bytes"].combine_chunks())[1]
            hashes = RangeHashes(data).of(place, place + LENGTH)
            reverse = RangeHashes(data[::-1]).of(len(data) - place - LENGTH, len(data) - place)
            yield pa.record_batch({
                "string_a": pa.array(hashes.view(np.int64)), "string_b": pa.array(reverse.view(np.int64)), "owner": pa.array(table["owner"].to_numpy()[row]),
                "start": pa.array(table["start"].to_numpy()[row] + place - bounds[:-1][row]), "copied": pa.array(table["copied"].to_numpy(zero_copy_only=False)[row]),
            })


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes in their spans."""
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
            whole, at, out, n = (text.as_py() or "").encode(), 0, [], 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not n:
                    out.append(whole[at : span["start"]])
                    n += 1
                at = max(at, span["end"])
            out.append(whole[at:])
            kept.append(b"".join(out))
            removed.append(len(whole) - len(kept[-1]))
            runs.append(n)
        yield batch.drop_columns(["text", "spans"]).append_column("kept", pa.array(kept, pa.binary())).append_column("n_removed", pa.array(removed, pa.int64())).append_column("n_spans", pa.array(runs, pa.int64()))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(owner, start, end): byte ranges that cover all repeated strings of ``texts`` (owner, text); ranges may overlap."""
    checkpoint_root(texts.sparkSession)
    anchors = texts.mapInArrow(_anchors, "owner long, place long, left int, right int, gram long, around long")
    again = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram").checkpoint()
    alike = ["gram", "around", "left", "right"]
    repeated = stored(anchors.join(again, "gram"), "repeated_anchors")
    classes = repeated.groupBy(*alike).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("owner", "place")).alias("at")).checkpoint()
    copied = repeated.join(classes.filter("n > 1").select(*alike), alike).select(
        "owner", (F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end")
    )
    mixed = classes.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("gram").checkpoint()
    wanted = (
        classes.join(mixed, "gram")
        .groupBy("at.owner").agg(F.collect_list(F.struct("at.place", "left", "right", (F.col("n") > 1).alias("copied"))).alias("anchors"))
    )
    around = stored(
        texts.join(broadcast_if_small(wanted, items="anchors"), "owner").select("owner", "text", "anchors")
        .mapInArrow(_surroundings, "key long, owner long, start long, copied boolean, bytes binary"),
        "surroundings",
    )
    large = broadcast_if_small(around.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > LARGE_GROUP).select("key"))
    near = around.join(large, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(_repeated_suffixes, "owner long, start long, end long")
    strings = around.join(large, "key", "left_semi").mapInArrow(
        _strings, "string_a long, string_b long, owner long, start long, copied boolean"
    ).checkpoint()
    at = F.struct("owner", "start")
    often = strings.groupBy("string_a", "string_b").agg(F.min(at).alias("low"), F.max(at).alias("high"), F.max("copied").alias("copied")).filter("copied or low != high").select("string_a", "string_b")
    far = strings.join(often, ["string_a", "string_b"]).select("owner", "start", (F.col("start") + LENGTH).alias("end"))
    return copied.unionByName(near).unionByName(far).distinct()


def _merged(spans: Column) -> Column:
    """Sorted spans with those that touch made one."""
    def join(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return F.when(s["start"] <= last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(F.array_append(done, s))

    return F.aggregate(spans, F.slice(spans, 1, 1), join)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; kept holds the bytes left.

    Texts are judged as UTF-8 bytes on the input, not on what is left, and
    strings never cross documents.  n_spans counts the maximal runs removed.

    Null and empty texts, and those under 200 bytes, lose nothing.  Repeated rows
    are copies of each other, so both lose all they share; null ids come back as
    they are.  An empty table gives an empty result; other columns are not looked at.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("owner"), F.col(text_col).alias("text"))
    spans = repeated_spans(texts.select("owner", "text").filter(F.octet_length("text") >= LENGTH))
    per_text = spans.groupBy("owner").agg(_merged(F.array_sort(F.collect_list(F.struct("start", "end")))).alias("spans"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        texts.join(broadcast_if_small(per_text, items="spans"), "owner", "left").select("id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text", "spans")
        .mapInArrow(_cut, f"id {id_type}, n_bytes long, kept binary, n_removed long, n_spans long")
        .select(F.col("id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
    )


def run_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much repeated text was removed, and the digest of what is left."""
    found = without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
