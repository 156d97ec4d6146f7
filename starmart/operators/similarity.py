"""Exact similarity joins of word sets, without comparing all pairs.

The similarity of two sets is the number of common words divided by the number of
words in either set.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def words_of(*texts: Column) -> Column:
    """The distinct runs of letters and digits in the texts, in lower case."""
    runs = F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(runs, F.lower))


def _rarest_first(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each distinct set with its words as an array ordered by how many sets hold them."""
    ranked = sets.select("words", F.explode("words").alias("word")).join(frequency, "word")
    return ranked.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("held_by", "word"))).alias("ranked"))


def _prefix(sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest words of each set: similar sets have at least one of these in common.

    A partner shares at least ``threshold`` of the words of a set, so it cannot miss
    all of the first ``size - threshold * size + 1``.
    """
    size = F.size("ranked")
    length = size - F.ceil(size * F.lit(threshold) - 1e-9).cast("int") + 1
    return sets.select("words", F.explode(F.slice("ranked", F.lit(1), length)).alias("entry")).select("words", "entry.word")


def similar_sets(left: DataFrame, right: DataFrame, threshold: float = 0.5) -> DataFrame:
    """(left_words, right_words, similarity) for all pairs of word sets that are similar enough.

    Both tables have an array column ``words``; equal arrays are compared once.  Every
    pair at or above ``threshold`` (greater than 0) is found.  Pairs are proposed by rare
    words only: in each set the words are ordered by how many sets hold them, and similar
    sets share one of the first.  Sets meet only if the digits of their sizes, in binary,
    allow the similarity.  Sets without words are similar to nothing.
    """
    sets = [t.select(F.array_sort("words").alias("words")).filter(F.size("words") > 0).distinct() for t in (left, right)]
    frequency = sets[0].unionByName(sets[1]).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("held_by"))
    a, b = (_prefix(_rarest_first(s, frequency), threshold) for s in sets)
    a, b = a.withColumnRenamed("words", "left_words"), b.withColumnRenamed("words", "right_words")
    sizes = F.size("left_words"), F.size("right_words")
    fits = (F.least(*sizes) >= F.greatest(*sizes) * F.lit(threshold) - 1e-9)
    apart = math.ceil(-math.log2(threshold) - 1e-9)
    digits = F.length(F.bin(F.size("left_words"))), F.length(F.bin(F.size("right_words")))
    a = a.withColumn("digits", digits[0])
    b = b.withColumn("digits", F.explode(F.sequence(digits[1] - apart, digits[1] + apart)))
    proposed = a.join(b, ["word", "digits"]).filter(fits).select("left_words", "right_words").distinct()
    common = F.size(F.array_intersect("left_words", "right_words"))
    return proposed.withColumn("similarity", common / (sizes[0] + sizes[1] - common)).filter(F.col("similarity") >= threshold)


def _parts(threshold: float) -> Column:
    """All subsets of ``words`` that can be what the set has in common with a similar one."""
    grown = F.aggregate(
        "words", F.array(F.array().cast("array<string>")),
        lambda parts, word: F.concat(parts, F.transform(parts, lambda part: F.array_append(part, word))),
    )
    return F.explode(F.filter(grown, lambda part: F.size(part) >= F.size("words") * F.lit(threshold) - 1e-9))


def _fingerprint(words: str) -> Column:
    """128 bits that stand for a sorted array of words."""
    return F.struct(*[F.xxhash64(F.lit(i), words).alias(f"half{i}") for i in range(2)])


def most_similar(asked: DataFrame, known: DataFrame, label: str, threshold: float = 0.5, short: int = 10) -> DataFrame:
    """(words, ``label``, similarity): for each set of ``asked`` the most similar set of ``known``.

    Both tables have an array column ``words``.  Asked sets without a set at or above
    ``threshold`` (greater than 0) are left out; ties go to the smallest ``label``.

    What two sets have in common is a subset of both.  Among the known sets that hold a
    subset, the smallest is the most similar one, so each subset needs to remember only
    that one, and the work grows with the number of sets and not of pairs.  Subsets are many,
    so they are compared by their fingerprints.  Sets of more than ``short`` words have too
    many subsets: pairs with such a set are found by ``similar_sets``.
    """
    checkpoint_root(asked.sparkSession)
    asked, known = (t.withColumn("words", F.array_sort("words")).filter(F.size("words") > 0) for t in (asked.select("words"), known.select("words", label)))
    # The numbers stand for the sets beside their many subsets, so they are stored before they are used.
    asked = asked.distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    known = known.groupBy("words").agg(F.min(label).alias(label))
    size, is_short, common = F.size("words").alias("size"), F.size("words") <= short, F.size("part").alias("common")
    smallest = known.filter(is_short).select(_parts(threshold).alias("part"), size, label).select(_fingerprint("part").alias("part"), F.struct("size", common, label).alias("set"))
    smallest = smallest.groupBy("part").agg(F.min("set").alias("set"))
    parts = asked.filter(is_short).select("number", size, _parts(threshold).alias("part")).withColumn("part", _fingerprint("part"))
    similarity = F.col("set.common") / (F.col("size") + F.col("set.size") - F.col("set.common"))
    # The planner cannot foresee how many subsets there are, so it must not broadcast them.
    by_part = parts.join(smallest.hint("merge"), "part").select("number", similarity.alias("similarity"), F.col("set")[label].alias(label)).filter(F.col("similarity") >= threshold)
    # A partner of a long set has at least this many words.
    near_long = F.size("words") >= (short + 1) * threshold - 1e-9
    pairs = similar_sets(asked.filter(~is_short), known.filter(near_long), threshold).unionByName(
        similar_sets(asked.filter(is_short & near_long), known.filter(~is_short), threshold)
    )
    by_pair = pairs.join(known.withColumnRenamed("words", "right_words"), "right_words").select(F.col("left_words").alias("words"), "similarity", label)
    # The smallest pair is the most similar set with the lowest label.
    best = F.min(F.struct((-F.col("similarity")).alias("distance"), label)).alias("best")
    short_best = by_part.groupBy("number").agg(best).join(asked, "number").select("words", (-F.col("best.distance")).alias("similarity"), F.col("best")[label].alias(label))
    found = short_best.unionByName(by_pair).groupBy("words").agg(best)
    return found.select("words", F.col("best")[label].alias(label), (-F.col("best.distance")).alias("similarity"))
