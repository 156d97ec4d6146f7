"""Counting which items occur together, however large a basket is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shared_baskets(rows: DataFrame, basket: str, item: str, block: int = 500) -> DataFrame:
    """(item, partner, baskets): in how many baskets two different items occur together.

    Items of a basket are dealt to blocks of about ``block``, and blocks are compared
    two by two as rows of their own.  A basket with 10,000 items becomes 210 small
    pieces of work instead of one task.  Pairs are counted before they are shuffled, and
    each only in one direction.
    Rows with a null basket or item are left out, and repeated ones count once.
    """
    items = rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).dropna().distinct()
    sizes = items.groupBy("basket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = items.join(sizes, "basket").withColumn("mine", F.pmod(F.xxhash64("item"), "blocks").cast("int"))
    left = dealt.select("basket", "item", F.col("mine").alias("row"), F.explode(F.sequence("mine", F.col("blocks") - 1)).alias("column"))
    right = dealt.select("basket", F.col("item").alias("partner"), F.col("mine").alias("column"), F.explode(F.sequence(F.lit(0), "mine")).alias("row"))
    # The rows lie together by basket already, and the join would leave them so: deal the blocks out.
    blocks = ["basket", "row", "column"]
    together = left.repartition(*blocks).join(right.repartition(*blocks), blocks)
    once = together.filter((F.col("row") < F.col("column")) | (F.col("item") < F.col("partner")))
    counted = once.groupBy(F.least("item", "partner").alias("a"), F.greatest("item", "partner").alias("b")).agg(F.count(F.lit(1)).alias("baskets"))
    both = F.inline(F.array(*[F.struct(F.col(x).alias("item"), F.col(y).alias("partner")) for x, y in ("ab", "ba")]))
    return counted.select("baskets", both).select("item", "partner", "baskets")


def top_partners(shared: DataFrame, n: int) -> DataFrame:
    """The ``n`` partners of each item with the most common baskets, ranked; ties go to the smaller partner."""
    order = Window.partitionBy("item").orderBy(F.col("baskets").desc(), "partner")
    return shared.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
