"""Pick one row per key by an explicit total order.

The textbook way to take "the latest row per key" is ``row_number()`` over a
window partitioned by the key.  A window sends every row of a key to one
task, so a hot key (one account writing a tenth of the log) becomes one
straggler task holding that whole group.  Here the same choice is expressed as
an aggregate: ``min`` over a struct whose leading fields encode the order.
Spark computes it with a partial aggregate on the map side, so each task
ships at most one candidate per key and the shuffle is bounded by the number
of keys, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One ordering term: a column, its direction and where nulls go."""

    col: str | Column
    descending: bool = False
    nulls_last: bool = False

    def parts(self, i: int) -> list[Column]:
        c = F.col(self.col) if isinstance(self.col, str) else self.col
        out = []
        if self.nulls_last:
            out.append(c.isNull().alias(f"_o{i}n"))
        # Descending order is only defined for numeric columns: the value is negated.
        out.append((-c if self.descending else c).alias(f"_o{i}"))
        return out


def asc(col: str | Column, nulls_last: bool = False) -> By:
    return By(col, False, nulls_last)


def desc(col: str | Column, nulls_last: bool = True) -> By:
    """Numeric descending order; with ``nulls_last`` the nulls come after all values."""
    return By(col, True, nulls_last)


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[By],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the values of the first row in ``order``.

    Ties left by ``order`` are broken by the values themselves (ascending), so
    the result never depends on partitioning or arrival order.
    """
    order_parts = [p for i, b in enumerate(order) for p in b.parts(i)]
    packed = F.struct(*order_parts, *[F.col(v).alias(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.min(packed).alias("_first"))
        .select(*keys, *[F.col("_first")[v].alias(v) for v in values])
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the last row in ascending ``order`` (any column types).

    Ties left by ``order`` go to the largest values, so the result is total.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v).alias(v) for v in values])
    return (
        df.groupBy(*keys)
        .agg(F.max(packed).alias("_last"))
        .select(*keys, *[F.col("_last")[v].alias(v) for v in values])
    )


def completeness(*cols: str) -> Column:
    """Count of non-null values among ``cols`` (an empty string is present)."""
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0)).cast("int")


def most_complete_per_key(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Per key, the distinct attribute variant with the most non-null values.

    Ties go to the smallest attributes in the order given, nulls last.
    """
    variants = df.select(key, *attrs).distinct().withColumn("_score", completeness(*attrs))
    order = [desc("_score")] + [asc(a, nulls_last=True) for a in attrs]
    return first_per_key(variants, [key], order, list(attrs))


def rank_variants(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Every distinct variant with its completeness ``score`` and ``position`` within the key.

    The window runs after ``distinct``, so a key holds one row per variant,
    not one per source row; a hot key does not grow its window partition.
    """
    from pyspark.sql import Window

    variants = df.select(key, *attrs).distinct().withColumn("score", completeness(*attrs))
    w = Window.partitionBy(key).orderBy(
        F.col("score").desc(), *[F.col(a).asc_nulls_last() for a in attrs]
    )
    return variants.withColumn("position", F.row_number().over(w))
