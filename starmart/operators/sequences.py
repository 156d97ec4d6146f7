"""Ordered, per-key sequence operators that stay balanced under key skew.

``lag`` over ``Window.partitionBy(user)`` sends all of a user's events to one
task; one account writing a tenth of a 100 TB log would make that task hold
10 TB.  These operators partition windows by (key, time bucket) instead and
repair the bucket boundaries from a small per-bucket summary table (one row per
key and bucket, bounded by the time span, not by the data volume).  The
summary joins back on the same (key, bucket) clustering the windows already
produced, so the events are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str], carry: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], *[F.col(c).alias(c) for c in carry])


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row of the same key.

    Rows of a key are ordered by ``order`` (ascending, the columns must totally
    order a key's rows).  ``bucket`` must be non-decreasing along that order
    (for example the hour of a timestamp that leads ``order``).
    """
    b = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = b.withColumn("_rn", F.row_number().over(w_in))
    for c in carry:
        inner = inner.withColumn(prefix + c, F.lag(c).over(w_in))
    last = b.groupBy(key, "_bucket").agg(F.max(_order_struct(order, carry)).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    boundary = last.select(key, "_bucket", F.lag("_last").over(w_b).alias("_before"))
    joined = inner.join(boundary, [key, "_bucket"], "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col("_before")[c]).otherwise(F.col(prefix + c)),
        )
    return joined.drop("_bucket", "_rn", "_before")


def gap_session_numbers(
    df: DataFrame,
    key: str,
    ts: str,
    gap: int,
    bucket: Column,
) -> DataFrame:
    """Add ``session_no``: per key, a new session starts when ``ts`` jumps by more than ``gap``.

    ``ts`` must totally order a key's rows for the numbering to be unique; ties
    fall in the same session either way, because a zero gap never starts one.
    The running count of session starts is a within-bucket running sum plus the
    number of starts in the key's earlier buckets.
    """
    prev = with_previous(df, key, [ts], bucket, [ts], prefix="_p_")
    flagged = prev.withColumn(
        "_start", F.coalesce((F.col(ts) - F.col("_p_" + ts)) > gap, F.lit(True)).cast("long")
    ).withColumn("_bucket", bucket)
    # A range frame gives rows tied on ``ts`` the same running count.
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)
    running = flagged.withColumn("_run", F.sum("_start").over(w_in))
    per_bucket = flagged.groupBy(key, "_bucket").agg(F.sum("_start").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        running.join(offsets, [key, "_bucket"])
        .withColumn("session_no", F.col("_off") + F.col("_run"))
        .drop("_bucket", "_run", "_off", "_start", "_p_" + ts)
    )


def with_next(rows: DataFrame, keys: Sequence[str], at: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the next greater ``at`` of the same keys, null on their last row.

    Keys and ``at`` are not null and identify a row; ``bucket`` never falls as ``at`` rises.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    inner = bucketed.withColumn(name, F.lead(at).over(Window.partitionBy(*keys, "_bucket").orderBy(at)))
    firsts = bucketed.groupBy(*keys, "_bucket").agg(F.min(at).alias("_first"))
    following = firsts.select(*keys, "_bucket", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_following"))
    joined = inner.join(following, [*keys, "_bucket"])
    return joined.withColumn(name, F.coalesce(name, "_following")).select(*rows.columns, name)


def with_running_total(rows: DataFrame, keys: Sequence[str], at: str, bucket: Column, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same keys up to this one.

    The same holds for keys, ``at`` and ``bucket`` as in ``with_next``.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    so_far = Window.partitionBy(*keys, "_bucket").orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    inner = bucketed.withColumn(name, F.sum(amount).over(so_far))
    sums = bucketed.groupBy(*keys, "_bucket").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    joined = inner.join(before, [*keys, "_bucket"])
    return joined.withColumn(name, F.col(name) + F.col("_before")).select(*rows.columns, name)


def span_changes(spans: DataFrame, keys: Sequence[str], start: Column, end: Column) -> DataFrame:
    """(keys, at, change): by how much the number of open spans changes, and when.

    A span counts from ``start`` until just before ``end``; without an end it stays open.
    Times at which as many spans end as begin have no row.
    """
    ends = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    each = spans.select(*keys, F.inline(ends)).filter(F.col("at").isNotNull())
    return each.groupBy(*keys, "at").agg(F.sum("change").alias("change")).filter("change != 0")
