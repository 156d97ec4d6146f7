"""Joining large tables with results whose size is known only at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import work_dir

BROADCAST_ROWS = 200_000


def broadcast_if_small(found: DataFrame, rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """``found``, computed once, and marked for broadcast if it has at most ``rows`` rows.

    Meant for narrow rows.  Where they hold an array, ``items`` names it, and its
    elements may be five times ``rows`` in all.  A larger table is joined by a
    shuffle, which the planner splits where keys are skewed.
    """
    found = found.checkpoint()
    if found.limit(rows + 1).count() > rows:
        return found
    if items and (found.agg(F.sum(F.size(items))).first()[0] or 0) > 5 * rows:
        return found
    return F.broadcast(found)


def stored(found: DataFrame, name: str) -> DataFrame:
    """``found``, written compressed to the shared folder and read back."""
    path = work_dir(found.sparkSession, name)
    found.write.option("compression", "zstd").parquet(path)
    return found.sparkSession.read.parquet(path)
