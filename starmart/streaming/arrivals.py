"""Tables fed by streams of arriving files, exact whatever arrives late or twice.

A watermark would forget old events to bound its state, and with them the rows that
arrive after it; one row with a time far in the future would make it forget
everything.  Here the stored table itself says what has arrived: each micro-batch is
compared with the stored rows of its own months, and only new ones are appended.
Batches write folders named after them, so a batch that is repeated after a failure
replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.time import year_month
from starmart.session import checkpoint_root
from starmart.sources.files import path_exists, read_if_present

# The first and last millisecond of the years 1 to 9999.
CALENDAR_MS = (-62_135_596_800_000, 253_402_300_799_999)


def process_arrivals(rows: DataFrame, checkpoint: str, apply: Callable[[DataFrame, str], None]) -> None:
    """Hand everything that has arrived to ``apply(batch, name)``, then stop.

    ``checkpoint`` keeps the progress: the next call goes on where this one ended.
    A batch cut short by a failure comes again under the same name, and names are
    never used for other batches, not even if the progress is lost and all files
    are read anew.
    """
    checkpoint_root(rows.sparkSession)

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.conf.set("spark.sql.adaptive.enabled", "true")
        apply(batch, f"{session.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id:09d}")

    query = rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def calendar_month(ms: Column) -> tuple[Column, Column]:
    """UTC year and month of an epoch-ms column; null where the calendar does not reach."""
    return year_month(F.when(ms.between(*CALENDAR_MS), ms))


@dataclass(frozen=True)
class ArrivedRows:
    """Rows stored by UTC month in which every ``key`` occurs once, however often it arrives.

    ``schema`` lists the stored columns with their types.  They include ``key`` (rows
    with equal keys are the same event) and ``ts`` in epoch milliseconds.
    """

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows with their ``year``, ``month`` and ``batch``; no rows if nothing has arrived."""
        return read_if_present(spark, self.path, f"{self.schema}, year smallint, month smallint, batch string")

    def add(self, rows: DataFrame, batch: str, complete: Callable[[DataFrame], DataFrame] = lambda new: new) -> DataFrame:
        """Append the rows that are not stored yet and return them.

        Only months that the batch holds are searched, and in them only the span of
        time that it covers.  ``complete`` may add columns to the new rows before they are
        stored; rows that are known need none.
        """
        spark = rows.sparkSession
        year, month = calendar_month(F.col("ts"))
        dated = rows.withColumns({"year": year, "month": month})
        spans = dated.groupBy("year", "month").agg(F.min("ts").alias("first"), F.max("ts").alias("last")).collect()
        new = dated.dropDuplicates(["key"])
        if spans and path_exists(spark, self.path):
            reached = reduce(or_, (
                F.col("year").eqNullSafe(F.lit(s.year)) & F.col("month").eqNullSafe(F.lit(s.month)) & F.col("ts").between(s.first, s.last)
                for s in map(_Span.of, spans)
            ))
            stored = self.read(spark).filter(reached & (F.col("batch") != batch)).select("key")
            # The batch is the small side: it first picks the few stored rows that matter.
            new = new.join(stored.join(rows.select("key"), "key", "left_semi"), "key", "left_anti")
        (
            complete(new).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("year", "month", "batch").parquet(self.path)
        )
        return self.read(spark).filter(F.col("batch") == batch).drop("batch")


@dataclass(frozen=True)
class _Span:
    year: int | None
    month: int | None
    first: int
    last: int

    @classmethod
    def of(cls, row) -> _Span:
        return cls(row["year"], row["month"], row["first"], row["last"])


def write_part(rows: DataFrame, path: str, batch: str) -> None:
    """Store what one batch adds to a table; the same batch replaces only its own part."""
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch}")
