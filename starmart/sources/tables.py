"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored at ``{root}/{name}.parquet``.

    The scan is lazy: projections and filters applied later are pushed into
    the Parquet reader by Catalyst.
    """
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
