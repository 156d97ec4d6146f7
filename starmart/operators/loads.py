"""Table maintenance as pure functions of DataFrames, plus safe Parquet writes.

Parquet tables have no UPDATE, DELETE or MERGE, so each mutation computes the
table's next state from the current state and a batch, then writes it.  A
state is never overwritten in place while it is being read: ``VersionedTable``
writes each new state to a fresh version folder and reads from there.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import checkpoint_root, scratch_dir
from starmart.sources.files import path_exists


def upsert_by_key(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace every column of existing ones (nulls included).

    ``updates`` must be unique on ``keys`` (reduce it first with a survivorship
    operator).  Both sides shuffle once on the key.
    """
    kept = target.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def upsert_if_newer(target: DataFrame, updates: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Upsert where an existing row is replaced only when the update's ``version`` is not older.

    Applying batches in any order, or applying one twice, gives the same table.
    """
    t = target.alias("t")
    u = updates.alias("u")
    cond = None
    for k in keys:
        term = F.col(f"t.{k}") == F.col(f"u.{k}")
        cond = term if cond is None else cond & term
    joined = t.join(u, cond, "full_outer")
    take_update = F.col(f"u.{keys[0]}").isNotNull() & (
        F.col(f"t.{keys[0]}").isNull() | (F.col(f"u.{version}") >= F.col(f"t.{version}"))
    )
    return joined.select(
        *[F.when(take_update, F.col(f"u.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    )


def stamp_updates(target: DataFrame, updates: DataFrame, keys: Sequence[str], stamp_col: str, now: Column) -> DataFrame:
    """Upsert ``updates`` and set ``stamp_col = now`` on every row it touched, changed or not."""
    stamped = updates.withColumn(stamp_col, now.cast(target.schema[stamp_col].dataType))
    return upsert_by_key(target, stamped, keys)


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` holds; other rows keep their values."""
    return df.withColumns(
        {c: F.when(condition, v).otherwise(F.col(c) if c in df.columns else F.lit(None)) for c, v in assignments.items()}
    )


def update_from_join(df: DataFrame, lookup: DataFrame, on: Sequence[str], assignments: Mapping[str, str]) -> DataFrame:
    """Set columns from the matching row of a key-unique ``lookup``; unmatched rows keep theirs.

    ``assignments`` maps a target column to a lookup column.  The row count is
    unchanged because ``lookup`` is first reduced to one row per key.
    """
    one = lookup.groupBy(*on).agg(*[F.first(src, ignorenulls=False).alias(f"_u_{dst}") for dst, src in assignments.items()])
    one = one.withColumn("_matched", F.lit(True))
    joined = df.join(one, list(on), "left")
    out = joined.withColumns(
        {dst: F.when(F.col("_matched"), F.col(f"_u_{dst}")).otherwise(F.col(dst)) for dst in assignments}
    )
    return out.select(*df.columns)


def apply_defaults(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column]) -> DataFrame:
    """Conform ``df`` to ``schema``: absent columns get their default (or null), present ones keep values.

    Explicit nulls in a present column stay null; defaults apply to absent
    columns only, as a column default does for an INSERT that omits it.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def key_map_from_duplicates(df: DataFrame, key: str, identity: Column) -> DataFrame:
    """(old_key, new_key) sending every key of a duplicate group to the group's smallest key.

    Groups are rows with equal non-null ``identity``; singletons map to nothing.
    """
    groups = df.select(F.col(key), identity.alias("_id")).filter(F.col("_id").isNotNull())
    survivors = groups.groupBy("_id").agg(F.min(key).alias("new_key"), F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return (
        groups.join(survivors.select("_id", "new_key"), "_id")
        .filter(F.col(key) != F.col("new_key"))
        .select(F.col(key).alias("old_key"), "new_key")
    )


def cascade_key_update(child: DataFrame, fk: str, key_map: DataFrame) -> DataFrame:
    """Rewrite ``child.fk`` through an old → new key map; unmapped keys and nulls stay."""
    m = key_map.select(F.col("old_key").alias("_old"), F.col("new_key").alias("_new"))
    joined = child.join(m, F.col(fk) == F.col("_old"), "left")
    return joined.withColumn(fk, F.coalesce(F.col("_new"), F.col(fk))).select(*child.columns)


def replace_partition(df: DataFrame, table_path: str, spec: Mapping[str, object]) -> None:
    """Overwrite exactly one partition (``spec`` = partition column → value) of a Parquet table.

    The partition folder is replaced even when ``df`` is empty, so a period
    reloaded with no rows is cleared.  Other partitions are not touched.
    """
    sub = "/".join(f"{k}={v}" for k, v in spec.items())
    df.drop(*spec.keys()).write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{sub}")


def in_partitions_of(rows: DataFrame, by: Sequence[str]) -> Column | None:
    """The condition that selects the partitions which ``rows`` belong to; None without rows."""
    parts = rows.select(*by).distinct().collect()
    return reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(part[c])) for c in by)) for part in parts)) if parts else None


def rewrite_table(
    spark: SparkSession, path: str, change: Callable[[DataFrame], DataFrame], by: Sequence[str] = (), where: Column | None = None,
    keeps_partitions: bool = False,
) -> None:
    """Replace a stored table, partitioned ``by``, with what ``change`` makes of it, and keep no earlier copy.

    ``where`` selects partitions; only these are read and replaced.  The new state is
    complete in a folder of its own before the table is touched, and that folder is
    removed once the table holds it.  It has the same partitions, so that the rows lie
    together when the table is written, without a shuffle.

    ``keeps_partitions`` says that ``change`` leaves rows in every partition.  The new
    files of all partitions are then complete before Spark moves them into the place of
    the old ones, so the rows are read and written once instead of twice.
    """
    stored = spark.read.parquet(path)
    changed = change(stored if where is None else stored.filter(where))
    if by and keeps_partitions:
        changed.write.mode("overwrite").partitionBy(*by).option("partitionOverwriteMode", "dynamic").parquet(path)
        return
    with scratch_dir(spark, "rewrite") as staged:
        changed.write.partitionBy(*by).parquet(staged)
        writer = spark.read.parquet(staged).write.mode("overwrite").partitionBy(*by)
        writer.option("partitionOverwriteMode", "static" if where is None else "dynamic").parquet(path)


def append_missing(rows: DataFrame, table_path: str, keys: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Append the rows whose keys a table partitioned ``by`` lacks, and return them.

    ``rows`` hold each key once, and a key always belongs to the same partition.
    Null equals null.  Only partitions that the rows belong to are read, and no stored
    file is rewritten, so the files of all other partitions stay as they are.
    Running the same load again appends nothing.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    new = rows.checkpoint()
    touched = in_partitions_of(new, by)
    if touched is not None and path_exists(spark, table_path):
        wanted = new.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        stored = spark.read.parquet(table_path).filter(touched).select(*keys)
        # The rows are the small side: they first pick the few stored keys that matter.
        held = stored.join(wanted, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in keys)), "left_semi").distinct()
        held = held.select(*[F.col(k).alias(f"_held_{k}") for k in keys])
        new = new.join(held, reduce(and_, (F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys)), "left_anti").checkpoint()
    new.hint("rebalance", *by).write.mode("append").partitionBy(*by).parquet(table_path)
    return new


class VersionedTable:
    """A Parquet table whose successive states are kept as ``version=N`` partitions.

    ``write`` materialises a new state (typically computed from the current
    one) into the next version folder, so nothing is overwritten while it is
    being read; ``read`` returns the newest state.  The current version is
    the highest committed version folder, found the first time it is needed
    and then tracked by the instance, which assumes one writer per table at a
    time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._version: int | None = None

    def latest_version(self) -> int:
        """Highest version whose write committed (it has a ``_SUCCESS`` marker), 0 if none.

        A write cut short by a lost driver leaves a folder without the marker;
        it is ignored, and the next write replaces it.
        """
        if self._version is None:
            jvm = self.spark.sparkContext._jvm
            hadoop_path = jvm.org.apache.hadoop.fs.Path
            fs = hadoop_path(self.path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            markers = fs.globStatus(hadoop_path(f"{self.path}/version=*/_SUCCESS")) or []
            versions = [int(m.getPath().getParent().getName().split("=", 1)[1]) for m in markers]
            self._version = max(versions, default=0)
        return self._version

    def read(self) -> DataFrame | None:
        v = self.latest_version()
        if v == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/version={v}")

    def write(self, df: DataFrame) -> DataFrame:
        v = self.latest_version() + 1
        df.write.mode("overwrite").parquet(f"{self.path}/version={v}")
        self._version = v
        return self.read()


def reset_tables(
    spark: SparkSession, namespace: str, tables: Mapping[str, tuple[T.StructType, str]], location: str
) -> None:
    """Create ``namespace`` and drop and recreate each typed, commented Parquet table.

    ``tables`` maps a table name to (schema, comment).  Each table is an
    external table at ``location/<name>``; loads then replace its files, and
    SQL users can query it by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for name, (schema, comment) in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{location.rstrip('/')}/{name}")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE `{namespace}`.`{name}` ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{name}' COMMENT '{comment.replace(chr(39), chr(39) * 2)}'"
        )
