"""File readers and writers: JSON trees, raw JSON lines, quoted CSV and Parquet layouts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.session import session_settings, work_dir

# Marker written for null in quoted CSV, so that null and the empty string stay apart.
CSV_NULL = "\\N"

_CSV_TEXT_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


# ---------------------------------------------------------------- JSON


def scan_json_tree(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every JSON-lines file under ``path`` (recursively), bound to a declared schema."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Only ``*.json`` files under ``path``, recursively, with inferred types.

    Adds ``_file`` (the file each object came from) so callers can count files.
    The tree is listed once and each file is opened once: its lines are stored under the
    checkpoint folder, and both the types and the rows are taken from there.
    """
    stored = work_dir(spark, "json_lines")
    with many_small_files(spark):
        files = spark.read.options(recursiveFileLookup="true", pathGlobFilter="*.json").text(path)
        # A byte order mark is no part of the first object.
        text = F.regexp_replace("value", "^\ufeff", "").alias("value")
        write_parquet(files.select(text, F.col("_metadata.file_path").alias("_file")).filter(F.col("value").rlike(r"\S")), stored)
    lines = spark.read.parquet(stored)
    schema = spark.read.json(lines.select("value").rdd.map(lambda line: line.value)).schema
    return _parsed_lines(lines, schema)


def _parsed_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The objects in the ``value`` of each line, and its ``_file``; a line that holds an array gives a row per element."""
    fields = T.StructType([f for f in schema.fields if f.name != "_file"])
    if not fields.fields:
        return lines.select("_file")
    one = F.array(F.from_json("value", fields))
    several = F.when(F.col("value").rlike(r"^\s*\["), F.from_json("value", T.ArrayType(fields)))
    return lines.select(F.inline(F.coalesce(several, one)), "_file")


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Settings for reading trees of very many small files within the block.

    Each task reads hundreds of files instead of 32.  The listing leaves out where the blocks of each file
    are stored.  Trees with up to 10,000 folders side by side are listed by the driver, which needs the list:
    tasks would send it a description of every file, and all of them together can exceed what it accepts.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    with session_settings(spark, settings):
        yield


# ---------------------------------------------------------------- CSV


def escape_null_marker(text: Column) -> Column:
    """Text that could be taken for the null marker, with one more backslash in front."""
    return F.regexp_replace(text, r"^(\\+N)", r"\\$1")


def unescape_null_marker(text: Column) -> Column:
    """The text that ``escape_null_marker`` was given."""
    return F.regexp_replace(text, r"^\\(\\+N)", "$1")


def _on_text(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    return df.select(*(change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema))


def write_csv_quoted(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Headed UTF-8 CSV with every field quoted and no trimming; null, '' and the text of the null marker stay apart.

    Fields may hold line breaks, so a file cannot be read in parts; its rows are limited instead.
    """
    (
        _on_text(df, escape_null_marker).write.mode("overwrite")
        .options(quoteAll="true", nullValue=CSV_NULL, maxRecordsPerFile=rows_per_file, **_CSV_TEXT_OPTIONS).csv(path)
    )


def read_csv_quoted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv_quoted`` with a declared schema."""
    rows = (
        spark.read.schema(schema)
        .options(multiLine="true", mode="PERMISSIVE", recursiveFileLookup="true", nullValue=CSV_NULL, **_CSV_TEXT_OPTIONS)
        .csv(path)
    )
    return _on_text(rows, unescape_null_marker)


def scan_csv_folder(spark: SparkSession, path: str, columns: Sequence[str] | None = None, marked_nulls: bool = False) -> DataFrame:
    """All headed CSV files under ``path`` as text columns, headers dropped.

    ``marked_nulls`` says that the files mark nulls as ``write_csv_quoted`` does;
    otherwise every text is taken as it stands.
    """
    reader = spark.read.options(multiLine="true", recursiveFileLookup="true", **_CSV_TEXT_OPTIONS)
    if marked_nulls:
        reader = reader.option("nullValue", CSV_NULL)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return _on_text(reader.csv(path), unescape_null_marker) if marked_nulls else reader.csv(path)


# ---------------------------------------------------------------- Parquet


def write_parquet(df: DataFrame, path: str) -> None:
    """Snappy Parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, by: Sequence[str], in_order: bool = False) -> None:
    """Parquet partitioned by ``by``, replacing earlier content.

    A rebalance on the partition columns first gives each output folder a few
    well-sized files instead of one small file per task and folder.  Rows that already
    lie ``in_order`` of these columns, as those of the fact build do, need no such shuffle,
    nor a sort: a task has a file open for each of its few folders.
    """
    if in_order:
        with session_settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
            df.write.mode("overwrite").partitionBy(*by).parquet(path)
    else:
        df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(path)


def write_clustered(
    df: DataFrame,
    path: str,
    range_by: Sequence[str],
    sort_by: Sequence[str],
    partitions: int | None = None,
) -> None:
    """Parquet whose files hold ranges of ``range_by`` and are sorted by ``sort_by``.

    Files carry tight min/max statistics, so filters on these columns skip whole files
    and row groups.  Where the first column has a very frequent value, the further ones
    split it over several files.  Without ``partitions`` small ranges are put together
    by their size.
    """
    columns = [F.col(c) for c in range_by]
    ranged = df.repartitionByRange(partitions, *columns) if partitions else df.repartitionByRange(*columns)
    ranged.sortWithinPartitions(*sort_by).write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table under ``path``, or no rows of its schema while nothing has been written."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
