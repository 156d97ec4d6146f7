"""The monthly load straight from raw files: one month's log folder and the song files.

The caller says where each staged column lies in a log line, so a feed that nests or
renames its fields needs no code.  Facts are stored by load period: a month's folder
replaces exactly its own facts, wherever its late rows belong in time.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.loads import VersionedTable, append_missing, replace_partition
from starmart.plans.jobs import LOG_EVENT_SCHEMA, SONG_FILE_SCHEMA, period_prefix
from starmart.plans.log_ingest import parse_object
from starmart.plans.star import dim_artist, dim_song, dim_time, fact_without_ids, latest_user_plays, latest_user_rows
from starmart.session import scratch_dir
from starmart.sources.files import many_small_files, path_exists, scan_json_tree, write_parquet

_FIRST_KEY = re.compile(r"""\$(?:\.([^.\[\]]+)|\['([^']+)'\])(.*)""", re.DOTALL)


def value_at(parsed: Column, path: str, spark_type: str) -> Column:
    """The value at a JSON path of an object parsed to variants; null if it is absent or of another type.

    Keys match exactly.  Paths are written as in ``$.user.userId`` or ``$['user'].ids[0]``.
    """
    found = _FIRST_KEY.fullmatch(path)
    if not found:
        raise ValueError(f"not the path of a field: {path!r}")
    return F.try_variant_get(F.try_element_at(parsed, F.lit(found[1] or found[2])), "$" + found[3], spark_type)


def stage_month_folder(spark: SparkSession, root: str, year: int, month: int, paths: Mapping[str, str]) -> DataFrame:
    """The events of one month's log folder, each column filled from its JSON path.

    ``paths`` maps each field of a log event to its path; a field without a path is
    null.  Only files under ``root/log_data/YYYY/MM/`` are listed and read.  A missing
    or empty folder gives no rows, and lines that are no JSON objects are left out.
    """
    unknown = set(paths) - set(LOG_EVENT_SCHEMA.names)
    if unknown:
        raise ValueError(f"not fields of a log event: {', '.join(sorted(unknown))}")
    folder = f"{root}/{period_prefix(year, month)}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], LOG_EVENT_SCHEMA)
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    # Each line is parsed once; nested fields are then read from the parsed values.
    parsed = lines.select(parse_object(F.col("value"), "variant").alias("event")).filter(F.col("event").isNotNull())
    return parsed.select(*(
        (value_at(F.col("event"), paths[f.name], f.dataType.simpleString()) if f.name in paths else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in LOG_EVENT_SCHEMA
    ))


def load_month_folder(spark: SparkSession, root: str, out: str, year: int, month: int, paths: Mapping[str, str]) -> DataFrame:
    """Stage one month's folder, match its plays to the song files, write facts and dimensions; returns the month's facts.

    * ``out/stage_events`` is replaced by the month's events.
    * ``out/fact_songplays/period=YYYYMM`` is replaced; other periods stay untouched.
    * ``out/dim_song`` and ``out/dim_artist`` are rebuilt from ``root/song_data``.
    * ``out/dim_user`` keeps users of other months, and a user's latest play wins in any order of loads.
    * ``out/dim_time`` gains the times it lacks.

    Loading a month again gives the same tables.  ``year`` and ``month`` of a fact are
    those of its time, so late rows may show another month than the folder's.
    """
    staged_path, period = f"{out}/stage_events", f"{year:04d}{month:02d}"
    write_parquet(stage_month_folder(spark, root, year, month, paths), staged_path)
    staged = spark.read.parquet(staged_path)
    with scratch_dir(spark, "parsed_songs") as parsed:
        # The song files are opened once; three tables are made of them.
        with many_small_files(spark):
            write_parquet(scan_json_tree(spark, f"{root}/song_data", SONG_FILE_SCHEMA), parsed)
        songs = spark.read.parquet(parsed)
        replace_partition(fact_without_ids(staged, songs), f"{out}/fact_songplays", {"period": period})
        write_parquet(dim_song(songs), f"{out}/dim_song")
        write_parquet(dim_artist(songs), f"{out}/dim_artist")

    users = VersionedTable(spark, f"{out}/dim_user")
    batch, current = latest_user_plays(staged), users.read()
    users.write(batch if current is None else latest_user_rows(current.unionByName(batch)))
    append_missing(dim_time(staged), f"{out}/dim_time", ["start_time"], ["year", "month"])
    return spark.read.parquet(f"{out}/fact_songplays/period={period}")
