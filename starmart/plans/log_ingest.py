"""Staging of raw, late-delivered log lines.

Lines are parsed once into a string-to-string map (``from_json`` keeps the
text of numbers and nested values), which tells objects from everything else
and lets keys be bound ignoring case.  Typed columns are then cast from the
text: integers through decimal so float epochs (``1.538E12``) are truncated
rather than lost to null.  Lines that are not objects, or lack a whole-number
``ts``, are quarantined with a reason; valid lines are deduplicated by their
text, keeping the first occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.survivorship import asc, first_per_key
from starmart.plans.star import LOG_FIELDS
from starmart.session import work_dir
from starmart.sources.tables import read_table

# Output types of the typed staging columns (lower-case field names).
STAGED_TYPES = {
    "iteminsession": "int", "sessionid": "int", "userid": "int", "status": "smallint",
    "ts": "bigint", "registration": "bigint", "length": "decimal(10,6)",
}
STAGED_COLUMNS = [f.lower() for f in LOG_FIELDS]


def _single_object(line: Column, value_type: str) -> Column:
    """An array that holds the JSON object in ``line``; null when the line is not exactly one value.

    The line is read as the content of an array, so text after the object, a second object
    and an unfinished one all show.
    """
    found = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<map<string,{value_type}>>", {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(found) == 1, found)


def parse_object(line: Column, value_type: str = "string") -> Column:
    """The JSON object in ``line`` as a map; null when the line is not exactly one object.

    Values come as text, or as ``variant`` where their types matter.
    """
    return F.try_element_at(_single_object(line, value_type), F.lit(1))


def field_ignoring_case(m: Column, name: str) -> Column:
    """Value of the first key of ``m`` equal to ``name`` ignoring case."""
    lname = name.lower()
    return F.try_element_at(F.map_values(F.map_filter(m, lambda k, v: F.lower(k) == lname)), F.lit(1))


def _whole_number(text: Column) -> Column:
    """Whether the text is a number without a fraction, as in 5, 5.0 or 1.5E3."""
    t = F.trim(text)
    scaled = t.try_cast("decimal(38,18)")
    exact = F.when(t.rlike("[eE]"), F.coalesce(scaled == F.floor(scaled), F.lit(False))).otherwise(t.rlike(r"^[+-]?[0-9]+(\.0*)?$"))
    return t.try_cast("decimal(38,6)").isNotNull() & exact


def typed(text: Column, spark_type: str) -> Column:
    """Cast field text to ``spark_type``; integers accept float text and truncate it."""
    t = F.trim(text)
    if spark_type in ("int", "smallint", "bigint"):
        return t.try_cast("decimal(38,6)").try_cast(spark_type)
    if spark_type.startswith("decimal"):
        return t.try_cast(spark_type)
    return text


def _typed_fields(get) -> list[Column]:
    return [typed(get(f), STAGED_TYPES.get(f.lower(), "string")).alias(f.lower()) for f in LOG_FIELDS]


def staged_fields(parsed: Column) -> list[Column]:
    """The typed staging columns of a parsed line, keys bound ignoring case."""
    return _typed_fields(lambda f: field_ignoring_case(parsed, f))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_obj`` (parsed map) and ``reason`` (null, 'not_json' or 'no_ts') to raw lines.

    The array is exploded, so that filters on the reason use the parsed map.  With a plain
    column they would parse the line again for every use of it.
    """
    parsed = lines.select("*", F.explode_outer(_single_object(F.col("line"), "string")).alias("_obj"))
    ts_text = field_ignoring_case(F.col("_obj"), "ts")
    reason = F.when(F.col("_obj").isNull(), F.lit("not_json")).when(
        ts_text.isNull() | ~_whole_number(ts_text), F.lit("no_ts")
    )
    return parsed.withColumn("reason", reason)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed staged events from valid lines, one per distinct line text (first occurrence)."""
    valid = classify_lines(lines).filter(F.col("reason").isNull())
    first = first_per_key(valid, ["line"], [asc("file_name"), asc("line_no")], ["file_name", "line_no"])
    staged = first.withColumn("_obj", parse_object(F.col("line")))
    return staged.select("file_name", "line_no", *staged_fields(F.col("_obj")))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line that cannot be staged, with its reason."""
    return classify_lines(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def stage_by_json_paths(lines: DataFrame) -> DataFrame:
    """Stage object lines by fixed JSON paths, the i-th path filling the i-th column, exact case.

    ``json_tuple`` extracts all top-level paths in one parse of each line.
    """
    objects = lines.filter(parse_object(F.col("line")).isNotNull())
    raw = objects.select("file_name", "line_no", F.json_tuple(F.col("line"), *LOG_FIELDS).alias(*[f"_j_{f}" for f in LOG_FIELDS]))
    return raw.select("file_name", "line_no", *_typed_fields(lambda f: F.col(f"_j_{f}")))


def stage_json_files(spark: SparkSession, path: str, ignore_case: bool = True) -> DataFrame:
    """Typed events from every JSON-lines file under ``path``, keys bound by name.

    With ``ignore_case`` a key such as ``UserId`` fills ``userid``; without it
    only exact names bind.  Every object line is kept (repeats included) with
    its file; other lines are skipped (``quarantine_lines`` lists them).
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    objects = lines.withColumn("_obj", parse_object(F.col("line"))).filter(F.col("_obj").isNotNull())
    def get(field: str) -> Column:
        if ignore_case:
            return field_ignoring_case(F.col("_obj"), field)
        return F.try_element_at(F.col("_obj"), F.lit(field))

    return objects.select("file_name", *_typed_fields(get))


# What Spark calls the type of a JSON value, by its first letters, and what JSON calls it.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def field_census(lines: DataFrame, known: Sequence[str] = LOG_FIELDS) -> DataFrame:
    """Every top-level key of the object lines, as spelled, with each type its values have.

    Needs no schema, so fields that nobody foresaw appear too.  ``known`` says whether
    the key is one of the given fields, ignoring case.  A key that a line repeats
    counts once per type.
    """
    names = F.create_map(*(F.lit(t) for pair in _JSON_TYPES.items() for t in pair))

    def spelled_and_typed(entry: Column) -> Column:
        json_type = F.coalesce(names[F.regexp_extract(F.schema_of_variant(entry.value), "^[A-Z]+", 0)], F.lit("number"))
        return F.struct(entry.key.alias("field"), F.when(entry.value.isNull(), "null").otherwise(json_type).alias("type"))

    entries = F.array_distinct(F.transform(F.map_entries(parse_object(F.col("line"), "variant")), spelled_and_typed))
    found = lines.select("file_name", F.inline(entries)).groupBy("field", "type").agg(
        F.count(F.lit(1)).alias("lines"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file")
    )
    is_known = F.lower("field").isin([f.lower() for f in known])
    return found.select("field", "type", is_known.alias("known"), "lines", "first_file", "last_file")


def run_raw_field_census(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the late log lines carry, by spelling and type, to notice a changed feed before it loads as nulls."""
    return field_census(read_table(spark, root, "log_lines"))


def run_log_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stage valid late log lines and write the staging table; returns it as read back."""
    staged = ingest_lines(read_table(spark, root, "log_lines"))
    path = work_dir(spark, "staged_late_events")
    staged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_log_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the lines that cannot be staged apart from the staged events; returns them."""
    bad = quarantine_lines(read_table(spark, root, "log_lines"))
    path = work_dir(spark, "quarantined_log_lines")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_events_by_json_paths(spark: SparkSession, root: str) -> DataFrame:
    """Stage raw log lines by the fixed JSON path list (case-sensitive keys)."""
    return stage_by_json_paths(read_table(spark, root, "log_lines"))
