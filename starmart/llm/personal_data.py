"""Personal data in whole texts, by DataFrame functions only.

Well-formed emails, IP addresses, card and phone numbers are found by their
form.  They then serve as seeds: the words around them become lexical patterns.
Patterns and the words they surround make up a graph.  In each round a pattern is
as credible as the share of its words already known as identifiers, and a word in
credible patterns becomes known, with or without digits.  Patterns that end up
with high confidence mark identifiers whose form no rule describes.

Only patterns around enough known identifiers can be credible, so each round reads
the texts for those alone.  Most surround many other words too; a count of set bits,
which is never above the number of different words, rules them out before words are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.joins import broadcast_if_small, stored
from starmart.session import checkpoint_root
from starmart.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MATCHES = "array<struct<start:int,end:int,value:string,gap:string,next:string>>"
SPANS = "array<struct<kind:int,start:int,end:int>>"
#: Each form in full.  Starts are limited to where a run of its characters begins, and repeats give nothing back,
#: so long runs without a match are read once.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Stands for each character of a seed, so that a seed is part of one word and places stay the same.
MASK = "\uffff"
#: Shorter words are never taken for identifiers by their context.
LEAST_LENGTH = 6


def _located(text: Column, form: str) -> Column:
    """(start, end, value, gap, next) of each match, with the text up to the matches before and after it."""
    values, gaps = F.regexp_extract_all(text, F.lit(form), F.lit(0)), F.split(text, form, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))

    def place(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["gap"])
        end = begin + F.length(match["value"])
        one = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"), match["gap"].alias("gap"), match["next"].alias("next"))
        return F.struct(end.alias("at"), F.array_append(state["found"], one).alias("found"))

    around = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), F.slice(gaps, F.lit(2), F.size(values)), lambda gap, after: F.struct(gap.alias("gap"), after.alias("next")))
    matches = F.zip_with(values, around, lambda value, a: F.struct(value.alias("value"), a["gap"].alias("gap"), a["next"].alias("next")))
    return F.aggregate(matches, start, place, lambda state: state["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        numbers = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(numbers, lambda number: (F.length(number) <= 3) & (number.try_cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def well_formed(text: Column) -> Column:
    """All (kind, start, end) found by form, in code points, ordered by kind and start."""
    signs = {"email": "%@%", "ip": "%.%.%.%", "phone": "%+%"}

    def of_kind(kind: str) -> Column:
        valid = F.filter(_located(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))
        spans = F.transform(valid, lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        present = text.like(signs[kind]) if kind in signs else text.rlike(FORMS[kind])
        return F.when(present, spans).otherwise(F.array().cast(SPANS))

    return F.concat(*map(of_kind, KINDS))


def of_kind_count(spans: str, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def _masked(text: Column, base: Column) -> Column:
    """The text with every character of a seed replaced by MASK."""
    def cover(covered: Column, s: Column) -> Column:
        size = s["end"] - s["start"]
        return F.overlay(covered, F.repeat(F.lit(MASK), size), s["start"] + 1, size)

    return F.when(F.size(base) > 0, F.aggregate(base, text, cover)).otherwise(text)


def _context(before: Column, after: Column) -> Column:
    """The lexical patterns of a word: the word before it and the word after it, where these are no seeds."""
    def usable(word: Column) -> Column:
        return word.isNotNull() & (word != "") & ~F.contains(word, F.lit(MASK))

    return F.filter(F.array(
        F.when(usable(before), F.concat(F.lower(before), F.lit(" _"))), F.when(usable(after), F.concat(F.lit("_ "), F.lower(after))),
    ), lambda p: p.isNotNull())


def _seed_edges(scanned: DataFrame) -> DataFrame:
    """(pattern, value, kind) around everything found by form."""
    seeds = scanned.filter(F.size("base") > 0).select("text", "masked", F.explode("base").alias("s"))
    size = F.col("s.end") - F.col("s.start")
    before = F.regexp_extract(F.substring(F.col("masked"), F.lit(1), F.col("s.start")), r"(?<!\S)(\S++)\s++\S*+$", 1)
    after = F.regexp_extract(F.substring(F.col("masked"), F.col("s.end") + 1, F.length("masked")), r"^\S*+\s++(\S++)", 1)
    return seeds.select(
        F.explode(_context(before, after)).alias("pattern"), F.xxhash64(F.substring(F.col("text"), F.col("s.start") + 1, size)).alias("value"), F.col("s.kind").alias("kind")
    ).distinct()


def _word_edges(scanned: DataFrame) -> DataFrame:
    """(row_key, place, pattern, value) for all words outside seeds; place counts words from 0."""
    words = scanned.select("row_key", F.split("masked", r"\s+").alias("words"))
    none = F.array(F.lit(""))
    around = F.arrays_zip(F.concat(none, "words").alias("before"), F.col("words").alias("word"), F.concat(F.slice("words", F.lit(2), F.size("words")), none).alias("after"))
    return (
        words.select("row_key", F.posexplode(around).alias("place", "w"))
        .filter((F.length("w.word") >= LEAST_LENGTH) & ~F.contains(F.col("w.word"), F.lit(MASK)))
        .select("row_key", "place", F.explode(_context(F.col("w.before"), F.col("w.after"))).alias("pattern"), F.xxhash64("w.word").alias("value"))
    )


def _with_places(scanned: DataFrame, places: DataFrame) -> DataFrame:
    """(row_key, added): the spans of the words at these places."""
    parts = F.split("masked", r"\s")
    # Runs of white space count once among places, except that a text may begin with an empty word.
    numbered = F.filter(F.transform(parts, lambda part, at: F.struct(part.alias("part"), at.alias("at"))), lambda p: (p["part"] != "") | (p["at"] == 0))

    def span(p: Column) -> Column:
        word = F.get("numbered", p["place"])
        start = F.length(F.array_join(F.slice("parts", F.lit(1), word["at"]), " ")) + F.when(word["at"] > 0, 1).otherwise(0)
        return F.struct(p["kind"].alias("kind"), start.alias("start"), (start + F.length(word["part"])).alias("end"))

    return (
        scanned.select("row_key", "masked").dropDuplicates(["row_key"]).join(places, "row_key")
        .select("row_key", "places", parts.alias("parts"), numbered.alias("numbered"))
        .select("row_key", F.transform("places", span).alias("added"))
    )


def _confident(seeds: DataFrame, words: DataFrame, confidence: float, support: int) -> DataFrame:
    """(pattern, kind, doubt) of patterns whose words are known to be of one kind."""
    edges = seeds
    known = seeds.select("value", "kind").limit(0).checkpoint()
    while True:
        by_kind = edges.groupBy("pattern", "kind").agg(F.count_distinct("value").alias("n"))
        possible = broadcast_if_small(
            by_kind.groupBy("pattern").agg(F.sum("n").alias("known"), F.max(F.struct("n", "kind")).alias("top"))
            .filter((F.col("top.n") >= support) & (F.col("top.n") >= confidence * F.col("known")))
        )
        unknown = words.join(possible.select("pattern"), "pattern").join(broadcast_if_small(known.select("value")), "value", "left_anti")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("value", F.lit(64)).cast("int"))
        least = unknown.groupBy("pattern").agg(F.bit_count(F.bit_or(bit)).alias("least"))
        enough = F.col("top.n") >= confidence * (F.col("known") + F.coalesce("least", F.lit(0)))
        left = broadcast_if_small(possible.join(least, "pattern", "left").filter(enough).select("pattern", "known", "top"))
        others = unknown.join(left.select("pattern"), "pattern").groupBy("pattern").agg(F.count_distinct("value").alias("others"))
        whole = F.col("known") + F.coalesce("others", F.lit(0))
        patterns = (
            left.join(others, "pattern", "left").filter(F.col("top.n") >= confidence * whole)
            .select("pattern", "top.kind", (1 - F.col("top.n") / (whole + 1)).alias("doubt")).checkpoint()
        )
        if patterns.isEmpty():
            return patterns
        reached = words.join(broadcast_if_small(patterns), "pattern").select("value", "pattern", "kind", "doubt").distinct().groupBy("value", "kind").agg(F.sum(F.log("doubt")).alias("doubt"))
        more = reached.filter(F.exp("doubt") <= 1 - confidence).groupBy("value").agg(F.min_by("kind", "doubt").alias("kind")).join(known, "value", "left_anti").checkpoint()
        if more.isEmpty():
            return patterns
        known = known.unionByName(more).checkpoint()
        edges = seeds.unionByName(words.join(broadcast_if_small(known), "value").select("pattern", "value", "kind").distinct()).checkpoint()


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", confidence: float = 0.9, support: int = 10) -> DataFrame:
    """(id, row_key, base, spans) for every row: what was found by form, and that with what patterns added.

    Spans are (kind, start, end), counted in code points with the end exclusive;
    kind is the place in KINDS.  A pattern needs ``support`` known identifiers of
    one kind, and these must be the share ``confidence`` of all it surrounds.
    Rounds go on until one adds no identifier.
    Added spans are whole words of six characters or more, and never overlap those
    found by form.

    Null and empty texts hold nothing.  Repeated rows and null ids come back as
    they are; row_key is a hash of id and text.  An empty table gives an empty
    result, and other columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    scanned = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_key"), text.alias("text"))
        .withColumn("base", well_formed(F.col("text")))
        .select("id", "row_key", "base", F.when(F.size("base") > 0, F.col("text")).alias("text"), _masked(F.col("text"), F.col("base")).alias("masked")),
        "personal_data",
    )
    words = _word_edges(scanned)
    patterns = _confident(_seed_edges(scanned).checkpoint(), words, confidence, support)
    places = (
        words.join(broadcast_if_small(patterns), "pattern").groupBy("row_key", "place").agg(F.min_by("kind", "doubt").alias("kind"))
        .groupBy("row_key").agg(F.collect_list(F.struct("place", "kind")).alias("places"))
    )
    added = _with_places(scanned, places)
    return scanned.select("id", "row_key", "base").join(added, "row_key", "left").select(
        F.col("id").alias(id_col), "row_key", "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(SPANS)))).alias("spans")
    )


def redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each piece of personal data replaced by its kind, as in ``[email]``; all columns are kept."""
    found = personal_data(docs, id_col, text_col, **options).filter(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS))
    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    # The caller's columns travel as one, so that no name can clash.
    text = F.col("_columns")[text_col]

    def cut(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(apart, F.array_append(state["out"], piece)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate(by_start, start, cut, lambda state: F.concat(F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    keyed = docs.select(F.xxhash64(F.col(id_col), F.coalesce(text_col, F.lit(""))).alias("row_key"), F.struct("*").alias("_columns"))
    joined = keyed.join(broadcast_if_small(found.withColumnRenamed("spans", "_spans")), "row_key", "left")
    changed = F.when(F.col("_spans").isNotNull(), F.col("_columns").withField(text_col, clean)).otherwise(F.col("_columns"))
    return joined.select(changed.alias("_columns")).select("_columns.*")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the number of well-formed items of each kind, their digest, and all spans found."""
    found = personal_data(read_table(spark, root, "documents"))
    counts = [of_kind_count("base", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
