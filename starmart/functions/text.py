"""Text expressions: trimming, null-propagating concatenation, casing, terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(s: Column) -> Column:
    """Lower-case, trim spaces at both ends and collapse inner runs of spaces."""
    return F.regexp_replace(F.trim(F.lower(s)), " +", " ")


def full_name(first: Column, last: Column, sep: str = " ") -> Column:
    """``first + sep + last``; null when either part is null."""
    return F.concat(first, F.lit(sep), last)


def capitalize_first(s: Column) -> Column:
    """First character upper case and every other character lower case."""
    return F.concat(F.upper(s.substr(F.lit(1), F.lit(1))), F.lower(s.substr(F.lit(2), F.length(s))))


def null_safe_amount(*terms: Column) -> Column:
    """Sum of the terms with missing ones taken as 0."""
    return sum((F.coalesce(t, F.lit(0)) for t in terms), F.lit(0))


# English stop words removed from film search terms.
STOP_WORDS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "into",
    "is", "it", "of", "on", "or", "that", "the", "to", "with",
]


def search_terms(*texts: Column, stop_words: list[str] | None = None) -> Column:
    """Sorted distinct lower-case words (runs of letters and digits) minus stop words."""
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(t, F.lit("")) for t in texts]))
    words = F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{N}]+"), 0)
    stops = F.array(*[F.lit(w) for w in (STOP_WORDS if stop_words is None else stop_words)])
    return F.array_sort(F.array_distinct(F.array_except(words, stops)))
