"""Column expressions that parse the raw catalog export.

Every field of the export is text. These turn packed lists into arrays and
free-form dates and numbers into typed values with built-in expressions
only, so a whole export is parsed in one narrow, code-generated pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import col

# White space removed from both ends of a field: ASCII white space plus the
# Unicode spaces and separators, matching Python's str.strip().
WHITE_SPACE = (r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
               r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# Values that mean "missing" in the export, compared before stripping.
MISSING_MARKERS = ["", "null"]

# The export's genre lists may start with a junk prefix of this many tokens
# (29 genre names, twice).
GENRE_JUNK_PREFIX = 58

# English month names, January first; compared case-insensitively.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june",
               "july", "august", "september", "october", "november", "december"]

# Date patterns, tried in this order; the first one found anywhere in the
# text wins: "Month day[st|nd|rd|th] year", "Month year", "year".
WORD = r"[\p{L}\p{N}_]+"
DAY_MONTH_YEAR = rf"({WORD})\s+([0-9]{{1,2}})(?:st|nd|rd|th)?\s+([0-9]{{4}})"
MONTH_YEAR = rf"({WORD})\s+([0-9]{{4}})"
YEAR = r"([0-9]{4})"

INTEGER = r"^[+-]?[0-9]+$"


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space, keeping inner space, case and Unicode."""
    return F.regexp_replace(col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def clean_text(c: str | Column, stripped: str | Column | None = None) -> Column:
    """NULL for a missing value ('' or 'null', tested before stripping), else the stripped text.

    `stripped` may name an already stripped copy of the column.
    """
    v = col(c)
    s = strip(v) if stripped is None else col(stripped)
    return F.when(v.isNull() | v.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(s)


def with_stripped(df: DataFrame, columns: list[str], prefix: str = "_s_") -> DataFrame:
    """Add a stripped copy `<prefix><column>` of each column, so later rules strip only once."""
    return df.withColumns({f"{prefix}{c}": strip(c) for c in columns})


def split_stripped(c: str | Column) -> Column:
    """Split on ',' and strip every token; empty tokens are kept."""
    return F.transform(F.split(F.coalesce(col(c), F.lit("")), ","), lambda x: strip(x))


def author_list(c: str | Column, limit: int = 3) -> Column:
    """The first `limit` non-empty, stripped names of a packed author list; repeats use up slots."""
    return F.slice(F.filter(split_stripped(c), lambda x: x != ""), 1, limit)


def genre_list(c: str | Column, limit: int = 5, junk_prefix: int = GENRE_JUNK_PREFIX) -> Column:
    """Repaired genres: drop the junk prefix when the list is longer than it, then the first
    `limit` distinct non-empty tokens in order."""
    tokens = split_stripped(c)
    n = F.size(tokens)
    kept = F.when(n > junk_prefix, F.slice(tokens, junk_prefix + 1, F.greatest(n - junk_prefix, F.lit(1))))
    kept = kept.otherwise(tokens)
    return F.slice(F.array_distinct(F.filter(kept, lambda x: x != "")), 1, limit)


def _month_number(word: Column) -> Column:
    """1-12 for a full English month name in any case, else NULL."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(word))
    return F.when(pos > 0, pos.cast("int"))


def with_parsed_date(df: DataFrame, source: str, out: str, invalid: str | None = None) -> DataFrame:
    """Add `out`, the free-form date in `source` as a DATE, and optionally `invalid`.

    The first pattern found anywhere in the stripped text wins; missing
    parts are 1. A word that is not a full month name gives NULL with no
    fallback to a later pattern; an impossible day (February 30) gives NULL,
    and `invalid` marks exactly those rows. Each pattern is evaluated once
    per row, in stages, to keep generated code small.
    """
    s, g = f"_{out}_text", f"_{out}_"
    df = df.withColumn(s, strip(source))
    df = df.withColumns({
        g + "m1": F.regexp_extract(s, DAY_MONTH_YEAR, 1), g + "d1": F.regexp_extract(s, DAY_MONTH_YEAR, 2),
        g + "y1": F.regexp_extract(s, DAY_MONTH_YEAR, 3), g + "m2": F.regexp_extract(s, MONTH_YEAR, 1),
        g + "y2": F.regexp_extract(s, MONTH_YEAR, 2), g + "y3": F.regexp_extract(s, YEAR, 1),
    })
    which = (F.when(F.col(g + "m1") != "", F.lit(1)).when(F.col(g + "m2") != "", F.lit(2))
             .when(F.col(g + "y3") != "", F.lit(3)))
    df = df.withColumn(g + "w", which)
    w = F.col(g + "w")
    df = df.withColumns({
        g + "year": F.when(w == 1, F.col(g + "y1")).when(w == 2, F.col(g + "y2")).when(w == 3, F.col(g + "y3")),
        g + "month": (F.when(w == 1, _month_number(F.col(g + "m1"))).when(w == 2, _month_number(F.col(g + "m2")))
                      .when(w == 3, F.lit(1))),
        g + "day": F.when(w == 1, F.col(g + "d1").cast("int")).when(w.isin(2, 3), F.lit(1)),
    })
    text = F.concat_ws("-", F.col(g + "year"), F.col(g + "month").cast("string"), F.col(g + "day").cast("string"))
    df = df.withColumn(out, F.when(F.col(g + "month").isNotNull() & F.col(g + "day").isNotNull(),
                                   F.try_to_date(text, "yyyy-M-d")))
    if invalid:
        df = df.withColumn(invalid, F.coalesce((w == 1) & F.col(g + "month").isNotNull() & F.col(out).isNull(),
                                               F.lit(False)))
    helpers = [s] + [g + x for x in ("m1", "d1", "y1", "m2", "y2", "y3", "w", "year", "month", "day")]
    return df.drop(*helpers)


def parse_int(c: str | Column, kind: str = "int", is_stripped: bool = False) -> Column:
    """The stripped text as an integer; NULL when it is not one (or is out of range)."""
    s = col(c) if is_stripped else strip(col(c))
    return F.when(s.rlike(INTEGER), s.try_cast(kind))


def parse_decimal(c: str | Column, kind: str = "decimal(20,10)", is_stripped: bool = False) -> Column:
    """The stripped text as a decimal number; NULL when it is not one."""
    s = col(c) if is_stripped else strip(col(c))
    return s.try_cast(kind)
