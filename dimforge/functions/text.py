"""Column expressions for cleaning and validating text values.

Every function here returns a ``Column`` built only from Spark's built-in
expressions, so it stays inside whole-stage code generation and needs no
Python at execution time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a value: the code points that
# Python's str.strip() removes by default (U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000).
WHITESPACE_CODE_POINTS = (
    list(range(0x0009, 0x000D + 1))
    + list(range(0x001C, 0x0020 + 1))
    + [0x0085, 0x00A0, 0x1680]
    + list(range(0x2000, 0x200A + 1))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# A character class matching any one of the characters above, for regexes.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{cp:X}}}" for cp in WHITESPACE_CODE_POINTS) + "]"

# The whole-value email shape: ASCII local part, '@', a domain and a
# top-level label of two or more ASCII letters.
EMAIL_SHAPE = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Anchored for Java regexes; \z (not $) so a final line feed cannot match.
EMAIL_PATTERN = r"\A" + EMAIL_SHAPE + r"\z"

# Year-month-day text with a four-digit year and one- or two-digit month and day.
DATE_SHAPE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DATE_PATTERN = r"\A" + DATE_SHAPE + r"\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: Column | str) -> Column:
    """Strip outer whitespace and turn the empty string into NULL.

    Inner whitespace and case are kept; cleaning twice equals cleaning once.
    """
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when a non-NULL value is empty or only whitespace."""
    c = _col(c)
    return c.isNotNull() & clean(c).isNull()


def email_ok(c: Column | str) -> Column:
    """True when the value wholly matches the email shape; NULL for NULL input."""
    return _col(c).rlike(EMAIL_PATTERN)


def valid_email(cleaned: Column | str) -> Column:
    """Ingest rule: a cleaned email is valid when present and well-formed. Never NULL."""
    return F.coalesce(email_ok(cleaned), F.lit(False))


def parse_ymd(cleaned: Column | str) -> Column:
    """Parse cleaned ``YYYY-M-D`` text into a DATE, or NULL when it is not a real date.

    The shape check comes first because a bare cast also accepts a lone year or
    a trailing time part; year 0000 is refused because the calendar starts at 1.
    """
    c = _col(cleaned)
    shaped = c.rlike(DATE_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(shaped, c.try_cast("date"))


#: Small Greek letters with an iota below and their capitals.
IOTA_BELOW = {chr(x): chr(x + 8) for x in range(0x1F80, 0x1FB0) if not x & 8} | {chr(x): chr(x + 9) for x in (0x1FB3, 0x1FC3, 0x1FF3)}


def fold_key(c: Column | str) -> Column:
    """Remove every whitespace character and upper-case the rest, one character for one.

    ``upper`` turns a few characters into several ('ß' into 'SS'). These stay as they
    are, but for Greek letters with an iota below, which have a capital of their own.
    """
    bare = F.translate(F.regexp_replace(_col(c), WHITESPACE_CLASS, ""), "".join(IOTA_BELOW), "".join(IOTA_BELOW.values()))
    single = F.transform(F.split(bare, ""), lambda x: F.when(F.length(F.upper(x)) == 1, F.upper(x)).otherwise(x))
    return F.when(F.length(F.upper(bare)) == F.length(bare), F.upper(bare)).otherwise(F.array_join(single, ""))


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(c))
