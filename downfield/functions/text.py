"""Column expressions for cleaning text, all JVM-side built-ins."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() treats as white space, as a Java regex
# class body; Java's \s alone misses the Unicode ones (saved pages carry
# non-breaking spaces).
WS_CHARS = "\\s\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# The same set as literal characters (every code point Python's isspace()
# accepts), for the fast built-in trims.
WS_TEXT = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# Text values that stand for "missing" in exported files.
MISSING_TEXT = ("n/a", "N/A", "")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (Python ``strip`` semantics)."""
    return F.btrim(col(c), F.lit(WS_TEXT))


def rstrip_ws(c: str | Column) -> Column:
    """Remove trailing white space only."""
    return F.rtrim(col(c), F.lit(WS_TEXT))


def is_blank(c: str | Column) -> Column:
    """True when the text is null or holds only white space."""
    return col(c).isNull() | ~col(c).rlike(f"[^{WS_CHARS}]")


def drop_non_ascii(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^\x00-\x7F]", "")


def ascii_upper(c: str | Column) -> Column:
    """Upper-case, then delete every non-ASCII character."""
    return drop_non_ascii(F.upper(col(c)))


def missing_to_null(c: str | Column) -> Column:
    """``n/a``, ``N/A`` and empty text become null."""
    c = col(c)
    return F.when(c.isin(*MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def contains_any(c: str | Column, needles: Iterable[str]) -> Column:
    """Whether the text holds one of the needles; one test, so that a computed text is made once."""
    return col(c).rlike("|".join(re.escape(n) for n in needles))


def after_first(c: str | Column, sep: str) -> Column:
    """Text after the first occurrence of ``sep``; null when it does not occur."""
    c = col(c)
    pos = F.locate(sep, c)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(1 << 30)))


def digits_int(c: str | Column) -> Column:
    """All digits of the text joined as an integer; null when there are none."""
    joined = F.regexp_replace(col(c), r"[^0-9]", "")
    return F.when(F.length(joined) > 0, joined.try_cast("int"))


def first_number(c: str | Column) -> Column:
    """The digits starting at the first digit of the text, as an integer; null if none."""
    run = F.regexp_extract(col(c), r"([0-9]+)", 1)
    return F.when(F.length(run) > 0, run.try_cast("int"))
