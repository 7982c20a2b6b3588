"""Column expressions shared by the readers and operators.

Every function returns a ``Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation and never call Python
per row. Lenient parsing uses the ``try_*`` family because ANSI mode turns
bad casts and division by zero into errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL (NaN poisons ``avg`` and wins ``max``)."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def as_double(c: str | Column, text: bool = False) -> Column:
    """A double with NaN as NULL; ``text`` input is parsed leniently (junk gives NULL)."""
    c = col_of(c)
    return nan_to_null(c.try_cast("double") if text else c.cast("double"))


def normalize_zip(c: str | Column) -> Column:
    """ZIP key: trim; one to four digits are left-padded with zeros to five.

    Anything else (five digits, six digits, footer text) is kept as trimmed.
    ``lpad`` alone would truncate a longer value, so it is guarded.
    """
    t = F.trim(col_of(c))
    return F.when(t.rlike(r"^[0-9]{1,4}$"), F.lpad(t, 5, "0")).otherwise(t)


def zip_from_text(c: str | Column) -> Column:
    """The first run of five consecutive digits in free text, else NULL."""
    return F.regexp_substr(col_of(c), F.lit(r"[0-9]{5}"))


def parse_period(c: str | Column) -> Column:
    """``yyyymm`` (optionally ending in one ``.0``) as the first day of the month.

    NULL unless exactly six digits with a month 01-12 remain.
    """
    s = F.regexp_replace(col_of(c).cast("string"), r"\.0$", "")
    ok = s.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")
    return F.when(ok, F.try_to_date(F.concat(s, F.lit("01")), "yyyyMMdd"))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-mm-dd`` text as a date, NULL when it does not parse."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_paren_pct(c: str | Column) -> Column:
    """``"( 6.05)"`` or ``"(-1.20)"`` as a number; parentheses do not mean negative.

    All spaces and parentheses are removed; ``-``, empty or junk give NULL.
    """
    s = F.translate(col_of(c), "() ", "")
    return nan_to_null(s.try_cast("double"))


def state_of(name: str | Column) -> Column:
    """Text after the last ``", "`` of a market name, trimmed and lower-cased.

    NULL for a NULL name or one without ``", "`` (``substring_index`` would
    return the whole string in that case, so it is guarded).
    """
    n = col_of(name)
    return F.when(n.contains(", "), F.lower(F.trim(F.substring_index(n, ", ", -1))))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when either side is NULL or the base is zero."""
    return F.try_divide(num, F.when(den != 0, den))
