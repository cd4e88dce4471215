"""Scalar column expressions used by the jobs.

All of them are compositions of ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.  Calendar helpers work on the UTC calendar whatever
the session time zone is, because they derive the date from epoch seconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fn_year(c: ColumnOrName) -> Column:
    """Year of a date, as bigint (NULL stays NULL)."""
    return F.year(_col(c)).cast("bigint")


def fn_year_from_text(c: ColumnOrName) -> Column:
    """Year from year-first text such as ``2003-05-17...``: the digits before the first hyphen."""
    return F.substring_index(_col(c), "-", 1).try_cast("bigint")


def fn_profit_percent(cost: ColumnOrName, revenue: ColumnOrName) -> Column:
    """(revenue - cost) * 100 / cost as double.

    The difference is taken on exact 64-bit integers, then widened, so the
    multiplication cannot overflow; a zero cost gives NULL instead of an error.
    """
    diff = (_col(revenue) - _col(cost)).cast("double")
    return F.try_divide(diff * F.lit(100.0), _col(cost).cast("double"))


def fn_cast(c: ColumnOrName, to: str) -> Column:
    """Text to a number; malformed text becomes NULL."""
    return _col(c).try_cast(to)


def fn_split_element(c: ColumnOrName, sep: str, i: int) -> Column:
    """Zero-based element ``i`` of ``c`` split on the literal separator ``sep``."""
    return F.get(F.split(_col(c), re.escape(sep)), i)


def space_word_count(c: ColumnOrName, null_as_empty: bool) -> Column:
    """Pieces of the text split on the single space character: spaces + 1.

    Empty pieces count, and tabs or newlines do not separate.  With
    ``null_as_empty`` a NULL text counts as one (empty) piece, otherwise it
    stays NULL.
    """
    text = F.coalesce(_col(c), F.lit("")) if null_as_empty else _col(c)
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("bigint")


fn_word_count = space_word_count


def whitespace_word_count(c: ColumnOrName) -> Column:
    """Number of maximal runs of non-white-space characters."""
    return F.size(F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0)).cast("bigint")


def word_tokens(c: ColumnOrName) -> Column:
    """Maximal runs of Unicode letters and digits, lower-cased, as an array."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(r"[\p{L}\p{N}]+"), 0)


def fn_period_bucket(year: ColumnOrName, start: int, end: int | None, width: int) -> Column:
    """Label such as ``2000-2004`` for a year in ``start..end``; NULL outside."""
    y = _col(year)
    lo = F.lit(start) + F.floor((y - F.lit(start)) / F.lit(width)).cast("bigint") * F.lit(width)
    label = F.concat_ws("-", lo.cast("string"), (lo + F.lit(width - 1)).cast("string"))
    inside = y >= F.lit(start)
    if end is not None:
        inside = inside & (y <= F.lit(end))
    return F.when(inside, label)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: ColumnOrName) -> Column:
    return F.year(utc_date(ts)).cast("bigint")


def utc_month_start(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
