"""Storage keys, path parsing and month arithmetic.

The archive and the ledger name a month by its positional key
``T/E/YYYY/MM/T_E_YYYYMM.parquet``; the local copy lives under ``data/``. The Spark store itself is
laid out in ``ticker=…/exchange=…/year=…/month=…`` folders, but the ledger keeps the positional
names so that keys stay stable whatever engine wrote the file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_PREFIX = "data/"
# Positional key of a month: ticker/exchange/YYYY/MM/ticker_exchange_YYYYMM.parquet
KEY_FORMAT = "%s/%s/%04d/%02d/%s_%s_%04d%02d.parquet"
# Integer folder names: ASCII digits with an optional sign.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
PARQUET_SUFFIX = ".parquet"
MINUTES_PER_DAY = 1440


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_object_key(ticker, exchange, year, month) -> Column:
    """Archive object key of a month; strings are inserted verbatim."""
    t, e, y, m = (_col(x) for x in (ticker, exchange, year, month))
    return F.format_string(KEY_FORMAT, t, e, y, m, t, e, y, m)


def month_local_path(ticker, exchange, year, month) -> Column:
    """Local file path of a month in the positional layout."""
    return F.concat(F.lit(LOCAL_PREFIX), month_object_key(ticker, exchange, year, month))


def is_parquet_file(path) -> Column:
    """True when the last path segment ends with ``.parquet`` (case-sensitive)."""
    return _col(path).endswith(PARQUET_SUFFIX)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def parse_month_path(path) -> Column:
    """Struct ``(ticker, exchange, year, month)`` read from a positional month path, else NULL.

    The ticker, exchange, year and month are the fifth to second segments from the end. Paths with
    fewer than five segments, other suffixes, or a year or month that is not an integer give NULL.
    Neither the file name nor the month's range is checked.
    """
    p = _col(path)
    parts = F.split(p, "/")
    n = F.size(parts)

    def seg(k: int) -> Column:
        return F.try_element_at(parts, F.lit(-k))

    year = _integer(seg(3))
    month = _integer(seg(2))
    ok = is_parquet_file(p) & (n >= 5) & year.isNotNull() & month.isNotNull()
    return F.when(
        ok,
        F.struct(
            seg(5).alias("ticker"),
            seg(4).alias("exchange"),
            year.alias("year"),
            month.alias("month"),
        ),
    )


def month_age(year, month, as_of) -> Column:
    """Whole months from ``(year, month)`` to the month of ``as_of``; the day plays no part."""
    y, m = _col(year), _col(month)
    d = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    d = d.cast("date")
    return ((F.year(d) - y) * 12 + (F.month(d) - m)).cast("int")


def minutes_in_month(year, month) -> Column:
    """1,440 times the number of days of the calendar month (leap Februaries have 29)."""
    y, m = _col(year), _col(month)
    first = F.make_date(y, m, F.lit(1))
    valid = m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.dayofmonth(F.last_day(first)).cast("bigint") * MINUTES_PER_DAY)
