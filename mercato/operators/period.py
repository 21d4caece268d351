"""Report periods: detected date ranges, inclusive date filters and months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sale_date(col: str = "fecha") -> Column:
    """Date part of a sale timestamp (fecha is declared DATE but may carry a time)."""
    return F.to_date(F.col(col))


def month_of(date_col: Column) -> Column:
    """First day of the date's month; NULL stays NULL."""
    return F.trunc(date_col, "month")


def date_range(ventas: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """First and last sale date over all rows, before any join; NULL dates ignored."""
    d = sale_date()
    return ventas.groupBy(*by).agg(F.min(d).alias("fecha_min"), F.max(d).alias("fecha_max"))


def in_range(date_col: Column, start, end) -> Column:
    """Inclusive range on a date; a time of day never excludes the last day."""
    return date_col.between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def date_range_filter(ventas: DataFrame, start, end) -> DataFrame:
    """Sales whose date part lies in [start, end]; NULL dates drop.

    The predicate is written on the timestamp itself (>= start midnight,
    < day after end) so that it reaches the Parquet scan as a pushed filter.
    """
    lo = dt.datetime.combine(_as_date(start), dt.time())
    hi = dt.datetime.combine(_as_date(end) + dt.timedelta(days=1), dt.time())
    ts = F.col("fecha")
    return ventas.where((ts >= _ntz(lo)) & (ts < _ntz(hi)))


def detected_bounds(ventas: DataFrame) -> tuple[Column, Column]:
    """The overall period as scalar-subquery columns.

    One subquery computes both bounds in a single scan; Spark evaluates it
    once and inlines the value, so attaching the period to every row needs
    neither a join nor a collect.
    """
    d = sale_date()
    bounds = ventas.select(F.struct(F.min(d).alias("lo"), F.max(d).alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def _ntz(value: dt.datetime) -> Column:
    # From text, so the literal never depends on the Python process's time zone.
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
