"""Typed conversion of decoded workbook cells, as Spark expressions.

A decoded row carries ``celdas``: (columna, tipo, valor) for its non-blank
cells.  Each converter returns ``(value, ok)`` where ``ok`` is false when a
non-blank cell does not convert exactly to the wanted type; blank cells give
NULL and are fine.  Everything runs as built-in expressions (higher-order
functions over the small cell array), inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_KINDS = ("n", "d")
# Day zero of the two spreadsheet date systems.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"


def cell(name: str, cells: str = "celdas") -> Column:
    """The first cell under header ``name``; NULL when the row has none."""
    return F.get(F.filter(F.col(cells), lambda c: c["columna"] == F.lit(name)), 0)


def _exact_number(c: Column) -> Column:
    return F.when(c["tipo"].isin(*NUMBER_KINDS), c["valor"].try_cast("decimal(38,18)"))


def to_integral(c: Column, dtype: str) -> tuple[Column, Column]:
    d = _exact_number(c)
    value = F.when(d == F.floor(d), d.try_cast(dtype))
    return value, c.isNull() | value.isNotNull()


def to_money(c: Column, dtype: str = "decimal(12,2)") -> tuple[Column, Column]:
    d = _exact_number(c)
    value = F.when(d == F.round(d, 2), d.try_cast(dtype))
    return value, c.isNull() | value.isNotNull()


def to_timestamp(c: Column, date1904: Column) -> tuple[Column, Column]:
    """Serial day count (fraction = time of day, to the second) from the workbook's epoch."""
    d = _exact_number(c)
    days = F.floor(d)
    secs = F.round((d - days) * 86400).cast("bigint")
    epoch = F.when(date1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    total = days.cast("bigint") * 86400 + secs
    value = F.when(d.isNotNull() & (F.abs(days) < 3000000),
                   F.timestamp_add("SECOND", total, epoch))
    return value, c.isNull() | value.isNotNull()


def to_text(c: Column) -> tuple[Column, Column]:
    """Text of the cell; numbers keep their stored text."""
    kind = c["tipo"]
    value = (
        F.when(kind.isin("s", "n", "d"), c["valor"])
        .when(kind == "b", F.when(c["valor"] == "1", "TRUE").otherwise("FALSE"))
    )
    return value, c.isNull() | value.isNotNull()


def typed_rows(rows: DataFrame, schema: T.StructType, max_length: dict[str, int] | None = None) -> DataFrame:
    """Decoded rows with a typed column for each field of ``schema`` plus ``malos`` and ``largos``.

    ``malos`` lists the columns whose cell did not convert, in the sheet's
    own column order; ``largos`` those whose text is over its declared length.

    Cells, values and lists are made one after the other: in one step, Spark would
    look a row's cells up again for each of the many places that use them.
    """
    max_length = max_length or {}
    picked = rows.withColumns({f"_celda_{f.name}": cell(f.name) for f in schema.fields})
    values = {}
    for f in schema.fields:
        c = F.col(f"_celda_{f.name}")
        dt = f.dataType
        if isinstance(dt, (T.LongType, T.IntegerType)):
            v = to_integral(c, dt.simpleString())[0]
        elif isinstance(dt, T.DecimalType):
            v = to_money(c, dt.simpleString())[0]
        elif isinstance(dt, (T.TimestampNTZType, T.TimestampType, T.DateType)):
            v = to_timestamp(c, F.col("fecha1904"))[0]
            if isinstance(dt, T.DateType):
                v = v.cast("date")
        else:
            v = to_text(c)[0]
        values[f.name] = v
    bad = {n: F.col(f"_celda_{n}").isNotNull() & F.col(n).isNull() for n in values}
    long_ = {n: F.coalesce(F.char_length(n) > max_length[n], F.lit(False)) for n in values if n in max_length}
    return picked.withColumns(values).withColumns(
        {"malos": _names_in_sheet_order(bad), "largos": _names_in_sheet_order(long_)}).drop(*[f"_celda_{n}" for n in values])


def _names_in_sheet_order(flags: dict[str, Column]) -> Column:
    none = F.array().cast("array<string>")
    if not flags:
        return none
    hit = F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags.items()]))
    # Keep the sheet's column order: walk the row's cells and keep those named.
    ordered = F.transform(F.col("celdas"), lambda c: c["columna"])
    return F.when(reduce(or_, flags.values()), F.array_intersect(ordered, hit)).otherwise(none)
