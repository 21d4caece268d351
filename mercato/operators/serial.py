"""Serial ids for rows without one, continuing after the current largest id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.operators.ordering import with_positions


def assign_serial_ids(df: DataFrame, key: str, order: list[Column],
                      start_after: Column | None = None) -> DataFrame:
    """Fill NULL ``key`` values with M+1, M+2, … following ``order``.

    M is the largest existing key (0 if none) unless ``start_after`` gives it.
    Positions come from a range-partitioned sort, not a global window, so the
    rows without id are never gathered into one task.
    """
    if start_after is None:
        start_after = F.coalesce(df.select(F.max(key)).scalar(), F.lit(0).cast("bigint"))
    cols = df.columns
    keep = df.where(F.col(key).isNotNull())
    missing = df.where(F.col(key).isNull())
    numbered = with_positions(missing, order, pos="_pos").withColumn(
        key, (start_after + F.col("_pos")).cast("bigint")
    )
    return keep.unionByName(numbered.select(*cols))
