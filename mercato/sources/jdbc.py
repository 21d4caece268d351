"""Reading sales of a period from a SQL database in parallel.

The read is split into ``num_partitions`` range reads on a numeric or date
column; the period bounds are a predicate Spark pushes into each read's
WHERE clause, so the database filters and the bounds travel as parameters
of the generated statements, never as concatenated user text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.period import date_range_filter


def read_sales_period(spark: SparkSession, url: str, table: str, start: dt.date, end: dt.date,
                      num_partitions: int, partition_column: str = "fecha",
                      properties: dict[str, str] | None = None) -> DataFrame:
    """Sales whose date lies in [start, end], read through parallel range reads."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", lo.isoformat(sep=" ")).option("upperBound", hi.isoformat(sep=" "))
        .option("numPartitions", num_partitions)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    df = df.withColumn("fecha", F.col("fecha").cast("timestamp_ntz"))
    return date_range_filter(df, start, end)
