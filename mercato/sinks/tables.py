"""Publishing a table: write the new rows to a fresh location, then switch.

The catalog entry is the switch: readers keep seeing the previous location
until ``ALTER TABLE … SET LOCATION`` names the new one, so a failed write
never leaves the table empty, and a table can be rebuilt from itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.session import checkpoint_dir, fresh_location, output_root


def table_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or output_root(spark) + '/tables').rstrip('/')}/{name}"


def publish(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` to a new location under ``root`` and point table ``name`` at it."""
    spark = df.sparkSession
    location = fresh_location(table_root(spark, name, root))
    df.write.parquet(location)
    return switch(spark, name, location)


def switch(spark: SparkSession, name: str, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Point table ``name`` at rows already written; ``schema`` is needed where there may be none."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
    return spark.table(name)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that later joins know its size.

    A checkpoint keeps the size estimated before: too small for texts, so that
    Spark may broadcast a large table through the driver, and multiplied by every
    join, so that in a loop the number alone fills the driver's memory.  The files
    are plain, because their size then is close to that of the rows in memory.
    """
    location = fresh_location(checkpoint_dir(df.sparkSession))
    df.write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def append_rows(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Append rows to table ``name`` (created on first use); existing rows stay."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return publish(df, name, root)
    df.write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)
