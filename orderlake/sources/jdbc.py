"""Database tables as a source and sink, through Spark's JDBC data source.

A full refresh creates the table when needed, empties it (``truncate``
keeps the table definition) and inserts every row in batches.  A scan
reads a whole table back, split into parallel range reads when a numeric
partition column is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_full_refresh(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 1000) -> None:
    """Replace the contents of ``table`` with ``df`` (created if missing)."""
    (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**(properties or {})).save())


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read is split
    into ``partitions`` range queries between ``lower`` and ``upper``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .options(**(properties or {})))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()
