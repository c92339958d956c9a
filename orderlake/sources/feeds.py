"""Reading the raw feeds under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import FEEDS, feed


def feed_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{feed(name).raw_name}.parquet"


def read_feed(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw feed as exported, read with its declared schema (no inference)."""
    f = feed(name)
    return spark.read.schema(f.schema).parquet(feed_path(raw_dir, f.raw_name))


def read_feeds(spark: SparkSession, raw_dir: str,
               names: list[str] | None = None) -> dict[str, DataFrame]:
    """Several raw feeds keyed by short name (``orders``, ``order_items``...)."""
    return {feed(n).short: read_feed(spark, raw_dir, n) for n in (names or list(FEEDS))}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def missing_feeds(spark: SparkSession, raw_dir: str, names: list[str] | None = None) -> list[str]:
    """Names of the feeds whose files are absent; checked before anything is loaded."""
    return [feed(n).raw_name for n in names or list(FEEDS)
            if not path_exists(spark, feed_path(raw_dir, n))]


def require_feeds(spark: SparkSession, raw_dir: str, names: list[str] | None = None) -> None:
    """Fail naming every missing feed, before any table is written."""
    missing = missing_feeds(spark, raw_dir, names)
    if missing:
        raise FileNotFoundError(f"missing raw feeds in {raw_dir}: {', '.join(missing)}")


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail naming every required column the input lacks."""
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"{what} lacks required columns: {', '.join(absent)}")
