"""Landing raw feeds as date-partitioned operational (ODS) tables.

Every landed table keeps every source row, copies included, and gains
``loaded_at`` and ``dt``.  A write replaces the folder of its own ``dt``
partition and leaves the others in place, so a rerun with the same run
stamp takes the place of the earlier one, even when it brings no rows.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions import with_audit
from orderlake.schemas import FEEDS, feed
from orderlake.sources.feeds import read_feed, require_feeds

# Text that pandas' CSV reader would take as missing; landing a feed into a
# database stores these as NULL.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")


def null_token_cleanup(df: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Exact-match null tokens in every string column become NULL."""
    return df.select(*[
        F.when(~F.col(f.name).isin(*tokens), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields])


def review_surrogate_key(reviews: DataFrame) -> DataFrame:
    """A unique 64-bit technical key per review row, since review ids repeat.

    Unique across partitions, computed without a shuffle; not dense and not
    stable between runs.
    """
    return reviews.select(F.monotonically_increasing_id().alias("review_row_id"), "*")


def write_partition(df: DataFrame, path: str, dt: str) -> None:
    """Write (or replace) partition ``dt`` under ``path`` with the rows of ``df``, even if there are none."""
    df.drop("dt").write.mode("overwrite").parquet(f"{path}/dt={dt}")


def read_partition(spark: SparkSession, path: str, schema: StructType,
                   dt: str | None = None) -> DataFrame:
    """Read a ``dt``-partitioned table back with ``dt`` kept as text.

    Readers pick exactly one snapshot when ``dt`` is given; the filter
    prunes partitions, so other snapshots are never listed or scanned.
    """
    full = StructType([f for f in schema.fields if f.name != "dt"]
                      + [StructField("dt", StringType(), True)])
    df = spark.read.schema(full).parquet(path)
    return df.filter(F.col("dt") == dt) if dt is not None else df


def landed_schema(source: StructType, loaded_at_col: str = "loaded_at") -> StructType:
    from pyspark.sql.types import TimestampNTZType
    return StructType(list(source.fields) + [StructField(loaded_at_col, TimestampNTZType(), True),
                                             StructField("dt", StringType(), True)])


def land_feed(spark: SparkSession, df: DataFrame, path: str, run_ts: datetime) -> int:
    """Land one feed, returning the number of source rows written.

    The count is observed while writing, so the feed is scanned once.
    """
    seen = Observation(f"land_{uuid.uuid4().hex}")
    write_partition(with_audit(df, "loaded_at", run_ts).observe(seen, F.count(F.lit(1)).alias("rows")),
                    path, run_ts.strftime("%Y-%m-%d"))
    return int(seen.get["rows"])


def ods_landing(spark: SparkSession, raw_dir: str, ods_dir: str, run_ts: datetime,
                names: list[str] | None = None) -> DataFrame:
    """Land the raw feeds as ``ods_*`` tables and report each load.

    Fails before loading anything when a feed is missing.  Returns one row
    per landed table: source and loaded row and column counts, whether the
    row counts match, and PASS or FAIL.  Loaded counts are read back from
    the written ``dt`` partition.
    """
    names = names or list(FEEDS)
    require_feeds(spark, raw_dir, names)
    dt = run_ts.strftime("%Y-%m-%d")

    def land(name: str) -> int:
        return land_feed(spark, read_feed(spark, raw_dir, name),
                         f"{ods_dir}/{feed(name).ods_name}", run_ts)
    # The feeds are independent: their write jobs are submitted together so
    # small feeds do not wait behind large ones.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        counts = dict(zip(names, pool.map(land, names)))
    rows = []
    for name in names:
        f = feed(name)
        written = counts[name]
        loaded = read_partition(spark, f"{ods_dir}/{f.ods_name}", landed_schema(f.schema), dt)
        rows.append(loaded.agg(F.count(F.lit(1)).alias("loaded_row_count")).select(
            F.lit(f.ods_name).alias("ods_table"),
            F.lit(written).cast("bigint").alias("source_row_count"),
            F.lit(len(f.schema.fields)).alias("source_column_count"),
            "loaded_row_count",
            F.lit(len(loaded.columns)).alias("loaded_column_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    match = F.col("source_row_count") == F.col("loaded_row_count")
    return out.withColumns({
        "row_count_match": match,
        "status": F.when(match, F.lit("PASS")).otherwise(F.lit("FAIL")),
    })


def read_landed(spark: SparkSession, ods_dir: str, name: str, dt: str) -> DataFrame:
    """One landed feed's snapshot, with the feed's own columns only."""
    f = feed(name)
    df = read_partition(spark, f"{ods_dir}/{f.ods_name}", landed_schema(f.schema), dt)
    return df.select(*f.schema.fieldNames())
