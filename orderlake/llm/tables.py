"""Running array code over a text column, and keeping intermediate tables.

``map_texts`` is how the operations of this package leave SQL: Spark deals the
rows out, and a function sees the texts of some rows as one Arrow array.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from orderlake.session import checkpoint_dir

# Rows that a function sees at once.  Blocks of bytes are cut smaller still, by ``words.blocks``.
SLICE_ROWS = 1024


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until no column of df has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(df: DataFrame, text_col: str, scan: Callable[[pa.Array], dict[str, pa.Array]],
              fields: str, keep: list[str], only: tuple[str, np.ndarray] | None = None) -> DataFrame:
    """Columns ``keep`` of df, and those that ``scan`` makes of the texts.

    scan gets at most SLICE_ROWS texts and returns one array for each field of
    the DDL string ``fields``; they must not share a name with ``keep``.  One
    output row per input row, in no particular order.  Null texts stay null.
    only: a long column of ``keep`` and a key filter that its rows must pass.
    """
    text = free_name(df.select(keep), "text_to_scan")
    rows = df.select(*keep, F.col(text_col).cast("string").alias(text))
    found = T.StructType.fromDDL(fields)
    schema = T.StructType([f for f in rows.schema if f.name != text] + list(found))
    arrow = to_arrow_schema(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                if only:
                    keys = part.column(part.schema.get_field_index(only[0])).to_numpy(zero_copy_only=False)
                    part = part.filter(pa.array(passes(keys, only[1])))
                texts = part.column(part.schema.get_field_index(text))
                made = scan(texts)
                kept = [part.column(i) for i in range(part.num_columns) if part.schema.names[i] != text]
                names = [c for c in part.schema.names if c != text]
                arrays = [made[f.name] if isinstance(made[f.name], pa.Array)
                          else pa.array(made[f.name], f.type) for f in arrow]
                arrays = [a if a.type == f.type else a.cast(f.type) for a, f in zip(arrays, arrow)]
                yield pa.RecordBatch.from_arrays(kept + arrays, names=names + arrow.names)

    return rows.mapInArrow(run, schema)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list per text: values[bounds[i]:bounds[i + 1]]."""
    values = values if isinstance(values, pa.Array) else pa.array(values)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)


class Store:
    """Intermediate tables in a folder of their own under the session's checkpoint folder.

    A written table cuts the lineage: later jobs read it instead of repeating
    the work, and the loss of an executor costs no more than its tasks.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex[:12]}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write df as the new table ``name`` and return what was written."""
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str) -> None:
        """Delete the table ``name`` of this store once nothing reads it any more."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


FILTER_BITS = 1 << 23


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit set of 64-bit keys (one long column), to leave out rows that have no partner before a join.

    Its size is ``bits`` / 8 bytes however many keys there are; with more keys
    it only lets more rows through to the join.
    """
    key = F.col(keys.columns[0])
    place = F.pmod(key, F.lit(bits))
    words = (keys.select(F.shiftright(place, 5).alias("word"), (place % 32).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")))
    found = np.zeros(bits // 32, np.uint32)
    table = words.toArrow()
    found[table["word"].to_numpy()] = table["mask"].to_numpy().astype(np.uint32)
    return found


def passes(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which keys (int64) may be in the key filter."""
    place = np.mod(keys, len(found) * 32)
    return (found[place >> 5] >> (place & 31).astype(np.uint32)) & np.uint32(1) == 1
