"""Apply a Python function to a text column in Arrow batches of bounded size.

Texts reach the function as UTF-8 ``bytes``: splitting, lower-casing and
translating bytes touches ASCII characters only and runs at C speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import work_dir

#: Text handed to the function at once.  A single longer text still comes whole.
BLOCK_BYTES = 8 << 20

ARROW = {
    "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()), "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def slices(batch: pa.RecordBatch, column: int, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, text: str, fields: dict[str, str],
              function: Callable[[list[bytes | None]], list], keep: list[str] | None = None) -> DataFrame:
    """Add the columns ``fields`` (name to SQL type), computed from the texts.

    ``function`` gets a list of texts (null: None) and returns one list or
    array per new column.  ``keep`` names the columns to carry along, all by
    default; a kept column with the name of a new one is replaced.
    """
    new = {name.lower() for name in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    sent = kept if text in kept else [*kept, text]
    at = sent.index(text)
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in kept])
    schema = T.StructType(schema.fields + T.StructType.fromDDL(", ".join(f"`{n}` {k}" for n, k in fields.items())).fields)
    types = [ARROW[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                found = function(part.column(at).cast(pa.binary()).to_pylist())
                columns = part.columns[:len(kept)] + [pa.array(x, kind) for x, kind in zip(found, types)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, *fields])

    return df.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, schema)


def packed(df: DataFrame, text: str) -> tuple[DataFrame, list]:
    """``df`` as two columns, ``text`` and a struct ``row`` of all others, and the columns that give ``df`` again.

    Steps in between may then add columns without looking out for names in use.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c != text] or [F.lit(True).alias("none")]
    back = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in df.columns]
    return df.select(F.col(f"`{text}`").alias("text"), F.struct(*others).alias("row")), back


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Later steps then survive lost executors without computing it again.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
