"""Tables that streaming jobs carry from batch to batch.

A batch that changes ten keys writes about ten rows.  The table is a list of
parts, the oldest and largest first; a part holds the rows that some batches
changed, and a key's newest row counts.  When the parts at the end have grown
to the size of the one before them, they are merged with it, so there are few
parts and each row is rewritten a few times at most.

Inside a part, rows lie in folders by a hash of their key (``bucket_by``), so
that looking up the keys of a batch only reads the folders that can hold them.

The list of parts is kept for each batch.  A batch that is run again after a
failure starts from the list of the batch before it and comes to the same
table.  Parts and lists that no batch needs any more are deleted if the running
process wrote them; what an earlier process left behind stays.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import names_in, read_text, remove, size_of, write_text


#: So few parts are read together rather than merged.
FEW_PARTS = 4


class SavedTable:
    """A table with one row for each value of ``keys``, which must not be null.

    ``schema`` lists its columns as DDL.  ``bucket_by`` names the columns that
    rows are looked up by, all keys by default.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                 bucket_by: Sequence[str] | None = None, buckets: int = 8):
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets
        self.keys, self.bucket_by = list(keys), list(bucket_by or keys)
        self.columns = spark.createDataFrame([], schema).columns
        self.written: set[str] = set()

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _list(self, before: int | None) -> list[list]:
        """Name and size in bytes of each part, as the last batch (before ``before``) left them."""
        batches = [int(name) for name in names_in(self.spark, f"{self.path}/batches")]
        batches = [number for number in batches if before is None or number < before]
        return json.loads(read_text(self.spark, f"{self.path}/batches/{max(batches)}")) if batches else []

    def _read(self, parts: list[list]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _deleted boolean, _batch bigint, _part string, _bucket int")
        paths = [f"{self.path}/parts/_part={name}" for name, _ in parts]
        return reader.option("basePath", f"{self.path}/parts").parquet(*paths).drop("_part")

    def _newest(self, rows: DataFrame) -> DataFrame:
        """The newest row of each key, deleted ones included."""
        others = [c for c in rows.columns if c not in self.keys]
        newest = F.max(F.struct("_batch", *[c for c in others if c != "_batch"])).alias("_newest")
        return rows.groupBy(*self.keys).agg(newest).select(*[
            F.col(c) if c in self.keys else F.col(f"_newest.{c}").alias(c) for c in rows.columns])

    def read(self, before: int | None = None, rows: DataFrame | None = None) -> DataFrame:
        """The table as the last batch left it, or as it was before batch ``before``.

        With ``rows``, only what has the same ``bucket_by`` values as one of them.
        """
        parts = self._list(before)
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        found = self._read(parts)
        if rows is not None:
            wanted = rows.select(*self.bucket_by).distinct()
            buckets = [r[0] for r in wanted.select(self._bucket()).distinct().collect()]
            found = found.where(F.col("_bucket").isin(buckets)).join(wanted, self.bucket_by, "left_semi")
        if len(parts) > 1:
            found = self._newest(found)
        return found.where("NOT _deleted").select(*self.columns)

    def _write(self, rows: DataFrame, batch: int) -> list:
        name = f"{batch}-{uuid.uuid4().hex[:12]}"
        path = f"{self.path}/parts/_part={name}"
        rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(path)
        self.written.add(path)
        return [name, size_of(self.spark, path)]

    def put(self, batch: int, rows: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
        """Replace or add ``rows`` and drop the keys in ``deleted``, as the outcome of ``batch``.

        Returns the rows as they were written; they can be read until the next batch.
        """
        parts = self._list(batch)
        self._tidy(batch, {name for name, _ in parts})
        rows = rows.select(*self.columns, F.lit(False).alias("_deleted"))
        if deleted is not None:
            rows = rows.unionByName(deleted.select(*self.keys, F.lit(True).alias("_deleted")), allowMissingColumns=True)
        new = self._write(rows.select("*", F.lit(batch).cast("bigint").alias("_batch"), self._bucket().alias("_bucket")),
                          batch)
        last = [new] if new[1] else []
        if len(parts) >= FEW_PARTS:
            while last and parts and parts[-1][1] <= sum(size for _, size in last):
                last.append(parts.pop())
        if len(last) > 1:
            merged = self._newest(self._read(last))
            last = [self._write(merged if parts else merged.where("NOT _deleted"), batch)]
        write_text(self.spark, f"{self.path}/batches/{batch}", json.dumps(parts + last))
        self.written.add(f"{self.path}/batches/{batch}")
        return self._read([new]).where("NOT _deleted").select(*self.columns)

    def _tidy(self, batch: int, needed: set[str]) -> None:
        """Delete own files from before ``batch`` that a run of it doesn't need."""
        for path in sorted(self.written):
            folder, name = path.rsplit("/", 2)[1:]
            if name.removeprefix("_part=") not in needed if folder == "parts" else int(name) < batch - 1:
                remove(self.spark, path)
                self.written.discard(path)
