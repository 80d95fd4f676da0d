"""Tables maintained from streaming aggregations, one partition per micro-batch.

A stateful aggregation in ``update`` mode emits, for every micro-batch, the
keys whose value changed together with their new value. ``ChangelogTable``
writes those rows into the partition ``batch_id=<id>`` with dynamic partition
overwrite. Re-running a batch after a failure rewrites the same partition, so
the table is exactly-once even though ``foreachBatch`` is at-least-once. The
current table is the newest row of every key.

With ``snapshot_every = N`` every N-th batch also writes the whole current
table as a snapshot partition and records it in a small manifest; readers then
take the newest snapshot and only the changes after it, so reading stays
proportional to the table, not to the length of the stream. Nothing is ever
deleted, and a re-run batch rewrites its snapshot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"


class ChangelogTable:
    """A keyed table stored as one partition of changed rows per micro-batch.

    ``row_schema`` holds the key and value columns of one row.
    """

    def __init__(self, path: str, key_cols: Sequence[str], row_schema: StructType,
                 snapshot_every: int | None = None):
        self.path = path
        self.key_cols = list(key_cols)
        self.row_schema = row_schema
        self.schema = StructType(list(row_schema.fields) + [StructField(BATCH_COL, LongType())])
        self.snapshot_every = snapshot_every
        self.snapshot_path = f"{path}_snapshots"
        self.manifest_path = f"{path}_manifest"
        self._manifest_schema = StructType([StructField(BATCH_COL, LongType())])

    def create(self, spark: SparkSession) -> "ChangelogTable":
        """Make the (empty) table folder so that it can be read before the first batch."""
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy(BATCH_COL) \
            .parquet(self.path)
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy(BATCH_COL) \
            .parquet(self.snapshot_path)
        spark.createDataFrame([], self._manifest_schema).write.mode("append") \
            .parquet(self.manifest_path)
        return self

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the partition of ``batch_id`` with ``rows`` (idempotent)."""
        (rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COL).parquet(self.path))
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            spark = rows.sparkSession
            (self.latest(spark, upto=batch_id).withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(BATCH_COL).parquet(self.snapshot_path))
            spark.createDataFrame([(batch_id,)], self._manifest_schema).write.mode("append") \
                .parquet(self.manifest_path)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every written row with its batch id; empty before the first batch."""
        return spark.read.schema(self.schema).parquet(self.path)

    def _newest_snapshot(self, spark: SparkSession, upto: int | None) -> int | None:
        manifest = spark.read.schema(self._manifest_schema).parquet(self.manifest_path)
        if upto is not None:
            manifest = manifest.where(F.col(BATCH_COL) <= upto)
        return manifest.agg(F.max(BATCH_COL)).first()[0]

    def latest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest row of every key (as of batch ``upto``), without the batch column."""
        values = [c for c in self.schema.fieldNames() if c not in self.key_cols and c != BATCH_COL]
        rows = self.history(spark)
        if upto is not None:
            rows = rows.where(F.col(BATCH_COL) <= upto)
        base = self._newest_snapshot(spark, upto)
        if base is not None:
            snapshot = spark.read.schema(self.schema).parquet(self.snapshot_path) \
                .where(F.col(BATCH_COL) == base)
            rows = snapshot.unionByName(rows.where(F.col(BATCH_COL) > base))
        newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
        return (rows.groupBy(*self.key_cols).agg(newest)
                .select(*self.key_cols, *[F.col(f"_v.{c}").alias(c) for c in values]))

    def snapshot_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """All rows of the newest batch written before ``batch_id`` (for whole-table snapshots)."""
        earlier = self.history(spark).where(F.col(BATCH_COL) < batch_id)
        newest = earlier.agg(F.max(BATCH_COL)).first()[0]
        if newest is None:
            return earlier.limit(0).drop(BATCH_COL)
        return earlier.where(F.col(BATCH_COL) == newest).drop(BATCH_COL)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """All rows of the newest batch (for tables rewritten whole every batch)."""
        return self.snapshot_before(spark, 2 ** 62)
