"""The four jobs on Structured Streaming, restartable from their checkpoints.

Each ``start_*`` function reads its input folder as a file stream, runs the
same operators as the batch job and returns the started ``StreamingQuery``.
Progress and aggregation state live under ``<work_dir>/checkpoint``; results
are written below ``work_dir`` and read back with the matching ``*_result``
function. Stopping a query and starting it again with the same ``work_dir``
continues where it stopped, without losing or repeating input.

The default trigger processes everything available and stops
(``availableNow``); pass ``trigger={"processingTime": "1 minute"}`` for a
continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from tessera.operators import graph as gr
from tessera.operators import keywords as kw
from tessera.operators import matrix as mx
from tessera.operators import neighbours as nb
from tessera.sources.tables import (LINK_LINES_SCHEMA, MATRIX_LINES_SCHEMA, MOVIES_SCHEMA,
                                    SPECIMENS_SCHEMA)
from tessera.streaming.changelog import BATCH_COL, ChangelogTable

AVAILABLE_NOW = {"availableNow": True}
# Keyed result tables write a full snapshot every this many micro-batches.
SNAPSHOT_EVERY = 50

_COUNTS_SCHEMA = StructType([StructField("genre", StringType()), StructField("word", StringType()),
                             StructField("n", LongType())])
_TOP_SCHEMA = StructType([StructField("genre", StringType()), StructField("rank", IntegerType()),
                          StructField("word", StringType()), StructField("n", LongType())])
_SUMS_SCHEMA = StructType([StructField("matrix_id", LongType()), StructField("sum_sq", DoubleType()),
                           StructField("n_cells", LongType())])
_PREDICTIONS_SCHEMA = StructType([StructField("specimen_id", LongType()),
                                  StructField("species", StringType())])
_REVERSED_SCHEMA = StructType([StructField("src", LongType()), StructField("dst", LongType())])


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder that receives files, or a file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def _counts_table(work_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> ChangelogTable:
    return ChangelogTable(f"{work_dir}/counts", ["genre", "word"], _COUNTS_SCHEMA, snapshot_every)


def _top_table(work_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{work_dir}/top", ["genre", "rank"], _TOP_SCHEMA)


def start_keyword_counts(spark: SparkSession, movies_path: str, stop: kw.StopWords, work_dir: str,
                         top_n: int | None = None, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None,
                         snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Running (genre, word) counts over a catalogue stream; optionally the top ``top_n``.

    The counts are a stateful aggregation in update mode. Each micro-batch
    appends its changed counts to the counts changelog. With ``top_n`` the
    per-genre ranking is also kept current: counts only grow, so a word outside
    the previous top ``top_n`` that did not change cannot enter it, and the new
    ranking is the top of (previous ranking + changed counts).
    """
    counts_table = _counts_table(work_dir, snapshot_every).create(spark)
    top_table = _top_table(work_dir).create(spark) if top_n else None
    movies = file_stream(spark, movies_path, MOVIES_SCHEMA, max_files_per_trigger)
    counts = (kw.genre_word_pairs(movies, stop).groupBy("genre", "word")
              .agg(F.count(F.lit(1)).alias("n")))

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        counts_table.write_batch(changed, batch_id)
        if top_table is not None:
            previous = top_table.snapshot_before(spark, batch_id).select("genre", "word", "n")
            merged = (previous.unionByName(changed.select("genre", "word", "n"))
                      .groupBy("genre", "word").agg(F.max("n").alias("n")))
            top_table.write_batch(kw.top_keywords(merged, top_n), batch_id)
        changed.unpersist()

    return (counts.writeStream.outputMode("update").foreachBatch(on_batch)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def keyword_counts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current counts: genre, word, n."""
    return _counts_table(work_dir).latest(spark)


def top_keywords_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current ranking: genre, rank, word, n."""
    return _top_table(work_dir).snapshot(spark).select("genre", "rank", "word", "n")


def _sums_table(work_dir: str, snapshot_every: int = SNAPSHOT_EVERY) -> ChangelogTable:
    return ChangelogTable(f"{work_dir}/sums", ["matrix_id"], _SUMS_SCHEMA, snapshot_every)


def start_frobenius_norm(spark: SparkSession, lines_path: str, work_dir: str,
                         max_files_per_trigger: int | None = None,
                         trigger: dict | None = None,
                         snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Running sums of squares and cell counts per matrix over a matrix-line stream.

    A non-numeric field fails the micro-batch, which stops the stream before
    anything of that batch is committed.
    """
    table = _sums_table(work_dir, snapshot_every).create(spark)
    lines = file_stream(spark, lines_path, MATRIX_LINES_SCHEMA, max_files_per_trigger)
    per_line = mx.parse_matrix_lines(lines).select(
        "matrix_id",
        F.aggregate("cells", F.lit(0.0), lambda acc, x: acc + x * x).alias("sum_sq"),
        F.size("cells").cast("long").alias("n_cells"))
    sums = per_line.groupBy("matrix_id").agg(F.sum("sum_sq").alias("sum_sq"),
                                             F.sum("n_cells").alias("n_cells"))
    return (sums.writeStream.outputMode("update").foreachBatch(table.write_batch)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def frobenius_norm_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current norms: matrix_id, frobenius_norm (matrices with at least one cell)."""
    sums = _sums_table(work_dir).latest(spark)
    return sums.where(F.col("n_cells") > 0).select("matrix_id",
                                                   F.sqrt("sum_sq").alias("frobenius_norm"))


def start_reverse_links(spark: SparkSession, lines_path: str, work_dir: str,
                        max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every reversed link of an edge-list stream to ``<work_dir>/links``.

    The Parquet file sink commits each micro-batch in its own log, so readers
    of the folder see every link exactly once across restarts. A malformed
    line fails its micro-batch and stops the stream.
    """
    lines = file_stream(spark, lines_path, LINK_LINES_SCHEMA, max_files_per_trigger)
    reversed_links = gr.reverse_edges(gr.links(lines))
    return (reversed_links.writeStream.format("parquet").outputMode("append")
            .option("path", f"{work_dir}/links")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def reverse_links_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """All reversed links written so far: src, dst."""
    return spark.read.schema(_REVERSED_SCHEMA).parquet(f"{work_dir}/links")


def _predictions_table(work_dir: str) -> ChangelogTable:
    return ChangelogTable(f"{work_dir}/predictions", ["specimen_id"], _PREDICTIONS_SCHEMA)


def start_knn_classify(spark: SparkSession, specimens_path: str, train: DataFrame, work_dir: str,
                       k: int = nb.DEFAULT_K, max_files_per_trigger: int | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Classify unlabelled specimens arriving on a stream against a fixed labelled set.

    ``train`` holds the labelled specimen rows. Its scaling statistics and its
    search grid are built once; each micro-batch of new, not yet seen query
    ids is scaled with them, searched and voted on, and its predictions are
    written to the batch's partition of the predictions table.
    """
    table = _predictions_table(work_dir).create(spark)
    labelled = nb.require_valid_features(train.where(F.col(nb.LABEL).isNotNull()))
    stats_row = nb.scaling_stats(labelled).first()
    if stats_row is not None:
        stats = spark.createDataFrame([stats_row])
        train_s = nb.min_max_scale(labelled, stats, keep=[F.col(nb.ID).alias("train_id"),
                                                          F.col(nb.LABEL).alias("train_species")])
        index = nb.NeighbourIndex(train_s, k)

    specimens = file_stream(spark, specimens_path, SPECIMENS_SCHEMA, max_files_per_trigger)
    queries = (nb.require_valid_features(specimens.where(F.col(nb.LABEL).isNull()))
               .dropDuplicates([nb.ID]))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stats_row is None:
            return  # without labelled rows there is nothing to predict
        scaled = nb.min_max_scale(batch, stats, keep=[F.col(nb.ID).alias("query_id")])
        nearest = nb.rank_found(index.search(scaled), k)
        votes = nb.majority_vote(nearest).select(F.col("query_id").alias(nb.ID), "species")
        table.write_batch(votes, batch_id)

    return (queries.writeStream.outputMode("append").foreachBatch(on_batch)
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def knn_classify_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """All predictions written so far: specimen_id, species."""
    return _predictions_table(work_dir).history(spark).drop(BATCH_COL)
