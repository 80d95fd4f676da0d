"""Predictions for fixed specimens, kept current while labelled specimens arrive.

The nearest labelled rows of every query are kept in a table. As long as new rows lie within the
range of all earlier ones, scaling stays the same: only the new rows are searched, and those near
enough are merged into the table. A row outside that range changes every distance, so all rows
that have arrived are searched again. Where rows come in no particular order this happens ever
more rarely, about as often as the logarithm of their number; rows sorted by size are the worst
case, with a whole search in every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.operators import neighbours as nb
from tessera.sources.tables import SPECIMENS_SCHEMA
from tessera.streaming.changelog import BATCH_COL, ChangelogTable
from tessera.streaming.jobs import AVAILABLE_NOW, SNAPSHOT_EVERY, file_stream

NEIGHBOURS = "array<struct<distance:double,train_id:long,species:string>>"


def _predictions(work_dir: str) -> ChangelogTable:
    schema = StructType.fromDDL(f"{nb.ID} long, species string, neighbours {NEIGHBOURS}")
    return ChangelogTable(f"{work_dir}/predictions", [nb.ID], schema, SNAPSHOT_EVERY)


def _winner(species: Column) -> Column:
    """The most frequent species of a ranked array, the one that comes first among equals."""
    votes = F.transform(F.array_distinct(species), lambda s: F.struct(
        F.size(F.filter(species, lambda other: other == s)), -F.array_position(species, s), s.alias("species")))
    return F.array_max(votes)["species"]


def start_growing_labels(spark: SparkSession, specimens_path: str, field: DataFrame, work_dir: str,
                         k: int = nb.DEFAULT_K, max_files_per_trigger: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Predict the species of every distinct specimen in ``field`` from the labelled rows of a stream.

    Unlabelled rows of the stream add nothing. A null or NaN measurement in either table is an
    error, in the stream before anything of its batch is used. A batch that is repeated after a
    failure replaces what it wrote before, so no row counts twice.
    """
    nb.refuse_bad_features(field)
    queries = field.dropDuplicates([nb.ID])
    predictions = _predictions(work_dir).create(spark)
    arrived = ChangelogTable(f"{work_dir}/labelled", [], SPECIMENS_SCHEMA).create(spark)
    bounds = nb.scaling_stats(spark.createDataFrame([], SPECIMENS_SCHEMA))
    ranges = ChangelogTable(f"{work_dir}/ranges", [], bounds.schema).create(spark)
    merge = {"_lo": min, "_hi": max, "_n_": lambda a, b: a + b}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        nb.refuse_bad_features(batch)
        arrived.write_batch(batch.where(F.col(nb.LABEL).isNotNull()), batch_id)
        rows = arrived.history(spark).where(F.col(BATCH_COL) == batch_id)
        added = nb.scaling_stats(rows).first()
        if added is None:
            return
        known = ranges.snapshot_before(spark, batch_id).first()
        current = tuple(merge[c[:3]](added[c], known[c]) for c in bounds.columns) if known else tuple(added)
        stats = spark.createDataFrame([current], bounds.schema)
        ranges.write_batch(stats, batch_id)
        same = known is not None and tuple(known)[:-1] == current[:-1]
        if not same:
            rows = arrived.history(spark).where(F.col(BATCH_COL) <= batch_id)
        train = nb.min_max_scale(rows, stats, keep=[F.col(nb.ID).alias("train_id"), F.col(nb.LABEL).alias("train_species")])
        points = nb.min_max_scale(queries, stats, keep=[F.col(nb.ID).alias("query_id")])
        entries = nb.nearest_neighbours(train, points, k).select(
            F.col("query_id").alias(nb.ID), "distance", "train_id", F.col("train_species").alias("species"), F.lit(True).alias("new"))
        if same:
            stored = predictions.latest(spark, upto=batch_id - 1).select(nb.ID, F.inline("neighbours"))
            entries = entries.unionByName(stored.withColumn("new", F.lit(False)))
        ranked = F.slice(F.sort_array(F.collect_list(F.struct("distance", "train_id", "species", "new"))), 1, k)
        changed = (entries.groupBy(nb.ID).agg(ranked.alias("ranked")).where(F.exists("ranked", lambda r: r["new"]))
                   .select(nb.ID, _winner(F.col("ranked.species")).alias("species"),
                           F.transform("ranked", lambda r: r.dropFields("new")).alias("neighbours")))
        predictions.write_batch(changed, batch_id)

    specimens = file_stream(spark, specimens_path, SPECIMENS_SCHEMA, max_files_per_trigger)
    return (specimens.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def growing_labels_result(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current predictions: specimen_id, species."""
    return _predictions(work_dir).latest(spark).select(nb.ID, "species")
