"""Labelled specimens whose nearest neighbours vote for another species."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import neighbours as nb


def suspect_labels(specimens: DataFrame, k: int = nb.DEFAULT_K, points_per_cell: float | None = None) -> DataFrame:
    """specimen_id, species, predicted, predicted_votes, own_votes of every contradicted label.

    The ``k`` nearest labelled rows of other specimens vote as in ``classify``. Rows that share
    a specimen_id are copies: they never judge each other, but each has a vote on others. So one
    row per specimen is searched, and its copies are counted as votes afterwards. A null or NaN
    measurement anywhere in the table raises ValueError.
    """
    nb.refuse_bad_features(specimens)
    labelled = specimens.where(F.col(nb.LABEL).isNotNull())
    single = labelled.dropDuplicates([nb.ID])
    scaled = nb.min_max_scale(single, nb.scaling_stats(labelled),
                              keep=[F.col(nb.ID).alias("train_id"), F.col(nb.LABEL).alias("train_species")])
    # One more than k, since a specimen may find itself.
    found = nb.nearest_neighbours(scaled, scaled.drop("train_species").withColumnRenamed("train_id", "query_id"),
                                  k + 1, points_per_cell=points_per_cell).where("query_id <> train_id")
    copies = labelled.groupBy(F.col(nb.ID).alias("train_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    order = Window.partitionBy("query_id").orderBy("distance", "train_id")
    before = F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    votes = (found.join(copies, "train_id", "left").withColumn("n", F.coalesce("n", F.lit(1)))
             .withColumn("before", before).where(F.col("before") < k)
             .groupBy("query_id", "train_species")
             .agg(F.sum(F.least("n", k - F.col("before"))).alias("votes"), F.min("before").alias("before")))
    own = single.select(F.col(nb.ID).alias("query_id"), nb.LABEL)
    return (votes.join(own, "query_id").groupBy(F.col("query_id").alias(nb.ID), nb.LABEL)
            .agg(F.max(F.struct("votes", -F.col("before"), "train_species")).alias("winner"),
                 F.coalesce(F.max(F.when(F.col("train_species") == F.col(nb.LABEL), F.col("votes"))), F.lit(0)).alias("own_votes"))
            .where(F.col("winner.train_species") != F.col(nb.LABEL))
            .select(nb.ID, nb.LABEL, F.col("winner.train_species").alias("predicted"),
                    F.col("winner.votes").alias("predicted_votes"), "own_votes"))
