"""Nearest neighbours of fixed queries, kept as a table while labelled rows arrive lot by lot.

Every lot is scaled and searched on its own, once. Its candidates are merged with the stored
ones, and only those that make a query's ranking are stored, so the table stays small: a lot
that comes late has few rows near enough. The ranking doesn't depend on the order of lots.

Lots that arrive together are searched together. Each query has another place in every lot's
scale, so it must be compared with all lots: groups of small lots meet blocks of queries, and only
candidates near enough leave the task. Lots too large for that get a tree each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import neighbours as nb
from tessera.operators.ranking import top_n_per_group

CANDIDATES = "query_id long, train_id long, train_species string, distance double, lot string"
# Rows of small lots that meet a block of queries in one task, about.
GROUP_ROWS = 4 * nb.DEFAULT_LEAF_ROWS
_NONE = np.zeros(0, int), np.zeros(0, int), np.zeros(0)


def _first(found: list, limit: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` pairs of each point by distance, then row. Later rows must be nearer than its k-th."""
    point, row, distance = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((row, distance, point))
    point, row, distance = point[order], row[order], distance[order]
    place = np.arange(len(point)) - np.searchsorted(point, point)
    last = place == k - 1
    limit[point[last]] = np.fmin(limit[point[last]], np.nextafter(distance[last], -np.inf))
    return point[place < k], row[place < k], distance[place < k]


class MergedRanking:
    """The ``k`` nearest labelled rows of every query over all lots added so far.

    ``folder`` holds the table of candidates; a later run that opens it goes on from there.
    A null or NaN measurement in the queries or in a lot raises ValueError.
    """

    def __init__(self, queries: DataFrame, folder: str, k: int = nb.DEFAULT_K):
        nb.refuse_bad_features(queries)
        self.spark, self.folder, self.k = queries.sparkSession, folder, k
        self.queries = queries.dropDuplicates([nb.ID])
        self._write(self.spark.createDataFrame([], CANDIDATES))

    def _write(self, candidates: DataFrame) -> None:
        candidates.write.mode("append").parquet(self.folder)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(CANDIDATES).parquet(self.folder)

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        order = [F.col("distance").asc(), F.col("lot").asc(), F.col("train_id").asc()]
        return top_n_per_group(candidates, ["query_id"], order, self.k)

    def add(self, lot: str, specimens: DataFrame) -> None:
        """Search the rows of one lot and merge their candidates; a lot that is stored already stays as it is."""
        self.add_lots(specimens.withColumn("lot", F.lit(lot)))

    def add_lots(self, specimens: DataFrame, small: int = nb.DEFAULT_LEAF_ROWS) -> None:
        """Add all lots that the rows belong to. Lots of more than ``small`` labelled rows get a tree each."""
        nb.refuse_bad_features(specimens)
        train = specimens.where(F.col(nb.LABEL).isNotNull()).join(self._stored().select("lot").distinct(), "lot", "left_anti")
        stats = nb.scaling_stats(train, ["lot"]).checkpoint()
        is_small = F.col("_n_train") <= small
        n_small, n_large = stats.agg(F.sum(F.when(is_small, F.col("_n_train"))), F.count_if(~is_small)).first()
        found = self.spark.createDataFrame([], CANDIDATES)
        if n_small:
            found = found.unionByName(self._search_small(train, stats.where(is_small), n_small))
        if n_large:
            large = stats.where(~is_small)
            rows = nb.min_max_scale(train, large, ["lot"], keep=[F.col(nb.ID).alias("train_id"), F.col(nb.LABEL).alias("train_species")])
            points = nb.min_max_scale(self.queries.crossJoin(large.select("lot")), large, ["lot"], keep=[F.col(nb.ID).alias("query_id")])
            found = found.unionByName(nb.nearest_neighbours(rows, points, self.k, ["lot"]))
        if n_small or n_large:
            merged = self._ranked(self._stored().withColumn("new", F.lit(False)).unionByName(found.withColumn("new", F.lit(True))))
            self._write(merged.where("new").drop("rank", "new"))

    def _search_small(self, train: DataFrame, stats: DataFrame, n_rows: int) -> DataFrame:
        """Candidates from lots that fit in a task whole, each query's no farther than its stored ones."""
        k, t = self.k, nb.FEATURES
        lo, hi = [f"_lo_{c}" for c in t], [f"_hi_{c}" for c in t]
        groups, blocks = -(-n_rows // GROUP_ROWS), -(-max(self.queries.count(), 1) // nb.QUERY_BLOCK)
        every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n).cast("long"))
        rows = nb.min_max_scale(train, stats, ["lot"], keep=[F.col(nb.ID).alias("train_id"), F.col(nb.LABEL).alias("train_species"), *lo, *hi])
        rows = rows.withColumn("_group", deal("lot", groups)).withColumn("_block", every(blocks))
        last = self._ranked(self._stored()).where(F.col("rank") == k).select(F.col("query_id").alias(nb.ID), F.col("distance").alias("_limit"))
        points = (self.queries.join(last, nb.ID, "left").withColumn("_limit", F.coalesce("_limit", F.lit(float("inf"))))
                  .withColumn("_block", deal(nb.ID, blocks)).withColumn("_group", every(groups)))

        def search(rows: pa.Table, points: pa.Table) -> pa.Table:
            rows = rows.sort_by([("lot", "ascending"), ("train_id", "ascending")])
            lots = rows["lot"].to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], lots[1:] != lots[:-1]])) if len(lots) else []
            scaled, least, most, raw = (nb.points_of(table, c) for table, c in ((rows, t), (rows, lo), (rows, hi), (points, t)))
            limit, found, size = points["_limit"].to_numpy().copy(), [_NONE], 0
            for start, end in zip(starts, [*starts[1:], len(lots)]):
                width = most[start] - least[start]
                own = np.where(width > 0, (raw - least[start]) / np.where(width > 0, width, 1), 0.0)
                if len(own):
                    point, row, distance = nb.near_pairs(own, scaled[start:end], limit, k)
                    found.append((point, row + start, distance))
                    size += len(point)
                if size > k * len(own):
                    found, size = [_first(found, limit, k)], 0
            point, row, distance = _first(found, limit, k)
            return pa.table([points[nb.ID].take(point), *rows.select(["train_id", "train_species"]).take(row).columns,
                             pa.array(distance), rows["lot"].take(row)],
                            names=["query_id", "train_id", "train_species", "distance", "lot"])

        key, parts = ["_group", "_block"], int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (rows.repartition(parts, *key).groupBy(*key)
                .cogroup(points.repartition(parts, *key).groupBy(*key)).applyInArrow(search, CANDIDATES))

    def ranking(self) -> DataFrame:
        """specimen_id, rank, lot, train_id, train_species, distance; ties go to the lot, then the training id."""
        return self._ranked(self._stored()).select(
            F.col("query_id").alias(nb.ID), F.col("rank").cast("int"), "lot", "train_id", "train_species", "distance")
