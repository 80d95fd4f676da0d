"""Exact k-nearest-neighbour classification on min-max scaled measurements.

Rows with a label are training rows, rows without one are queries. Per
feature, ``lo`` and ``hi`` are the minimum and maximum over training rows of
the same scope (the whole table, or one lot); a value scales to
``(x - lo) / (hi - lo)``, or 0.0 when ``hi == lo``. Queries are not clipped.
The distance is the square root of the squared differences summed in feature
order. Neighbours are ordered by distance, then training id; the first k vote
and a tied vote goes to the tied label whose best-ranked member comes first.

Search without comparing every query with every training row
---------------------------------------------------------------
The training rows of each scope are split into a k-d tree (median splits on
each node's widest axis, one aggregate-and-join pass per depth) whose leaves
hold up to ``DEFAULT_LEAF_ROWS`` rows. A query first ranks the rows of its own
leaf, which bounds its k-th distance by U; then only leaves whose bounding box
lies within U of the query are searched. Every step is an equi-join on
(scope, node), so the work partitions like any join and adapts to clustered,
correlated or stretched data; the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.ranking import top_n_per_group
from tessera.session import checkpoint_root

FEATURES = ["sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm"]
ID = "specimen_id"
LABEL = "species"
DEFAULT_K = 15
SWEEP_KS = (1, 3, 5, 7, 15)
# Training rows per k-d tree leaf unless a caller asks otherwise.
DEFAULT_LEAF_ROWS = 2048

# Queries that meet a leaf in one task; more of them are dealt to several tasks.
QUERY_BLOCK = 20_000
# Distances computed at once, so that they stay in the processor's cache.
_DISTANCES_AT_ONCE = 1 << 17

# Rank accuracy of the split medians (1/10000 of a node's rows); medians only
# shape the tree, so their accuracy never affects results.
_QUANTILE_ACCURACY = 10_000


# --- preparation -----------------------------------------------------------

def _bad(features: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() | F.isnan(F.col(c)) for c in features])


def refuse_bad_features(df: DataFrame, features: Sequence[str] = FEATURES, id_col: str = ID) -> None:
    """Raise ValueError if any row has a null or NaN measurement.

    This reads the whole table at once. A check inside a query, as in
    ``require_valid_features``, sees only the rows that the query's other filters let through.
    """
    for row in df.where(_bad(features)).select(id_col).limit(1).collect():
        raise ValueError(f"null or NaN measurement for specimen {row[0]}")


def require_valid_features(df: DataFrame, features: Sequence[str] = FEATURES,
                           id_col: str = ID) -> DataFrame:
    """Pass rows through unchanged, failing the job on a null or NaN measurement."""
    bad = _bad(features)
    error = F.raise_error(F.concat(F.lit("null or NaN measurement for specimen "),
                                   F.col(id_col).cast("string")))
    return df.where(F.when(bad, error).otherwise(F.lit(True)))


def split_by_label(df: DataFrame) -> DataFrame:
    """specimen_id, lot, role: 'query' when the label is null, else 'train'."""
    role = F.when(F.col(LABEL).isNull(), "query").otherwise("train")
    return df.select(ID, "lot", role.alias("role"))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """specimen_id and the measurements as one ordered array (nulls stay null)."""
    return df.select(ID, F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def scaling_stats(train: DataFrame, scope_cols: Sequence[str] = (),
                  features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per scope: min and max of each feature over training rows, and their count."""
    aggs = []
    for c in features:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    aggs.append(F.count(F.lit(1)).alias("_n_train"))
    if scope_cols:
        return train.groupBy(*scope_cols).agg(*aggs)
    return train.agg(*aggs).where(F.col("_n_train") > 0)


def feature_min_max(train: DataFrame, scope_cols: Sequence[str] = (),
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """Long form of the scaling statistics: scope..., feature, min_value, max_value."""
    stats = scaling_stats(train, scope_cols, features)
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_lo_{c}").alias("min_value"),
                                 F.col(f"_hi_{c}").alias("max_value")) for c in features])
    return stats.select(*scope_cols, F.inline(entries))


def _join_stats(df: DataFrame, stats: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    if scope_cols:
        # One row per scope; Spark broadcasts it when its measured size is small
        # and shuffles both sides otherwise.
        return df.join(stats, list(scope_cols))
    # A global aggregate has at most one row: its values become literals.
    row = stats.first()
    if row is None:
        return df.limit(0).select("*", *[F.lit(None).cast(f.dataType).alias(f.name)
                                         for f in stats.schema.fields])
    return df.select("*", *[F.lit(row[f.name]).cast(f.dataType).alias(f.name)
                            for f in stats.schema.fields])


def _scaled(c: str) -> Column:
    lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
    return F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))


def min_max_scale(df: DataFrame, stats: DataFrame, scope_cols: Sequence[str] = (),
                  features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` with each feature scaled by its scope's training min and max."""
    joined = _join_stats(df, stats, scope_cols)
    return joined.select(*scope_cols, *keep, *[_scaled(c).alias(c) for c in features],
                         "_n_train")


# --- exact search ----------------------------------------------------------

def _distance(q: Sequence[Column], t: Sequence[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [(a - b) * (a - b) for a, b in zip(q, t)]))


def _box_distance(q: Sequence[Column], lo: Sequence[Column], hi: Sequence[Column]) -> Column:
    """Distance from a point to an axis-aligned box (0 inside it)."""
    gaps = [F.greatest(lo[d] - q[d], q[d] - hi[d], F.lit(0.0)) for d in range(len(q))]
    return F.sqrt(reduce(lambda a, b: a + b, [g * g for g in gaps]))


def _widest(mins: Sequence[Column], maxs: Sequence[Column]) -> Column:
    """Index of the first axis with the largest extent."""
    widths = [mx - mn for mn, mx in zip(mins, maxs)]
    widest = F.greatest(*widths)
    choice = F.lit(len(widths) - 1)
    for d in reversed(range(len(widths) - 1)):
        choice = F.when(widths[d] == widest, F.lit(d)).otherwise(choice)
    return choice


def _pick(values: Sequence[Column], index: Column) -> Column:
    out = values[-1]
    for d in reversed(range(len(values) - 1)):
        out = F.when(index == d, values[d]).otherwise(out)
    return out


def points_of(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """One row of coordinates per row of the table."""
    return np.column_stack([table[c].to_numpy() for c in columns])


def near_pairs(points: np.ndarray, rows: np.ndarray, limit: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indexes of points and rows that may be among the ``k`` nearest, and their distances.

    A point's rows beyond its limit or its k-th distance are left out; ties with either stay.
    ``limit`` is lowered to the k-th distance where that is less.
    """
    found = []
    step = max(1, _DISTANCES_AT_ONCE // max(len(rows), 1))
    for start in range(0, len(points), step):
        part, bound = points[start:start + step], limit[start:start + step]
        # Summed in the order of features, as _distance does, for the same last bit.
        distance = np.sqrt(reduce(np.add, [np.square(part[:, d, None] - rows[:, d]) for d in range(rows.shape[1])]))
        if len(rows) >= k:
            np.fmin(bound, np.partition(distance, k - 1, axis=1)[:, k - 1], out=bound)
        point, row = np.nonzero(~(distance > bound[:, None]))
        found.append((point + start, row, distance[point, row]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


class NeighbourIndex:
    """A k-d tree over the scaled training rows of every scope, searched exactly.

    ``train``: scope..., train_id, train_species, features (scaled), _n_train.

    Building splits every node holding more than ``leaf_size`` rows at the
    (approximate) median of its widest axis, one depth per pass: a grouped
    aggregate gives each node's count, bounding box and per-axis medians, and a
    join with the (size-checked, broadcast) split table moves every row to its
    child. Leaves hold about ``leaf_size / 2`` to ``leaf_size`` rows however the
    rows are clustered or correlated. Each pass is checkpointed.

    Searching a query descends to its own leaf, whose rows give an upper bound
    U on its k-th distance. A frontier of (query, node) pairs then walks down
    from the root keeping only children whose bounding box lies within U;
    every training row within U lies in a surviving leaf, so ranking the rows
    of those leaves gives the exact k nearest. All steps are equi-joins on
    (scope, node).
    """

    # Split tables with at most this many nodes are broadcast; larger ones are
    # joined by shuffle.
    BROADCAST_NODES = 200_000

    def __init__(self, train: DataFrame, k: int, scope_cols: Sequence[str] = (),
                 features: Sequence[str] = FEATURES, points_per_cell: float | None = None):
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        self.k = k
        self.scope = list(scope_cols)
        self.features = list(features)
        self.nf = len(self.features)
        # Distances are cheap, vectorised arithmetic while every tree level
        # costs a pass over the training rows, so leaves are large by default.
        # A leaf needs k rows for its query's first bound to be finite; splits
        # of nodes above 4k rows leave at least k on each side unless many
        # values tie at the median (one-decimal measurements), in which case
        # the query still gets exact neighbours by searching more leaves.
        self.leaf_size = max(4 * k, int(math.ceil(points_per_cell or DEFAULT_LEAF_ROWS)))
        self.spark = train.sparkSession
        checkpoint_root(self.spark)
        nf, scope = self.nf, self.scope
        t = [F.col(f"_t{i}") for i in range(nf)]
        rows = train.select(*scope, "train_id", "train_species",
                            *[F.col(c).alias(f"_t{i}") for i, c in enumerate(self.features)])
        # Copies of one training row tie on (distance, id), so no ranking can
        # use more than k of them: keep at most k, however many there are.
        # Counting copies is a partial aggregate, so a row repeated millions of
        # times never reaches one task whole.
        copies = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
        rows = copies.select(*rows.columns, F.explode(
            F.array_repeat(F.lit(True), F.least(F.col("_copies"), F.lit(k)).cast("int"))).alias("_c"))
        # Rows on one point are equally far from any query and rank by id, so the
        # k least ids are enough, and a frequent point never fills a leaf.
        point = Window.partitionBy(*scope, *t).orderBy("train_id")
        rows = (rows.drop("_c").withColumn("_at", F.row_number().over(point)).where(F.col("_at") <= k)
                .drop("_at").withColumn("_node", F.lit(1).cast("long")))
        self.splits: list[tuple[DataFrame, bool]] = []
        largest = train.agg(F.max("_n_train")).first()[0]
        if largest is None or largest <= self.leaf_size:
            # Every scope fits in one leaf: no tree to build.
            self.rows, self.depth = rows, 0
            return
        rows = rows.checkpoint()
        internal = []
        while True:
            stats = rows.groupBy(*scope, "_node").agg(
                F.count(F.lit(1)).alias("_n"),
                *[F.min(f"_t{i}").alias(f"_lo{i}") for i in range(nf)],
                *[F.max(f"_t{i}").alias(f"_hi{i}") for i in range(nf)],
                *[F.percentile_approx(f"_t{i}", 0.5, _QUANTILE_ACCURACY).alias(f"_med{i}")
                  for i in range(nf)]).checkpoint()
            mins = [F.col(f"_lo{i}") for i in range(nf)]
            maxs = [F.col(f"_hi{i}") for i in range(nf)]
            dim = _widest(mins, maxs)
            value = _pick([F.col(f"_med{i}") for i in range(nf)], dim)
            splittable = (F.col("_n") > self.leaf_size) & (F.greatest(*[mx - mn for mn, mx in
                                                                       zip(mins, maxs)]) > 0)
            split = stats.where(splittable).select(
                *scope, "_node", dim.alias("_dim"), value.alias("_val"), "_n", *mins, *maxs,
                # When the median equals the minimum, ties go left, so both
                # children are non-empty.
                (value <= _pick(mins, dim)).alias("_ties_left"))
            n_split = split.count()
            box = [*scope, "_node", *[f"_lo{i}" for i in range(nf)], *[f"_hi{i}" for i in range(nf)]]
            if n_split == 0:
                leaves = stats.select(*box, F.lit(False).alias("_split"))
                break
            internal.append(stats.join(split.select(*scope, "_node"), [*scope, "_node"], "left_semi")
                            .select(*box, F.lit(True).alias("_split")))
            broadcastable = n_split <= self.BROADCAST_NODES
            self.splits.append((split, broadcastable))
            joined = rows.join(F.broadcast(split) if broadcastable else split, [*scope, "_node"], "left")
            go_right = F.when(F.col("_ties_left"), _pick(t, F.col("_dim")) > F.col("_val")) \
                .otherwise(_pick(t, F.col("_dim")) >= F.col("_val"))
            child = F.when(F.col("_dim").isNull(), F.col("_node")).otherwise(
                F.col("_node") * 2 + go_right.cast("long"))
            rows = joined.select(*scope, "train_id", "train_species", *t,
                                 child.alias("_node")).checkpoint()
        self.rows = rows
        self.nodes = reduce(lambda a, b: a.unionByName(b), internal + [leaves]).checkpoint()
        self.n_nodes = self.nodes.count()
        self.depth = len(self.splits)

    def _nodes(self) -> DataFrame:
        return F.broadcast(self.nodes) if self.n_nodes <= self.BROADCAST_NODES else self.nodes

    def _own_leaf(self, queries: DataFrame) -> DataFrame:
        """Queries with the leaf their point falls into (_node) and a path bound (_ub).

        Every node on the way down that holds at least k rows bounds the k-th
        distance by the distance to the farthest corner of its box; ``_ub`` is
        the smallest such bound (null if no node qualifies).
        """
        nf, k = self.nf, self.k
        q = [F.col(f"_q{i}") for i in range(nf)]
        located = queries.select("*", F.lit(1).cast("long").alias("_node"),
                                 F.lit(None).cast("double").alias("_ub"))
        for split, broadcastable in self.splits:
            joined = located.join(F.broadcast(split) if broadcastable else split,
                                  [*self.scope, "_node"], "left")
            go_right = F.when(F.col("_ties_left"), _pick(q, F.col("_dim")) > F.col("_val")) \
                .otherwise(_pick(q, F.col("_dim")) >= F.col("_val"))
            child = F.when(F.col("_dim").isNull(), F.col("_node")).otherwise(
                F.col("_node") * 2 + go_right.cast("long"))
            far = F.sqrt(reduce(lambda a, b: a + b, [
                F.greatest(F.abs(q[i] - F.col(f"_lo{i}")), F.abs(q[i] - F.col(f"_hi{i}"))) ** 2
                for i in range(nf)]))
            bound = F.least(F.col("_ub"), F.when(F.col("_n") >= k, far))
            located = joined.select(*queries.columns, child.alias("_node"), bound.alias("_ub"))
        return located

    def _rank(self, probes: DataFrame, broadcast_rows: bool = False) -> DataFrame:
        """Rank the training rows of each probed (query, node) pair; keep k per query."""
        nf, qkey = self.nf, self.scope + ["query_id"]
        rows = F.broadcast(self.rows) if broadcast_rows else self.rows
        pairs = probes.join(rows, [*self.scope, "_node"])
        scored = pairs.select(*qkey, "train_id", "train_species",
                              _distance([F.col(f"_q{i}") for i in range(nf)],
                                        [F.col(f"_t{i}") for i in range(nf)]).alias("distance"))
        return top_n_per_group(scored, qkey, [F.col("distance").asc(), F.col("train_id").asc()],
                               self.k).drop("rank")

    def _rank_leaves(self, probes: DataFrame) -> DataFrame:
        """As ``_rank``, for leaves of a tree and probes with a ``_limit`` on the distance.

        Each leaf meets its queries in blocks, and only rows near enough leave the task, so
        the pairs that are compared are never sorted or written.
        """
        k, leaf, qkey = self.k, [*self.scope, "_node"], self.scope + ["query_id"]
        q, t = [f"_q{i}" for i in range(self.nf)], [f"_t{i}" for i in range(self.nf)]
        blocks = probes.groupBy(*leaf).agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("_blocks"))
        rows = self.rows.join(blocks, leaf).withColumn(
            "_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))).drop("_blocks")
        dealt = probes.join(blocks, leaf).withColumn("_block", F.pmod(F.xxhash64("query_id"), F.col("_blocks"))).drop("_blocks")
        # Queries and rows may come from one table; new names keep its columns apart.
        dealt = dealt.toDF(*dealt.columns)

        def search(rows: pa.Table, probes: pa.Table) -> pa.Table:
            point, row, distance = near_pairs(points_of(probes, q), points_of(rows, t),
                                              probes["_limit"].to_numpy().copy(), k)
            return pa.table([*probes.select(qkey).take(point).columns,
                             *rows.select(["train_id", "train_species"]).take(row).columns, pa.array(distance)],
                            names=[*qkey, "train_id", "train_species", "distance"])

        schema = StructType([*[probes.schema[c] for c in qkey], self.rows.schema["train_id"],
                             self.rows.schema["train_species"]]).add("distance", "double")
        # Little data means much work here, so small partitions must not be put together.
        key, parts = [*leaf, "_block"], int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        near = (rows.repartition(parts, *key).groupBy(*key)
                .cogroup(dealt.repartition(parts, *key).groupBy(*key)).applyInArrow(search, schema))
        return top_n_per_group(near, qkey, [F.col("distance").asc(), F.col("train_id").asc()], k).drop("rank")

    def search(self, queries: DataFrame, record_levels: bool = False) -> DataFrame:
        """The k nearest training rows of every query within its scope.

        ``queries``: scope..., query_id, features (scaled), _n_train, one row per
        (scope, query_id). Returns scope..., query_id, train_id, train_species,
        distance for ranks 1..min(k, training rows of the scope), unranked.
        With ``record_levels`` the number of (query, leaf) pairs searched and
        the number of queries are kept in ``self.searched_leaves`` and
        ``self.n_queries`` (two extra counts), which helps to tune the leaf size.
        """
        nf, scope, k = self.nf, self.scope, self.k
        qkey = scope + ["query_id"]
        q = [F.col(f"_q{i}") for i in range(nf)]
        points = queries.select(*qkey, *[F.col(c).alias(f"_q{i}") for i, c in enumerate(self.features)])
        if self.depth == 0:
            # A single leaf per scope: every query ranks its scope's rows. The
            # constructor checked that no scope holds more than ``leaf_size``
            # rows, so without scopes the training side is a proven-small
            # broadcast (a bounded nested-loop join over one leaf).
            probes = points.withColumn("_node", F.lit(1).cast("long"))
            return self._rank(probes, broadcast_rows=not scope)
        points = points.checkpoint()
        located = self._own_leaf(points).checkpoint()
        margin = lambda bound: F.coalesce(bound * (1 + 1e-12) + 1e-12, F.lit(float("inf")))
        first = self._rank_leaves(located.withColumn("_limit", margin(F.col("_ub"))))
        bound = first.groupBy(*qkey).agg(
            F.when(F.count(F.lit(1)) >= k, F.max("distance")).alias("_u"))
        # The tighter of the own-leaf bound and the path bound; rows tied with
        # it must be found too, and the margin covers rounding.
        tightest = F.least(F.col("_u"), F.col("_ub"))
        # All nodes descend a level at once, so the pairs of one level only are ever written.
        nodes = self._nodes()
        box = [F.col(f"_lo{i}") for i in range(nf)], [F.col(f"_hi{i}") for i in range(nf)]
        columns = [*qkey, *q, "_limit"]
        frontier = (located.join(bound, qkey, "left").select(*qkey, *q, margin(tightest).alias("_limit"), F.lit(1).cast("long").alias("_node"))
                    .join(nodes, [*scope, "_node"]).select(*columns, "_node", "_split"))
        for _ in range(self.depth):
            below = F.when(F.col("_split"), F.array(F.col("_node") * 2, F.col("_node") * 2 + 1)).otherwise(F.array("_node"))
            frontier = (frontier.select(*columns, F.explode(below).alias("_node")).join(nodes, [*scope, "_node"])
                        .where(_box_distance(q, *box) <= F.col("_limit")).select(*columns, "_node", "_split"))
            if self.n_nodes > self.BROADCAST_NODES:
                frontier = frontier.checkpoint()
        frontier = frontier.drop("_split").checkpoint()
        if record_levels:
            self.searched_leaves = frontier.count()
            self.n_queries = points.count()
        return self._rank_leaves(frontier)


def nearest_neighbours(train: DataFrame, queries: DataFrame, k: int,
                       scope_cols: Sequence[str] = (), features: Sequence[str] = FEATURES,
                       points_per_cell: float | None = None) -> DataFrame:
    """One-off search: build a ``NeighbourIndex`` over ``train`` and search ``queries``."""
    return NeighbourIndex(train, k, scope_cols, features, points_per_cell).search(queries)


# --- the job's steps over the specimen table -------------------------------

def _prepared(specimens: DataFrame, scope_cols: Sequence[str]):
    checked = require_valid_features(specimens)
    train = checked.where(F.col(LABEL).isNotNull())
    queries = checked.where(F.col(LABEL).isNull())
    stats = scaling_stats(train, scope_cols)
    train_s = min_max_scale(train, stats, scope_cols,
                            keep=[F.col(ID).alias("train_id"), F.col(LABEL).alias("train_species")])
    queries_s = min_max_scale(queries.dropDuplicates([*scope_cols, ID]), stats, scope_cols,
                              keep=[F.col(ID).alias("query_id")])
    return train_s, queries_s


def k_nearest(specimens: DataFrame, k: int = DEFAULT_K, scope_cols: Sequence[str] = (),
              points_per_cell: float | None = None) -> DataFrame:
    """Ranked k nearest labelled rows of every distinct unlabelled id.

    Returns query_id, rank, train_id, train_species, distance. With a scope,
    a query id present in several scopes pools its candidates, ties going to
    the scope and then the training id.
    """
    train_s, queries_s = _prepared(specimens, scope_cols)
    found = nearest_neighbours(train_s, queries_s, k, scope_cols, points_per_cell=points_per_cell)
    return rank_found(found, k, scope_cols)


def merge_ranked_candidates(candidates: Sequence[DataFrame], k: int,
                            scope_cols: Sequence[str] = ()) -> DataFrame:
    """One ranking per query from several candidate tables, duplicates kept.

    Each table holds scope..., query_id, train_id, train_species, distance (for
    example the candidates found in different input files); the first k of the
    union are numbered as in ``rank_found``.
    """
    return rank_found(reduce(lambda a, b: a.unionByName(b), candidates), k, scope_cols)


def rank_found(found: DataFrame, k: int, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Pool per-scope search results by query id and number the first k.

    Ties on distance go to the scope and then the training id.
    """
    order = [F.col("distance").asc(), *[F.col(c).asc() for c in scope_cols], F.col("train_id").asc()]
    ranked = top_n_per_group(found, ["query_id"], order, k)
    return ranked.select("query_id", F.col("rank").cast("int"), "train_id", "train_species",
                         "distance")


def vote_tally(neighbours: DataFrame) -> DataFrame:
    """Votes per query and label among its neighbours, the best rank, and the winner."""
    tally = neighbours.groupBy("query_id", F.col("train_species").alias("species")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").cast("int").alias("first_rank"))
    best = Window.partitionBy("query_id").orderBy(F.col("votes").desc(), F.col("first_rank").asc())
    return tally.withColumn("winner", F.row_number().over(best) == 1)


def majority_vote(neighbours: DataFrame, group_cols: Sequence[str] = ("query_id",)) -> DataFrame:
    """The winning label per group: most votes, ties to the best-ranked member's label."""
    tally = neighbours.groupBy(*group_cols, "train_species").agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("first_rank"))
    return tally.groupBy(*group_cols).agg(
        F.max_by("train_species", F.struct(F.col("votes"), -F.col("first_rank"))).alias("species"))


def classify(specimens: DataFrame, k: int = DEFAULT_K, scope_cols: Sequence[str] = (),
             points_per_cell: float | None = None) -> DataFrame:
    """Predicted label of every distinct unlabelled id: specimen_id, species."""
    nn = k_nearest(specimens, k, scope_cols, points_per_cell)
    return majority_vote(nn).select(F.col("query_id").alias(ID), "species")


def classify_outliers(specimens: DataFrame, field: DataFrame, k: int = DEFAULT_K,
                      points_per_cell: float | None = None) -> DataFrame:
    """Predicted label of every field specimen outside the range of all labelled specimens.

    A specimen is outside if any measurement is below the least or above the greatest of the
    labelled ones. Returns specimen_id, species, nearest_distance.
    """
    refuse_bad_features(specimens)
    refuse_bad_features(field)
    train = specimens.where(F.col(LABEL).isNotNull())
    stats = scaling_stats(train)
    train_s = min_max_scale(train, stats, keep=[F.col(ID).alias("train_id"), F.col(LABEL).alias("train_species")])
    field_s = min_max_scale(field.dropDuplicates([ID]), stats,
                            keep=[F.col(ID).alias("query_id"), _outside(FEATURES).alias("_outside")])
    found = rank_found(nearest_neighbours(train_s, field_s.where("_outside").drop("_outside"), k,
                                          points_per_cell=points_per_cell), k)
    nearest = found.groupBy("query_id").agg(F.min("distance").alias("nearest_distance"))
    return majority_vote(found).join(nearest, "query_id").select(
        F.col("query_id").alias(ID), "species", "nearest_distance")


def _outside(features: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [(F.col(c) < F.col(f"_lo_{c}")) | (F.col(c) > F.col(f"_hi_{c}")) for c in features])


def k_sweep(specimens: DataFrame, ks: Sequence[int] = SWEEP_KS,
            points_per_cell: float | None = None) -> DataFrame:
    """Predictions for several k from one search for the largest: specimen_id, k, species."""
    nn = k_nearest(specimens, max(ks), points_per_cell=points_per_cell)
    per_k = nn.select("*", F.explode(F.array(*[F.lit(int(x)) for x in ks])).alias("k"))
    votes = majority_vote(per_k.where(F.col("rank") <= F.col("k")), ["query_id", "k"])
    return votes.select(F.col("query_id").alias(ID), F.col("k").cast("int"), "species")


def holdout_accuracy(train: DataFrame, held_out: DataFrame, k: int = DEFAULT_K,
                     points_per_cell: float | None = None) -> DataFrame:
    """Accuracy of the vote on labelled rows whose labels are hidden.

    ``train`` and ``held_out`` are specimen rows with labels; held-out labels
    are hidden for the search and compared afterwards. Returns one row per true
    label: species, held_out, correct, accuracy.
    """
    truth = held_out.select(ID, F.col(LABEL).alias("_truth")).dropDuplicates([ID])
    hidden = held_out.withColumn(LABEL, F.lit(None).cast("string"))
    predicted = classify(train.unionByName(hidden), k, points_per_cell=points_per_cell)
    scored = truth.join(predicted, ID, "left")
    hit = (F.col("species") == F.col("_truth")).cast("int")
    return scored.groupBy(F.col("_truth").alias("species")).agg(
        F.count(F.lit(1)).alias("held_out"), F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("correct")
    ).withColumn("accuracy", F.col("correct") / F.col("held_out"))


def pairwise_distances(specimens: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Distance from every distinct query to every training row of its scope.

    The result has queries x training rows by definition; the classifier never
    builds it. Returns query_id, train_id, train_species, distance.
    """
    train_s, queries_s = _prepared(specimens, scope_cols)
    q = queries_s.select(*scope_cols, "query_id", *[F.col(c).alias(f"_q{i}") for i, c in enumerate(FEATURES)])
    t = train_s.select(*scope_cols, "train_id", "train_species",
                       *[F.col(c).alias(f"_t{i}") for i, c in enumerate(FEATURES)])
    pairs = q.join(t, list(scope_cols)) if scope_cols else q.crossJoin(t)
    dist = _distance([F.col(f"_q{i}") for i in range(len(FEATURES))],
                     [F.col(f"_t{i}") for i in range(len(FEATURES))])
    return pairs.select("query_id", "train_id", "train_species", dist.alias("distance"))


def rank_neighbours(specimens: DataFrame) -> DataFrame:
    """Every training row ranked by distance from every query: query_id, rank, ..."""
    pairs = pairwise_distances(specimens)
    w = Window.partitionBy("query_id").orderBy(F.col("distance").asc(), F.col("train_id").asc())
    return pairs.select("query_id", F.row_number().over(w).cast("bigint").alias("rank"),
                        "train_id", "train_species", "distance")
