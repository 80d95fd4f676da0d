"""The nearest-neighbour job: golden specimens, scoping, exact grid search, DuckDB statements."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tessera.operators import neighbours as nb
from tessera.operators.merged_ranking import MergedRanking
from tessera.sources.tables import read_table
from tests.oracle import rows_of

SCHEMA = ("specimen_id bigint, lot string, sepal_length_cm double, sepal_width_cm double, "
          "petal_length_cm double, petal_width_cm double, species string")

# Made-up specimens whose scaled values are exact in binary, so distance ties are
# true ties; query 8 appears twice, as a copy.
GOLDEN = [
    (1, "a", 4.0, 2.0, 1.0, 0.0, "setosa"),
    (2, "a", 5.0, 2.0, 1.0, 0.0, "setosa"),
    (3, "a", 6.0, 3.0, 3.0, 1.0, "versicolor"),
    (4, "a", 7.0, 3.0, 3.0, 1.0, "versicolor"),
    (5, "a", 8.0, 4.0, 5.0, 2.0, "virginica"),
    (6, "a", 4.0, 2.0, 1.0, 0.0, None),
    (7, "a", 10.0, 4.0, 5.0, 2.0, None),
    (8, "a", 5.5, 2.5, 2.0, 0.5, None),
    (8, "a", 5.5, 2.5, 2.0, 0.5, None),
]


@pytest.mark.parametrize("k,expected", [
    (1, {6: "setosa", 7: "virginica", 8: "setosa"}),
    (2, {6: "setosa", 7: "virginica", 8: "setosa"}),
    (3, {6: "setosa", 7: "versicolor", 8: "setosa"}),
    (15, {6: "setosa", 7: "versicolor", 8: "setosa"}),
])
def test_golden_votes(spark, k, expected):
    specimens = spark.createDataFrame(GOLDEN, SCHEMA)
    got = {r.specimen_id: r.species for r in nb.classify(specimens, k).collect()}
    assert got == expected


def test_golden_neighbour_order_and_ties(spark):
    specimens = spark.createDataFrame(GOLDEN, SCHEMA)
    nn = nb.k_nearest(specimens, 5).orderBy("query_id", "rank").collect()
    order = {}
    for r in nn:
        order.setdefault(r.query_id, []).append(r.train_id)
    assert order == {6: [1, 2, 3, 4, 5], 7: [5, 4, 3, 2, 1], 8: [2, 3, 1, 4, 5]}
    d8 = [r.distance ** 2 for r in nn if r.query_id == 8]
    assert d8 == pytest.approx([0.203125, 0.203125, 0.328125, 0.328125, 2.078125])


def _value_rows(rows):
    return [(i, lot, v, v, v, v, label) for i, lot, v, label in rows]


def test_several_files(spark):
    base = [(1, "A", 0.0, "a"), (2, "A", 10.0, "b"), (9, "A", 4.0, None),
            (3, "B", 5.0, "c"), (4, "B", 6.0, "d"), (10, "C", 6.0, None)]
    specimens = spark.createDataFrame(_value_rows(base), SCHEMA)
    scoped = {r.specimen_id: r.species for r in nb.classify(specimens, 1, ["lot"]).collect()}
    assert scoped == {9: "a"}
    whole = {r.specimen_id: r.species for r in nb.classify(specimens, 1).collect()}
    assert whole == {9: "c", 10: "d"}
    pooled = spark.createDataFrame(_value_rows(base + [(9, "B", 6.0, None)]), SCHEMA)
    scoped = {r.specimen_id: r.species for r in nb.classify(pooled, 1, ["lot"]).collect()}
    assert scoped == {9: "d"}


def test_constant_feature_adds_no_distance(spark):
    rows = [(1, "a", 1.0, 5.0, 1.0, 1.0, "x"), (2, "a", 3.0, 5.0, 1.0, 1.0, "y"),
            (3, "a", 1.2, 9.0, 1.0, 1.0, None)]
    specimens = spark.createDataFrame(rows, SCHEMA)
    (r,) = nb.k_nearest(specimens, 1).collect()
    assert r.train_id == 1 and r.distance == pytest.approx(0.1)


@pytest.mark.parametrize("value", [None, float("nan")])
def test_null_or_nan_feature_fails(spark, value):
    rows = GOLDEN + [(11, "a", value, 1.0, 1.0, 1.0, None)]
    specimens = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(PySparkException, match="null or NaN measurement"):
        nb.classify(specimens, 3).collect()


def test_no_training_rows_gives_no_rows(spark):
    rows = [(1, "a", 1.0, 1.0, 1.0, 1.0, None)]
    assert nb.classify(spark.createDataFrame(rows, SCHEMA), 3).count() == 0


def _random_specimens(spark, n, seed, clusters=3, outliers=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        c = rng.randrange(clusters)
        vals = [round(rng.gauss(2 + 3 * c + d, 0.6), 1) for d in range(4)]
        if outliers and rng.random() < 0.01:
            vals[rng.randrange(4)] *= 10
        label = None if rng.random() < 0.1 else f"s{c if rng.random() < 0.9 else rng.randrange(5)}"
        rows.append((i, f"L{rng.randrange(4)}", *vals, label))
    rows += rows[:5]  # repeated rows, as copies
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("k,per_cell,scope", [(1, 0.02, ()), (3, 0.1, ()), (15, 0.5, ()),
                                              (5, 0.1, ("lot",))])
def test_tree_search_equals_brute_force(spark, k, per_cell, scope):
    specimens = _random_specimens(spark, 1500, seed=k)
    found = nb.k_nearest(specimens, k, list(scope), points_per_cell=per_cell)
    train_s, queries_s = nb._prepared(specimens, list(scope))
    q = queries_s.select(*scope, "query_id", *[F.col(c).alias("q_" + c) for c in nb.FEATURES])
    t = train_s.select(*scope, "train_id", "train_species",
                       *[F.col(c).alias("t_" + c) for c in nb.FEATURES])
    pairs = q.join(t, list(scope)) if scope else q.crossJoin(t)
    dist = F.sqrt(sum(((F.col("q_" + c) - F.col("t_" + c)) ** 2 for c in nb.FEATURES), F.lit(0.0)))
    brute = pairs.select(*scope, "query_id", "train_id", "train_species", dist.alias("distance"))
    expected = nb.rank_found(brute, k, list(scope))
    got, want = rows_of(found), rows_of(expected)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want], rel=1e-12)


def test_many_copies_of_one_training_row(spark):
    near = (1, "a", 5.0, 2.0, 1.0, 0.5, "copied")
    rows = [near] * 40 + GOLDEN
    specimens = spark.createDataFrame(rows, SCHEMA)
    got = nb.k_nearest(specimens, 15).orderBy("query_id", "rank").collect()
    want = nb.rank_neighbours(specimens).where("rank <= 15").orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.train_id, r.train_species) for r in got] == \
        [(r.query_id, r.rank, r.train_id, r.train_species) for r in want]
    assert [r.distance for r in got] == pytest.approx([r.distance for r in want])


def test_tree_prunes_candidates(spark):
    specimens = _random_specimens(spark, 3000, seed=11)
    train_s, queries_s = nb._prepared(specimens, [])
    index = nb.NeighbourIndex(train_s, 3, points_per_cell=16)
    index.search(queries_s, record_levels=True).count()
    leaves = index.nodes.where(~F.col("_split")).count()
    assert index.depth >= 4
    # A query searches a small share of all leaves.
    assert index.searched_leaves < 0.1 * index.n_queries * leaves


def test_merge_ranked_candidates_keeps_duplicates(spark):
    schema = "query_id bigint, train_id bigint, train_species string, distance double"
    a = spark.createDataFrame([(1, 10, "x", 0.5), (1, 11, "y", 0.2), (2, 10, "x", 0.1)], schema)
    b = spark.createDataFrame([(1, 10, "x", 0.5), (1, 12, "z", 0.3)], schema)
    ranked = nb.merge_ranked_candidates([a, b], 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.train_id) for r in ranked] == \
        [(1, 1, 11), (1, 2, 12), (1, 3, 10), (2, 1, 10)]


def test_lots_merge_in_any_order_and_over_restarts(spark, odd, scratch):
    specimens, field = read_table(spark, odd, "specimens"), read_table(spark, odd, "field_specimens")
    lots = sorted(r.lot for r in specimens.select("lot").distinct().collect())
    results = []
    for order in (lots, lots[::-1]):
        folder = f"{scratch}/{order[0]}"
        for lot in [*order, order[0]]:
            merged = MergedRanking(field, folder, k=4)
            merged.add(lot, specimens.where(F.col("lot") == lot))
        results.append(rows_of(merged.ranking()))
    assert results[0] == results[1] and len(results[0]) == 4 * field.select(nb.ID).distinct().count()


@pytest.mark.parametrize("bad", [None, float("nan")])
def test_bad_measurement_in_a_file_of_unlabelled_rows_fails(spark, sf001, scratch, bad):
    good = read_table(spark, sf001, "specimens")
    good.where("species IS NOT NULL").write.parquet(f"{scratch}/s")
    spark.createDataFrame([(-1, "X", bad, 1.0, 1.0, 1.0, None)], good.schema).write.mode("append").parquet(f"{scratch}/s")
    specimens, field = spark.read.parquet(f"{scratch}/s"), read_table(spark, sf001, "field_specimens")
    with pytest.raises(ValueError, match="specimen -1"):
        nb.classify_outliers(specimens, field)
    with pytest.raises(ValueError, match="specimen -1"):
        MergedRanking(field, f"{scratch}/m").add("X", specimens.where("lot = 'X'"))


def test_searching_a_deep_tree_does_not_multiply_partitions(spark, sf001, monkeypatch):
    searched, rank = [], nb.NeighbourIndex._rank_leaves
    monkeypatch.setattr(nb.NeighbourIndex, "_rank_leaves", lambda index, probes: searched.append((index, probes)) or rank(index, probes))
    nb.k_nearest(read_table(spark, sf001, "specimens"), 1, points_per_cell=4)
    (index, first), (_, last) = searched
    assert index.depth > 3
    assert last.rdd.getNumPartitions() <= max(8, first.rdd.getNumPartitions())
