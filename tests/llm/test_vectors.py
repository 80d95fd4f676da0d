"""Vector codes and clusters against plain versions in whole numbers of Python."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import centroids, vector_codes

SCHEMA = "label int, vec_id long, embedding array<float>, cluster string, error string"


def rows_around(middles, count, seed=4):
    draw = np.random.default_rng(seed)
    return [(int(i % 3) or None, i, [float(x) for x in middles[i % len(middles)] + draw.normal(0, 0.3, 64)])
            for i in range(count)]


@pytest.fixture(scope="module")
def rows():
    """Loose groups, many copies of one vector, a repeated id, and vectors that can't be read."""
    groups = np.random.default_rng(1).normal(0, 1, (9, 64))
    good = rows_around(groups, 300) + [(7, 1000 + i, [0.25] * 64) for i in range(100)] + [(1, 5, [0.5] * 64), (2, None, [1.0] * 64)]
    bad = [None, [], [1.0], [None] * 64, [math.nan] * 64, [math.inf] + [0.0] * 63]
    return good, [*good, *((0, 2000 + i, vector) for i, vector in enumerate(bad))]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y") for row in rows[1]], SCHEMA).repartition(5)


def nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(entries))


def moved(points, entries):
    """Every entry at the floored mean of its points, unused ones where they were."""
    groups = defaultdict(list)
    for point in points:
        groups[nearest(point, entries)[1]].append(point)
    return [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if i in groups else entry for i, entry in enumerate(entries)]


def whole(rows, scale):
    """Label, id and whole components; single precision as in the table."""
    return [(label, i, [math.floor(float(np.float32(x)) * scale) for x in vector]) for label, i, vector in rows]


def test_codes_equal_plain_quantisation(table, rows):
    kept = sorted(whole(rows[0], 256), key=lambda row: (row[1] is None, row[1] or 0, row[2]))
    parts = [[vector[at:at + 4] for _, _, vector in kept] for at in range(0, 64, 4)]
    books = [points[:64] for points in parts]
    for _ in range(2):
        books = [moved(points, book) for points, book in zip(parts, books)]
    found = [[nearest(point, book) for point in points] for points, book in zip(parts, books)]
    want = [(i, label, [part[at][1] for part in found], sum(part[at][0] for part in found))
            for at, (label, i, _) in enumerate(kept)]
    coded, entries = vector_codes.encode_vectors(table)
    order = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted(map(tuple, coded.collect()), key=order) == sorted(want, key=order)
    assert entries.tolist() == books
    sums = defaultdict(int)
    for _, label, _, error in want:
        sums[label] += error
    totals = vector_codes.error_by_label(coded).select("label", "label_error")
    assert {tuple(row) for row in totals.collect()} == set(sums.items()) and totals.count() == len(want)


def test_clusters_equal_plain_means(table, rows):
    kept = [(i, vector) for _, i, vector in whole(rows[0], 1024)]
    digest = lambda row: (row[0] is None, hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(), row[1])
    middles = [vector for _, vector in sorted(kept, key=digest)[:8]]
    for _ in range(10):
        middles = moved([vector for _, vector in kept], middles)
    want = [(i, *nearest(vector, middles)[::-1]) for i, vector in kept]
    assigned, found = centroids.cluster_vectors(table)
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(map(tuple, assigned.collect()), key=order) == sorted(want, key=order)
    assert found.tolist() == middles
    summed = centroids.with_inertia(assigned, found).collect()
    assert {row.inertia for row in summed} == {sum(square for _, _, square in want)}
    assert all(row.cluster_inertia == sum(s for _, c, s in want if c == row.cluster) for row in summed)


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(2)
    middles = draw.integers(-2000, 2000, (8, 64))
    vectors = np.repeat(middles, 50, axis=0) + draw.integers(-200, 200, (400, 64))
    simplex = centroids.Simplex(middles)
    cluster, compared = centroids.nearest_centroids(vectors, simplex.apexes(vectors), middles, simplex.apexes(middles))
    assert cluster.tolist() == np.repeat(np.arange(8), 50).tolist() and compared.mean() < 0.1


@pytest.mark.parametrize("copies", [1, 3])
def test_tree_finds_first_of_equal_entries(copies):
    draw = np.random.default_rng(3)
    entries = np.tile(draw.integers(-4, 5, (60, 3)), (copies, 1))
    points = draw.integers(-6, 7, (500, 3))
    squares = ((points[:, None] - entries) ** 2).sum(2)
    entry, square = vector_codes.AccessTree(entries).search(points)
    assert entry.tolist() == squares.argmin(1).tolist() and square.tolist() == squares.min(1).tolist()


def test_empty_tables_and_huge_components(spark, table):
    for work in (vector_codes.encode_vectors, centroids.cluster_vectors):
        assert work(table.limit(0))[0].collect() == []
        with pytest.raises(Exception, match="out of range"):
            work(spark.createDataFrame([(1, 1, [1e9] * 64, "", "")], SCHEMA))
