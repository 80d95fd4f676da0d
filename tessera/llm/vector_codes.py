"""Compression of vectors to short codes by product quantisation.

Vectors are cut into equal parts. Each part position has a codebook of a few entries, and a
part is coded as the index of its nearest entry. The entries of a codebook stand in a
geometric near-neighbour access tree (Brin, 1995): a node's split points each keep the range
of their distances to every subtree, and a query whose distance to a split point puts a
subtree out of reach skips it whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, summed, whole_vectors
from tessera.session import fresh_work_dir

BRANCHES = 6
# Roots of 64-bit integers are off by less than this share of their value.
SLACK = 1e-12
UNSEEN = np.iinfo(np.int64).max


def _squares(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((points - point) ** 2).sum(1)


class AccessTree:
    """Finds the nearest of a codebook's entries for many points at once."""

    def __init__(self, entries: np.ndarray, chosen: np.ndarray | None = None):
        self.entries = entries
        if chosen is None:
            # Of equal entries only the first can be the answer.
            chosen = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        # Each split point is the entry farthest from those before it.
        gaps, self.splits = np.full(len(chosen), UNSEEN), []
        while len(self.splits) < BRANCHES and len(gaps) and gaps.max() > 0:
            self.splits.append(chosen[gaps.argmax()])
            gaps = np.minimum(gaps, _squares(entries[chosen], entries[self.splits[-1]]))
        rest = chosen[~np.isin(chosen, self.splits)]
        self.children, self.nearest, self.farthest = [], [], []
        if not len(rest):
            return
        squares = np.array([_squares(entries[rest], entries[split]) for split in self.splits])
        distances = np.sqrt(squares)
        for branch in range(len(self.splits)):
            inside = squares.argmin(0) == branch
            if inside.any():
                self.children.append(AccessTree(entries, rest[inside]))
                self.nearest.append(distances[:, inside].min(1) * (1 - SLACK))
                self.farthest.append(distances[:, inside].max(1) * (1 + SLACK))

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every point's nearest entry, the lowest index of equals, and its squared distance."""
        entry, square = np.full(len(points), len(self.entries)), np.full(len(points), UNSEEN)
        self._visit(points, np.arange(len(points)), entry, square)
        return entry, square

    def _visit(self, points: np.ndarray, rows: np.ndarray, entry: np.ndarray, square: np.ndarray) -> None:
        distances = []
        for split in self.splits:
            found = _squares(points[rows], self.entries[split])
            better = (found < square[rows]) | (found == square[rows]) & (split < entry[rows])
            entry[rows[better]], square[rows[better]] = split, found[better]
            distances.append(np.sqrt(found))
        for child, nearest, farthest in zip(self.children, self.nearest, self.farthest):
            reach = np.sqrt(square[rows]) * (1 + SLACK)
            # Only a subtree that is strictly too far is skipped, so that ties are all seen.
            near = np.ones(len(rows), bool)
            for distance, low, high in zip(distances, nearest, farthest):
                near &= (distance * (1 - SLACK) - high <= reach) & (low - distance * (1 + SLACK) <= reach)
            if near.any():
                child._visit(points, rows[near], entry, square)


def encode_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                   scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """One row per vector: vec_id, label, code (an entry's index per part) and error; and all codebooks.

    ``vectors`` has vec_id, embedding and label; other columns are not read. Components count
    as floor(scale * x). Codebooks start as the parts of the vectors with the ``entries``
    smallest vec_ids (equal ones by components, null last). Each round assigns all parts and
    moves every used entry to the floored mean of its parts. The error is the squared distance
    to the entries, over all parts. Rows with the same vec_id are coded each on their own.

    Rows without a readable vector are dropped, and so are vectors of another length than most
    have, lengths that can't be cut into ``parts`` set aside. Without any vector there are no
    rows and the codebooks are empty. The whole numbers are kept in the shared checkpoint folder.
    """
    spark, folder = vectors.sparkSession, fresh_work_dir(vectors.sparkSession, "vector-codes")
    whole_vectors(vectors, scale, "vec_id", "label").write.parquet(f"{folder}/values")
    stored = spark.read.parquet(f"{folder}/values")
    size = F.size("values")
    usual = (stored.where((size > 0) & (size % parts == 0)).groupBy(size.alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    width = usual["size"] if usual else parts
    stored = stored.where(size == width)
    first = stored.orderBy(F.asc_nulls_last("vec_id"), "values").limit(entries).select("values").collect()
    # By part, entry and position within the part.
    books = np.array([row["values"] for row in first], np.int64).reshape(len(first), parts, -1 if first else 1).swapaxes(0, 1)

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part, points in enumerate(np.split(matrix(batch["values"]), parts, axis=1)):
            entry, _ = AccessTree(books[part]).search(points)
            np.add.at(total[part], entry, np.insert(points, 0, 1, axis=1))

    for _ in range(rounds if first else 0):
        total = summed(stored.select("values"), (parts, len(first), 1 + width // parts), add)
        counts = total[:, :, :1]
        books = np.where(counts > 0, total[:, :, 1:] // np.maximum(counts, 1), books)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [AccessTree(book) for book in books]
        for batch in batches:
            found = [tree.search(points) for tree, points in zip(trees, np.split(matrix(batch["values"]), parts, axis=1))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], pa.FixedSizeListArray.from_arrays(pa.array(codes.ravel()), parts)
                 .cast(pa.list_(pa.int32())), pa.array(sum(square for _, square in found))],
                ["vec_id", "label", "code", "error"])

    kinds = stored.schema
    coded = stored.mapInArrow(assign, f"vec_id {kinds['vec_id'].dataType.simpleString()}, "
                                      f"label {kinds['label'].dataType.simpleString()}, code array<int>, error long")
    return coded, books


def error_by_label(coded: DataFrame) -> DataFrame:
    """The coded vectors with label_error, the error summed over all vectors of one label (null is one too)."""
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def codebook_digest(books: np.ndarray) -> str:
    """The SHA-256 of all entries' components, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
