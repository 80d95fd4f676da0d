"""Vectors as whole numbers, for results that are exact on any cluster."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Squared distances of vectors with up to 128 such components fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """The columns ``keep`` and values, every component x as the integer floor(scale * x).

    Rows whose vector is null or holds a null, NaN or infinite component are dropped. A
    component so large that distances could not be exact fails the job.
    """
    readable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < LARGEST, F.floor(scaled).cast("int")).otherwise(
            F.raise_error(F.concat(F.lit("vector component out of range: "), x.cast("string"))).cast("int"))

    return vectors.where(readable).select(*keep, F.transform("embedding", whole).alias("values"))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def summed(vectors: DataFrame, shape: tuple[int, ...], add) -> np.ndarray:
    """The sum over all batches of what ``add(batch, total)`` adds to an integer array of ``shape``.

    Every task adds up its own batches, so only one array per task is shuffled.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            add(batch, total)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "value"])

    total = np.zeros(int(np.prod(shape)), np.int64)
    for place, value in (vectors.mapInArrow(work, "place long, value long")
                         .groupBy("place").agg(F.sum("value")).collect()):
        total[place] = value
    return total.reshape(shape)
