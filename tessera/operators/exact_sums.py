"""Sums of 64-bit floats that are exact until they are rounded once, in whatever order they run.

A float is a whole number times a power of two. Its bits are dealt to bins of 32 bits by their
place, and bins are added up as integers, which no order of adding can change.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_BITS = 32
LOW = (1 << BIN_BITS) - 1
LOWEST = 1126  # minus the place of the last bit that the smallest float's 53 bits reach
INFINITE, NOT_A_NUMBER = 1000, 1001  # bins that count these values
SQUARES = -1  # stands for a column


def binned(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bins that each value of zero or more adds to, three columns, and what it adds."""
    finite = np.isfinite(values)
    fraction, exponent = np.frexp(np.where(finite, values, 0))
    whole, place = (fraction * 2.0 ** 53).astype(np.int64), exponent.astype(np.int64) - 53 + LOWEST
    first, shift = place // BIN_BITS, place % BIN_BITS
    low, high = (whole & LOW) << shift, (whole >> BIN_BITS) << shift
    bins = first[:, None] + np.arange(3)
    added = np.stack([low & LOW, (low >> BIN_BITS) + (high & LOW), high >> BIN_BITS], axis=1)
    bins[~finite, 0] = np.where(np.isnan(values[~finite]), NOT_A_NUMBER, INFINITE)
    added[~finite, 0] = 1
    return bins, added


def rounded(totals: dict[int, int]) -> float:
    """The float nearest to the sum of all bins, ties to even; Infinity if it is too large."""
    if totals.get(NOT_A_NUMBER):
        return math.nan
    if totals.get(INFINITE):
        return math.inf
    try:
        return sum(total << BIN_BITS * place for place, total in totals.items()) / (1 << LOWEST)
    except OverflowError:
        return math.inf


def _line_sum(cells: np.ndarray) -> float:
    try:
        return math.fsum(cells)
    except OverflowError:
        return math.inf


def matrix_norms(cells: DataFrame) -> DataFrame:
    """Three norms per matrix: matrix_id, frobenius_norm, one_norm, infinity_norm.

    ``cells`` has matrix_id and cells, the numbers of one line; no line is empty. Squares are
    rounded, each sum of squares, of a column's or of a line's absolute values is exact and then
    rounded once, and so is the root. A NaN cell makes all norms NaN.
    """
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.abs(batch["cells"].flatten().to_numpy(zero_copy_only=False))
            widths = pc.list_value_length(batch["cells"]).to_numpy(zero_copy_only=False)
            owners = batch["matrix_id"].to_numpy(zero_copy_only=False)
            column = np.arange(len(values)) - np.repeat(np.cumsum(widths) - widths, widths)
            with np.errstate(over="ignore", under="ignore"):
                bins, added = binned(np.concatenate([values, values * values]))
            sums = pd.DataFrame({
                "matrix_id": np.tile(np.repeat(owners, widths), 2).repeat(3), "place": bins.ravel(), "total": added.ravel(),
                "col_idx": np.concatenate([column, np.full(len(values), SQUARES)]).repeat(3)})
            sums = sums.groupby(["matrix_id", "col_idx", "place"], as_index=False).sum()
            lines = [*map(_line_sum, np.split(values, np.cumsum(widths)[:-1]))]
            yield pa.RecordBatch.from_pydict({
                "matrix_id": np.concatenate([sums["matrix_id"], owners]), "line": [0.0] * len(sums) + lines,
                **{name: np.concatenate([sums[name], np.full(len(lines), rest)])
                   for name, rest in (("col_idx", SQUARES), ("place", 0), ("total", 0))}})

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [rounded({part["place"]: int(part["total"]) for part in parts}) for parts in batch["parts"].to_pylist()]
            yield batch.drop_columns("parts").append_column("value", pa.array(sums, pa.float64()))

    # More than 2**30 cells could pass 64 bits in one bin.
    parts = (cells.select("matrix_id", "cells")
             .mapInArrow(add, "matrix_id long, line double, col_idx long, place long, total long")
             .groupBy("matrix_id", "col_idx", "place")
             .agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.max("line").alias("line")))
    sums = (parts.groupBy("matrix_id", "col_idx").agg(F.max("line").alias("line"),
                                                      F.collect_list(F.struct("place", "total")).alias("parts"))
            .mapInArrow(finish, "matrix_id long, col_idx long, line double, value double"))
    squares = F.col("col_idx") == SQUARES
    return sums.groupBy("matrix_id").agg(
        F.sqrt(F.max(F.when(squares, F.col("value")))).alias("frobenius_norm"),
        F.max(F.when(~squares, F.col("value"))).alias("one_norm"), F.max("line").alias("infinity_norm"))
