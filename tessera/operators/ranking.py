"""Per-group ranking: top-N rows per group and packing them into ordered lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group under a total order, numbered 1..n.

    ``row_number`` cuts at exactly ``n`` rows. Filtering directly on it lets
    Spark plan a partial ``WindowGroupLimit`` before the shuffle, so at most
    ``n`` rows per group leave each map task even for a hot group.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def ranked_lists(ranked: DataFrame, group_cols: Sequence[str], rank_col: str,
                 fields: Sequence[str], list_col: str) -> DataFrame:
    """One row per group with its ranked rows as an array of structs, rank 1 first."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("_rank"),
                                                   *[F.col(f) for f in fields])))
    packed = F.transform(entries, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return ranked.groupBy(*group_cols).agg(packed.alias(list_col))
