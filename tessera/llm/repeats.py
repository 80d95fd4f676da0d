"""Repeated windows of any sequence over a whole corpus, by compacted de Bruijn paths.

Every window of ``width`` consecutive values is an edge of a de Bruijn graph. Edges are
never written out one by one. Consecutive windows of a document that share an anchor
form a path, and equal windows have equal anchors, so only paths with the same anchor can
share edges (as in Chikhi, Limasset and Medvedev, 2016). Three Spark joins follow:

1. anchors that occur once are dropped, and with them all windows that cannot repeat;
2. paths of equal content are compacted into one, with its first and last place;
3. where different paths branch off from the same anchor, one sample of each is opened.

All documents that hold a path then learn from it which of their windows repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm import text as tx

PATH = "anchor long, key long, doc_id long, first long, size long"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``read`` gives the values of some texts, and where each text's begin.

    ``anchor`` is the number of values in an anchor, less than ``width``.
    """

    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    width: int
    anchor: int

    def runs(self, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """The paths of some texts: document, first window in it, windows and anchor."""
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        first, size, anchor = tx.anchored_runs(values, owner, self.width, self.anchor)
        return owner[first], first - bounds[owner[first]], size, anchor.view(np.int64)


def attach(documents: DataFrame, places: DataFrame, *columns: str) -> DataFrame:
    """The documents with their rows of ``places`` as an array column ``places``, null without any.

    All calls shuffle the documents in the same way, rows without a doc_id apart, so that
    one query moves the texts once however often it attaches something to them.
    """
    own = places.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct(*columns)).alias("places"))
    joined = (documents.where("doc_id IS NOT NULL")
              .join(own.hint("shuffle_hash"), F.col("doc_id") == F.col("_id"), "left").drop("_id"))
    nothing = F.lit(None).cast(joined.schema["places"].dataType)
    return joined.union(documents.where("doc_id IS NULL").withColumn("places", nothing))


def _paths(documents: DataFrame, windows: Windows) -> DataFrame:
    """All paths whose anchor occurs more than once, with a key of their content."""
    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            owner, first, _, anchor = windows.runs(*windows.read(part["text"]))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(owner)), pa.array(first), pa.array(anchor)],
                ["doc_id", "first", "anchor"])

    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            values, bounds = windows.read(part["text"])
            owner, first, size, anchor = windows.runs(values, bounds)
            chosen = part["places"].flatten().field("first").to_numpy(zero_copy_only=False)
            document = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(part["places"]))
            held = np.flatnonzero(np.isin(bounds[owner] + first, bounds[document] + chosen))
            start = (bounds[owner] + first)[held]
            end = start + size[held] + windows.width - 1
            data = memoryview(np.ascontiguousarray(values)).cast("B")
            keys = np.array([xxh3_64_intdigest(data[a:b]) for a, b in zip((8 * start).tolist(), (8 * end).tolist())],
                            np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[held]), pa.array(keys), part["doc_id"].take(pa.array(owner[held])),
                 pa.array(first[held]), pa.array(size[held])], ["anchor", "key", "doc_id", "first", "size"])

    found = documents.mapInArrow(anchors, "doc_id long, first long, anchor long").where("doc_id IS NOT NULL")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    hits = found.join(repeated, "anchor")
    return attach(documents, hits, "first").where("places IS NOT NULL").mapInArrow(contents, PATH)


def repeated_windows(documents: DataFrame, windows: Windows,
                     open_paths: Callable[[DataFrame, DataFrame], DataFrame], keep_first: bool) -> DataFrame:
    """The repeated windows of every document: (doc_id, first, size, offsets).

    A row stands for ``size`` consecutive windows from ``first`` on, or only for those at
    the given offsets from ``first`` if ``offsets`` is not null. With ``keep_first`` the
    first occurrence of a window, by doc_id and place, is left out. ``open_paths`` gets the
    documents and one sample of each branching path (anchor, key, doc_id, first, size and
    whether the path is ``repeated``) and returns (anchor, key, offsets) for these.
    """
    paths = _paths(documents, windows)
    place = F.struct("doc_id", "first")
    forms = (paths.groupBy("anchor", "key")
             .agg(F.min(place).alias("least"), F.max(place).alias("most"), F.first("size").alias("size")))
    branching = (forms.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                 .where("low != high").select("anchor"))
    samples = forms.join(branching, "anchor").select(
        "anchor", "key", "least.*", "size", (F.col("least") != F.col("most")).alias("repeated"))
    opened = open_paths(documents, samples)
    known = forms.join(opened, ["anchor", "key"], "left").where("least != most OR offsets IS NOT NULL")
    whole = (place != F.col("least")) if keep_first else (F.col("least") != F.col("most"))
    return (paths.join(known.drop("size"), ["anchor", "key"])
            .where(whole | F.col("offsets").isNotNull())
            .select("doc_id", "first", "size", F.when(~whole, F.col("offsets")).alias("offsets")))


def covered_places(places: pa.ListArray, bounds: np.ndarray, width: int) -> np.ndarray:
    """Which values of some texts lie in the windows that ``repeated_windows`` gave for them."""
    rows = places.flatten()
    document = np.repeat(np.arange(len(places)), pa.compute.fill_null(pa.compute.list_value_length(places), 0))
    start = bounds[document] + rows.field("first").to_numpy(zero_copy_only=False)
    size, offsets = rows.field("size").to_numpy(zero_copy_only=False), rows.field("offsets")
    whole = offsets.is_null().to_numpy(zero_copy_only=False)
    change = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(change, start[whole], 1)
    np.add.at(change, start[whole] + size[whole] + width - 1, -1)
    counts = pa.compute.fill_null(pa.compute.list_value_length(offsets), 0).to_numpy(zero_copy_only=False)
    single = np.repeat(start, counts) + offsets.flatten().to_numpy(zero_copy_only=False)
    np.add.at(change, single, 1)
    np.add.at(change, single + width, -1)
    return np.cumsum(change[:-1]) > 0
