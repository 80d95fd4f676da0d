"""Substring deduplication by words: passages that occur more than once are removed everywhere.

The search compacts the de Bruijn graph of word windows (see ``repeats``). Where paths
branch, their single edges are compared through a join, and coordinates in the source
documents tell which words lie in a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.repeats import Windows, attach, covered_places, repeated_windows

WINDOW = 35
ANCHOR = 8


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tx.Words(*tx.utf8(column))
    return words.hash, words.first


def _open_edges(width: int):
    """Compare branching paths edge by edge: which of their windows occur in another path too."""
    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            values, bounds = _words(part["text"])
            hashes = tx.window_hashes(values, width).view(np.int64)
            rows = part["places"].flatten()
            owner = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(part["places"]))
            first, size, anchor, key = (rows.field(c).to_numpy(zero_copy_only=False)
                                        for c in ("first", "size", "anchor", "key"))
            offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[np.repeat(bounds[owner] + first, size) + offset]), pa.array(np.repeat(anchor, size)),
                 pa.array(np.repeat(key, size)), pa.array(offset)], ["edge", "anchor", "key", "offset"])

    def open_paths(documents: DataFrame, samples: DataFrame) -> DataFrame:
        found = (attach(documents, samples, "first", "size", "anchor", "key").where("places IS NOT NULL")
                 .mapInArrow(edges, "edge long, anchor long, key long, offset long"))
        shared = (found.groupBy("anchor", "edge").agg(F.min("key").alias("low"), F.max("key").alias("high"))
                  .where("low != high").select("anchor", "edge"))
        return (found.join(shared, ["anchor", "edge"]).groupBy("anchor", "key")
                .agg(F.collect_list("offset").alias("offsets")))

    return open_paths


def remove_repeated_passages(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the kept words joined by single spaces.

    A word goes if it lies in ``width`` consecutive words that occur anywhere else too, in
    the same document or another; all occurrences go. Words are separated by ASCII white
    space. Null and empty texts have no words. Rows that share a doc_id count as one
    document and must have the same text; rows without a doc_id are neither compared nor
    changed. Other columns are not read.
    """
    documents = documents.select("doc_id", "text")
    found = repeated_windows(documents, Windows(_words, width, ANCHOR), _open_edges(width), keep_first=False)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            _, bounds = _words(part["text"])
            gone = covered_places(part["places"], bounds, width)
            removed = tx.per_document(gone, bounds)
            kept = []
            for text, start, end, some in zip(tx.strings(part["text"]), bounds, bounds[1:], removed):
                words = text.encode().split()
                if some:
                    words = [word for word, out in zip(words, gone[start:end].tolist()) if not out]
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (attach(documents, found, "first", "size", "offsets")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
