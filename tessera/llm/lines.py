"""Line deduplication: runs of two or more lines that stood earlier in the corpus are removed.

Every run of repeated lines consists of repeated pairs of neighbouring lines, so pairs are
all that has to be compared, wherever a shared passage begins and whatever stands around
it. Hashes choose the pairs that may repeat; their bytes then decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm import text as tx
from tessera.llm.repeats import attach
from tessera.session import fresh_work_dir


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.chunks(batches):
        texts = [text.split("\n") for text in tx.strings(part["text"])]
        hashes = np.array([xxh3_64_intdigest(line.encode()) for lines in texts for line in lines], np.uint64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        owner = np.repeat(np.arange(len(texts)), sizes)
        line = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(tx.mix(hashes[:-1], hashes[1:])[inside].view(np.int64)),
             part["doc_id"].take(pa.array(owner[inside])), pa.array(line[inside])], ["key", "doc_id", "line"])


def _contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.chunks(batches):
        rows = []
        for doc_id, text, places in zip(part["doc_id"].to_pylist(), tx.strings(part["text"]),
                                        part["places"].to_pylist()):
            lines = text.split("\n")
            rows += [(doc_id, p["line"], "\n".join(lines[p["line"]:p["line"] + 2])) for p in places]
        columns = list(zip(*rows)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:2]), pa.array(columns[2], pa.string())],
            ["doc_id", "line", "content"])


def _repeated_pairs(documents: DataFrame) -> DataFrame:
    """(doc_id, line) of every line that, with the next one, has the same bytes as an earlier pair."""
    pairs = documents.mapInArrow(_pairs, "key long, doc_id long, line long").where("doc_id IS NOT NULL")
    again = pairs.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    # Both uses below read the places from the shared folder, so that pairs are shuffled once.
    spark, folder = documents.sparkSession, fresh_work_dir(documents.sparkSession, "line-pairs")
    pairs.join(again, "key").select("doc_id", "line").write.parquet(folder)
    likely = spark.read.parquet(folder)
    first = (attach(documents, likely, "line").where("places IS NOT NULL")
             .mapInArrow(_contents, "doc_id long, line long, content string")
             .groupBy("content").agg(F.min(F.struct("doc_id", "line")).alias("place")).select("place.*"))
    return likely.join(first, ["doc_id", "line"], "left_anti")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without repeated runs of lines, and two more columns: n_lines and n_removed.

    Lines end at a line feed. A line goes if it and a neighbour also stand side by side
    earlier, by doc_id and line; a line's first occurrence always stays. Null texts stay
    null and have no lines; an empty text has one. Rows that share a doc_id count as one
    document and must have the same text; rows without a doc_id are neither compared nor
    changed. All columns are kept, whatever their names.
    """
    plain = documents.toDF(*(c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(documents.columns)))
    found = _repeated_pairs(plain.select("doc_id", "text"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            texts, counts, removed = [], [], []
            for text, places in zip(part["text"].to_pylist(), part["places"].to_pylist()):
                lines = [] if text is None else text.split("\n")
                gone = {line for p in places or [] for line in (p["line"], p["line"] + 1)}
                texts.append("\n".join(line for i, line in enumerate(lines) if i not in gone) if gone else text)
                counts.append(len(lines))
                removed.append(len(gone))
            part = part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            part = part.drop_columns(["places"])
            yield part.append_column("n_lines", pa.array(counts)).append_column("n_removed", pa.array(removed))

    schema = ", ".join(f"{name} {kind}" for name, kind in plain.dtypes)
    cleaned = attach(plain, found, "line").mapInArrow(remove, f"{schema}, n_lines long, n_removed long")
    return cleaned.toDF(*documents.columns, "n_lines", "n_removed")
