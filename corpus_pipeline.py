"""The corpus pipeline: documents in, clean and encoded training texts out.

Each stage takes the documents that the one before it kept, and its decisions take effect.
Between stages the documents are written to the shared checkpoint folder and read again, so
a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, lines, pieces, quality, simhash
from tessera.session import fresh_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove runs of lines that occurred earlier; n_chars follows the shorter text."""
    # The operator's counts come last and may share a name with a column of the documents.
    cleaned = lines.remove_repeated_lines(docs)
    cleaned = cleaned.toDF(*docs.columns, "", " ").select(docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold passages of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts; one row per document with doc_id, ids and the decoded text."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = fresh_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
