"""Reports over the corpus tables: each applies one operator to the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_pairs, centroids, decontamination, lines, passages, personal, pieces, quality, secrets, simhash,
                         suffixes, tokens, vector_codes)
from tessera.llm.spans import count_of, listing
from tessera.session import fresh_work_dir


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the pattern matches, and all spans."""
    found = secrets.find_secrets(_read(spark, tables, "documents"))
    patterns = secrets.KINDS[:3]
    return found.select(
        "doc_id", *(count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in patterns),
        F.sha2(listing(F.col("secrets"), patterns), 256).alias("base_sha256"),
        listing(F.col("secrets"), secrets.KINDS).alias("spans"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's rule counts, and whether it is fit for training."""
    return quality.judge_quality(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the pattern matches, and all spans."""
    found = personal.find_personal_data(_read(spark, tables, "documents"))
    patterns = personal.KINDS[:4]
    return found.select(
        "doc_id", *(count_of(F.col("entities"), kind).alias(f"n_{kind}") for kind in patterns),
        F.sha2(listing(F.col("entities"), patterns), 256).alias("base_sha256"),
        listing(F.concat("entities", "terms"), personal.KINDS).alias("spans"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from the whole table."""
    folder = fresh_work_dir(spark, "tokens")
    tokens.write_token_files(_read(spark, tables, "documents"), _vocabulary("byte_bpe_50k.json"), 2, folder)
    return tokens.read_token_files(spark, folder)


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    encoded = pieces.encode_documents(_read(spark, tables, "documents"), _vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document occurs verbatim in which benchmark items."""
    found = decontamination.find_contamination(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "longest")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal digits and its group of near-duplicates."""
    return simhash.group_near_duplicates(_read(spark, tables, "documents"), shingle_words=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in repeated passages, and a digest of the others."""
    return passages.remove_repeated_passages(_read(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of every document repeat earlier ones, and a digest of the others."""
    return suffixes.remove_repeated_bytes(_read(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines of every document repeat earlier runs of lines, and a digest of the others."""
    return lines.remove_repeated_lines(_read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def byte_pair_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    encoded = byte_pairs.encode_documents(_read(spark, tables, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's code in hexadecimal digits and its error, with the error of its label."""
    coded, books = vector_codes.encode_vectors(_read(spark, tables, "embeddings"))
    folder = fresh_work_dir(spark, "codes")
    coded.write.parquet(folder)
    digits = F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "")
    return vector_codes.error_by_label(spark.read.parquet(folder)).select(
        "vec_id", digits.alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's cluster and squared distance to its centroid, with the clusters' inertia."""
    assigned, centres = centroids.cluster_vectors(_read(spark, tables, "embeddings"))
    folder = fresh_work_dir(spark, "clusters")
    assigned.write.parquet(folder)
    return centroids.with_inertia(spark.read.parquet(folder), centres)
