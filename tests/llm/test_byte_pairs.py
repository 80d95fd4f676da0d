"""Byte-level BPE against the tiktoken library; the texts are made up."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
EXTRA = ["it's  I'll 'd x's", "a\u0085b\x1cc \x1f d e 　 f\t g\n\n h ", "<|endoftext|>", "x" * 255 + " " + "y" * 257, "1234abc"]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks_file), special_tokens={})


def expected(documents, library):
    return sorted(((r.doc_id is None, r.doc_id or 0, library.encode_ordinary(r.text or ""), (r.text or "").encode())
                   for r in documents.select("doc_id", "text").collect()))


def encoded(documents, ranks_file, **options):
    rows = byte_pairs.encode_documents(documents, ranks_file, **options).collect()
    return sorted((r.doc_id is None, r.doc_id or 0, r.ids, bytes(r.decoded)) for r in rows)


@pytest.mark.parametrize("common", [0, 7, 1000])
def test_odd_texts_equal_the_library(spark, odd_documents, ranks_file, library, common):
    extra = spark.createDataFrame([(text, 20 + i, 1, "") for i, text in enumerate(EXTRA)], odd_documents.schema)
    documents = odd_documents.union(extra)
    assert encoded(documents, ranks_file, common_words=common) == expected(documents, library)


def test_whole_table_equals_the_library(spark, sf001, ranks_file, library):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert encoded(documents, ranks_file, common_words=2000) == expected(documents, library)


def test_no_documents(no_documents, ranks_file):
    assert encoded(no_documents, ranks_file) == []


def test_fold_leaves_long_words_to_the_library(spark, ranks_file, library):
    fold = byte_pairs.WordFold(byte_pairs.read_ranks(ranks_file))
    words = ["a", "unbelievable", "é🎉", "z" * 257]
    row = spark.range(1).select(fold(F.array(*map(F.lit, words))).alias("ids")).first()
    assert row.ids == [*map(library.encode_ordinary, words[:-1]), None]
