"""Token files against the tokenizers library, one whole text at a time; the texts are made up."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import tokens

EXTRA = ["<|endoftext|>", "a <|endoftext|>  b<|endoftext|>c", "<|endoftext| >", " \u0085x \x1c y　", "it's\n\n I'll"]


def written(spark, documents, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_token_files(documents, path, 2, folder)
    return [tuple(row) for row in tokens.read_token_files(spark, folder).collect()]


def expected(documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, start = [], 0
    for row in sorted(documents.select("doc_id", "text").collect(),
                      key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, (r.text or "").encode())):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], np.uint32)
        rows.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return rows


def ordered(rows):
    return sorted(rows, key=lambda row: row[1])


def test_odd_texts(spark, odd_documents, scratch):
    extra = spark.createDataFrame([(text, 20 + i, 1, "") for i, text in enumerate(EXTRA)], odd_documents.schema)
    documents = odd_documents.union(extra)
    assert ordered(written(spark, documents, f"{scratch}/out")) == expected(documents)


def test_whole_table_in_many_blocks(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_BYTES", 50_000)
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    assert ordered(written(spark, documents, f"{scratch}/out")) == expected(documents)


def test_no_documents(spark, no_documents, scratch):
    assert written(spark, no_documents, f"{scratch}/out") == []
