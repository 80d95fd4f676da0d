"""Byte-level BPE encoding and decoding by merge ranks, as the tiktoken library does it.

A text is cut into words by ``WORD``, and merges never cross words. Spark's higher-order
functions fold each distinct word: its bytes become an array of symbols, and every step
merges the adjacent pair whose merge has the lowest rank, the leftmost of equals, until no
pair is left to merge. The ranks of all merges are a literal in the query.

Interpreted folds cost far more than looking a word up. So the corpus's ``COMMON_WORDS``
most frequent words are folded once and sent to all tasks, and a task folds the other words
of the documents at hand, each once. Which words are common decides where a word is folded
and never what it gives.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm import tokens

# The split pattern of the vocabulary's publisher, with white space as Unicode defines it.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

COMMON_WORDS = 1 << 20  # about 40 MB in each Python worker
FOLD_TASKS = 32
CHUNK_BYTES = 8 << 20
# A step of the fold goes over the whole word, so the library encodes words of more bytes.
LONGEST_FOLD = 256

_ID_BITS = 20
_NO_RANK = (1 << _ID_BITS) - 1
_PLACES = 1 << 43  # a symbol's place and id lie below the rank of its merge
_TABLE_SIZE = 131_071
_LEFT, _RIGHT = 40_503, 30_011


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token ids by their bytes, from lines of base64 bytes and a rank."""
    with open(ranks_file, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def merges_of(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The pair of ids whose merge makes each token of several bytes, found by merging the token itself."""
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


def _slots(left, right):
    """The two places of the merge table where a pair may stand; for integers and columns."""
    return (left * _LEFT + right) % _TABLE_SIZE, (left + right * _RIGHT) % _TABLE_SIZE


def merge_table(merges: dict[tuple[int, int], int]) -> list[int]:
    """Merges as packed numbers (left, right, rank), each in one of its two places (cuckoo hashing)."""
    table = [0] * _TABLE_SIZE
    for (left, right), rank in merges.items():
        entry, at = left << 2 * _ID_BITS | right << _ID_BITS | rank, _slots(left, right)[0]
        for _ in range(1000):
            entry, table[at] = table[at], entry
            if not entry:
                break
            first, second = _slots(entry >> 2 * _ID_BITS, entry >> _ID_BITS & _NO_RANK)
            at = second if at == first else first
        else:
            raise ValueError("the vocabulary has too many merges for the merge table")
    return table


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


class WordFold:
    """Folds words to token ids with Spark's higher-order functions."""

    def __init__(self, ranks: dict[bytes, int]):
        if len(ranks) >= _NO_RANK:
            raise ValueError("the vocabulary has too many tokens")
        numbers = lambda values: F.split(F.lit(",".join(map(str, values))), ",")
        self.table = numbers(merge_table(merges_of(ranks))).cast("array<bigint>")
        self.bytes = numbers(ranks[bytes([i])] for i in range(256)).cast("array<bigint>")

    def __call__(self, words: Column) -> Column:
        """The ids of every word (none is empty) of an array; null for words of more than LONGEST_FOLD bytes."""
        symbols = lambda word, ids: F.transform(
            F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), ""), lambda byte: F.get(ids, F.ascii(byte)))
        return _let(F.struct(self.table.alias("merges"), self.bytes.alias("bytes")), lambda known: F.transform(
            words, lambda word: F.when(F.octet_length(word) <= LONGEST_FOLD, _let(
                symbols(word, known["bytes"]), lambda start: _fold(known["merges"], start)))))


def _fold(merges: Column, symbols: Column) -> Column:
    """The merged symbols of one word.

    A symbol is one number: the rank of its merge with the next symbol, its place, its id. So
    the least number names the next merge, and the rank is the id of the merged symbol.
    """
    id_of = lambda symbol: symbol.bitwiseAND(F.lit(_NO_RANK))
    place_of = lambda symbol: symbol % _PLACES - id_of(symbol)

    def rank(left: Column, right: Column) -> Column:
        pair = F.shiftleft(left, _ID_BITS) + right
        entries = [F.get(merges, slot.cast("int")) for slot in _slots(left, right)]
        found = [(F.shiftright(entry, _ID_BITS) == pair, id_of(entry)) for entry in entries]
        return F.when(*found[0]).when(*found[1]).otherwise(F.lit(_NO_RANK))

    def merge(state: Column, least: Column, at: Column) -> Column:
        merged = F.shiftright(least, 43)

        def change(before: Column) -> Column:
            here = rank(merged, id_of(F.get(state, at + 1))) * _PLACES + place_of(least) + merged
            there = rank(id_of(before), merged) * _PLACES + before % _PLACES
            return F.transform(F.array_remove(state, F.get(state, at)), lambda symbol: F.when(
                symbol == least, here).when(symbol == before, there).otherwise(symbol))

        return _let(F.get(state, at - 2), change)

    def step(state: Column, _: Column) -> Column:
        return _let(F.array_min(state), lambda least: F.when(
            least < _NO_RANK * _PLACES,
            _let(F.array_position(state, least).cast("int"), lambda at: merge(state, least, at))).otherwise(state))

    start = F.transform(symbols, lambda symbol, i: rank(symbol, F.get(symbols, i + 1)) * _PLACES
                        + i.cast("long") * (1 << _ID_BITS) + symbol)
    return F.aggregate(F.slice(symbols, 2, LONGEST_FOLD), start, step,
                       lambda state: F.transform(state, lambda symbol: id_of(symbol).cast("int")))


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the index of each word in turn, and texts' bounds."""
    parts, chosen, bounds = tx.split_words(column, tokens.UNSAFE, tokens.cut_at_spaces)
    # A text's first part has no space before it, all others have one.
    filled = np.flatnonzero(np.diff(bounds))
    opening, places = np.unique(chosen[bounds[filled]], return_inverse=True)
    chosen = chosen.astype(np.int64)
    chosen[bounds[filled]] = len(parts) + places
    split = pa.array([WORD.findall(part) for part in [" " + part for part in parts] + [parts[i] for i in opening]],
                     pa.list_(pa.string()))
    coded = split.flatten().dictionary_encode()
    order, counts = _runs(coded.indices.to_numpy(), split.offsets.to_numpy(), chosen)
    return coded.dictionary, order, np.concatenate([[0], np.cumsum(counts)])[bounds]


def _runs(values: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[offsets[i]:offsets[i + 1]]`` for every i of ``chosen``, on end, and each one's length."""
    counts = np.diff(offsets)[chosen]
    places = np.repeat(offsets[chosen].astype(np.int64) - (np.cumsum(counts) - counts), counts)
    return values[places + np.arange(len(places))], counts


@lru_cache(maxsize=1)
def _library(ranks_file: bytes) -> tiktoken.Encoding:
    """The tiktoken library, taking any text as one word."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})


def _common_words(documents: DataFrame, fold: WordFold, most: int) -> pa.Table:
    """The corpus's most frequent words with their ids."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches, size=CHUNK_BYTES):
            words, order, _ = _words(part["text"])
            yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(order, minlength=len(words)))], ["word", "n"])

    counted = (documents.select("text").mapInArrow(count, "word string, n long")
               .where(F.octet_length("word") <= LONGEST_FOLD).groupBy("word").agg(F.sum("n").alias("n")))
    # The words are few bytes but much work, so they are dealt to a fixed number of tasks.
    common = counted.orderBy(F.desc("n"), "word").limit(most).select("word").repartition(FOLD_TASKS, "word")
    return common.select("word", fold(F.array("word"))[0].alias("ids")).toArrow().combine_chunks()


def encode_documents(documents: DataFrame, ranks_file: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """One row per document: doc_id, ids (an array of integers) and the bytes decoded from them.

    Names of special tokens are ordinary text. Null and empty texts have no ids and decode to
    no bytes; repeated rows are encoded alike; other columns are not read. ``ranks_file`` is
    read by the calling process and sent to the tasks.
    """
    spark, ranks = documents.sparkSession, read_ranks(ranks_file)
    with open(ranks_file, "rb") as file:
        lines = file.read()
    fold = WordFold(ranks)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    common = _common_words(documents, fold, common_words)
    sent = spark.sparkContext.broadcast(common)

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches, size=CHUNK_BYTES):
            words, order, bounds = _words(part["text"])
            known = pc.index_in(words, value_set=sent.value["word"])
            new = pc.is_null(known).to_numpy(zero_copy_only=False)
            # Common words have the places of their table, new ones follow them.
            places = pc.fill_null(known, 0).to_numpy(zero_copy_only=False).astype(np.int32)
            places[new] = len(sent.value) + np.arange(new.sum())
            yield pa.RecordBatch.from_pylist([{
                "doc_ids": part["doc_id"].to_pylist(), "bounds": bounds.astype(np.int64).tobytes(),
                "places": places[order].tobytes(), "words": words.filter(pa.array(new)).to_pylist()}],
                pa.schema([("doc_ids", pa.list_(pa.int64())), ("bounds", pa.binary()), ("places", pa.binary()),
                           ("words", pa.list_(pa.string()))]))

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value["ids"].combine_chunks() if len(sent.value) else pa.array([], pa.list_(pa.int32()))
        by_id = sorted(ranks, key=ranks.get)
        data = np.frombuffer(b"".join(by_id), np.uint8)
        ends = np.concatenate([[0], np.cumsum([len(token) for token in by_id])])
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                folded = row["ids"].flatten()
                for at in np.flatnonzero(pc.is_null(folded).to_numpy(zero_copy_only=False)).tolist():
                    ids = _library(lines).encode_ordinary(row["words"].flatten()[at].as_py())
                    folded = pa.concat_arrays([folded[:at], pa.array([ids], folded.type), folded[at + 1:]])
                both = pa.concat_arrays([table, folded.cast(table.type)])
                bounds = np.frombuffer(row["bounds"][0].as_py(), np.int64)
                ids, counts = _runs(both.values.to_numpy(), both.offsets.to_numpy(),
                                    np.frombuffer(row["places"][0].as_py(), np.int32))
                bounds = np.concatenate([[0], np.cumsum(counts)])[bounds]
                decoded, sizes = _runs(data, ends, ids)
                cuts = np.concatenate([[0], np.cumsum(sizes)])[bounds].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].flatten(), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [
                        None, pa.py_buffer(cuts), pa.py_buffer(decoded)]).cast(pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return (documents.mapInArrow(split, "doc_ids array<long>, bounds binary, places binary, words array<string>")
            .withColumn("ids", fold(F.col("words")))
            .mapInArrow(join, "doc_id long, ids array<int>, decoded binary"))
