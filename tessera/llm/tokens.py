"""Token ids in files that give any token without decoding its block.

Ids are kept as directly addressable codes (Brisaboa, Ladra and Navarro, 2013). The first
level holds the low CHUNK_BITS bits of every id; a bitmap marks the ids that go on, whose
next bits form the second level, and so on. A directory counts the marks before every
RANK_STEP ids, so the place of an id's next chunk follows from one count and a few bits.

A file is a Parquet row per block with the columns of ``BLOCKS``. Shards are numbered in
ascending order of doc_id; a block's ``before`` counts the ids of earlier blocks in its shard.
A document never crosses blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import text as tx

CHUNK_BITS = 8
BLOCK_BYTES = 3 << 20
WORDS_AT_ONCE = 500
REMEMBERED = 900_000  # words, about 150 MB in each Python worker
SPACE = "Ġ"  # how byte-level vocabularies write a space
RANK_STEP = 512
LEVELS = "levels array<struct<chunks:binary,more:binary,ranks:binary>>"
BLOCKS = f"shard int, before long, doc_ids array<long>, ends array<long>, {LEVELS}"
_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])

# A space between two characters that are not white space starts a token in byte-level
# vocabularies. Texts with other white space beside a space are cut with more care.
_WHITE = r"\s\x1c-\x1f\x85\p{Z}"
UNSAFE = f" [{_WHITE}]|[{_WHITE}] |^ | $"


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a block's ids."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> CHUNK_BITS > 0
        steps = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32) if len(more) else more
        levels.append({"chunks": (rest & (2 ** CHUNK_BITS - 1)).astype(np.uint8).tobytes(),
                       "more": np.packbits(more, bitorder="little").tobytes(),
                       "ranks": (np.cumsum(steps) - steps).astype(np.uint32).tobytes()})
        rest = rest[more] >> CHUNK_BITS
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a block, from its last level to the first."""
    ids = np.empty(0, np.uint32)
    for level in reversed(levels):
        here = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(here), bitorder="little")
        here[more.view(bool)] |= ids << CHUNK_BITS
        ids = here
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at one place of a block, from one byte and one rank of each level that it uses."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["chunks"][place] << CHUNK_BITS * depth
        if not level["more"][place // 8] >> place % 8 & 1:
            break
        step = place // RANK_STEP
        before = level["more"][step * RANK_STEP // 8:place // 8 + 1]
        bits = int.from_bytes(before, "little") & (1 << place - step * RANK_STEP) - 1
        place = int.from_bytes(level["ranks"][4 * step:4 * step + 4], "little") + bits.bit_count()
    return token


def cut_at_spaces(text: str) -> list[str]:
    """Parts of a text between single spaces that stand between other characters."""
    parts, start, at = [], 0, text.find(" ")
    while at >= 0:
        if 0 < at < len(text) - 1 and not text[at - 1].isspace() and not text[at + 1].isspace():
            parts.append(text[start:at])
            start = at + 1
        at = text.find(" ", at + 1)
    return [*parts, text[start:]] if text else []


class WordEncoder:
    """Encodes words with the tokenizers library, many at a time, and remembers recent ones."""

    def __init__(self, model: str):
        self.library = Tokenizer.from_str(model)
        pieces = sorted((i, piece) for piece, i in self.library.get_vocab().items())
        self.opens_word = np.zeros(pieces[-1][0] + 1, dtype=bool)
        self.opens_word[[i for i, piece in pieces if piece.startswith(SPACE)]] = True
        self.remembered = tx.Memory(self._encode, REMEMBERED)

    def _encode(self, words: list[str]) -> list[bytes]:
        encode = lambda texts: [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        spaced = [word for word in words if word[0] == " " and " " not in word[1:]]
        found = {}
        for at in range(0, len(spaced), WORDS_AT_ONCE):
            # Joined words are split again where a token begins with a space.
            group = spaced[at:at + WORDS_AT_ONCE]
            ids = np.array(encode(["".join(group)])[0], np.uint32)
            starts = np.flatnonzero(self.opens_word[ids])
            if len(starts) == len(group):
                ends = (4 * np.append(starts[1:], len(ids))).tolist()
                data = ids.tobytes()
                found.update(zip(group, [data[a:b] for a, b in zip([0, *ends], ends)]))
        rest = [word for word in words if word not in found]
        found.update(zip(rest, [np.array(ids, np.uint32).tobytes() for ids in encode(rest)]))
        return [found[word] for word in words]


@lru_cache(maxsize=1)
def _encoder(model: str) -> WordEncoder:
    """One encoder per Python process, so that a worker's next tasks know the words of earlier ones."""
    return WordEncoder(model)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode every whole text, append ``end_id`` to each and write all ids to a new folder.

    Documents stand in ascending order of doc_id, null first and repeated ids by their
    text. Null and empty texts have the end id alone. The name of a special token in a text gives
    that token, as the library has it. Other columns are not read. ``tokenizer_file`` is a byte-level
    tokenizers file; the calling process reads it and sends it to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered, before = _encoder(model).remembered, 0
        for part in tx.chunks(batches, size=BLOCK_BYTES):
            words, chosen, bounds = tx.split_words(part["text"], UNSAFE, cut_at_spaces)
            # A text's first part has no space before it, all others have one.
            filled = np.flatnonzero(np.diff(bounds))
            first, chosen = chosen[bounds[filled]], chosen.astype(np.int64)
            opening, places = np.unique(first, return_inverse=True)
            chosen[bounds[filled]] = len(words) + places
            encoded = remembered([" " + word for word in words] + [words[i] for i in opening])
            ids, counts = tx.gather(encoded, np.uint32, chosen)
            ends = np.concatenate([[0], np.cumsum(counts)])[bounds[1:]]
            ids = np.insert(ids, ends, end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before], pa.int64()),
                 pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                 pa.array([ends + np.arange(1, len(ends) + 1)], pa.list_(pa.int64())),
                 pa.array([pack(ids)], pa.list_(_LEVEL))], ["shard", "before", "doc_ids", "ends", "levels"])
            before += len(ids)

    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from its files: doc_id, start among all ids, n_tokens and ids_crc32.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = (blocks.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n")).orderBy("shard").collect())
    before, total = {}, 0
    for shard, n in sizes:
        before[shard], total = total, total + n
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = unpack(row["levels"])
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + before[row["shard"]]),
                     pa.array(ends - starts), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
