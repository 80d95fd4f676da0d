"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut into units, each a run of word-start marks with what follows it. Merges
never cross units, since no piece has a mark behind another character. Within a unit an
agenda orders all adjacent pairs of symbols that form a piece, the best score first and
the leftmost of equals, and the best is merged until none is left.

Units repeat, so every task remembers the results of recent ones. The sentencepiece
library encodes each new unit too, and a difference stops the job; it decodes the ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx

MARK = "▁"
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
SHORT = 48
INFINITE = float("inf")


class MergeVocabulary:
    """The pieces of a merge-type SentencePiece model with their scores and ids."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = {self.library.id_to_piece(i): i for i in range(self.library.get_piece_size())
                 if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))}
        self.ids = plain
        self.cost = {piece: -self.library.get_score(i) for piece, i in plain.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across words")

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge by an agenda kept in the order of the text, which is quickest for short units."""
        cost = self.cost.get
        agenda = [cost(left + right, INFINITE) for left, right in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < INFINITE:
            at = agenda.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del agenda[at]
            if at < len(agenda):
                agenda[at] = cost(symbols[at] + symbols[at + 1], INFINITE)
            if at:
                agenda[at - 1] = cost(symbols[at - 1] + symbols[at], INFINITE)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """Merge by an agenda kept as a heap; merged symbols leave empty ones behind."""
        cost = self.cost
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        agenda = [(cost[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if pair in cost]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right < 0 or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
            for i, j in ((before[left], left), (left, following)):
                if i >= 0 and j >= 0 and (joined := symbols[i] + symbols[j]) in cost:
                    heappush(agenda, (cost[joined], i, joined))
        return [symbol for symbol in symbols if symbol]

    def encode_unit(self, unit: str) -> list[int]:
        """The ids of the unit's merged symbols; a character without a piece becomes its bytes."""
        ids = []
        for symbol in (self._merge if len(unit) <= SHORT else self._merge_long)(list(unit)):
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids += [self.bytes[b] for b in symbol.encode()]
        return ids

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of all documents' ids, document d having ``ids[ends[d]:ends[d + 1]]``."""
        return [self.library.decode(ids[start:end].tolist()) for start, end in zip(ends[:-1], ends[1:])]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """Ids of units given without their first mark, as 32-bit integers; checked by the library."""
        texts = [unit.replace(MARK, " ") for unit in units]
        out = []
        for unit, text, expected in zip(units, texts, self.library.encode(texts, num_threads=1)):
            ids = self.encode_unit(MARK + unit)
            if text and ids != expected:
                raise ValueError(f"encoding differs from the sentencepiece library: {unit!r}")
            out.append(array("i", ids).tobytes())
        return out


def _cut(text: str) -> list[str]:
    """The units of a text without their first marks; an empty text has none."""
    return [unit[1:] for unit in UNIT.findall(MARK + text.replace(" ", MARK))] if text else []


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> tuple[MergeVocabulary, tx.Memory]:
    """One vocabulary per Python process, so that a worker's next tasks know the units of earlier ones."""
    vocabulary = MergeVocabulary(model)
    return vocabulary, tx.Memory(vocabulary.encode_units)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ids (an array of integers) and the text decoded from them.

    There are no begin or end ids. Null and empty texts have no ids and decode to the
    empty text; repeated rows are encoded alike; other columns are not read. Characters
    outside the vocabulary become byte pieces. ``model_file`` is read by the calling
    process and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, remembered = _vocabulary(model)
        for part in tx.chunks(batches):
            units, chosen, bounds = tx.split_words(part["text"], f"  |^ | $|{MARK}", _cut)
            ids, counts = tx.gather(remembered(units), np.int32, chosen)
            ends = np.concatenate([[0], np.cumsum(counts)])[bounds]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], lists, pa.array(vocabulary.decode(ids, ends), pa.string())],
                ["doc_id", "ids", "decoded"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(encode, "doc_id long, ids array<int>, decoded string"))
