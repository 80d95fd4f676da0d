"""Secret scans: fixed patterns, and random strings told from words by Markov models.

Two character-level Markov chains are trained from the corpus itself: one on the values
that the fixed patterns label as secrets, one on all other text. A token of any length and
kind that no pattern covers is a secret if the first chain explains it far better than the
second, measured by the log-likelihood ratio in bits.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.spans import SPANS, Span, blank

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET)
MIN_BITS = 40.0

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_PLACE = np.full(256, SIZE, np.int64)
_PLACE[list(ALPHABET)] = np.arange(SIZE)
_TOKEN = _PLACE < SIZE


def labelled_secrets(text: str) -> list[Span]:
    """What the fixed patterns find: assigned values, access keys and hexadecimal keys."""
    found = [("assign", m.start(), m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", m.start(), m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", m.start(), m.end()) for m in HEXADECIMAL.finditer(text)]


def transitions(data: np.ndarray) -> np.ndarray:
    """How often each pair of alphabet characters stands side by side, as a SIZE x SIZE matrix."""
    places = _PLACE[data]
    pairs = places[:-1] * (SIZE + 1) + places[1:]
    counts = np.bincount(pairs, minlength=(SIZE + 1) ** 2).reshape(SIZE + 1, SIZE + 1)
    return counts[:SIZE, :SIZE]


def log_likelihood_ratios(secret: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Bits of evidence for a secret in each character pair, from both models' counts.

    Pairs count half more than seen, so unseen ones have a probability, and without
    samples of either kind that model is uniform.
    """
    chance = lambda counts: (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    return np.log2(chance(secret)) - np.log2(chance(ordinary))


def train_ratios(documents: DataFrame) -> np.ndarray:
    """Train both Markov models on every document; only the pair counts leave the tasks."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        secret, total = np.zeros((SIZE, SIZE), np.int64), np.zeros((SIZE, SIZE), np.int64)
        for part in tx.chunks(batches):
            total += transitions(tx.utf8(part["text"])[0])
            values = [text[start:end].rpartition(" ")[2].strip("\"'") for text in tx.strings(part["text"])
                      for _, start, end in labelled_secrets(text)]
            secret += transitions(np.frombuffer(" ".join(values).encode(), np.uint8))
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"pair": pairs, "secret": secret.ravel()[pairs],
                                          "total": total.ravel()[pairs]})

    rows = (documents.select("text").mapInArrow(count, "pair long, secret long, total long")
            .groupBy("pair").agg(F.sum("secret"), F.sum("total")).collect())
    secret, total = np.zeros(SIZE * SIZE), np.zeros(SIZE * SIZE)
    for pair, secrets, all_pairs in rows:
        secret[pair], total[pair] = secrets, all_pairs
    ordinary = np.maximum(total - secret, 0)
    return log_likelihood_ratios(secret.reshape(SIZE, SIZE), ordinary.reshape(SIZE, SIZE))


def random_strings(texts: list[str], ratios: np.ndarray, min_bits: float = MIN_BITS) -> list[list[Span]]:
    """For each text, the tokens of alphabet characters that look like secrets."""
    data, bounds = tx.utf8(pa.array(texts, pa.string()))
    tokens, places = tx.Words(data, bounds, _TOKEN), _PLACE[data]
    bits = np.zeros(len(data) + 1)
    np.cumsum(np.pad(ratios, (0, 1))[places[:-1], places[1:]], out=bits[1:len(data)])
    random = np.flatnonzero(bits[tokens.end - 1] - bits[tokens.start] >= min_bits)
    # Offsets count code points: all bytes but those that continue a character.
    character = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    found: list[list[Span]] = [[] for _ in texts]
    for owner, start, end in zip(*(x[random].tolist() for x in (tokens.document, tokens.start, tokens.end))):
        first = character[bounds[owner]]
        found[owner].append(("random", int(character[start] - first), int(character[end] - first)))
    return found


def find_secrets(documents: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
    """One row per document: doc_id and its secrets, an array of (kind, start, end).

    Offsets are code points, the end exclusive. Null and empty texts have no secrets,
    repeated rows are scanned alike, and columns other than doc_id and text are not read.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    ratios = train_ratios(documents)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            texts = tx.strings(part["text"])
            labelled = list(map(labelled_secrets, texts))
            others = random_strings(list(map(blank, texts, labelled)), ratios, min_bits)
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in [*spans, *more]]
                    for spans, more in zip(labelled, others)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, _SPANS)], ["doc_id", "secrets"])

    return documents.mapInArrow(scan, f"doc_id long, secrets {SPANS}")

