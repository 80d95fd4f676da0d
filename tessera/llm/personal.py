"""Personal data: fixed patterns, and the words around them that give a person away.

The patterns find mail addresses, IP addresses, card and telephone numbers. A word that
stands near such a value reveals it too if the corpus shows them together: after Sanchez
and Batet (2013), a word w discloses an entity e as far as their pointwise mutual
information reaches e's information content. That leaves -log2 p(e | w) bits unknown, and
a word that leaves fewer than a threshold is reported beside the value.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.spans import SPANS, Span, blank, replace_spans
from tessera.session import fresh_work_dir

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
NOT_DIGIT = re.compile("[^0-9]")

CONTEXT_CHARS = 80
NEIGHBOURS = 10
MIN_CONTEXTS = 3
MAX_UNKNOWN_BITS = 1.0
# One in so many places is noted early on, to tell the most frequent terms.
NOTED_PLACES = 16


def mail_addresses(text: str) -> list[Span]:
    """Mail addresses from left to right; works outwards from each ``@``, so in linear time."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def labelled_entities(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    found = mail_addresses(text)
    found += [("ip", m.start(), m.end()) for m in ADDRESS.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = NOT_DIGIT.sub("", match[0])
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", match.start(), match.end()))
    return found + [("phone", m.start(), m.end()) for m in PHONE.finditer(text)
                    if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]


def nearby_terms(rest: str, entity: Span) -> list[tuple[str, int, int]]:
    """Whole words within CONTEXT_CHARS characters of an entity; ``rest`` is the text without entities."""
    low, high = max(0, entity[1] - CONTEXT_CHARS), min(len(rest), entity[2] + CONTEXT_CHARS)
    return [(m[0].lower(), m.start(), m.end()) for m in TERM.finditer(rest, low, high)
            if (m.start() > low or low == 0) and (m.end() < high or high == len(rest))]


NEARBY = "nearby array<struct<entity:long,context:long,term:long,place:long,start:long,end:long>>"
_SPAN = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_TERM = [(c, pa.int64()) for c in ("entity", "context", "term", "place", "start", "end")]
NOTED = "noted array<struct<term:long,place:long>>"


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - (1 << 63)


def term_places(rests: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every term of some texts, one of the term with its neighbours, and texts' bounds.

    Copies of a passage have equal places, but for terms near its ends.
    """
    found = [TERM.findall(rest) for rest in rests]
    coded = pa.array([term for terms in found for term in terms], pa.string()).dictionary_encode()
    hashes = np.array([_hash(term.lower()) for term in coded.dictionary.to_pylist()], np.int64)
    terms = hashes[coded.indices.to_numpy(zero_copy_only=False)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    at = np.arange(len(terms)) + NEIGHBOURS * np.repeat(np.arange(1, len(found) + 1), sizes)
    spaced = np.zeros(len(terms) + NEIGHBOURS * (len(found) + 1), np.uint64)
    spaced[at] = terms.view(np.uint64)
    places = tx.window_hashes(spaced, 2 * NEIGHBOURS + 1)[at - NEIGHBOURS].view(np.int64)
    return terms, places, np.append(0, np.cumsum(sizes))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.chunks(batches):
        texts = tx.strings(part["text"])
        found = [labelled_entities(text) for text in texts]
        rests = [blank(text, spans) for text, spans in zip(texts, found)]
        hashes, places, bounds = term_places(rests)
        nearby = []
        for text, rest, spans, first, last in zip(texts, rests, found, bounds, bounds[1:]):
            terms = []
            at = dict(zip((m.start() for m in TERM.finditer(rest)), places[first:last].tolist())) if spans else {}
            for span in spans:
                value = _hash(text[span[1]:span[2]].lower())
                near = nearby_terms(rest, span)
                context = _hash(" ".join(term for term, _, _ in near))
                terms += [{"entity": value, "context": context, "term": _hash(term), "place": at[start],
                           "start": start, "end": end} for term, start, end in near]
            nearby.append(terms)
        entities = [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found]
        noted = np.flatnonzero(places % NOTED_PLACES == 0)
        pairs = pa.StructArray.from_arrays([pa.array(hashes[noted]), pa.array(places[noted])], ["term", "place"])
        yield pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(entities, pa.list_(pa.struct(_SPAN))), pa.array(nearby, pa.list_(pa.struct(_TERM))),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(noted, bounds).astype(np.int32)), pairs)],
            ["doc_id", "entities", "nearby", "noted"])


def _all_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in tx.chunks(batches):
        terms, places, _ = term_places([blank(text, labelled_entities(text)) for text in tx.strings(part["text"])])
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(places)], ["term", "place"])


def _unknown_bits(n: Column) -> Column:
    """What a term with ``n`` places leaves unknown of an entity that it meets in ``together`` of them."""
    return -F.log2(F.col("together") / n)


def possibly_disclosing(met: DataFrame, noted: DataFrame, max_unknown_bits: float) -> DataFrame:
    """The rows of ``met`` (entity, term, together) whose term is not too frequent to disclose the entity.

    ``noted`` (term, place) holds some of all places. A term has at least as many places as
    were noted, so no row that discloses an entity is lost, while the words that make up most
    of a corpus need not be counted in full.
    """
    least = (noted.join(met.select("term").distinct(), "term", "left_semi")
             .distinct().groupBy("term").agg(F.count("*").alias("least")))
    return (met.join(least, "term", "left")
            .where(_unknown_bits(F.coalesce("least", F.lit(1))) <= max_unknown_bits).drop("least"))


def find_personal_data(documents: DataFrame, min_contexts: int = MIN_CONTEXTS,
                       max_unknown_bits: float = MAX_UNKNOWN_BITS) -> DataFrame:
    """One row per document: doc_id, its entities and the disclosing terms beside them.

    Both are arrays of (kind, start, end) in code points, the end exclusive. A term
    discloses an entity if they meet in at least ``min_contexts`` different surroundings
    and the term leaves at most ``max_unknown_bits`` bits of the entity unknown, over the
    whole corpus outside of entities. Copies of one surrounding count once in both. Null and empty texts
    have neither. Rows that share a doc_id share their terms' places only if the texts
    are equal; other columns are not read.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    folder = fresh_work_dir(spark, "personal")
    documents.mapInArrow(_scan, f"doc_id long, entities {SPANS}, {NEARBY}, {NOTED}").write.parquet(folder)
    scanned = spark.read.parquet(folder)
    (scanned.select(F.explode("nearby").alias("near")).groupBy("near.entity", "near.term")
     .agg(F.count_distinct("near.context").alias("contexts"), F.count_distinct("near.place").alias("together"))
     .where(F.col("contexts") >= min_contexts).write.parquet(f"{folder}-met"))
    noted = scanned.select(F.explode("noted").alias("noted")).select("noted.*")
    (possibly_disclosing(spark.read.parquet(f"{folder}-met"), noted, max_unknown_bits)
     .write.parquet(f"{folder}-likely"))
    met = spark.read.parquet(f"{folder}-likely")
    totals = (documents.select("text").mapInArrow(_all_terms, "term long, place long")
              .join(met.select("term").distinct(), "term", "left_semi")
              .distinct().groupBy("term").agg(F.count("*").alias("n")))
    disclosing = (met.join(totals, "term").where(_unknown_bits(F.col("n")) <= max_unknown_bits)
                  .select("entity", "term"))
    terms = (scanned.select("doc_id", F.explode("nearby").alias("near"))
             .select("doc_id", "near.entity", "near.term", "near.start", "near.end")
             .join(disclosing, ["entity", "term"])
             .groupBy("doc_id")
             .agg(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end")).alias("terms")))
    return (scanned.select("doc_id", "entities").join(terms, "doc_id", "left")
            .select("doc_id", "entities", F.coalesce("terms", F.array().cast(SPANS)).alias("terms")))


def sanitise(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents' ids and texts, each span of ``found`` generalised to its kind, as in ``[email]``."""
    @F.udf("string", useArrow=True)
    def generalise(text, entities, terms):
        spans = [(s["kind"], s["start"], s["end"]) for s in [*(entities or []), *(terms or [])]]
        return text and replace_spans(text, spans, lambda span: f"[{span[0]}]")

    return (documents.select("doc_id", "text").join(found, "doc_id", "left")
            .select("doc_id", generalise("text", "entities", "terms").alias("text")))
