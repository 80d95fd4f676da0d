"""SimHash near-duplicates, found with a generalised pigeonhole search.

Fingerprints within ``distance`` bits of each other are linked, and linked documents form
a group. To find the links, the 64 bits are dealt into parts, correlated bits together.
If every part i has a threshold t_i and these sum to distance - parts + 1, two linked
fingerprints differ in at most t_i bits of some part i (Qin et al., 2018). A dynamic
program chooses the thresholds, and so how many parts to probe how widely, from the
estimated number of probes and candidates; every candidate is then verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm import text as tx
from tessera.llm.components import connected_components
from tessera.session import fresh_work_dir

BITS = 64
SEED = 42
CANDIDATE_COST = 0.1  # of comparing two fingerprints, against 1 for dealing out a probe


def fingerprint(text: str, shingle_words: int) -> int:
    """The majority of every bit over the hashes of all shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    last = ends[min(shingle_words, len(words)) - 1:]
    hashes = np.array([xxh64_intdigest(joined[start:end - 1], SEED) for start, end in zip([0, *ends], last)],
                      np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed 64-bit integer."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            found = np.array([fingerprint(text, shingle_words) for text in tx.strings(part["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, fingerprint long")


def bit_counts(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for every two bits how many have both set."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch["fingerprint"].to_numpy())
            bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
            rows, both = rows + len(values), both + bits.T @ bits
        yield pa.RecordBatch.from_pydict({"place": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), rows)})

    rows = (prints.select("fingerprint").mapInArrow(count, "place long, n double")
            .groupBy("place").agg(F.sum("n")).collect())
    counts = np.zeros(BITS * BITS + 1)
    for place, n in rows:
        counts[place] = n
    return int(counts[-1]), counts[:-1].reshape(BITS, BITS)


def group_bits(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into parts of nearly equal size, each grown by the most correlated bit."""
    share = both / max(rows, 1)
    alone = np.diag(share)
    spread = np.sqrt(np.maximum(alone * (1 - alone), 1e-9))
    related = np.abs(share - np.outer(alone, alone)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [free.pop(int(np.argmax(related[np.ix_(free, free)].max(axis=1))))]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(free, group)].sum(axis=1)))))
        groups.append(group)
    return groups


def part_costs(rows: int, ones: np.ndarray, group: list[int], distance: int) -> list[float]:
    """The cost of a part at thresholds -1 (unused), 0, 1, ...: its probes and expected candidates."""
    differing = np.zeros(distance + 1)
    differing[0] = 1.0
    for p in 2 * ones[group] * (1 - ones[group]):
        differing = differing * (1 - p) + np.append(0, differing[:-1]) * p
    costs, probes = [0.0], 0
    for threshold in range(distance + 1):
        probes += comb(len(group), threshold)
        costs.append(rows * probes + CANDIDATE_COST * rows * rows * differing[:threshold + 1].sum())
    return costs


def plan_search(rows: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest (bits, threshold) parts that together find every link."""
    rows = max(rows, 1)  # without rows every search would cost nothing, even one with a million probes
    ones = np.diag(both) / rows
    best = None
    for parts in range(1, distance + 2):
        groups = group_bits(rows, both, parts)
        # plans[s]: the cheapest thresholds so far with sum of (threshold + 1) equal to s.
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs, longer = part_costs(rows, ones, group, distance), {}
            for used, (cost, chosen) in plans.items():
                for step in range(distance + 2 - used):
                    option = cost + costs[step], [*chosen, step - 1]
                    longer[used + step] = min(longer.get(used + step, option), option)
            plans = longer
        cost, thresholds = plans[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [(group, t) for group, t in zip(groups, thresholds) if t >= 0]
    return best[1]


def _signed(bits: Iterable[int]) -> int:
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> BITS - 1 else value


def _near_keys(part: int, bits: list[int], threshold: int) -> Column:
    """The keys that differ from a fingerprint's own in at most ``threshold`` bits of a part."""
    own = F.col("fingerprint").bitwiseAND(F.lit(_signed(bits)))
    flips = F.array(*(F.lit(_signed(chosen)) for n in range(threshold + 1) for chosen in combinations(bits, n)))
    return F.transform(flips, lambda flip: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(flip).alias("key")))


def find_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints with a < b that differ in at most ``distance`` bits."""
    plan = plan_search(*bit_counts(prints), distance)
    masks = [_signed(bits) for bits, _ in plan]
    own = F.array(*(F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                    for i, mask in enumerate(masks)))
    near = F.flatten(F.array(*(_near_keys(i, bits, threshold) for i, (bits, threshold) in enumerate(plan))))
    index = prints.select(F.col("fingerprint").alias("b"), F.inline(own))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(near))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    # A pair counts in the first part that finds it.
    found_before = reduce(lambda x, y: x | y, [
        (F.col("part") > i) & (F.bit_count(differing.bitwiseAND(F.lit(mask))) <= threshold)
        for i, ((_, threshold), mask) in enumerate(zip(plan, masks))])
    return (probes.join(index.withColumnsRenamed({"part": "p", "key": "k"}),
                        (F.col("part") == F.col("p")) & (F.col("key") == F.col("k")) & (F.col("a") < F.col("b"))
                        & (F.bit_count(differing) <= distance) & ~found_before)
            .select("a", "b"))


def group_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the group's least doc_id.

    Words are separated by ASCII white space, A to Z in lower case. A text of fewer words
    than a shingle is one shingle; null, empty and blank texts have fingerprint 0 and are
    linked like any other. Repeated rows fall into one group. A null doc_id never names a
    group that has another; other columns are not read.
    """
    spark = documents.sparkSession
    folder = fresh_work_dir(spark, "simhash")
    fingerprints(documents, shingle_words).write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    groups = connected_components(find_links(distinct, distance))
    linked = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    named = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(linked.join(named, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """The documents with one of each group of near-duplicates, that of the least doc_id.

    Documents without a doc_id stay. Of rows that share a doc_id one stays.
    """
    grouped = group_near_duplicates(documents, shingle_words, distance)
    dropped = grouped.where("doc_id != component_id").select("doc_id")
    kept = documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
    repeated = grouped.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, "doc_id", "left_anti").select(documents.columns)
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])))
