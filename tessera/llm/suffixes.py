"""Substring deduplication by bytes, with suffix arrays built by induced sorting.

Only paths of byte windows that branch off from a common anchor need sorting (see
``repeats``). They are dealt to shards by anchor, so that equal windows meet in a shard.
A shard's suffix array is induced (Nong, Zhang and Chan, 2009): suffixes are classified by
whether they are smaller than the next one, the leftmost of each run of smaller ones are
sorted, and two sweeps over the buckets put all others in place. Common prefixes of
neighbours, in text order, then show which windows are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx
from tessera.llm.repeats import Windows, attach, covered_places, repeated_windows

WINDOW = 100
ANCHOR = 32
SHARD_BYTES = 1 << 20


def _place(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order by character, each one's rank among equals, and the number of each character."""
    order = np.argsort(characters, kind="stable")
    counts = np.bincount(characters, minlength=257)
    return order, np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts), counts


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, induced from ``leftmost`` in the order given for each character."""
    totals = np.bincount(text, minlength=257)
    ends = np.cumsum(totals)
    starts, result = ends - totals, np.zeros(len(text), np.int64)
    order, rank, counts = _place(text[leftmost])
    seeds = ends - counts
    result[seeds[text[leftmost[order]]] + rank] = leftmost[order]

    heads = starts.copy()
    heads[text[-1]] += 1
    result[starts[text[-1]]] = len(text) - 1

    def put_larger(after: np.ndarray) -> None:
        before = after[after > 0] - 1
        before = before[~smaller[before]]
        order, rank, counts = _place(text[before])
        before = before[order]
        result[heads[text[before]] + rank] = before
        heads[:] += counts

    present = np.flatnonzero(totals).tolist()
    for c in present:
        done = starts[c]
        while done < heads[c]:
            done, after = heads[c], result[done:heads[c]].copy()
            put_larger(after)
        put_larger(result[seeds[c]:ends[c]].copy())

    tails = ends.copy()

    def put_smaller(after: np.ndarray) -> None:
        before = after[after > 0] - 1
        before = before[smaller[before]]
        order, rank, counts = _place(text[before])
        before = before[order]
        result[tails[text[before]] - 1 - rank] = before
        tails[:] -= counts

    for c in reversed(present):
        done = ends[c]
        while tails[c] < done:
            done, after = tails[c], result[tails[c]:done][::-1].copy()
            put_smaller(after)
        put_smaller(result[starts[c]:heads[c]][::-1].copy())
    return result


def _rank_suffixes(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a short text of names, by doubling the names' length."""
    step = 1
    while True:
        following = np.zeros_like(names)
        following[:-step] = names[step:] + 1
        pairs = names * (len(names) + 2) + following
        order = np.argsort(pairs, kind="stable")
        ranks = np.cumsum(np.diff(pairs[order], prepend=pairs[order[0]]) != 0)
        names[order] = ranks
        if ranks[-1] == len(names) - 1 or step >= len(names):
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text``, values 0 to 256, in ascending order."""
    if len(text) < 2:
        return np.arange(len(text))
    # A suffix is smaller than the next one if its first different character is.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    at = change[np.searchsorted(change, np.arange(len(text)))]
    smaller = np.append(text, 0)[at] < np.append(text, 0)[at + 1]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Order the texts between leftmost-smaller suffixes, name them, and sort the names' suffixes.
        chosen = np.zeros(len(text), dtype=bool)
        chosen[leftmost] = True
        order = _induce(text, smaller, leftmost)
        order = order[chosen[order]]
        number = np.zeros(len(text), np.int64)
        number[leftmost] = np.arange(len(leftmost))
        powers, inverse = tx.powers(len(text).bit_length())
        total = np.append(np.uint64(0), np.cumsum(tx.SYMBOL_VALUES[text] * powers[:len(text)]))
        stops = np.append(leftmost[1:] + 1, len(text))
        content = (total[stops] - total[leftmost]) * inverse[leftmost]
        sorted_numbers = number[order]
        lengths = stops - leftmost
        new = (np.diff(content[sorted_numbers]) != 0) | (np.diff(lengths[sorted_numbers]) != 0)
        names = np.zeros(len(leftmost), np.int64)
        names[sorted_numbers] = np.append(0, np.cumsum(new))
        leftmost = leftmost[_rank_suffixes(names)]
    return _induce(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For every suffix in text order, how much it shares with its predecessor in the suffix array.

    Lengths are exact below ``most``, and at least ``most`` otherwise.
    """
    before = np.zeros(len(text), np.int64)
    before[order[1:]] = order[:-1]
    values = np.concatenate([tx.SYMBOL_VALUES[text], tx.BYTE_VALUES[:1].repeat(2 * most)])
    here, shared = np.arange(len(text)), np.zeros(len(text), np.int64)
    for size in reversed([1 << i for i in range(most.bit_length())]):
        hashes = tx.window_hashes(values, size)
        shared += size * (hashes[here + shared] == hashes[before + shared])
    shared[order[:1]] = 0
    return shared


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about SHARD_BYTES of content from rows sorted by anchor; none cuts an anchor's rows."""
    held, size = [], 0
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist()], [*cuts[1:], len(anchors)]):
            if size > SHARD_BYTES and held[-1]["anchor"][-1].as_py() != anchors[start]:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(batch.slice(start, end - start))
            size += pa.compute.sum(pa.compute.binary_length(held[-1]["content"])).as_py()
    if held:
        yield pa.Table.from_batches(held)


def earlier_windows(contents: list[bytes], document: np.ndarray, first: np.ndarray, width: int) -> list[list[int]]:
    """For each content, the offsets of its windows that also start earlier, in another content.

    Content i stands at byte ``first[i]`` of document ``document[i]``.
    """
    joined = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int64) + 1
    lengths = np.fromiter(map(len, contents), np.int64, len(contents))
    ends = np.cumsum(lengths + 1) - 1
    joined[ends] = 0
    order = suffix_array(joined)
    equal = common_prefixes(joined, order, width)[order] >= width
    size = lengths - width + 1
    owner = np.repeat(np.arange(len(contents)), size)
    offset = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    rank = np.full(len(joined), np.iinfo(np.int64).max)
    places = (ends - lengths)[owner] + offset
    rank[places[np.lexsort([first[owner] + offset, document[owner]])]] = np.arange(len(places))
    groups = np.flatnonzero(~equal)
    least = np.empty_like(rank)
    least[order] = np.repeat(np.minimum.reduceat(rank[order], groups), np.diff(groups, append=len(order)))
    late = np.flatnonzero(least[places] < rank[places])
    return [part.tolist() for part in np.split(offset[late], np.searchsorted(owner[late], np.arange(1, len(contents))))]


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = tx.utf8(column)
    return tx.BYTE_VALUES[data], offsets


def _sort_paths(width: int):
    """Compare branching paths in suffix arrays: which of their windows start earlier in another path."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            data, bounds = tx.utf8(part["text"])
            rows, data = part["places"].flatten(), data.tobytes()
            owner = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(part["places"]))
            first, size = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("first", "size"))
            start = bounds[owner] + first
            contents = [data[a:b] for a, b in zip(start.tolist(), (start + size + width - 1).tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.field("anchor"), rows.field("key"), part["doc_id"].take(pa.array(owner)), rows.field("first"),
                 pa.array(contents, pa.binary())], ["anchor", "key", "doc_id", "first", "content"])

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            found = earlier_windows(shard["content"].to_pylist(), shard["doc_id"].to_numpy(),
                                    shard["first"].to_numpy(), width)
            table = pa.table({"anchor": shard["anchor"], "key": shard["key"],
                              "offsets": pa.array([x or None for x in found], pa.list_(pa.int64()))})
            yield from table.filter(pa.compute.is_valid(table["offsets"])).to_batches()

    def open_paths(documents: DataFrame, samples: DataFrame) -> DataFrame:
        return (attach(documents, samples, "first", "size", "anchor", "key").where("places IS NOT NULL")
                .mapInArrow(cut, "anchor long, key long, doc_id long, first long, content binary")
                .repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(sort, "anchor long, key long, offsets array<long>"))

    return open_paths


def remove_repeated_bytes(documents: DataFrame, width: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the bytes that are kept.

    A byte of a UTF-8 text goes if it lies in a string of ``width`` bytes that also starts
    earlier, in a document of smaller doc_id or before it in the same one. Null and empty
    texts have no bytes. Rows that share a doc_id count as one document and must have the
    same text; rows without a doc_id are neither compared nor changed. Other columns are
    not read.
    """
    documents = documents.select("doc_id", "text")
    found = repeated_windows(documents, Windows(_bytes, width, ANCHOR), _sort_paths(width), keep_first=True)

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in tx.chunks(batches):
            data, bounds = tx.utf8(part["text"])
            gone = covered_places(part["places"], bounds, width)
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            inner = bounds[:-1][np.diff(bounds) > 0]
            opens[inner] = gone[inner]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(bounds)), pa.array(tx.per_document(gone, bounds)),
                 pa.array(tx.per_document(opens, bounds)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (attach(documents, found, "first", "size", "offsets")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
