"""A compact store for in-link lists, made of gaps and of references to similar lists.

A list is stored as the gaps between its ascending sources, in bytes of seven bits. Pages on one
subject are often linked from the same places, so a list may instead name the runs that it shares
with the list before it, and give gaps for the rest only (Boldi and Vigna, 2004). To bring similar
lists together they are ordered by min-hashes of their sources (Chierichetti et al., 2009), which
Spark does by range. A row of the store holds a block of lists that refer to no other block, so
every block can be read on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_LISTS = 64
STORE = "page array<long>, chunk array<long>, code array<binary>"
SEVENS = 7 * np.arange(10, dtype=np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned 64-bit numbers in bytes of seven bits, lowest first; all but a number's last have the top bit set."""
    parts = numbers[:, None] >> SEVENS
    used = parts > 0
    used[:, 0] = True
    more = np.zeros_like(used)
    more[:, :-1] = used[:, 1:]
    return ((parts & np.uint64(127)).astype(np.uint8) | (more.astype(np.uint8) << 7))[used].tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` was given."""
    parts = np.frombuffer(data, np.uint8)
    first = np.flatnonzero(np.concatenate([[True], parts[:-1] < 128]))
    place = np.arange(len(parts)) - np.repeat(first, np.diff(first, append=len(parts)))
    return np.add.reduceat((parts & 127).astype(np.uint64) << SEVENS[place], first)


def _lengths(numbers: np.ndarray) -> np.ndarray:
    """How many bytes ``pack`` needs for each number."""
    return 1 + np.sum(numbers[:, None] >> SEVENS[1:] > 0, axis=1)


def _merged(*parts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The lists and numbers of all parts, ordered by list; within a list as the parts are given."""
    lists, numbers = (np.concatenate(arrays) for arrays in zip(*parts))
    order = np.argsort(lists, kind="stable")
    return lists[order], numbers[order]


def _list_gaps(lists: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """The gaps between the sources of each list, which start from 0."""
    sources = ascending.view(np.uint64)
    gaps = sources.copy()
    gaps[1:] -= np.where(lists[1:] == lists[:-1], sources[:-1], np.uint64(0))
    return gaps


def encode_lists(sources: np.ndarray, ends: np.ndarray, refers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of many ascending lists of sources, repeats kept, one after another, and where each ends.

    List i holds the sources up to ``ends[i]``. It is stored by itself or, if ``refers[i]``, from the list
    before it, whichever is shorter. A code starts with the number of runs taken from the other list, 0 for none.
    """
    n, sizes = len(ends), np.diff(ends, prepend=0)
    starts, lists = ends - sizes, np.repeat(np.arange(n), sizes)
    every, zeros = np.arange(n), np.zeros(n, np.uint64)
    plain = _merged((every, zeros), (lists, _list_gaps(lists, sources)))
    # Lists and sources as one ascending key, to look up every source in the list before its own.
    distinct, place = np.unique(sources, return_inverse=True)
    key = lists * len(distinct) + place
    # The second copy of a source is the second copy in the other list, if that has two.
    copy = np.arange(len(key)) - np.searchsorted(key, key)
    wanted = key - len(distinct)
    at = np.searchsorted(key, wanted) + copy
    shared = refers[lists] & (key[np.minimum(at, len(key) - 1)] == wanted)
    taken = np.zeros(len(key), bool)
    taken[at[shared]] = True
    # Runs of the list before are taken and left in turn, beginning with one that is taken and may be empty.
    turned = taken != np.concatenate([[True], taken[:-1]])
    turned[starts] = ~taken[starts]
    used = np.append(refers[1:], False)
    turns = np.flatnonzero(turned & used[lists])
    naming = np.flatnonzero(refers)
    of, stops = _merged((lists[turns] + 1, turns), (naming, ends[naming - 1]))
    first = np.diff(of, prepend=-1) > 0
    runs = stops - np.where(first, starts[of - 1], np.concatenate([[0], stops[:-1]]))
    own = ~shared & refers[lists]
    referring = _merged((naming, np.bincount(of, minlength=n)[naming].astype(np.uint64)), (of, runs.astype(np.uint64)),
                        (lists[own], _list_gaps(lists[own], sources[own])))
    size = lambda code: np.bincount(code[0], _lengths(code[1]), n).astype(np.int64)
    shorter = refers & (size(referring) < size(plain))
    chosen = _merged(*[(code[0][keep], code[1][keep]) for code, keep in
                       ((plain, ~shorter[plain[0]]), (referring, shorter[referring[0]]))])
    return np.frombuffer(pack(chosen[1]), np.uint8), np.cumsum(size(chosen))


def encode(sources: np.ndarray, before: np.ndarray | None = None) -> bytes:
    """The code of one list, which may refer to the list ``before``."""
    lists = [sources] if before is None else [before, sources]
    code, ends = encode_lists(np.concatenate(lists), np.cumsum(list(map(len, lists))), np.arange(len(lists)) > 0)
    return code[0 if before is None else ends[0]:].tobytes()


def decode_lists(codes: Sequence[bytes], before: np.ndarray | None = None) -> list[np.ndarray]:
    """The lists that ``encode_lists`` was given; the first may refer to the list ``before``."""
    code = np.frombuffer(b"".join(codes), np.uint8)
    numbers = unpack(code)
    ends = np.cumsum(code < 128)[np.cumsum(list(map(len, codes))) - 1]
    starts = np.concatenate([[0], ends[:-1]])
    runs = numbers[starts].astype(np.int64)
    gaps = starts + 1 + runs
    # Sums over all lists wrap around, and so does taking away what came before a list's gaps.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers, dtype=np.uint64)])
    own = (sums[1:] - np.repeat(sums[gaps], ends - starts)).view(np.int64)
    lists = []
    for start, gap, end, n in zip(starts.tolist(), gaps.tolist(), ends.tolist(), runs.tolist()):
        found = own[gap:end]
        if n > 1:
            before = before[np.repeat(np.arange(n) % 2 == 0, numbers[start + 1:gap].astype(np.int64))]
        if n:
            found = np.sort(np.concatenate([before, found])) if len(found) else before
        lists.append(found)
        before = found
    return lists


def decode(code: bytes, before: np.ndarray | None = None) -> np.ndarray:
    """The list that ``encode`` was given, with the same list before it."""
    return decode_lists([code], before)[0]


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, column, mark = batch.num_rows, batch["srcs"], batch["mark"].to_numpy()
        if not n:
            continue
        refers = np.concatenate([[False], mark[1:] == mark[:-1]]) & (np.arange(n) % BLOCK_LISTS > 0)
        code, ends = encode_lists(column.flatten().to_numpy(),
                                  np.cumsum(pa.compute.list_value_length(column).to_numpy()).astype(np.int64), refers)
        codes = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(np.append(0, ends)), pa.py_buffer(code)])
        blocks = pa.array(np.append(np.arange(0, n, BLOCK_LISTS), n).astype(np.int32))
        yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays(blocks, values) for name, values in (
            ("page", batch["page"]), ("chunk", batch["chunk"]), ("code", codes.cast(pa.binary())))})


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            codes = batch["code"][row].as_py()
            lists = decode_lists(codes)
            ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "page": batch["page"][row].values, "chunk": batch["chunk"][row].values,
                "srcs": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists))),
                "stored_bytes": pa.array(list(map(len, codes)), pa.int64())})


def write_compact(chunks: DataFrame, path: str) -> None:
    """Write in-link chunks (page, chunk, srcs, as ``in_link_chunks`` gives them) to a new compact store."""
    least = lambda seed: F.array_min(F.transform("srcs", lambda source: F.xxhash64(source, F.lit(seed))))
    order = ["mark", "second", "page", "chunk"]
    (chunks.select("page", "chunk", "srcs", least(1).alias("mark"), least(2).alias("second"))
     .repartitionByRange(*order).sortWithinPartitions(*order).select("page", "chunk", "srcs", "mark")
     .mapInArrow(_encode_blocks, STORE).write.parquet(path))


def read_compact(spark: SparkSession, path: str) -> DataFrame:
    """The chunks of a compact store: page, chunk, srcs, and stored_bytes, the length of each chunk's code."""
    return spark.read.schema(STORE).parquet(path).mapInArrow(
        _decode_blocks, "page long, chunk long, srcs array<long>, stored_bytes long")
