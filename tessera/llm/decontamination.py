"""Benchmark decontamination with suffix arrays over the training texts.

Each task sorts the suffixes of its documents, part by part, and looks every suffix of
the benchmark up by binary search. That gives all places where a window of a benchmark
item occurs verbatim; matches are then followed to their full length. The benchmark is
the query set: it reaches the tasks in blocks of bounded size, and every block meets all
documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import text as tx

WINDOW = 10
BLOCK_CHARS = 16_000_000
MATCH = "struct<n_words:long,longest:long,hits:array<struct<start:long,end:long>>,items:array<long>>"
_HITS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _words(column: pa.Array) -> tx.Words:
    data, offsets = tx.utf8(column)
    return tx.Words(_LOWER[data], offsets, tx.ALPHANUMERIC)


class TestWindows:
    """The distinct windows of some benchmark items, and which items hold each of them.

    A window is ``width`` consecutive words of an item, or all words of a shorter one.
    """

    __test__ = False

    def __init__(self, item_ids: list[int], texts: list[str], width: int = WINDOW):
        words = _words(pa.array(texts, pa.string()))
        counts = np.diff(words.first)
        sizes = np.minimum(counts, width)
        # Windows start at every word that has enough words of its item after it.
        room = np.repeat(words.first[1:], counts) - np.arange(len(words))
        starts = np.flatnonzero(room >= np.repeat(sizes, counts))
        items = words.document[starts]
        self.words = np.concatenate([words.hash, np.zeros(width, np.uint64)])
        self.left = np.repeat(words.first[1:], counts)
        rows = self.words[starts[:, None] + np.arange(width)]
        rows[np.arange(width) >= sizes[items][:, None]] = 0
        rows, first, inverse = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        self.windows, self.start, self.size = rows, starts[first], sizes[items][first]
        pairs = np.unique(np.column_stack([inverse.ravel(), np.array(item_ids, np.int64)[items]]), axis=0)
        self.items = pairs[:, 1]
        self.items_from = np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1))


class SuffixArray:
    """The suffixes of a part's documents, sorted by their first ``depth`` words."""

    def __init__(self, words: tx.Words, depth: int = WINDOW):
        self.known, ranks = np.unique(words.hash, return_inverse=True)
        # Every document ends in a 0, which is less than any word, so no match crosses it.
        self.place = np.arange(len(words)) + words.document
        self.text = np.zeros(len(words) + len(words.first) + 2 * depth, np.int64)
        self.text[self.place] = ranks + 1
        # One sort key holds as many words as fit into 63 bits.
        bits = (len(self.known) + 1).bit_length()
        packed = min(63 // bits, depth)
        keys = self.text.copy()
        for ahead in range(1, packed):
            keys <<= bits
            keys[:-ahead] |= self.text[ahead:]
        self.order = self.place[np.argsort(keys[self.place], kind="stable")]
        ties = np.zeros(len(self.order) + 1, dtype=bool)
        ties[1:-1] = keys[self.order][1:] == keys[self.order][:-1]
        for done in range(packed, depth, packed):
            tied = np.flatnonzero(ties[:-1] | ties[1:])
            if not len(tied):
                break
            group = np.cumsum(~ties[:-1])[tied]
            rest = keys[np.minimum(self.order[tied] + done, len(keys) - 1)]
            inner = np.lexsort([rest, group])
            self.order[tied] = self.order[tied][inner]
            same = np.zeros(len(tied), dtype=bool)
            same[1:] = (rest[inner][1:] == rest[inner][:-1]) & (group[1:] == group[:-1])
            ties[tied] = same

    def bounds(self, windows: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
        """By binary search, where suffixes that start with each window begin, or end if ``after``."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.order))
        columns = np.arange(windows.shape[1])
        while (open_ := low < high).any():
            middle = (low + high) // 2
            found = self.text[self.order[np.minimum(middle, len(self.order) - 1)][:, None] + columns]
            order = np.where(columns < sizes[:, None], np.sign(found - windows), 0)
            first = order[np.arange(len(order)), (order != 0).argmax(axis=1)]
            further = open_ & ((first <= 0) if after else (first < 0))
            low, high = np.where(further, middle + 1, low), np.where(open_ & ~further, middle, high)
        return low

    def find(self, tests: TestWindows) -> tuple[np.ndarray, np.ndarray]:
        """Every match: the place in ``text`` and the index of the test window."""
        at = np.minimum(np.searchsorted(self.known, tests.windows), max(len(self.known) - 1, 0))
        inside = np.arange(tests.windows.shape[1]) < tests.size[:, None]
        chosen = np.flatnonzero(((self.known[at] == tests.windows) | ~inside).all(axis=1)) if len(self.known) else []
        if not len(chosen):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        windows = np.where(inside, at + 1, 0)[chosen]
        low = self.bounds(windows, tests.size[chosen], after=False)
        counts = self.bounds(windows, tests.size[chosen], after=True) - low
        places = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return self.order[places], np.repeat(chosen, counts)

    def longest(self, places: np.ndarray, tests: TestWindows, found: np.ndarray) -> np.ndarray:
        """How many words each match has when followed to its end in the first item that holds it."""
        known = np.append(self.known, np.uint64(0))
        hashes = known[self.text - 1]
        start, length = tests.start[found], tests.size[found].copy()
        going = np.flatnonzero((start == 0) | (places == 0) | (hashes[places - 1] != tests.words[start - 1]))
        while len(going):
            item, text = start[going] + length[going], places[going] + length[going]
            more = (item < tests.left[start[going]]) & (self.text[text] > 0)
            more[more] = hashes[text[more]] == tests.words[item[more]]
            going = going[more]
            length[going] += 1
        return length


def match(column: pa.Array, tests: TestWindows) -> pa.StructArray:
    """A MATCH for each of some texts and one block of the benchmark."""
    words = _words(column)
    suffixes = SuffixArray(words, tests.windows.shape[1])
    places, found = suffixes.find(tests)
    longest = suffixes.longest(places, tests, found)
    starts = np.searchsorted(suffixes.place, places)
    hit = np.zeros(len(words) + 1, np.int64)
    np.add.at(hit, starts, 1)
    np.add.at(hit, starts + tests.size[found], -1)
    hit = np.cumsum(hit) > 0
    hits, items, most = ([[] for _ in range(len(column))], [[] for _ in range(len(column))], [0] * len(column))
    documents = words.document[starts]
    order = np.argsort(documents, kind="stable")
    cuts = np.flatnonzero(np.diff(documents[order], prepend=-1)).tolist()
    for begin, end in zip(cuts, [*cuts[1:], len(order)]):
        own, document = order[begin:end], int(documents[order[begin]])
        first, last = words.first[document:document + 2].tolist()
        edges = np.flatnonzero(np.diff(hit[first:last].astype(np.int8), prepend=0, append=0)).tolist()
        hits[document] = [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]
        windows = np.unique(found[own]).tolist()
        items[document] = sorted({i for w in windows
                                  for i in tests.items[tests.items_from[w]:tests.items_from[w + 1]].tolist()})
        most[document] = int(longest[own].max())
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.array(most, pa.int64()), pa.array(hits, _HITS),
         pa.array(items, pa.list_(pa.int64()))], ["n_words", "longest", "hits", "items"])


def test_blocks(benchmark: DataFrame, width: int = WINDOW, block_chars: int = BLOCK_CHARS) -> Iterator[TestWindows]:
    """The benchmark's items in blocks of about ``block_chars`` characters; always one block at least."""
    ids, texts, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= block_chars:
            yield TestWindows(ids, texts, width)
            ids, texts, size = [], [], 0
    yield TestWindows(ids, texts, width)


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, longest match, hit word ranges and matching items.

    Words are runs of letters, digits and non-ASCII characters, A to Z in lower case. An
    item without words matches nothing, nor does a null or empty text. Repeated rows are
    judged alike. Only doc_id, text and the benchmark's item_id and text are read.
    """
    found = documents.select(F.col("doc_id").cast("long"), "text")
    blocks = 0
    for blocks, tests in enumerate(test_blocks(benchmark), 1):
        def add(batches: Iterable[pa.RecordBatch], tests: TestWindows = tests,
                name: str = f"block_{blocks}") -> Iterator[pa.RecordBatch]:
            for part in tx.chunks(batches):
                yield part.append_column(name, match(part["text"], tests))

        found = found.mapInArrow(add, "doc_id long, text string, " + ", ".join(
            f"block_{i} {MATCH}" for i in range(1, blocks + 1)))
    every = lambda name: [F.col(f"block_{i}.{name}") for i in range(1, blocks + 1)]
    return found.select(
        "doc_id", "block_1.n_words", F.greatest(*every("longest"), F.lit(0)).alias("longest"),
        _united(F.array_sort(F.concat(*every("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.concat(*every("items")))).alias("items"))


def _united(hits):
    """Sorted ranges with overlapping and touching ones made one."""
    return F.aggregate(hits, F.array().cast("array<struct<start:long,end:long>>"), lambda done, hit: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= hit["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], hit["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(hit))))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns."""
    for tests in test_blocks(benchmark):
        def keep(batches: Iterable[pa.RecordBatch], tests: TestWindows = tests) -> Iterator[pa.RecordBatch]:
            for part in tx.chunks(batches):
                words = _words(part["text"])
                places, _ = SuffixArray(words, tests.windows.shape[1]).find(tests)
                clean = np.ones(part.num_rows, dtype=bool)
                clean[words.document[np.searchsorted(np.arange(len(words)) + words.document, places)]] = False
                yield part.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
