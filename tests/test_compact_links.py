"""The compact store of in-links: exact round trips, and how much room it takes."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import compact_links as cl
from tessera.operators.graph import in_link_chunks, links
from tessera.plans import graph as plans
from tessera.sources.tables import read_table
from tests.oracle import rows_of

LONGS = st.integers(-2**63, 2**63 - 1) | st.integers(0, 20)
SOURCES = st.lists(LONGS, min_size=1, max_size=40).map(lambda x: np.array(sorted(x), np.int64))


def limit(srcs):
    """Bytes that gaps alone need at most."""
    return 10 + len(srcs) * (1 + math.log2(1 + (int(srcs[-1]) - int(srcs[0])) / len(srcs)) / 7)


@settings(deadline=None)
@given(SOURCES, SOURCES)
def test_lists_come_back(sources, before):
    for other in (None, before, sources):
        code = cl.encode(sources, other)
        assert cl.decode(code, other).tolist() == sources.tolist()
        assert len(code) <= limit(sources)


@settings(deadline=None)
@given(st.lists(st.tuples(SOURCES, st.booleans()), min_size=1, max_size=8))
def test_many_lists_are_coded_as_one_by_one(marked):
    lists, refers = [sources for sources, _ in marked], np.array([False, *[refers for _, refers in marked[1:]]])
    code, ends = cl.encode_lists(np.concatenate(lists), np.cumsum(list(map(len, lists))), refers)
    codes = [part.tobytes() for part in np.split(code, ends[:-1])]
    assert codes == [cl.encode(sources, before if refer else None)
                     for sources, before, refer in zip(lists, [None, *lists], refers)]
    assert [found.tolist() for found in cl.decode_lists(codes)] == [sources.tolist() for sources in lists]


def test_similar_lists_are_stored_as_references(spark, scratch):
    shared = [i * i * 1_000_003 for i in range(1, 300)]
    chunks = spark.createDataFrame([(page, 0, sorted([*shared, page])) for page in range(1000, 1100)],
                                   "page long, chunk long, srcs array<long>")
    cl.write_compact(chunks, f"{scratch}/store")
    stored = cl.read_compact(spark, f"{scratch}/store")
    assert rows_of(stored.drop("stored_bytes")) == rows_of(chunks)
    sizes = sorted(r.stored_bytes for r in stored.collect())
    assert sizes[50] < 20 < 600 < sizes[-1]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_whole_graph(spark, tables, request):
    folder = request.getfixturevalue(tables)
    stored = plans.compact_in_links(spark, folder)
    assert rows_of(stored.drop("stored_bytes")) == rows_of(in_link_chunks(links(read_table(spark, folder, "link_lines"))))
    assert all(r.stored_bytes <= limit(r.srcs) for r in stored.collect())


def test_empty_graph(spark, scratch):
    cl.write_compact(spark.createDataFrame([], "page long, chunk long, srcs array<long>"), f"{scratch}/store")
    assert cl.read_compact(spark, f"{scratch}/store").count() == 0
