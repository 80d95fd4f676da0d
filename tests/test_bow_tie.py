"""The regions of a link graph against a plain search, on chains and random graphs."""

import random

import pytest

from tessera.operators.bow_tie import bow_tie
from tessera.operators.graph import links
from tessera.plans import graph as plans
from tessera.sources.tables import read_table
from tests.test_strong_components import plain as components


def reach(edges, seeds):
    after = {}
    for a, b in edges:
        after.setdefault(a, []).append(b)
    seen, todo = set(seeds), list(seeds)
    while todo:
        new = [b for b in after.get(todo.pop(), []) if b not in seen]
        seen.update(new)
        todo += new
    return seen


def plain(edges):
    groups = {}
    for page, component in components(edges).items():
        groups.setdefault(component, set()).add(page)
    if not groups:
        return {}
    core = groups[min(groups, key=lambda c: (-len(groups[c]), c))]
    back = [(b, a) for a, b in edges]
    out, into = reach(edges, core) - core, reach(back, core) - core
    from_in, to_out = reach(edges, into), reach(back, out)
    name = lambda p: ("core" if p in core else "in" if p in into else "out" if p in out else
                      ("other", "tendril", "tube")[(p in from_in) + (p in to_out)])
    return {page: name(page) for group in groups.values() for page in group}


def found(spark, edges):
    rows = bow_tie(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.page for r in rows})
    return {r.page: r.region for r in rows}


def test_long_chains(spark):
    n = 200
    into = [(i, i + 1) for i in range(n)] + [(n, 1_000_000)]
    core = [(1_000_000, 1_000_001), (1_000_001, 1_000_000)]
    out = [(1_000_001, 10_000)] + [(10_000 + i, 10_001 + i) for i in range(n)]
    tube = [(5, 20_000)] + [(20_000 + i, 20_001 + i) for i in range(n)] + [(20_000 + n, 10_050)]
    edges = [*into, *core, *out, *tube, (7, 30_000), (30_001, 10_007), (40_000, 40_001), (40_002, 40_002)]
    assert found(spark, edges) == plain(edges)


@pytest.mark.parametrize("seed", range(2))
def test_random_graphs_and_their_reverse(spark, seed):
    draw = random.Random(seed)
    n = 120
    edges = [(draw.randrange(n) - 60, draw.randrange(n) - 60) for _ in range((110, 160)[seed])]
    got = found(spark, edges)
    assert got == plain(edges)
    swap = {"in": "out", "out": "in"}
    assert found(spark, [(b, a) for a, b in edges]) == {p: swap.get(r, r) for p, r in got.items()}


def test_no_links(spark):
    assert found(spark, []) == {}


def test_whole_table(spark, sf001):
    edges = [tuple(r) for r in links(read_table(spark, sf001, "link_lines")).collect()]
    assert {r.page: r.region for r in plans.web_bow_tie(spark, sf001).collect()} == plain(edges)
