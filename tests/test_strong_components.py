"""Strong components against a plain search, on long paths and on random graphs."""

import random

import pytest

from tessera.operators.strong_components import Steps, gather_core, strong_components
from tessera.plans import graph as plans
from tessera.sources.tables import read_table
from tessera.operators.graph import links


def plain(edges):
    """Components by two depth-first searches, the second against the links."""
    after, before = {}, {}
    for a, b in edges:
        after.setdefault(a, []).append(b), after.setdefault(b, [])
        before.setdefault(b, []).append(a), before.setdefault(a, [])
    order, seen = [], set()
    for start in after:
        stack = [] if start in seen else [(start, iter(after[start]))]
        seen.add(start)
        while stack:
            page, rest = stack[-1]
            new = next((x for x in rest if x not in seen), None)
            if new is None:
                order.append(stack.pop()[0])
            else:
                seen.add(new)
                stack.append((new, iter(after[new])))
    out = {}
    for start in reversed(order):
        group, stack = [], [start] if start not in out else []
        while stack:
            page = stack.pop()
            if page not in out:
                out[page] = None
                group.append(page)
                stack += [x for x in before[page] if x not in out]
        out.update(dict.fromkeys(group, min(group, default=None)))
    return out


def found(spark, edges):
    rows = strong_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(rows) == len({r.page for r in rows})
    return {r.page: r.component for r in rows}


def test_chain_and_cycles_of_ten_thousand_pages(spark):
    chain = [(i, i + 1) for i in range(10_000)]
    cycle = [(20_000 + i, 20_000 + (i + 1) % 10_000) for i in range(10_000)]
    edges = [*chain, *cycle, (5000, 25_000), (29_000, 40_000), (40_000, 40_001), (40_001, 40_000), (7, 7)]
    assert found(spark, edges) == plain(edges)


@pytest.mark.parametrize("seed", range(3))
def test_random_graphs(spark, seed):
    draw = random.Random(seed)
    n = draw.choice([8, 30, 100])
    edges = [(draw.randrange(n) - n // 2, draw.randrange(n) - n // 2) for _ in range(int(n * draw.choice([0.8, 1.3, 2.5])))]
    assert found(spark, edges) == plain(edges)


def test_links_within_the_core_are_moved_no_further(spark):
    draw = random.Random(4)
    core = {(a, b) for a in range(60) for b in draw.sample(range(60), 20) if a != b}
    others = {(100, 3), (101, 100), (5, 200), (200, 201)}
    edges = spark.createDataFrame(sorted(core | others), "src long, dst long")
    hub, pages, rest = gather_core(edges, Steps(spark, "test-core"))
    assert sorted(r.page for r in pages.collect()) == list(range(60))
    assert sorted(map(tuple, rest.collect())) == sorted([(100, hub), (101, 100), (hub, 200), (200, 201)])


def test_no_links(spark):
    assert found(spark, []) == {}


def test_whole_table(spark, sf001):
    edges = [tuple(r) for r in links(read_table(spark, sf001, "link_lines")).collect()]
    assert {r.page: r.component for r in plans.strong_components(spark, sf001).collect()} == plain(edges)
