"""The link-reversal job: golden edge list, malformed lines, DuckDB statements, laws, plans."""

import os
from collections import Counter
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tessera.operators import graph as gr
from tessera.operators import similar_pages as gr_similar
from tessera.plans import graph as plans
from tessera.sources.tables import read_table
from tests.oracle import assert_same, rows_of

# A made-up edge list with comments, tabs, doubled spaces, a carriage return,
# a leading space, a repeated link, a self-link, a sign and leading zeros.
GOLDEN = ["# links", "# from to", "1 2", "1\t3", "2  3", "1 2\r", " 4 4", "#", "+5 007"]


def lines_df(spark, lines, name="crawl-a.txt"):
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "crawl_file string, line_no int, line string")


def test_golden_reversal(spark):
    lines = lines_df(spark, GOLDEN)
    got = sorted(tuple(r) for r in gr.reverse_edges(gr.links(lines)).collect())
    assert got == [(2, 1), (2, 1), (3, 1), (3, 2), (4, 4), (7, 5)]


def test_golden_adjacency(spark):
    lines = lines_df(spark, GOLDEN)
    out = {r.src: r.dsts for r in gr.out_link_lists(gr.links(lines)).collect()}
    assert out == {1: [2, 2, 3], 2: [3], 4: [4], 5: [7]}
    inl = {r.page: r.srcs for r in gr.in_link_lists(gr.links(lines)).collect()}
    assert inl == {2: [1, 1], 3: [1, 2], 4: [4], 7: [5]}
    deg = {r.page: (r.in_links, r.distinct_sources) for r in gr.in_degree(gr.links(lines)).collect()}
    assert deg == {2: (2, 1), 3: (2, 2), 4: (1, 1), 7: (1, 1)}


@pytest.mark.parametrize("bad", ["", "   ", " # indented", "1", "1 2 3", "1.0 2", "a b",
                                 "9223372036854775808 1"])
def test_malformed_line_fails(spark, bad):
    lines = lines_df(spark, GOLDEN + [bad])
    with pytest.raises(PySparkException, match="malformed edge-list line"):
        gr.reverse_edges(gr.links(lines)).collect()
    report = gr.check_link_lines(lines).collect()
    assert [(r.line_no, r.line) for r in report] == [(len(GOLDEN) + 1, bad)]


def test_largest_ids_fit(spark):
    lines = lines_df(spark, ["9223372036854775807 -9223372036854775808"])
    assert [tuple(r) for r in gr.reverse_edges(gr.links(lines)).collect()] == \
        [(-9223372036854775808, 9223372036854775807)]


QUERIES = ["skip_comment_lines", "check_link_lines", "parse_link_lines", "reverse_graph",
           "adjacency_round_trip", "out_link_lists", "in_link_lists", "in_degree",
           "out_degree", "top_linked_pages", "in_link_chunks"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_duckdb(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_reversing_twice_restores_the_links(spark, sf001):
    links = plans.parse_link_lines(spark, sf001).select("src", "dst")
    assert rows_of(gr.reverse_edges(gr.reverse_edges(links))) == rows_of(links)


def test_list_sizes_sum_to_links(spark, sf001):
    n = plans.parse_link_lines(spark, sf001).count()
    assert sum(len(r.dsts) for r in plans.out_link_lists(spark, sf001).collect()) == n
    assert sum(len(r.srcs) for r in plans.in_link_lists(spark, sf001).collect()) == n


def test_top_pages_are_a_prefix_of_in_degree(spark, sf001):
    deg = sorted(((r.in_links, r.page) for r in plans.in_degree(spark, sf001).collect()),
                 key=lambda x: (-x[0], x[1]))
    top = plans.top_linked_pages(spark, sf001).orderBy("rank").collect()
    assert [(r.in_links, r.page) for r in top] == deg[:20]
    assert [r.rank for r in top] == list(range(1, 21))


def test_approx_page_count_within_two_percent(spark, sf001):
    links = plans.parse_link_lines(spark, sf001).collect()
    exact = len({r.src for r in links} | {r.dst for r in links})
    (row,) = plans.approx_page_count(spark, sf001).collect()
    assert abs(row.pages_estimate - exact) <= 0.02 * exact


def test_reversal_plan_has_no_shuffle(spark, sf001):
    flipped = gr.reverse_edges(plans.parse_link_lines(spark, sf001))
    plan = flipped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


def test_in_degree_spreads_hub_pages(spark, sf001):
    plan = plans.in_degree(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The first exchange hashes on (page, source), before any per-page grouping.
    assert "hashpartitioning(dst" in plan and ", src" in plan


def test_in_link_chunks_are_full_and_ordered(spark):
    links = [(s, 7) for s in range(25)] + [(3, 7)] * 30 + [(1, 8)]
    chunks = gr.in_link_chunks(spark.createDataFrame(links, "src long, dst long"), size=10).collect()
    got = {(r.page, r.chunk): r.srcs for r in chunks}
    want = sorted(s for s, d in links if d == 7)
    assert got == {**{(7, i): want[10 * i:10 * i + 10] for i in range(6)}, (8, 0): [1]}


def test_page_rank_solves_the_equations(spark):
    # Page 4 has no links of its own; 1 -> 2 occurs twice; 3 links to itself.
    links = [(1, 2), (1, 2), (1, 3), (2, 3), (3, 3), (3, 4)]
    rank = {r.page: r["rank"] for r in gr.page_rank(spark.createDataFrame(links, "src long, dst long")).collect()}
    out = {s: sum(a == s for a, _ in links) for s in (1, 2, 3)}
    for page in (1, 2, 3, 4):
        received = sum(rank[s] / out[s] for s, d in links if d == page)
        assert rank[page] == pytest.approx(0.15 / 4 + 0.85 * (received + rank[4] / 4), rel=1e-3)
    assert gr.page_rank(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_page_rank_follows_late_changes_alone(spark, monkeypatch, scratch):
    # Pages 0 and 1 link to each other only and settle slowly; the others settle at once.
    links = [(0, 1), (1, 0), (5, 0)] + [(s, 2 + (s + i) % 998) for s in range(2, 1000) for i in (1, 7, 50, 300)]
    monkeypatch.setattr(gr, "fresh_work_dir", lambda spark, name: f"{scratch}/{name}")
    rank = {r.page: r["rank"] for r in gr.page_rank(spark.createDataFrame(links, "src long, dst long")).collect()}
    out = Counter(s for s, _ in links)
    received = Counter()
    for s, d in links:
        received[d] += rank[s] / out[s]
    assert sum(rank.values()) == pytest.approx(1)
    assert all(rank[p] == pytest.approx(0.15 / 1000 + 0.85 * received[p], rel=1e-3) for p in rank) and len(rank) == 1000
    last = max(int(name) for name in os.listdir(f"{scratch}/page-rank") if name.isdigit())
    assert last > 20 and spark.read.parquet(f"{scratch}/page-rank/{last - 1}").count() <= 2


def test_pages_that_share_one_busy_page_are_not_compared(spark):
    links = [(page, 0) for page in range(1, 2001)] + [(page, -page) for page in range(1, 2001)]
    links += [(2001, 0), (2001, -1)]
    found = gr_similar.candidates(spark.createDataFrame(links, "page long, src long")).collect()
    assert [(r.page_a, r.page_b) for r in found] == [(1, 2001)]


def test_hubs_have_the_same_candidates(spark):
    links = spark.createDataFrame([(page, src) for page in (1, 2) for src in range(50)], "page long, src long")
    assert [tuple(r) for r in gr_similar.candidates(links, hub=10).collect()] == [(1, 50, 2, 50)]


def test_similar_pages_are_exact_and_nearly_all_found(spark, sf001):
    found = {(r.page_a, r.page_b): (r.shared, r.similarity) for r in plans.similar_pages(spark, sf001).collect()}
    sources = {}
    for src, dst in gr.links(read_table(spark, sf001, "link_lines")).distinct().collect():
        sources.setdefault(dst, set()).add(src)
    together = Counter(pair for pages in invert(sources).values() for pair in combinations(sorted(pages), 2))
    want = {(a, b): (n, n / len(sources[a] | sources[b])) for (a, b), n in together.items()
            if n >= 2 and n / len(sources[a] | sources[b]) >= 0.5}
    assert found.items() <= want.items() and len(found) >= 0.9 * len(want) > 0


def invert(sources):
    out = {}
    for page, links in sources.items():
        for src in links:
            out.setdefault(src, []).append(page)
    return out


def test_similar_hubs_and_repeated_links(spark):
    rows = [(s, d) for s in range(3000) for d in (1, 2) if (s, d) != (5, 1)] * 2 + [(7, 3), (8, 3), (7, 4), (9, 5), (9, 6)]
    found = gr_similar.similar_pages(spark.createDataFrame(rows, "src long, dst long")).collect()
    assert [tuple(r) for r in found] == [(1, 2, 2999, 2999 / 3000)]


@pytest.mark.parametrize("degree", [gr.in_degree, gr.out_degree])
def test_links_are_counted_in_small_parts(spark, monkeypatch, degree):
    monkeypatch.setattr(gr, "LINKS_PER_PART", 100)
    taken = []
    deal = gr.deal_links
    monkeypatch.setattr(gr, "deal_links", lambda edges: taken.append(deal(edges)) or taken[-1])
    edges = spark.createDataFrame([(i % 7, i % 300) for i in range(3000)], "src long, dst long")
    counts = {r[0]: (r[1], r[2]) for r in degree(edges).collect()}
    if degree is gr.in_degree:
        assert counts == {page: (10, len({i % 7 for i in range(page, 3000, 300)})) for page in range(300)}
    else:
        assert counts == {page: (len(range(page, 3000, 7)), len({i % 300 for i in range(page, 3000, 7)})) for page in range(7)}
    assert taken[0].rdd.getNumPartitions() == 31
