"""Crawled link graphs as edge-list lines: parsing, reversal, adjacency and in-links.

Input rows are ``(crawl_file, line_no, line)``. A line whose first character
is ``#`` is a comment; every other line must hold exactly two 64-bit integer
page ids, FROM and TO, separated by white space. Any other line fails the job.

The link table ``(src, dst)`` stays the primary form: reversal is a plain
projection with no shuffle, and the per-page statistics aggregate in two
stages so that hub pages (a large share of all links) never land whole in one
task before being reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import INTEGER_FIELD
from tessera.functions.text import WHITESPACE_CLASS
from tessera.session import fresh_work_dir

LINE_KEYS = ["crawl_file", "line_no"]

# Links that one task counts or passes ranks along.
LINKS_PER_PART = 500_000


def skip_comment_lines(lines: DataFrame) -> DataFrame:
    """Lines whose very first character is not '#'; blank lines are kept."""
    return lines.where(~F.col("line").startswith("#"))


# A whole edge-list line: optional white space, an integer, white space, an
# integer, optional white space. Matching it is the same as splitting on runs
# of white space and finding exactly two integer fields, at a fraction of the
# cost of tokenising.
EDGE_LINE = (f"\\A[{WHITESPACE_CLASS}]*({INTEGER_FIELD})[{WHITESPACE_CLASS}]+"
             f"({INTEGER_FIELD})[{WHITESPACE_CLASS}]*\\z")


def _parsed(lines: DataFrame) -> DataFrame:
    """Non-comment lines with their two integers as text, ``#FROM TO``, or unchanged when malformed.

    Only a parsed line starts with ``#``, since comments are gone. Matching is the costly part:
    as the value of a generator it happens once, however many expressions use it.
    """
    matched = F.regexp_replace("line", EDGE_LINE, "#$1 $2")
    return skip_comment_lines(lines).select(*LINE_KEYS, "line", F.explode(F.array(matched)).alias("_pair"))


def _ids() -> list[F.Column]:
    """Both integers, null where they are outside of the signed 64-bit range."""
    return [F.substring_index("_pair", " ", 1).substr(F.lit(2), F.length("_pair")).try_cast("bigint"),
            F.substring_index("_pair", " ", -1).try_cast("bigint")]


def _well_formed() -> F.Column:
    """Both integers present and within range."""
    return F.col("_pair").startswith("#") & _ids()[0].isNotNull() & _ids()[1].isNotNull()


def check_link_lines(lines: DataFrame) -> DataFrame:
    """Non-comment lines that are not two 64-bit integers: crawl_file, line_no, line."""
    return _parsed(lines).where(~_well_formed()).select(*LINE_KEYS, "line")


def parse_link_lines(lines: DataFrame) -> DataFrame:
    """Typed links with their origin: crawl_file, line_no, src, dst."""
    error = F.raise_error(F.concat(F.lit("malformed edge-list line in "), F.col("crawl_file"),
                                   F.lit(" line "), F.col("line_no").cast("string"),
                                   F.lit(": '"), F.col("line"), F.lit("'")))
    # A filter, unlike a column, is evaluated whatever the caller reads.
    src, dst = _ids()
    return _parsed(lines).where(F.when(_well_formed(), F.lit(True)).otherwise(error)).select(
        *LINE_KEYS, src.alias("src"), dst.alias("dst"))


def links(lines: DataFrame) -> DataFrame:
    """The bag of parsed links: src, dst."""
    return parse_link_lines(lines).select("src", "dst")


def deal_links(edges: DataFrame) -> DataFrame:
    """The same links, equal ones together, in parts of at most about ``LINKS_PER_PART``: src, dst.

    Most links occur once, so a task that counts them keeps nearly all of its links in memory.
    Parts of a fixed size bound that, however many links there are. The parsed links are written
    to the shared checkpoint folder first, as their number decides that of the parts.
    """
    spark, folder = edges.sparkSession, fresh_work_dir(edges.sparkSession, "links")
    edges.select("src", "dst").write.parquet(folder)
    stored = spark.read.schema("src long, dst long").parquet(folder)
    parts = max(spark.sparkContext.defaultParallelism, 1 + stored.count() // LINKS_PER_PART)
    return stored.repartition(parts, "dst", "src")


def link_counts(edges: DataFrame) -> DataFrame:
    """How often each page links to each other page: src, dst, n."""
    return deal_links(edges).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the endpoints of every link; duplicates and self-links stay."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def out_link_lists(edges: DataFrame) -> DataFrame:
    """All targets of each source page, repeats kept, ascending: src, dsts."""
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def in_link_lists(edges: DataFrame) -> DataFrame:
    """All sources linking to each page, repeats kept, ascending: page, srcs."""
    return (edges.groupBy(F.col("dst").alias("page"))
            .agg(F.sort_array(F.collect_list("src")).alias("srcs")))


def in_link_chunks(edges: DataFrame, size: int = 10_000) -> DataFrame:
    """The in-link lists cut into chunks of ``size`` sources: page, chunk (from 0), srcs.

    No task ever holds all links of a page. Links are counted per (page, source) and dealt
    to tasks by ranges of both; each range then numbers its own links, from where the ranges
    before it end. The ranges are written to the shared checkpoint folder, so that they stay
    the same if an executor is lost.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "in-links")
    (link_counts(edges).select(F.col("dst").alias("page"), "src", "n")
     .repartitionByRange("page", "src").withColumn("part", F.spark_partition_id()).write.parquet(folder))
    counted = spark.read.parquet(folder)
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    running = lambda *keys, by: F.coalesce(F.sum("n").over(before(*keys).orderBy(by)), F.lit(0))
    ranges = (counted.groupBy("page", "part").agg(F.sum("n").alias("n"))
              .select("page", "part", running("page", by="part").alias("offset")))
    first = F.col("offset") + F.col("within")
    last = first + F.col("n") - 1
    spread = (counted.withColumn("within", running("page", "part", by="src")).join(ranges, ["page", "part"])
              .select("page", "src", first.alias("first"), last.alias("last"),
                      F.explode(F.sequence(F.floor(first / size), F.floor(last / size))).alias("chunk")))
    copies = (F.least("last", (F.col("chunk") + 1) * size - 1) - F.greatest("first", F.col("chunk") * size) + 1)
    lists = spread.groupBy("page", "chunk").agg(
        F.sort_array(F.collect_list(F.struct("src", copies.cast("int").alias("copies")))).alias("pairs"))
    return lists.select("page", "chunk", F.flatten(
        F.transform("pairs", lambda p: F.array_repeat(p["src"], p["copies"]))).alias("srcs"))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """The PageRank of every page: page, rank. Ranks sum to 1.

    Links count as often as they occur; the rank of pages without links goes to all pages
    alike. All ranks are computed anew until at most one in a hundred still changes by more than
    ``tolerance`` of itself. What those pages gained or lost is then followed along their links
    alone, as small groups of pages that link to one another settle much later than the rest.

    Links stay where they are between turns, dealt out by their source; only ranks move. Each
    turn is written to the shared checkpoint folder, so a lost executor repeats one turn at most.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "page-rank")
    counted = link_counts(edges)
    totals = counted.groupBy("src").agg(F.sum("n").alias("out"))
    (counted.join(totals, "src").select("src", "dst", (damping * F.col("n") / F.col("out")).alias("share"))
     .write.parquet(f"{folder}/shares"))
    shares = spark.read.parquet(f"{folder}/shares")
    pages = (shares.select(F.col("src").alias("page"), F.lit(True).alias("linking"))
             .union(shares.select("dst", F.lit(False))).groupBy("page").agg(F.max("linking").alias("linking")))
    pages.write.parquet(f"{folder}/pages")
    pages = spark.read.parquet(f"{folder}/pages")
    m, idle = pages.agg(F.count(F.lit(1)), F.count_if(~F.col("linking"))).first()
    if not m:
        return pages.select("page", F.lit(0.0).alias("rank"))
    parts = 1 + shares.count() // LINKS_PER_PART
    placed = shares.repartition(parts, "src").sortWithinPartitions("src").persist()
    passed_on = lambda sent: (placed.join(sent.toDF("src", "sent"), "src").groupBy(F.col("dst").alias("page"))
                              .agg(F.sum(F.col("sent") * F.col("share")).alias("received")))
    try:
        ranks, turn, changing, idle = pages.withColumn("rank", F.lit(1.0 / m)), 0, m, idle / m
        change = F.col("rank") - F.col("old")
        moved = F.abs(change) > tolerance * F.col("rank")
        while changing > m // 100:
            rank = (1 - damping + damping * idle) / m + F.coalesce("received", F.lit(0.0))
            (ranks.select("page", "linking", F.col("rank").alias("old"))
             .join(passed_on(ranks.select("page", "rank").repartition(parts, "page")), "page", "left")
             .select("page", "linking", "old", rank.alias("rank")).write.parquet(f"{folder}/{turn}"))
            ranks, turn = spark.read.schema("page long, linking boolean, old double, rank double").parquet(f"{folder}/{turn}"), turn + 1
            changing, idle = ranks.agg(F.count_if(moved), F.coalesce(F.sum(F.when(~F.col("linking"), F.col("rank"))), F.lit(0.0))).first()
        news, later = ranks.where(moved).select("page", change.alias("received")), turn
        while not news.isEmpty():
            (passed_on(news).where(F.abs("received") > tolerance * (1 - damping) / m)
             .coalesce(1 + parts // 10).write.parquet(f"{folder}/{turn}"))
            news, turn = spark.read.schema("page long, received double").parquet(f"{folder}/{turn}"), turn + 1
    finally:
        placed.unpersist()
    ranks = ranks.select("page", "rank")
    if later < turn:
        late = (spark.read.schema("page long, received double").parquet(*(f"{folder}/{i}" for i in range(later, turn)))
                .groupBy("page").agg(F.sum("received").alias("late")))
        ranks = ranks.join(late, "page", "left").select("page", (F.col("rank") + F.coalesce("late", F.lit(0.0))).alias("rank"))
    # Pages without links passed nothing on of late, which would have raised or lowered all ranks alike.
    return ranks.select("page", (F.col("rank") / F.lit(ranks.agg(F.sum("rank")).first()[0])).alias("rank"))


def partial_out_link_lists(edges_with_origin: DataFrame) -> DataFrame:
    """Adjacency lists per source page within each crawl file: crawl_file, src, dsts.

    A page linked from several files has several partial lists, as a
    map-side combine produces them.
    """
    return (edges_with_origin.groupBy("crawl_file", "src")
            .agg(F.collect_list("dst").alias("dsts")))


def adjacency_to_edges(lists: DataFrame, node_col: str = "src", list_col: str = "dsts") -> DataFrame:
    """Flatten (possibly partial) adjacency lists into single links: src, dst."""
    return lists.select(F.col(node_col).alias("src"), F.explode(list_col).alias("dst"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Links into each page and distinct pages linking to it: page, in_links, distinct_sources.

    Links are first counted per (page, source), which hashes on both ids and
    spreads a hub's links over all tasks; the second stage then sums per page
    after a partial aggregate.
    """
    return link_counts(edges).groupBy(F.col("dst").alias("page")).agg(
        F.sum("n").alias("in_links"), F.count(F.lit(1)).alias("distinct_sources"))


def out_degree(edges: DataFrame) -> DataFrame:
    """Links out of each page and distinct pages it links to: page, out_links, distinct_targets.

    Counted per (page, target) first, then summed per page, as in ``in_degree``.
    """
    return link_counts(edges).groupBy(F.col("src").alias("page")).agg(
        F.sum("n").alias("out_links"), F.count(F.lit(1)).alias("distinct_targets"))


def in_link_counts(edges: DataFrame) -> DataFrame:
    """Links into each page: page, in_links."""
    return edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("in_links"))


def top_linked_pages(edges: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` pages with most in-links, ties by page id: rank, page, in_links.

    ``orderBy(...).limit(n)`` runs as a per-task top-n followed by one merge of
    at most n rows per task; only those rows are numbered.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    order = [F.col("in_links").desc(), F.col("page").asc()]
    top = in_link_counts(edges).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "page", "in_links")


def approx_page_count(edges: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated number of distinct page ids among sources and targets: pages_estimate.

    A HyperLogLog sketch (2**16 buckets, relative standard error about 0.4%, so
    an error above 2% is a five-sigma event) is built per task and the
    sketches are merged. The sketch is mergeable, so sketches of separate
    crawls can be combined later without rereading their links.
    """
    pages = edges.select(F.explode(F.array("src", "dst")).alias("page"))
    sketch = F.hll_sketch_agg("page", lg_config_k)
    return pages.agg(F.hll_sketch_estimate(sketch).cast("double").alias("pages_estimate"))
