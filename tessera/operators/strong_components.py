"""Strongly connected components of a link graph, in joins.

Most links of a web graph lie within one large component. So the pages around a well linked page
that it reaches and that reach it are first taken together as one page (see ``gather_core``), which
moves every link a few times only. The steps after it deal with the links that are left.

The plain way, spreading labels along links until nothing changes, takes a turn per link of
the longest path. So what is left is made smaller by ``_Chains``: a page with a single
in-link lies on a round trip only if the page before it does. Runs of such pages are followed
by doubling, 10,000 pages in 14 turns, and replaced by links from the page where they start;
then the same is done with single out-links. Labels spread only in what is left, a core in
which most pages have several links each way and paths are short. A long path whose pages all
have several links both ways still takes as many turns as it has links.

Every step is written to the shared checkpoint folder, so that a lost executor repeats one
step at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import LINKS_PER_PART
from tessera.session import fresh_work_dir

# Chains are replaced as long as this share of pages goes.
WORTHWHILE = 0.05


class Steps:
    """Writes each step's table to a folder of its own and reads it back."""

    def __init__(self, spark, name: str):
        self.spark, self.folder, self.numbers = spark, fresh_work_dir(spark, name), count()

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{next(self.numbers)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


class _Chains:
    """Runs of pages with a single in-link each: which page each run hangs from, and the smaller graph.

    Pages without in-links are in no round trip, nor are the runs that hang from them, so both
    disappear. A run that closes on itself is a component of its own.
    """

    def __init__(self, edges: DataFrame, save: Steps):
        self.edges, self.save = edges, save
        degrees = save(edges.groupBy(F.col("dst").alias("page")).agg(
            F.count(F.lit(1)).alias("n"), F.min("src").alias("before")))
        self.joints = degrees.where("n > 1").select("page")
        # Each jump table leads twice as far back as the one before, least is the smallest page passed.
        self.jumps = [save(degrees.where("n = 1").select("page", F.col("before").alias("to"), F.col("page").alias("least")))]
        self.closed, through = None, False
        while open_ := self._open(self.jumps[-1]).count():
            if through:
                # Whoever is still open leads into a closed run, and all its pages are led to.
                rounds = self._open(self.jumps[-1]).select(F.col("to").alias("page")).distinct()
                self.closed = save(self.jumps[-1].join(rounds, "page").select("page", F.col("least").alias("component")))
                break
            # Pages with an end farther off than this jump are all open, so one more jump passes them all.
            through = 2 ** (len(self.jumps) - 1) >= open_
            last = self.jumps[-1]
            after = last.select(F.col("page").alias("to"), F.col("to").alias("next"), F.col("least").alias("lower"))
            self.jumps.append(save(last.join(after, "to", "left").select(
                "page", F.coalesce("next", "to").alias("to"), F.least("least", "lower").alias("least"))))
        self.hanging = save(self.jumps[-1].join(self.joints.withColumnRenamed("page", "to"), "to", "left_semi").select("page", "to"))

    def _open(self, jumps: DataFrame) -> DataFrame:
        """Jumps that end on a page with a single in-link."""
        return jumps.join(self.jumps[0].select(F.col("page").alias("to")), "to", "left_semi")

    def smaller(self) -> DataFrame:
        """Links between the pages with several in-links, those of a run given to the page it hangs from."""
        into = self.edges.join(self.joints.withColumnRenamed("page", "dst"), "dst", "left_semi")
        held = self.hanging.union(self.joints.select("page", F.col("page").alias("to"))).withColumnRenamed("page", "src")
        return self.save(into.join(held, "src").where("to <> dst").select(F.col("to").alias("src"), "dst").distinct())

    def restore(self, solved: DataFrame) -> DataFrame:
        """Components of this graph from those of the smaller one (page, component; pages alone are left out).

        A page of a run belongs to the component of the page that it hangs from if it or a
        later page of the run links back into that component.
        """
        component = lambda page, name: F.coalesce(name, page).alias(name)
        roots = solved.select(F.col("page").alias("to"), F.col("component").alias("own"))
        hanging = self.save(self.hanging.join(roots, "to", "left").select("page", component("to", "own")))
        ends = self.joints.join(solved, "page", "left").select(F.col("page").alias("dst"), component("page", "component"))
        back = (self.edges.join(hanging.withColumnRenamed("page", "src"), "src").join(ends, "dst")
                .where("own = component").select(F.col("src").alias("page")).distinct())
        for jump in self.jumps:
            back = self.save(back.union(back.join(jump, "page").select("to")).distinct())
        found = hanging.join(back, "page").select("page", F.col("own").alias("component"))
        # The page that a run hangs from may have been alone in the smaller graph.
        alone = found.select(F.col("component").alias("page"), "component").distinct().join(solved, "page", "left_anti")
        found = solved.union(found).union(alone)
        return self.save(found if self.closed is None else found.union(self.closed))


def _spread(edges: DataFrame, save: Steps) -> tuple[DataFrame, DataFrame]:
    """Components found by spreading labels along all links once, and the links that are left.

    Every page takes the greatest label among the pages that lead to it. Of the pages with one
    label, those that lead back to the label's own page are its component. Pages with many
    links have the greatest labels, so the largest component is usually found at once.
    """
    ends = edges.select(F.col("src").alias("page"), F.lit(1).alias("out")).union(edges.select("dst", F.lit(0)))
    weight = F.least(F.sum("out"), F.sum(1 - F.col("out")))
    labels = save(ends.groupBy("page").agg(F.struct(weight.alias("weight"), F.col("page").alias("id")).alias("label"))
                  .select("page", "label", F.lit(True).alias("new")))
    while not labels.where("new").isEmpty():
        # Only labels that changed can change others.
        sent = (edges.join(labels.where("new").select(F.col("page").alias("src"), "label"), "src")
                .groupBy(F.col("dst").alias("page")).agg(F.max("label").alias("sent")))
        labels = save(labels.join(sent, "page", "left").select(
            "page", F.greatest("label", "sent").alias("label"), F.coalesce(F.col("sent") > F.col("label"), F.lit(False)).alias("new")))
    colours = labels.select("page", F.col("label.id").alias("colour"))
    inner = save(edges.join(colours.toDF("src", "colour"), "src").join(colours.toDF("dst", "other"), "dst")
                 .where("colour = other").select("src", "dst", "colour"))
    reached = newest = save(colours.where("page = colour"))
    while not newest.isEmpty():
        before = inner.join(newest.select(F.col("page").alias("dst")), "dst").select(F.col("src").alias("page"), "colour").distinct()
        newest = save(before.join(reached, "page", "left_anti"))
        reached = reached.union(newest)
    reached = save(reached)
    found = reached.select(F.col("page").alias("src")), reached.select(F.col("page").alias("dst"))
    rest = save(inner.join(found[0], "src", "left_anti").join(found[1], "dst", "left_anti").select("src", "dst"))
    return reached.withColumnRenamed("colour", "component"), rest


def _solve(edges: DataFrame, save: Steps) -> DataFrame:
    """page and component, any one of its pages, for the pages of all components but those of one page."""
    flip = lambda links: links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    n = edges.select("src").union(edges.select("dst")).distinct().count()
    if not n:
        return edges.toDF("page", "component")
    for turned in (False, True):
        chains = _Chains(flip(edges) if turned else edges, save)
        smaller = chains.smaller()
        if n - smaller.select("src").union(smaller.select("dst")).distinct().count() >= max(WORTHWHILE * n, 1):
            return chains.restore(_solve(flip(smaller) if turned else smaller, save))
    found, rest = _spread(edges, save)
    return save(found.union(_solve(rest, save)))


def gather_core(edges: DataFrame, save: Steps) -> tuple[int | None, DataFrame, DataFrame]:
    """A well linked page, pages of its component (page), and the distinct links with these pages as that one.

    The search follows links from the page and then, among what it reached, back to it. It ends
    when a turn adds less than a tenth to the pages found, so long paths do not draw it out: pages
    beyond are left in the graph. Links are dealt out once by each end and stay there; only pages move.
    """
    parts = 1 + edges.count() // LINKS_PER_PART
    # The larger the graph, the smaller the share of pages that the best linked one is chosen from.
    ends = edges.select(F.col("src").alias("page"), F.lit(1).alias("out")).union(edges.select("dst", F.lit(0)))
    weight = F.least(F.sum("out"), F.sum(1 - F.col("out")))
    best = (ends.where(F.pmod(F.xxhash64("page"), F.lit(parts)) == 0).groupBy("page").agg(weight.alias("weight"))
            .orderBy(F.desc("weight"), "page").first())
    if not best or not best["weight"]:
        return None, edges.select(F.col("src").alias("page")).limit(0), edges
    hub = best["page"]
    placed = {end: edges.repartition(parts, end).persist() for end in ("src", "dst")}

    def search(near: str, far: str, within: DataFrame | None = None) -> DataFrame:
        reached = newest = save(edges.sparkSession.range(1).select(F.lit(hub).cast("long").alias("page")))
        total = added = 1
        while 10 * added >= total:
            found = (placed[near].join(newest.select(F.col("page").alias(near)).repartition(parts, near), near, "left_semi")
                     .select(F.col(far).alias("page")).distinct().join(reached, "page", "left_anti"))
            newest = save(found if within is None else found.join(within, "page", "left_semi"))
            added = newest.count()
            total += added
            reached = reached.union(newest)
        return save(reached)

    try:
        core = search("dst", "src", within=search("src", "dst"))
        outside = [placed[end].join(core.select(F.col("page").alias(end)).repartition(parts, end), end, "left_anti").select("src", "dst")
                   for end in placed]
        rest = save(outside[0].union(outside[1]).distinct())
    finally:
        for links in placed.values():
            links.unpersist()
    for end in placed:
        inside = core.select(F.col("page").alias(end), F.lit(hub).cast("long").alias("hub"))
        rest = rest.join(inside, end, "left").withColumn(end, F.coalesce("hub", end)).select("src", "dst")
    return hub, core, save(rest.distinct())


def strong_components(edges: DataFrame) -> DataFrame:
    """Every page with the smallest page of its strongly connected component: page, component.

    Two pages are in one component if links lead from each to the other. Repeated links and
    links of a page to itself make no difference.
    """
    save = Steps(edges.sparkSession, "strong-components")
    edges = save(edges.distinct())
    hub, core, rest = gather_core(edges.where("src <> dst"), save)
    solved = _solve(rest, save)
    if hub is not None:
        own = solved.where(F.col("page") == hub).first()
        component = F.lit(own["component"] if own else hub).cast("long")
        solved = solved.where(F.col("page") != hub).union(core.select("page", component.alias("component")))
    least = solved.groupBy("component").agg(F.min("page").alias("least"))
    named = solved.join(least, "component").select("page", "least")
    pages = edges.select(F.col("src").alias("page")).union(edges.select("dst")).distinct()
    return pages.join(named, "page", "left").select("page", F.coalesce("least", "page").alias("component"))
