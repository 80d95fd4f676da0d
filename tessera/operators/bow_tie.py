"""How a link graph hangs together: its core, what leads into it and what it leads to.

Regions follow from what can be reached from where, which is searched among strongly
connected components, so no links go round in circles. A page with a single in-link is
reached if and only if the page before it is. Runs of such pages are followed by doubling and
left out, so a search takes few turns on long chains. On a long path whose pages all have
several in-links, each from further back on the path, it takes a turn for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import reverse_edges
from tessera.operators.strong_components import Steps, strong_components


def reached(edges: DataFrame, seeds: DataFrame, save: Steps) -> DataFrame:
    """The seeds and every page that links lead to from them: page.

    ``edges`` (src, dst) are distinct and without round trips.
    """
    runs, more = [], True
    while more:
        edges = save(edges.join(seeds.toDF("dst"), "dst", "left_anti").select("src", "dst"))
        if edges.isEmpty():
            break
        pages = save(edges.groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("n"), F.min("src").alias("before")))
        joints = pages.where("n > 1").select("page")
        run = save(pages.where("n = 1").select("page", F.col("before").alias("to")))
        while not run.join(run.select(F.col("page").alias("to")), "to", "left_semi").isEmpty():
            run = save(run.join(run.toDF("to", "next"), "to", "left").select("page", F.coalesce("next", "to").alias("to")))
        runs.append(run)
        # A link from within a run counts as one from the page where the run starts.
        edges = save(edges.join(joints.toDF("dst"), "dst", "left_semi").join(run.toDF("src", "start"), "src", "left")
                     .select(F.coalesce("start", "src").alias("src"), "dst").distinct())
        new = save(edges.join(seeds.toDF("src"), "src", "left_semi").select(F.col("dst").alias("page")).distinct())
        more = not new.isEmpty()
        seeds = save(seeds.union(new))
        edges = edges.join(joints.toDF("src"), "src", "left_semi")
    for run in reversed(runs):
        seeds = save(seeds.union(run.join(seeds.toDF("to"), "to", "left_semi").select("page")))
    return seeds


def bow_tie(edges: DataFrame) -> DataFrame:
    """The region of every page: page, region.

    The ``core`` is the largest strongly connected component, the one with the smallest page
    among equals. ``in`` pages reach it, ``out`` pages are reached from it. Of the others, a
    ``tube`` is reached from an in page and reaches an out page, a ``tendril`` does one of the
    two, and the rest is ``other``. Repeated links and links of a page to itself make no
    difference; without links there are no rows.
    """
    save = Steps(edges.sparkSession, "bow-tie")
    edges = save(edges.distinct())
    members = save(strong_components(edges))
    core = save(members.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1).select("component"))
    links = save(edges.join(members.toDF("src", "from"), "src").join(members.toDF("dst", "to"), "dst")
                 .where("from <> to").select(F.col("from").alias("src"), F.col("to").alias("dst")).distinct())
    back = reverse_edges(links)
    after, before = reached(links, core, save), reached(back, core, save)
    middle = save(after.union(before).distinct())
    outside = lambda side: side.join(middle.toDF("dst"), "dst", "left_anti").select("src", "dst")
    from_in, to_out = reached(outside(links), before, save), reached(outside(back), after, save)

    regions = members.select("component").distinct()
    for name, pages in {"core": core, "in": before, "out": after, "from_in": from_in, "to_out": to_out}.items():
        regions = regions.join(pages.toDF("component").withColumn(f"_{name}", F.lit(True)), "component", "left")
    region = (F.when(F.col("_core"), "core").when(F.col("_in"), "in").when(F.col("_out"), "out")
              .when(F.col("_from_in") & F.col("_to_out"), "tube")
              .when(F.col("_from_in") | F.col("_to_out"), "tendril").otherwise("other"))
    return members.join(save(regions.select("component", region.alias("region"))), "component").select("page", "region")
