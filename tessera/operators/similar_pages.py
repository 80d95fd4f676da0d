"""Pairs of pages that are linked from much the same pages, found by MinHash and then counted exactly.

The least hash among a page's in-link sources is the same for two pages with a chance of their
similarity. Pages that agree on all ``HASHES_PER_BAND`` least hashes of any band become
candidates. Bands whose least hashes all come from one source are left out if pages must share
several: otherwise all pages that one busy page links to would be compared with each other. A
pair of similarity 0.5 is missed with a chance of 4% at most, and more similar ones far less
often. Candidates' shared sources are then counted from the links.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import link_counts
from tessera.session import fresh_work_dir

BANDS = 32
HASHES_PER_BAND = 3
# The bits of each hash that tell its source.
SOURCE_BITS = (1 << 24) - 1
# Pages linked from more pages than this are hashed by many tasks each.
HUB = 1_000_000


def candidates(into: DataFrame, least_similarity: float = 0.5, least_shared: int = 2, hub: int = HUB) -> DataFrame:
    """Pairs of pages that may be similar, from distinct links (page, src): page_a, size_a, page_b, size_b.

    Links are brought together by page before they are hashed, since a page's hashes take far
    more room than its links. Only hubs, those linked from more than ``hub`` pages, are hashed
    where their links are and then merged.
    """
    sizes = into.groupBy("page").agg(F.count(F.lit(1)).alias("size"))
    hubs = F.broadcast(sizes.where(F.col("size") > hub).select("page"))
    source = F.xxhash64("src").bitwiseAND(F.lit(SOURCE_BITS))
    hashes = [F.min(F.xxhash64("src", F.lit(i)).bitwiseAND(F.lit(~SOURCE_BITS)).bitwiseOR(source)).alias(f"_{i}") for i in range(BANDS * HASHES_PER_BAND)]
    hashed = lambda links: links.groupBy("page").agg(F.count(F.lit(1)).alias("size"), *hashes)
    sets = (hashed(into.join(hubs, "page", "left_anti").repartition("page"))
            .union(hashed(into.join(hubs, "page", "left_semi"))).where(F.col("size") >= least_shared))
    bands = []
    for band in range(BANDS):
        least = [F.col(f"_{band * HASHES_PER_BAND + i}") for i in range(HASHES_PER_BAND)]
        sources = [value.bitwiseAND(F.lit(SOURCE_BITS)) for value in least]
        several = reduce(Column.__or__, [sources[0] != other for other in sources[1:]])
        bands.append(F.when(several | F.lit(least_shared < 2), F.xxhash64(F.lit(band), *least)))
    members = sets.select("page", "size", F.explode(F.array_compact(F.array(*bands))).alias("band"))
    one, other = members.toDF("page_a", "size_a", "band"), members.toDF("page_b", "size_b", "band")
    # Sets of very different sizes can't be similar, whatever they share.
    near = F.least("size_a", "size_b") >= least_similarity * F.greatest("size_a", "size_b")
    return one.join(other, "band").where((F.col("page_a") < F.col("page_b")) & near).drop("band").distinct()


def similar_pages(edges: DataFrame, least_similarity: float = 0.5, least_shared: int = 2) -> DataFrame:
    """page_a, page_b (the smaller id first), shared and similarity of the pairs found.

    A page's set holds the distinct pages linking to it. Shared is the number of pages in both
    sets, similarity its share of the pages in either. The distinct links are written to the
    shared checkpoint folder.
    """
    spark = edges.sparkSession
    folder = fresh_work_dir(spark, "similar-pages")
    link_counts(edges).select(F.col("dst").alias("page"), "src").write.parquet(folder)
    into = spark.read.schema("page long, src long").parquet(folder)
    pairs = candidates(into, least_similarity, least_shared)
    smaller = F.col("size_a") <= F.col("size_b")
    sides = pairs.select("*", F.when(smaller, F.col("page_a")).otherwise(F.col("page_b")).alias("page"),
                         F.when(smaller, F.col("page_b")).otherwise(F.col("page_a")).alias("partner"))
    shared = (sides.join(into, "page").join(into.toDF("partner", "src"), ["partner", "src"], "left_semi")
              .groupBy("page_a", "page_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (shared.select("page_a", "page_b", "shared", similarity.alias("similarity"))
            .where((F.col("similarity") >= least_similarity) & (F.col("shared") >= least_shared)))
