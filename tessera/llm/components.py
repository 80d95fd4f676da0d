"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its least node.

    Large and small stars (Kiveris et al., 2014) take turns until every link leads straight
    to a component's least node. Each turn is written to the shared checkpoint folder, so a
    lost executor repeats one turn at most, and no node's neighbours are ever gathered.
    """
    spark = links.sparkSession
    folder = fresh_work_dir(spark, "components")
    turn, before = 0, None

    def store(table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{turn}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")

    stars = store(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        before, turn = state, turn + 1
        # Large star: a node's greater neighbours move to the least of its neighbours and itself.
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its lesser neighbours move to the least of these.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        stars = store(large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(least.select("a", F.col("m").alias("b"))).distinct())
