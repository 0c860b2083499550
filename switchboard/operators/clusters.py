"""Connected components over DataFrames, by the alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.session import ensure_checkpoint_dir


def component_roots(edges: DataFrame) -> DataFrame:
    """For undirected edges (src, dst), the smallest vertex that each other vertex can reach.

    Returns (v, root) for every vertex that is not itself the smallest of its component. Each step links
    vertices to the smallest neighbour of a neighbour, so even long chains settle in few rounds; rounds go
    on until every component is a star. Each round is written as a reliable checkpoint, so the plan never
    grows and a lost executor costs the current round only. Null ends and loops are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("root")).distinct().checkpoint())
    while not _settled(stars):
        both = stars.union(stars.select("root", "v"))
        nearest = both.groupBy("v").agg(F.min("root").alias("_m")).withColumn("_m", F.least("v", "_m"))
        large = (both.join(nearest, "v").where(F.col("root") > F.col("v"))
                 .select(F.col("root").alias("v"), F.col("_m").alias("root")).distinct())
        nearest = large.groupBy("v").agg(F.min("root").alias("_m"))
        small = large.join(nearest, "v").select(
            F.when(F.col("root") == F.col("_m"), F.col("v")).otherwise(F.col("root")).alias("v"), F.col("_m").alias("root"))
        stars = small.union(nearest).distinct().checkpoint()
    return stars


def _settled(stars: DataFrame) -> bool:
    """Whether each vertex has one root and no root has a root itself."""
    seen = (stars.select("v", F.lit(1).alias("_up"), F.lit(0).alias("_root"))
            .union(stars.select("root", F.lit(0), F.lit(1)))
            .groupBy("v").agg(F.sum("_up").alias("_up"), F.max("_root").alias("_root")))
    return seen.where((F.col("_up") > 1) | ((F.col("_up") > 0) & (F.col("_root") > 0))).isEmpty()


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Give every vertex the smallest non-null ``label`` found in its component.

    ``vertices`` has (v, label) where label may be null; ``edges`` has (src, dst), taken as undirected.
    """
    roots = component_roots(edges)
    members = vertices.join(roots, "v", "left").select("v", "label", F.coalesce("root", "v").alias("root"))
    labels = members.groupBy("root").agg(F.min("label").alias("label"))
    return members.groupBy("v", "root").agg(F.lit(1).alias("_n")).join(labels, "root").select("v", "label")
