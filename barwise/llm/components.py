"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.session import run_dir
from barwise.sources import sinks


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b), named for its smallest node.

    Every round ties larger neighbours, then smaller ones, of each node to the smallest node it
    sees, until each component is a star. Sums per node combine before the shuffle, so a node may
    have any number of links. Links to oneself and repeated links are ignored.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = sinks.write_and_read(edges, folder)
    before = None
    while before != (before := _state(edges)):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = sinks.write_and_read(smaller.union(least).distinct(), folder)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
