"""Intermediate tables in the shared folder, and connected components over links of any number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.session import new_run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it again: later steps start from there, also after lost executors."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (columns a and b, longs): the smallest node that links lead to.

    Stars are joined in turns, large then small, until no link changes; each turn about halves the distances. Minima are
    aggregated before they are joined back, so a node with very many links is no single task's work.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").union(least)
        links = saved(small.distinct().toDF("a", "b"), "links")
