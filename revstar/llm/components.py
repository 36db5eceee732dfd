"""Connected components of a large graph of links, by repeated contraction."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.sources.storage import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Cut lineage: write a table into the session's shared folder and read it back."""
    path = f"{job_dir(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def freed_shuffles(spark: SparkSession):
    """Queries that run inside free their shuffle files when they end, not when the driver collects its garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has a link.

    ``links`` has two columns of long or unsigned-ordered values, ``a`` and ``b``; direction,
    repeats and links of a node to itself don't matter.  Returns ``node`` and ``component``.

    In each round every node joins its smallest neighbour, and links are redrawn between the
    nodes joined to, until none is left.  A round needs one aggregate, which combines before
    it shuffles, and two joins; the number of rounds grows with the logarithm of the longest
    chain.  Nothing is gathered per node, so one component may hold most of the nodes.
    """
    edges = links.where("a <> b").select("a", "b")
    steps = []
    while True:
        both = edges.union(edges.select("b", "a"))
        joins = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                       .select(F.col("a").alias("node"), F.least("a", "b").alias("next")), "joins")
        if joins.isEmpty():
            break
        steps.append(joins)
        left, right = joins.toDF("a", "x"), joins.toDF("b", "y")
        edges = stored(edges.join(left, "a").join(right, "b").where("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
    if not steps:
        return joins.toDF("node", "component")
    found = steps.pop()
    while steps:
        later = found.toDF("next", "final")
        found = (steps.pop().join(later, "next", "left")
                 .select("node", F.coalesce("final", "next").alias("next")))
    return found.toDF("node", "component")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node's link to the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            break
        label = new
    more = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[label[more]], nodes[more]
