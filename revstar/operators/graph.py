"""Influence in the friend graph: a fixed point found by rounds over all links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.operators.ids import dense_index
from revstar.sources.storage import materialize

DAMPING = 0.85


def user_influence(edges: DataFrame, tolerance: float = 1e-5, most_rounds: int = 200) -> DataFrame:
    """``user_id`` and ``influence`` of every id at either end of ``edges`` (``user1_id`` lists ``user2_id``).

    Influence is PageRank: each user passes 85 % of its own on to those it lists, in equal parts; a user that
    lists nobody passes it to everyone; the rest is dealt evenly.  Values add up to 1.  Repeated edges
    count once and those of an id with itself not at all.

    Rounds go on until none changes a value by more than ``tolerance`` of it, which leaves all far closer than
    0.1 % to the solution.  Each round moves one partial sum for each map task and user listed, so users in
    very many lists don't pile up.  Rounds know users by number, as their ids would make most of what moves.
    Each result is checkpointed: plans don't grow, and a lost executor costs one round at most.
    """
    ids = edges.select(F.explode(F.array("user1_id", "user2_id")).alias("user_id")).where("user_id IS NOT NULL").distinct()
    numbered = dense_index(ids, ["user_id"], "user")
    links = materialize(edges.where("user1_id <> user2_id").select("user1_id", "user2_id").distinct()
                        .join(numbered.select(F.col("user_id").alias("user1_id"), F.col("user").alias("lister")), "user1_id")
                        .join(numbered.select(F.col("user_id").alias("user2_id"), F.col("user").alias("listed")), "user2_id")
                        .select("lister", "listed"))
    lists = links.groupBy(F.col("lister").alias("user")).agg(F.count(F.lit(1)).alias("links"))
    users = materialize(numbered.select("user").join(lists, "user", "left").select("user", F.coalesce("links", F.lit(0)).alias("links")))
    count, silent = users.agg(F.count(F.lit(1)), F.count_if(F.col("links") == 0)).first()
    if not count:
        return numbered.select("user_id", F.lit(0.0).alias("influence"))
    now, idle = users.withColumn("influence", F.lit(1 / count)), silent / count
    for _ in range(most_rounds):
        shares = now.where("links > 0").select(F.col("user").alias("lister"), (F.col("influence") / F.col("links")).alias("share"))
        passed = links.join(shares, "lister").groupBy(F.col("listed").alias("user")).agg(F.sum("share").alias("passed"))
        base = (1 - DAMPING + DAMPING * idle) / count
        now = materialize(now.withColumnRenamed("influence", "before").join(passed, "user", "left").select(
            "user", "links", "before", (F.lit(base) + DAMPING * F.coalesce("passed", F.lit(0.0))).alias("influence")))
        change, idle = now.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence")),
                               F.coalesce(F.sum(F.when(F.col("links") == 0, F.col("influence"))), F.lit(0.0))).first()
        now = now.drop("before")
        if change <= tolerance:
            return numbered.join(now, "user").select("user_id", "influence")
    raise RuntimeError(f"influence still changes by {change} after {most_rounds} rounds")
