"""Versions of reviews, and totals that follow them by what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.functions.columns import city_key, utc_to_local
from revstar.operators.analytics import PIVOT_NAMES, SUM_NAMES
from revstar.schemas import REVIEW_COLUMNS

HISTORY_COLUMNS = ["review_id", "version", "line_no", "business_id", "user_id", "stars", "stars_change",
                   "useful", "funny", "cool", "text", "date"]


def new_versions(lines: DataFrame, history: DataFrame | None) -> DataFrame:
    """The versions that a batch of raw review lines adds to a history of reviews.

    A line is a version if it differs from the line before it of its review in any column but
    ``line_no``; so a return to an older text is one, and an exact repeat isn't.  Batches come in line
    order: lines up to the last stored version of their review were sent before and add nothing.
    Versions keep a digest of the raw line (``content``), so the next batch is compared without old texts.
    """
    raw = [c for c in REVIEW_COLUMNS if c != "line_no"]
    content = F.sha2(F.to_json(F.struct(*raw), {"ignoreNullFields": "false"}), 256)
    rows = lines.select(*REVIEW_COLUMNS).withColumn("content", content).withColumn("stars", F.col("stars").cast("int"))
    if history is None:
        rows = rows.withColumn("last", F.lit(None).cast("struct<version int, line_no bigint, stars int, content string>"))
    else:
        last = (history.join(lines.select("review_id"), "review_id", "left_semi").groupBy("review_id")
                .agg(F.max(F.struct("version", "line_no", "stars", "content")).alias("last")))
        rows = rows.join(last, "review_id", "left").where("last IS NULL OR line_no > last.line_no")
    order = Window.partitionBy("review_id").orderBy("line_no")
    place = F.row_number().over(order)
    before = F.coalesce(F.lag("content").over(order), F.col("last.content"))
    changed = rows.withColumn("before", before).where(~F.col("content").eqNullSafe(F.col("before")))
    earlier = F.when(place == 1, F.col("last.stars")).otherwise(F.lag("stars").over(order))
    return (changed.withColumn("version", F.coalesce("last.version", F.lit(0)) + place)
            .withColumn("stars_change", F.col("stars") - earlier).withColumn("date", utc_to_local("date"))
            .select(*HISTORY_COLUMNS, "content"))


def review_moves(history: DataFrame, upto: int | None) -> DataFrame:
    """What versions after line ``upto`` change: (business_id, stars, date, n), where n is 1 for the latest
    version of each review they belong to and -1 for the one that counted before."""
    facts = F.struct("business_id", "stars", "date")
    if upto is None:
        return history.groupBy("review_id").agg(F.max_by(facts, "version").alias("at")).select("at.*", F.lit(1).alias("n"))
    touched = history.where(F.col("line_no") > upto).select("review_id").distinct()
    sides = history.join(touched, "review_id", "left_semi").groupBy("review_id").agg(
        F.max_by(facts, "version").alias("new"),
        F.max_by(facts, F.when(F.col("line_no") <= upto, F.col("version"))).alias("old"))
    counted = F.array(F.struct(F.col("new").alias("at"), F.lit(1).alias("n")), F.struct(F.col("old").alias("at"), F.lit(-1).alias("n")))
    return sides.select(F.explode(counted).alias("side")).where("side.at IS NOT NULL").select("side.at.*", "side.n")


def dashboard_totals(moves: DataFrame, business: DataFrame, bridge: DataFrame, dimension: DataFrame) -> dict[str, DataFrame]:
    """The dashboard's totals over signed reviews, by table name.

    Totals only add up, so those of some moves are what these change in the totals of all reviews.
    Moves are summed per business before they meet its city or categories.
    """
    per_business = moves.groupBy("business_id").agg(F.sum("n").alias("reviews"), *[
        F.sum(F.when(F.col("stars") == k, F.col("n")).otherwise(0)).alias(name) for k, name in enumerate(SUM_NAMES, 1)])
    cities = business.select("business_id", city_key("city").alias("city_key"))
    per_city = per_business.join(cities, "business_id").groupBy("city_key").agg(
        F.sum("reviews").alias("reviews"), *[F.sum(s).alias(p) for s, p in zip(SUM_NAMES, PIVOT_NAMES)])
    months = (moves.where("date IS NOT NULL").groupBy("business_id", F.month("date").alias("mnths")).agg(F.sum("n").alias("cnt"))
              .join(bridge.distinct().join(cities, "business_id"), "business_id")
              .groupBy("city_key", "category_id", "mnths").agg(F.sum("cnt").alias("cnt"))
              .join(dimension, "category_id").select("city_key", "category_name", "mnths", "cnt"))
    return {"business_star_counts": per_business, "all_city_star_pivot": per_city, "seasonality_by_city_category": months}


# Keys of each table, the total that says whether a row exists, and the totals that a reader sees.
DASHBOARD = {
    "business_star_counts": (["business_id"], "reviews", ["reviews", *SUM_NAMES]),
    "all_city_star_pivot": (["city_key"], "reviews", PIVOT_NAMES),
    "seasonality_by_city_category": (["city_key", "category_name", "mnths"], "cnt", ["cnt"]),
}


def touched_rows(stored: DataFrame, change: DataFrame, table: str) -> DataFrame:
    """New totals of the keys in ``change``, and whether a reader sees a difference (``changed``)."""
    keys, exists, seen = DASHBOARD[table]
    totals = [c for c in change.columns if c not in keys]
    both = change.join(stored.select(*keys, *[F.col(c).alias(f"old_{c}") for c in totals]), keys, "left")
    appears = F.col(f"old_{exists}").isNull() != (F.coalesce(f"old_{exists}", F.lit(0)) + F.col(exists) == 0)
    differs = appears
    for c in seen:
        differs = differs | (F.col(c) != 0)
    return both.select(*keys, *[(F.coalesce(f"old_{c}", F.lit(0)) + F.col(c)).alias(c) for c in totals], differs.alias("changed"))
