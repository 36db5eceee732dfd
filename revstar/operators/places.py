"""Businesses near one another, found by cells of space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# Businesses of one category in a cell that a task compares with their neighbours at a time.
CELL_BLOCK = 1_000


def nearby_competitors(business: DataFrame, bridge: DataFrame, km: float = 2.0, cell_block: int = CELL_BLOCK) -> DataFrame:
    """For each open business: how many others that share a category lie within ``km``, and their mean stars.

    Businesses at latitude 0 and longitude 0 (a failed geocode) are left out.  Returns business_id, stars,
    competitors and competitor_stars (null without competitors).

    Coordinates become points in space, cut into cubes with edges of ``km``, so near businesses are in
    the same or adjoining cubes, at the poles and the date line too.  Each business meets those
    of its categories in its own and the adjoining cubes by an equality join.  A pair that shares several
    categories counts in the smallest only, so no pair has to be made distinct.  Crowded cubes are cut into
    blocks that are compared in different tasks.
    """
    taken = business.where((F.col("is_open") == 1) & ~(F.col("latitude").eqNullSafe(0.0) & F.col("longitude").eqNullSafe(0.0)))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = taken.select("business_id", "stars", *[(EARTH_KM * at).alias(axis) for axis, at in (
        ("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))])
    categories = bridge.groupBy("business_id").agg(F.sort_array(F.collect_set("category_id")).alias("categories"))
    # A straight line through the earth is a little shorter than the way over its surface.
    edge = km * 1.000001
    cube = [F.floor(F.col(axis) / edge).alias(f"{axis}_cell") for axis in "xyz"]
    key = ["x_cell", "y_cell", "z_cell", "category_id"]
    placed = (points.join(categories, "business_id").select("*", *cube)
              .withColumn("category_id", F.explode("categories")))
    crowded = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cell_block).select(
        *key, F.ceil(F.col("n") / cell_block).cast("int").alias("blocks"))
    there = (placed.join(crowded, key, "left").withColumn("block", F.pmod(F.xxhash64("business_id"), F.coalesce("blocks", F.lit(1))))
             .select(*key, "block", *[F.col(c).alias(f"other_{c}") for c in ("business_id", "stars", "x", "y", "z", "categories")]))
    around = placed
    for axis in "xyz":
        around = around.withColumn(f"{axis}_cell", F.explode(F.sequence(F.col(f"{axis}_cell") - 1, F.col(f"{axis}_cell") + 1)))
    around = around.join(crowded, key, "left").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))).drop("blocks")
    straight = sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in "xyz")
    near = around.join(there, [*key, "block"]).where(
        (F.col("business_id") != F.col("other_business_id"))
        & (F.asin(F.sqrt(straight) / (2 * EARTH_KM)) * 2 * EARTH_KM <= km)
        & (F.array_min(F.array_intersect("categories", "other_categories")) == F.col("category_id")))
    rivals = near.groupBy("business_id").agg(F.count(F.lit(1)).alias("competitors"), F.avg("other_stars").alias("competitor_stars"))
    return taken.select("business_id", "stars").join(rivals, "business_id", "left").select(
        "business_id", "stars", F.coalesce("competitors", F.lit(0)).cast("long").alias("competitors"), "competitor_stars")
