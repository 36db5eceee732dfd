"""Ratings of businesses over time, and freed from how strict their reviewers are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.sources.storage import materialize

PENALTY = 5.0


def monthly_ratings(reviews: DataFrame) -> DataFrame:
    """Per business and calendar month with reviews: their number and mean stars, and the same over all
    reviews up to the end of that month.

    Reviews without a date, or with stars outside 1 to 5, are left out.  They are summed per month before
    any window runs, so a window holds a business's months, not its reviews.
    """
    rated = reviews.where("date IS NOT NULL AND stars BETWEEN 1 AND 5")
    months = rated.groupBy("business_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("stars"))
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = months.withColumn("reviews_to_date", F.sum("reviews").over(so_far)).withColumn("stars_to_date", F.sum("stars").over(so_far))
    return running.select("business_id", "month", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_stars"),
                          "reviews_to_date", (F.col("stars_to_date") / F.col("reviews_to_date")).alias("mean_to_date"))


def fair_ratings(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5, most_rounds: int = 500) -> DataFrame:
    """``business_id``, ``reviews``, ``mean_stars`` and ``fair_stars`` of every business with stars from 1 to 5.

    Stars are read as the overall mean, plus an offset of the business, plus one of the user.  The offsets
    minimise the squared errors plus ``penalty`` times their own squares; ``fair_stars`` is the mean plus the
    business's offset.

    A user's offset follows from those of the businesses they reviewed, which leaves one linear equation for
    each business.  Conjugate gradients solve them: a round joins the offsets to the pairs of business and user,
    and sums them per user and back.  Both sums are combined before they are shuffled, so neither a
    much-reviewed business nor a busy user piles up.  In each equation the own coefficient exceeds all others
    together by ``slack``, so no offset is further off than the largest remaining error divided by it; rounds
    end when that is at most ``tolerance`` stars.
    """
    pairs = materialize(reviews.where("stars BETWEEN 1 AND 5").groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    count, total = pairs.agg(F.sum("n"), F.sum("stars")).first()
    mean = total / count if count else 0.0
    users = pairs.groupBy("user_id").agg(F.sum("n").alias("user_n"), F.sum(F.col("stars") - mean * F.col("n")).alias("user_sum"))
    weight = F.col("n") / (F.col("user_n") + penalty)
    pairs = materialize(pairs.join(users, "user_id").withColumn("weight", weight))
    now = materialize(pairs.groupBy("business_id").agg(
        F.sum("n").alias("reviews"), F.sum("stars").alias("stars"),
        (penalty + F.sum(penalty * F.col("weight"))).alias("slack"),
        F.sum(F.col("stars") - mean * F.col("n") - F.col("weight") * F.col("user_sum")).alias("error"),
    ).withColumn("offset", F.lit(0.0)).withColumn("step", F.col("error") / (F.col("reviews") + penalty)))
    scaled = F.sum(F.col("error") * F.col("error") / (F.col("reviews") + penalty))
    worst = F.max(F.abs("error") / F.col("slack"))
    size, off = now.agg(scaled, worst).first()
    for _ in range(most_rounds):
        if not count or off <= tolerance:
            return now.select("business_id", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_stars"),
                              (mean + F.col("offset")).alias("fair_stars"))
        moved = pairs.join(now.select("business_id", "step"), "business_id").groupBy("user_id").agg(
            F.sum(F.col("weight") * F.col("step")).alias("moved"))
        back = pairs.join(moved, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("moved")).alias("back"))
        tried = materialize(now.join(back, "business_id").withColumn(
            "effect", (F.col("reviews") + penalty) * F.col("step") - F.col("back")).drop("back"))
        length = size / tried.agg(F.sum(F.col("step") * F.col("effect"))).first()[0]
        tried = tried.withColumn("offset", F.col("offset") + length * F.col("step")).withColumn(
            "error", F.col("error") - length * F.col("effect")).drop("effect")
        before, (size, off) = size, tried.agg(scaled, worst).first()
        now = tried.withColumn("step", F.col("error") / (F.col("reviews") + penalty) + size / before * F.col("step"))
    raise RuntimeError(f"fair ratings may still be {off} stars off after {most_rounds} rounds")
