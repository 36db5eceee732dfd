"""Which businesses have probably closed, learned from what is known of the others."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import strip_space
from revstar.operators.sentiment import with_split

NUMBERS = ["rating", "fame", "liking", "latest"]


def business_traits(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """``business_id``, ``held_out``, ``closed``, the ``traits`` of each business as texts, and a few numbers.

    Traits are attributes with their values, categories, city and state.  What is missing gives no trait,
    and a number of zero.
    """
    reviewed = reviews.groupBy("business_id").agg(
        F.avg("stars").alias("liking"), F.count(F.lit(1)).alias("reviews"), F.max("date").alias("latest"))
    attributes = F.transform(F.map_entries("attributes"), lambda e: F.concat_ws("=", F.lit("attribute"), e["key"], e["value"]))
    categories = F.transform(F.split("categories", ","), lambda c: F.concat_ws("=", F.lit("category"), strip_space(c)))
    places = F.array(F.concat_ws("=", F.lit("state"), "state"), F.concat_ws("=", F.lit("city"), "state", F.lower("city")))
    none = F.array().cast("array<string>")
    since_2000 = (F.year("latest") - 2000 + F.month("latest") / 12) / 25
    joined = with_split(businesses, "business_id").withColumnRenamed("stars", "site_stars").join(reviewed, "business_id", "left")
    return joined.select(
        "business_id", (F.col("split") == "test").alias("held_out"), (~F.col("is_open").eqNullSafe(1)).alias("closed"),
        F.concat(F.coalesce(attributes, none), F.coalesce(categories, none), places).alias("traits"),
        F.coalesce(F.col("site_stars") / 5, F.lit(0.0)).alias("rating"),
        (F.log1p(F.coalesce("reviews", F.lit(0))) / 10).alias("fame"),
        F.coalesce(F.col("liking") / 5, F.lit(0.0)).alias("liking"),
        # one wrong date far ahead must not outweigh everything else
        F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(2.0), since_2000)), F.lit(0.0)).alias("latest"))


def learn_closures(traits: DataFrame, model_path: str, width: int = 1 << 14, penalty: float = 0.01) -> None:
    """Fit a logistic model on the businesses that aren't held out, and save it.

    Traits are hashed to ``width`` columns, so the model's size doesn't grow with the number of cities or categories.
    """
    known = traits.where("NOT held_out").withColumn("label", F.col("closed").cast("double"))
    steps = [HashingTF(inputCol="traits", outputCol="hashed", numFeatures=width, binary=True),
             VectorAssembler(inputCols=["hashed", *NUMBERS], outputCol="features"),
             LogisticRegression(regParam=penalty, standardization=False)]
    Pipeline(stages=steps).fit(known).write().save(model_path)


def score_closures(traits: DataFrame, model_path: str) -> DataFrame:
    """``business_id``, ``held_out``, ``closed`` and the saved model's ``probability`` that it is closed."""
    scored = PipelineModel.load(model_path).transform(traits)
    return scored.select("business_id", "held_out", "closed", vector_to_array("probability")[1].alias("probability"))
