"""Words of reviews: a stored index to search them by, and those that set a business apart."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revstar.operators.text import tokenize

MATCHES = 20
KEYWORDS = 10
REVIEWS_PER_TASK = 50_000


@F.pandas_udf(StringType())
def _without_marks(texts: pd.Series) -> pd.Series:
    def plain(text):
        return text and "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M").lower()
    return texts.map(plain)


def plain_words(tokens: str) -> Column:
    """Tokens decomposed, without combining marks and in lower case.

    Only rows with a character beyond ASCII send their text to Python; the others are just lower-cased.
    """
    text = F.array_join(tokens, " ")  # tokens hold no white space
    accented = text.rlike(r"[^\x00-\x7F]")
    words = F.split(F.coalesce(_without_marks(F.when(accented, text)), F.lower(text)), " ")
    return F.when(F.size(tokens) > 0, words).otherwise(F.array().cast("array<string>"))


def word_index(reviews: DataFrame) -> DataFrame:
    """``word``, ``review_id``, ``times`` that the review holds the word, and the review's ``length`` in tokens.

    Rows are sorted by word over all files, so that a search reads only the files, and the parts of them, that
    may hold its words.  A frequent word spreads over several files.
    """
    words = tokenize(reviews).select("review_id", F.size("tokens").alias("length"), F.sort_array(plain_words("tokens")).alias("words"))
    # a review's words lie in one row, so they are counted there: where each run of equal words ends, and how long it is
    positions = F.transform("words", lambda _, i: i + 1)
    ends = words.withColumn("ends", F.filter(positions, lambda n: ~F.get("words", n - 1).eqNullSafe(F.get("words", n))))
    runs = F.transform("ends", lambda end, i: F.struct(
        F.get("words", end - 1).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("bigint").alias("times")))
    counted = ends.select("review_id", "length", F.explode(runs).alias("run")).select("run.word", "review_id", "length", "run.times")
    return counted.repartitionByRange(task_count(reviews.sparkSession, reviews.count()), "word", "review_id").sortWithinPartitions(
        "word", "review_id")


def task_count(spark: SparkSession, reviews: int) -> int:
    """Tasks among which to deal the words of so many reviews, so that what one holds doesn't grow with their number."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-reviews // REVIEWS_PER_TASK))


def index_totals(reviews: DataFrame) -> DataFrame:
    """One row: the number of ``reviews`` and their ``mean_length`` in tokens, empty ones included."""
    return tokenize(reviews).agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.size("tokens")).alias("mean_length"))


def search(index: DataFrame, totals: DataFrame, queries: list[str], k: int = MATCHES) -> DataFrame:
    """``query``, ``position``, ``review_id`` and ``score`` of the ``k`` reviews that match each query best.

    The score is BM25 with k1 = 1.2 and b = 0.75, rounded to six decimals; ties go by ``review_id``.
    Words are compared whatever their case and accents.
    """
    spark = index.sparkSession
    asked = tokenize(spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string"), "query").select(
        "query", F.explode(F.array_distinct(plain_words("tokens"))).alias("word")).collect()
    found = index.where(F.col("word").isin(sorted({row.word for row in asked})))
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    reviews, mean_length = totals.select("reviews", "mean_length").first()
    rarity = F.log(1 + (reviews - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weight = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(mean_length))
    words = spark.createDataFrame(asked, "query string, word string").join(holding, "word")
    scored = found.join(words, "word").groupBy("query", "review_id").agg(F.round(F.sum(weight), 6).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "review_id")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "query", "position", "review_id", "score")


def business_keywords(reviews: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """``business_id``, ``position``, ``word``, ``reviews`` and ``score`` of the ``k`` words that set each business apart.

    A word scores the number of the business's reviews that hold it, times the logarithm of the share of
    businesses whose reviews hold it, inverted.  Words with score 0 are left out; ties go by word.
    """
    businesses, total = reviews.agg(F.count_distinct("business_id"), F.count(F.lit(1))).first()
    words = F.array_distinct(F.filter(F.transform("tokens", F.lower), lambda word: word.rlike(r"\p{L}")))
    # dealt out before they are counted: few reviews of a task share business and word, so counts there would only fill memory
    held = tokenize(reviews).select("business_id", F.explode(words).alias("word")).repartition(
        task_count(reviews.sparkSession, total), "business_id", "word").groupBy("business_id", "word").agg(F.count(F.lit(1)).alias("reviews"))
    # counting through "reviews" keeps both readings of ``held`` alike, so Spark computes them once
    spread = held.groupBy("word").agg(F.count_if(F.col("reviews") > 0).alias("holding"))
    scored = held.join(spread, "word").withColumn(
        "score", F.round(F.col("reviews") * F.log(F.lit(businesses) / F.col("holding")), 6)).where("score > 0")
    best = Window.partitionBy("business_id").orderBy(F.desc("score"), "word")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select(
        "business_id", "position", "word", "reviews", "score")
