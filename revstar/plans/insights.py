"""Jobs that tell more about businesses than their records do: ratings over time and without the reviewers'
bias, words that set them apart, unpacked attributes, likely closures, and a search over all review texts.
Each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstar.operators import attributes, closures, ratings
from revstar.operators import search as words
from revstar.plans.analytics import with_normalized_views as _with
from revstar.plans.inputs import ReviewTables
from revstar.sources import storage

EXAMPLE_SEARCHES = ["creme jalapeno", "CAFÉ rude", "Naive"]
# Bumped whenever the index changes, so that stored ones of older code are not reused.
INDEX_VERSION = "words-v1"


def business_rating_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.monthly_ratings(ReviewTables(spark, source_dir).reviews(["business_id", "stars", "date"]))


def fair_business_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    return ratings.fair_ratings(ReviewTables(spark, source_dir).reviews(["business_id", "user_id", "stars"]))


def attribute_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return attributes.attribute_details(ReviewTables(spark, source_dir).raw("business_raw"))


def business_keywords(spark: SparkSession, source_dir: str) -> DataFrame:
    return words.business_keywords(ReviewTables(spark, source_dir).reviews(["business_id", "text"]))


def search_reviews(spark: SparkSession, source_dir: str, queries: list[str] = EXAMPLE_SEARCHES) -> DataFrame:
    """The best matches for each query, from the stored index of exactly these reviews; the first search builds it."""
    home = storage.job_dir(spark, "review_search", storage.input_fingerprint(spark, source_dir, ["review_raw"]), INDEX_VERSION)
    if storage.read_current(spark, f"{home}/index") is None:
        reviews = ReviewTables(spark, source_dir).reviews(["text"])
        storage.publish(words.index_totals(reviews), f"{home}/totals")
        storage.publish(words.word_index(reviews), f"{home}/index")  # last: its presence says that both are there
    return words.search(storage.read_current(spark, f"{home}/index"), storage.read_current(spark, f"{home}/totals"), queries)


def predict_closures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn from the businesses that aren't held out, save the model, and score all businesses with it."""
    tables = ReviewTables(spark, source_dir)
    traits = storage.materialize(closures.business_traits(tables.business_records, tables.reviews(["business_id", "stars", "date"])))
    path = f"{storage.job_dir(spark, 'closures')}/model"
    closures.learn_closures(traits, path)
    return closures.score_closures(traits, path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

BUSINESS_RATING_HISTORY_SQL = _with("""
, rated AS (SELECT business_id, CAST(date_trunc('month', date) AS DATE) AS month, stars
            FROM reviews WHERE date IS NOT NULL AND stars BETWEEN 1 AND 5)
SELECT m.business_id, m.month, count(*) FILTER (WHERE r.month = m.month) AS reviews,
       avg(r.stars) FILTER (WHERE r.month = m.month) AS mean_stars,
       count(*) AS reviews_to_date, avg(r.stars) AS mean_to_date
FROM (SELECT DISTINCT business_id, month FROM rated) m
     JOIN rated r ON r.business_id = m.business_id AND r.month <= m.month
GROUP BY 1, 2
""")

BUSINESS_KEYWORDS_SQL = _with(r"""
, words AS (
  SELECT DISTINCT business_id, review_id,
         unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}_]+')) AS word FROM reviews),
held AS (SELECT business_id, word, count(*) AS reviews FROM words WHERE regexp_matches(word, '\p{L}') GROUP BY 1, 2),
spread AS (SELECT word, count(*) AS holding FROM held GROUP BY 1),
scored AS (
  SELECT business_id, word, reviews,
         round(reviews * ln((SELECT count(DISTINCT business_id) FROM reviews) / holding), 6) AS score
  FROM held JOIN spread USING (word)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score DESC, word) AS place FROM scored WHERE score > 0)
SELECT business_id, CAST(place AS INTEGER) AS position, word, reviews, score FROM ranked WHERE place <= 10
""")
