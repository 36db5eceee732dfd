"""Streaming jobs over the review lines of one input folder, each returning its final
result once every line that has arrived is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revstar.plans.analytics import ALL_CITY_STAR_PIVOT_SQL
from revstar.plans.database import NORMALIZE_REVIEWS_SQL
from revstar.plans.inputs import NORMALIZATION_VERSION, ReviewTables
from revstar.sources import storage
from revstar.sources.tables import table_path
from revstar.streaming import reviews as R


def stream_home(spark: SparkSession, job: str, source_dir: str, *joined: str) -> str:
    """Where a job keeps its progress: the same folder at every start, so that it resumes.

    A folder of review lines may receive more files.  A single file can only be replaced, and
    so can the tables ``joined`` to the lines; the job then starts anew.
    """
    lines = table_path(source_dir, "review_raw")
    fixed = list(joined) if storage.is_directory(spark, lines) else ["review_raw", *joined]
    return storage.job_dir(spark, job, lines, storage.input_fingerprint(spark, source_dir, fixed), NORMALIZATION_VERSION)


def stream_review_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_review_ingest", source_dir)
    return R.ingest_reviews(spark, table_path(source_dir, "review_raw"), home)


def stream_city_star_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_city_star_counts", source_dir, "business_raw")
    business = ReviewTables(spark, source_dir).business
    return R.city_star_counts_stream(spark, table_path(source_dir, "review_raw"), business, home)


def stream_daily_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_daily_review_counts", source_dir)
    return R.daily_review_counts_stream(spark, table_path(source_dir, "review_raw"), home)


def stream_lexicon_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    home = stream_home(spark, "stream_lexicon_scores", source_dir, "lexicon")
    lexicon = ReviewTables(spark, source_dir).raw("lexicon")
    return R.lexicon_scores_stream(spark, table_path(source_dir, "review_raw"), lexicon, home)


# Reference SQL (DuckDB) for the final results, used as test oracles.
STREAM_REVIEW_INGEST_SQL = NORMALIZE_REVIEWS_SQL

STREAM_CITY_STAR_COUNTS_SQL = ALL_CITY_STAR_PIVOT_SQL

STREAM_DAILY_REVIEW_COUNTS_SQL = """
SELECT business_id, day, count(DISTINCT review_id) AS reviews FROM (
  SELECT business_id, review_id,
         CAST(timezone('America/New_York', timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S'))) AS DATE)
           AS day
  FROM review_raw) WHERE day IS NOT NULL GROUP BY 1, 2
"""
