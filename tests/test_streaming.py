"""Streaming jobs: batches of any size, stops and restarts give the batch answer."""

import os

from pyspark.sql import functions as F

from revstar.operators import normalize as N
from revstar.plans import sentiment, streams
from revstar.plans.inputs import ReviewTables
from revstar.streaming import reviews as R
from tests import oracle


def _land(spark, sf_dir, landing, lo, hi):
    """Copy raw lines with lo <= position < hi (in line_no order) into the landing folder."""
    raw = ReviewTables(spark, sf_dir).raw("review_raw")
    part = N.row_slice(raw, "line_no", lo, hi)
    part.coalesce(1).write.parquet(os.path.join(landing, f"part-{lo:08d}"))


def _sorted(df):
    return oracle.normalize_rows([tuple(r) for r in df.collect()])


def test_ingest_survives_restarts(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    home = os.path.join(scratch, "ingest")
    expected = _sorted(ReviewTables(spark, sf001).reviews())
    total = ReviewTables(spark, sf001).raw("review_raw").count()
    cut = [0, total // 3, 2 * total // 3, total]
    for lo, hi in zip(cut, cut[1:]):
        _land(spark, sf001, landing, lo, hi)
        R.ingest_reviews(spark, landing, home, max_files_per_trigger=1)
    assert _sorted(R.review_table(spark, home)) == expected
    # A second start with nothing new changes nothing.
    assert _sorted(R.ingest_reviews(spark, landing, home)) == expected


def test_uncommitted_attempts_are_ignored(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    home = os.path.join(scratch, "ingest")
    total = ReviewTables(spark, sf001).raw("review_raw").count()
    _land(spark, sf001, landing, 0, total)
    table = R.ingest_reviews(spark, landing, home)
    # A half-written attempt of a later batch (no commit marker) must not be read.
    table.limit(5).write.parquet(os.path.join(home, "log", "review", "000000000099-partial"))
    assert R.review_table(spark, home).count() == table.count()


def test_city_counts_follow_edits_across_batches(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    home = os.path.join(scratch, "cities")
    business = ReviewTables(spark, sf001).business
    total = ReviewTables(spark, sf001).raw("review_raw").count()
    for lo, hi in [(0, total // 2), (total // 2, total)]:
        _land(spark, sf001, landing, lo, hi)
        got = R.city_star_counts_stream(spark, landing, business, home, max_files_per_trigger=1)
    from revstar.plans.analytics import ALL_CITY_STAR_PIVOT_SQL
    oracle.assert_same(got, ALL_CITY_STAR_PIVOT_SQL, sf001)


def test_daily_counts_accept_late_lines(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    home = os.path.join(scratch, "daily")
    total = ReviewTables(spark, sf001).raw("review_raw").count()
    for lo, hi in [(0, total // 2), (total // 2, total)]:
        _land(spark, sf001, landing, lo, hi)
        got = R.daily_review_counts_stream(spark, landing, home, max_files_per_trigger=1)
    from revstar.plans.streams import STREAM_DAILY_REVIEW_COUNTS_SQL
    oracle.assert_same(got, STREAM_DAILY_REVIEW_COUNTS_SQL, sf001)
    assert got.where(F.col("reviews") < 1).count() == 0


def test_lexicon_scores_resume_and_equal_the_batch_job(spark, sf001):
    first = _sorted(streams.stream_lexicon_scores(spark, sf001))
    home = streams.stream_home(spark, "stream_lexicon_scores", sf001, "lexicon")
    batches = os.listdir(os.path.join(home, "log", "_commits"))
    assert _sorted(streams.stream_lexicon_scores(spark, sf001)) == first
    # The second start found nothing new to read.
    assert os.listdir(os.path.join(home, "log", "_commits")) == batches
    batch = sentiment.lexicon_scores(spark, sf001)
    assert _sorted(batch.select("review_id", "neg", "neu", "pos", "compound")) == first
