"""Physical plans of the jobs: no Cartesian products, no row-at-a-time Python, no window
without a partition key, and scans that read only the needed columns."""

import re

import pytest

from revstar.operators.maintain import quarantine_invalid_reviews
from revstar.plans import analytics as A
from revstar.plans import database as D
from revstar.plans import sentiment as S
from revstar.plans.inputs import ReviewTables

JOBS = [A.city_review_totals, A.city_star_pivot, A.all_city_star_pivot, A.business_star_counts,
        A.search_categories, A.businesses_in_category, A.city_attributes, A.monthly_review_counts,
        A.seasonality_by_city_category, A.top_categories, A.category_city_ranking,
        A.reconcile_review_counts, A.friend_degrees, A.approx_distinct_reviewers_by_city,
        A.approx_review_length_quantiles, A.top_jaccard_open, A.jaccard_all_cities,
        A.singular_value_shares_by_state, A.review_vote_totals, S.lexicon_scores,
        S.text_to_vectors, S.class_balance, D.audit_constraints, A.category_rating_spread,
        A.friend_overlap_reviewers, A.user_review_history, A.review_length_by_stars,
        A.open_share_by_city, A.repeat_reviewers_by_business, A.friend_recommendations, S.lexicon_gaps]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in FORBIDDEN:
        assert node not in plan, node
    for line in plan.splitlines():
        if "Window [" in line:
            # An unpartitioned window prints an empty partition list.
            assert "], [], [" not in line, line


def test_star_counts_read_only_needed_review_columns(spark, sf001):
    plan = _plan(A.all_city_star_pivot(spark, sf001))
    scans = [ln.split("FileScan parquet [", 1)[1].split("]", 1)[0]
             for ln in plan.splitlines() if "FileScan parquet [" in ln]
    columns = {c.split("#")[0] for scan in scans for c in scan.split(",")}
    assert scans and "stars" in columns
    assert not columns & {"text", "user_id", "useful", "attributes", "categories"}


def test_quarantine_shuffles_no_texts(spark, sf001):
    t = ReviewTables(spark, sf001)
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        found = quarantine_invalid_reviews(t.raw("review_raw"), t.raw("business_raw"), t.raw("user_raw"))
        plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set(name, before)
    shuffled = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any("text#" in columns for columns in shuffled)
