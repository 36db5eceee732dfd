import collections
import math

import numpy as np
import pytest
from revstar.plans import analytics as A
from revstar.plans.inputs import ReviewTables


def _geo_rows(spark, source):
    rows = ReviewTables(spark, source).business.collect()
    out = collections.defaultdict(list)
    for r in rows:
        s = abs(r.latitude) + abs(r.longitude) + abs(r.stars)
        out[r.state].append([0, 0, 0] if s == 0 else [r.latitude / s, r.longitude / s, r.stars / s])
    return out


def _shares(matrix):
    sv = np.zeros(3)
    values = np.linalg.svd(np.array(matrix), compute_uv=False)
    sv[:len(values)] = values
    return None if sv.sum() == 0 else sv / sv.sum()


def test_singular_value_shares_match_numpy(spark, sf001):
    by_state = _geo_rows(spark, sf001)
    expected = _shares([r for rows in by_state.values() for r in rows])
    got = sorted(tuple(r) for r in A.singular_value_shares(spark, sf001).collect())
    assert [c for c, _ in got] == [1, 2, 3]
    assert np.allclose([s for _, s in got], expected, atol=1e-9)


def test_singular_value_shares_by_state_match_numpy(spark, sf001):
    by_state = _geo_rows(spark, sf001)
    for r in A.singular_value_shares_by_state(spark, sf001).collect():
        expected = _shares(by_state[r.state])
        if expected is None:
            assert r.share is None
        else:
            assert r.share == pytest.approx(expected[r.component - 1], abs=1e-5)


def test_l1_rows_have_unit_absolute_sum(spark, sf001):
    for r in A.l1_normalize_geo(spark, sf001).collect():
        total = abs(r.latitude_n) + abs(r.longitude_n) + abs(r.stars_n)
        assert total == pytest.approx(1.0) or total == 0.0


def test_approx_distinct_reviewers_within_five_percent(spark, sf001):
    from tests import oracle
    _, exact = oracle.run_duckdb(A.with_normalized_views("""
        SELECT lower(b.city), count(*), count(DISTINCT r.user_id)
        FROM reviews r JOIN business b USING (business_id) GROUP BY 1"""), sf001)
    exact = {k: (n, d) for k, n, d in exact}
    got = A.approx_distinct_reviewers_by_city(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[r.city_key]
        assert r.reviews == n
        assert r.reviewers_est >= 1 and abs(r.reviewers_est - d) <= 0.05 * d


def test_length_quantiles_within_rank_error(spark, sf001):
    from tests import oracle
    _, rows = oracle.run_duckdb(A.with_normalized_views("""
        SELECT stars, list(length(text) ORDER BY length(text)) FROM reviews
        WHERE text IS NOT NULL AND stars BETWEEN 1 AND 5 GROUP BY 1"""), sf001)
    lengths = dict(rows)
    for r in A.approx_review_length_quantiles(spark, sf001).collect():
        values = lengths[r.stars]
        assert r.reviews == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
