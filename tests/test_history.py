"""Review versions and dashboard totals against recounts of all lines."""

import os

import pytest
from pyspark.sql import functions as F

from revstar.operators import analytics as A
from revstar.operators import normalize as N
from revstar.plans import history as J
from revstar.plans.inputs import ReviewTables
from revstar.schemas import REVIEW_COLUMNS
from revstar.sources import storage

SCHEMA = ("review_id string, line_no long, business_id string, user_id string, stars double, useful int, funny int, "
          "cool int, text string, date string")


def line(review, number, stars, text, business="b1", useful=0):
    return review, number, business, "u1", stars, useful, 0, 0, text, "2020-01-01 03:00:00"


def files_of(folder):
    return {f: os.stat(os.path.join(folder, f)).st_mtime_ns for f in os.listdir(folder) if f.endswith(".parquet")}


def test_edits_back_and_forth_are_versions_and_old_files_stay(spark, scratch):
    first = [line("r1", 1, 4.0, "A"), line("r1", 2, 4.0, "A"), line("r2", 3, None, None), line("r3", 4, 1.0, "")]
    second = [line("r1", 5, 4.0, "A"), line("r1", 6, 1.0, "B"), line("r1", 7, 4.0, "A"), line("r2", 8, 5.0, None),
              line("r3", 9, 1.0, None), line("r4", 10, 2.0, "new")]
    J.append_review_history(spark, scratch, spark.createDataFrame(first, SCHEMA))
    folder = storage.current_version_path(spark, f"{scratch}/history")
    before = files_of(folder)
    for _ in range(2):
        found = J.append_review_history(spark, scratch, spark.createDataFrame(second, SCHEMA))
        assert sorted((r.review_id, r.version, r.line_no, r.stars, r.stars_change, r.text) for r in found.collect()) == [
            ("r1", 1, 1, 4, None, "A"), ("r1", 2, 6, 1, -3, "B"), ("r1", 3, 7, 4, 3, "A"), ("r2", 1, 3, None, None, None),
            ("r2", 2, 8, 5, None, None), ("r3", 1, 4, 1, None, ""), ("r3", 2, 9, 1, 0, None), ("r4", 1, 10, 2, None, "new")]
    assert before.items() <= files_of(folder).items()


def test_last_versions_are_the_review_table(spark, data_root, scratch):
    raw = ReviewTables(spark, f"{data_root}/sf0.001").raw("review_raw")
    cut = raw.agg(F.percentile_approx("line_no", 0.3)).first()[0]
    for part in (raw.where(F.col("line_no") <= cut), raw.where(F.col("line_no") > cut)):
        found = J.append_review_history(spark, scratch, part)
    latest = N.latest_by(found, "review_id", "version").select(*[c for c in REVIEW_COLUMNS if c != "line_no"])
    expected = N.normalize_reviews(raw).select(*latest.columns)
    assert latest.exceptAll(expected).isEmpty() and expected.exceptAll(latest).isEmpty()


def recounted(raw, t):
    reviews = N.normalize_reviews(raw)
    return {"business_star_counts": A.business_star_counts(reviews), "all_city_star_pivot": A.all_city_star_pivot(t.business, reviews),
            "seasonality_by_city_category": A.seasonality_by_city_category(t.business, reviews, t.bridge, t.dimension)}


@pytest.mark.parametrize("share", [0.5])
def test_refreshed_dashboard_equals_a_recount(spark, data_root, scratch, share):
    t = ReviewTables(spark, f"{data_root}/sf0.001")
    raw = t.raw("review_raw")
    cut = raw.agg(F.percentile_approx("line_no", share)).first()[0]
    shown = []
    for part, until in ((raw.where(F.col("line_no") <= cut), raw.where(F.col("line_no") <= cut)), (raw.where(F.col("line_no") > cut), raw)):
        J.append_review_history(spark, scratch, part)
        report = {r.table_name: r for r in J.refresh_dashboard(spark, scratch, t.business, t.bridge, t.dimension).collect()}
        shown.append({})
        for name, expected in recounted(until, t).items():
            found = J.dashboard_table(spark, scratch, name)
            assert set(found.columns) == set(expected.columns)
            shown[-1][name] = {tuple(r) for r in found.collect()}
            assert shown[-1][name] == {tuple(r) for r in expected.select(*found.columns).collect()}
            assert report[name].row_count == len(shown[-1][name])
    keys = {"business_star_counts": 1, "all_city_star_pivot": 1, "seasonality_by_city_category": 3}
    for name, n in keys.items():
        assert report[name].rows_changed == len({r[:n] for r in shown[0][name] ^ shown[1][name]})
    again = J.refresh_dashboard(spark, scratch, t.business, t.bridge, t.dimension).collect()
    assert [r.rows_changed for r in again] == [0, 0, 0]


def test_an_edit_takes_back_what_the_earlier_version_counted(spark, scratch):
    business = spark.createDataFrame([("b1", "X"), ("b2", "Y")], "business_id string, city string")
    bridge, names = spark.createDataFrame([("b1", 0)], "business_id string, category_id int"), spark.createDataFrame([(0, "Bars")], "category_id int, category_name string")
    for lines in ([line("r1", 1, 5.0, "A"), line("r2", 2, None, "A")], [line("r1", 3, 2.0, "A", "b2"), line("r2", 4, None, "A")]):
        J.append_review_history(spark, scratch, spark.createDataFrame(lines, SCHEMA))
        report = {r.table_name: (r.row_count, r.rows_changed) for r in J.refresh_dashboard(spark, scratch, business, bridge, names).collect()}
    assert {tuple(r) for r in J.dashboard_table(spark, scratch, "all_city_star_pivot").collect()} == {("x", 0, 0, 0, 0, 0), ("y", 0, 1, 0, 0, 0)}
    assert report == {"business_star_counts": (2, 2), "all_city_star_pivot": (2, 2), "seasonality_by_city_category": (1, 1)}


def test_an_export_replaces_only_the_parts_that_differ(spark, scratch):
    path = os.path.join(scratch, "reviews")
    old = [line(f"r{i}", i, 3.0, "same") for i in range(40)] + [line("gone", 50, 1.0, None), line("edited", 51, None, "")]
    new = old[:40] + [line("edited", 60, None, None), line("fresh", 61, 5.0, "x")]
    assert J.apply_export(spark, path, spark.createDataFrame(old, SCHEMA), parts=16).count() == 42

    def files():
        return {(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}

    before = files()
    for expected in ({("gone", "removed"), ("edited", "changed"), ("fresh", "added")}, set()):
        rows = spark.createDataFrame(new, SCHEMA)
        assert {tuple(r) for r in J.apply_export(spark, path, rows).collect()} == expected
        table = N.normalize_reviews(rows).drop("line_no")
        found = J.exported_reviews(spark, path).select(*table.columns)
        assert found.exceptAll(table).isEmpty() and table.exceptAll(found).isEmpty()
    assert 1 <= len({d for d, _ in before - files()}) <= 3
    J.apply_export(spark, path, rows.limit(0))
    assert J.exported_reviews(spark, path).isEmpty()
