import os

import pytest
from pyspark.sql import functions as F

from revstar.operators import maintain as MT
from revstar.operators.ids import dense_index
from revstar.plans import database as D
from revstar.functions.columns import fixed_decimals
from revstar.sources import storage


def test_update_from_takes_null_and_inserts_nothing(spark):
    target = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "k string, v double")
    source = spark.createDataFrame([("a", None), ("b", 5.0), ("z", 9.0)], "k string, v double")
    got = dict(MT.update_from(target, source, ["k"], ["v"]).collect())
    assert got == {"a": None, "b": 5.0, "c": 3.0}


def test_conflicting_keys_are_split_off(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 2.0)], "k string, v double")
    usable, conflicting = MT.split_conflicts(rows, ["k"])
    assert sorted(tuple(r) for r in usable.collect()) == [("a", 1.0)]
    assert sorted(tuple(r) for r in conflicting.collect()) == [("b", 1.0), ("b", 2.0)]


def test_merge_latest_is_idempotent(spark):
    stored = spark.createDataFrame([("r1", 1, "old"), ("r2", 2, "keep")], "k string, n long, t string")
    batch = spark.createDataFrame([("r1", 5, "new"), ("r3", 6, "add"), ("r1", 4, "mid")],
                                  "k string, n long, t string")
    once = MT.merge_latest(stored, batch, "k", "n")
    twice = MT.merge_latest(once, batch, "k", "n")
    expected = [("r1", 5, "new"), ("r2", 2, "keep"), ("r3", 6, "add")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_dense_index_is_gap_free_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("k"))
    got = dense_index(df, ["k"], "i", start=3).select("k", "i").collect()
    assert sorted((r.i, r.k) for r in got) == [(k + 3, k) for k in range(5000)]


def test_cascade_delete_twice_removes_nothing_the_second_time(spark, sf001, scratch):
    from revstar.plans.inputs import ReviewTables
    t = ReviewTables(spark, sf001)
    db = D.ReviewDatabase(spark, os.path.join(scratch, "db"), "cascade_test")
    db.write("business", t.business)
    db.write("business_attributes", t.flags)
    db.write("business_category", t.bridge)
    db.write("review", t.reviews())
    first = dict((r.table_name, r.rows_removed) for r in D.cascade_delete_city(spark, db, "Larkfield").collect())
    assert first["business"] > 0 and first["review"] > 0
    second = dict((r.table_name, r.rows_removed) for r in D.cascade_delete_city(spark, db, "Larkfield").collect())
    assert set(second.values()) == {0}


def test_staging_csv_strips_crlf_and_reads_empty_as_null(spark, scratch):
    path = os.path.join(scratch, "staging")
    os.makedirs(path)
    # Made-up correction lines for the test, with CRLF line ends.
    with open(os.path.join(path, "patch.csv"), "w", newline="") as fh:
        fh.write("business_id,latitude,longitude\r\nb1,43.65,-79.38\r\nb2,,\r\nb1,43.65,-79.38\r\n")
    rows = sorted(tuple(r) for r in D.stage_coordinate_csv(spark, path, "staging_test").collect())
    assert rows == [("b1", 43.65, -79.38), ("b1", 43.65, -79.38), ("b2", None, None)]


def test_fixed_decimals_round_the_exact_value(spark, scratch):
    df = spark.createDataFrame([(43.65,), (-0.5,), (0.001953125,), (None,)], "x double")
    got = [r[0] for r in df.select(fixed_decimals("x", 8)).collect()]
    assert got == ["43.65000000", "-0.50000000", "0.00195312", None]


def test_versions_never_overwrite_the_input(spark, scratch):
    table = os.path.join(scratch, "t")
    storage.publish(spark.createDataFrame([(1,)], "a int"), table)
    first = storage.current_version_path(spark, table)
    current = storage.read_current(spark, table)
    storage.publish(current.withColumn("a", F.col("a") + 1), table)
    assert storage.current_version_path(spark, table) != first
    assert storage.read_current(spark, table).first().a == 2
    assert spark.read.parquet(first).first().a == 1


def test_clustered_business_prunes_to_one_state(spark, sf001):
    business = D.write_clustered_tables(spark, sf001)
    plan = business.where(F.col("state") == "QX")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(state" in plan


@pytest.mark.parametrize("rule", ["business.pk", "users.pk", "review.pk", "review.stars_null",
                                  "review.date_null", "review.business_fk", "review.user_fk",
                                  "relationships.user2_fk"])
def test_audit_reports_every_rule(spark, sf001, rule):
    rules = {r.rule: r.violations for r in D.audit_constraints(spark, sf001).collect()}
    assert rule in rules and rules[rule] >= 0


def test_append_creates_then_appends_by_name(spark, scratch):
    db = D.ReviewDatabase(spark, os.path.join(scratch, "db"), "append_test")
    db.append("t", spark.createDataFrame([(1, "a")], "n int, s string"))
    out = db.append("t", spark.createDataFrame([("b", 2)], "s string, n int"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_change_types_keeps_order_and_values(spark):
    df = spark.createDataFrame([(43, "x", -79)], "lat int, name string, lon int")
    out = MT.change_types(df, {"lat": "double", "lon": "double"})
    assert out.columns == ["lat", "name", "lon"] and tuple(out.first()) == (43.0, "x", -79.0)


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_cascade_repeated_after_a_stop_leaves_no_orphans(spark, scratch, monkeypatch, writes):
    db = D.ReviewDatabase(spark, os.path.join(scratch, "db"), f"stopped_{writes}")
    db.write("business", spark.createDataFrame([("b1", "Dovecote"), ("b2", "Larkfield")], "business_id string, city string"))
    children = ["business_attributes", "business_category", "review"]
    for name in children:
        db.write(name, spark.createDataFrame([("b1", 1), ("b2", 2), ("b2", 3)], "business_id string, x int"))
    done, write = [], db.write

    def stops(name, rows):
        if len(done) == writes:
            raise Stopped
        done.append(name)
        return write(name, rows)

    monkeypatch.setattr(db, "write", stops)
    with pytest.raises(Stopped):
        D.cascade_delete_city(spark, db, "dovecote")
    monkeypatch.undo()
    D.cascade_delete_city(spark, db, "dovecote")
    assert {r.business_id for n in ["business", *children] for r in db.read(n).collect()} == {"b2"}
