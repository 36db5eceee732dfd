"""Jobs read the stored review database only when it was loaded from the same inputs."""

from pyspark.sql import functions as F

from revstar.operators import normalize as N
from revstar.plans import database as D
from revstar.plans.inputs import ReviewTables, loaded_tables
from revstar.schemas import REVIEW_RAW
from tests import oracle
from tests.handmade import write_source


def test_stored_tables_are_used_and_equal_a_rebuild(spark, scratch):
    source = write_source(spark, scratch + "/src")
    assert loaded_tables(spark, source) == {}
    D.load_review_database(spark, source).collect()
    assert set(loaded_tables(spark, source)) == {"review", "category_ref", "business_category",
                                                "business_attributes"}
    t = ReviewTables(spark, source)
    plan = t.reviews(["stars"])._jdf.queryExecution().executedPlan().toString()
    assert "review_raw" not in plan
    stored = oracle.normalize_rows([tuple(r) for r in t.reviews().collect()])
    rebuilt = oracle.normalize_rows([tuple(r) for r in N.normalize_reviews(t.raw("review_raw")).collect()])
    assert stored == rebuilt


def test_changed_inputs_are_not_served_from_an_older_load(spark, scratch):
    source = write_source(spark, scratch + "/src")
    D.load_review_database(spark, source).collect()
    # A made-up late review line lands in the input folder after the load.
    extra = spark.createDataFrame(
        [("r9", 9, "b1", "u1", 4.0, 0, 0, 0, "Late but good", "2021-01-01 12:00:00")], REVIEW_RAW)
    extra.write.mode("append").parquet(source + "/review_raw.parquet")
    assert loaded_tables(spark, source) == {}
    assert ReviewTables(spark, source).reviews().count() == 6


def test_stored_results_follow_their_inputs(spark, scratch):
    source = write_source(spark, scratch + "/src")
    business = spark.read.parquet(source + "/business_raw.parquet")
    before = D.patch_business_coordinates(spark, source).count()
    counts = sorted(D.load_review_database(spark, source).collect())
    # A made-up business that opens later.
    new = business.limit(1).withColumn("business_id", F.lit("late"))
    new.write.mode("append").parquet(source + "/business_raw.parquet")
    assert D.patch_business_coordinates(spark, source).count() == before + 1
    assert sorted(D.load_review_database(spark, source).collect()) != counts
