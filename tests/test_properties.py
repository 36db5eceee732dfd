"""Properties that must hold for any input."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revstar.operators import maintain as MT
from revstar.operators import normalize as N
from revstar.operators import sentiment as S
from revstar.operators import text as T
from revstar.operators.ids import dense_index
from revstar.plans import analytics as A
from revstar.plans.inputs import ReviewTables

FEW = settings(max_examples=15, deadline=None)


@FEW
@given(st.lists(st.lists(st.integers(1, 50), max_size=12), min_size=1, max_size=8),
       st.integers(1, 6))
def test_padding_has_fixed_length_and_keeps_the_end(spark, sequences, max_len):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sequences)], "review_id int, ids array<int>")
    for r in T.pad_sequences(df, max_len=max_len).collect():
        ids = sequences[r.review_id]
        assert len(r.padded) == max_len
        tail = ids[-max_len:]
        assert r.padded == [0] * (max_len - len(tail)) + tail


@FEW
@given(st.sets(st.integers(-10_000, 10_000), max_size=300), st.integers(1, 9))
def test_dense_index_is_a_rank(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(partitions)
    got = {r.v: r.i for r in dense_index(df, ["v"], "i").collect()}
    assert got == {v: k for k, v in enumerate(sorted(values))}


@FEW
@given(st.dictionaries(st.sampled_from("abcdefgh"), st.one_of(st.none(), st.floats(-5, 5)), max_size=8),
       st.dictionaries(st.sampled_from("abcdefxyz"), st.one_of(st.none(), st.floats(-5, 5)), max_size=8))
def test_update_is_idempotent_and_inserts_nothing(spark, target, source):
    t = spark.createDataFrame(list(target.items()), "k string, v double")
    s = spark.createDataFrame(list(source.items()), "k string, v double")
    once = MT.update_from(t, s, ["k"], ["v"])
    twice = MT.update_from(once, s, ["k"], ["v"])
    expected = {k: (source[k] if k in source else v) for k, v in target.items()}
    assert dict(once.collect()) == expected
    assert dict(twice.collect()) == expected


def test_split_does_not_depend_on_partitioning(spark, sf001):
    reviews = ReviewTables(spark, sf001).reviews(["stars"])
    a = {r.review_id: r.split for r in S.with_split(S.corpus(reviews.repartition(1))).collect()}
    b = {r.review_id: r.split for r in S.with_split(S.corpus(reviews.repartition(13))).collect()}
    assert a == b and set(a.values()) == {"train", "validation", "test"}


def test_category_ids_do_not_depend_on_partitioning(spark, sf001):
    raw = ReviewTables(spark, sf001).raw("business_raw")
    a = sorted(tuple(r) for r in N.category_dimension(raw.repartition(1)).collect())
    b = sorted(tuple(r) for r in N.category_dimension(raw.repartition(11)).collect())
    assert a == b


def test_city_totals_agree_with_the_pivot(spark, sf001):
    pivot = {r.city_key: r for r in A.all_city_star_pivot(spark, sf001).collect()}
    for city in ["larkfield", "quillmoor", "port ember"]:
        totals = dict((r.stars, r.total_count) for r in A.city_review_totals(spark, sf001, city).collect())
        row = pivot[city]
        for k in range(1, 6):
            assert getattr(row, f"total_{k}star_reviews") == totals.get(k, 0)


def test_star_sums_never_exceed_reviews(spark, sf001):
    df = A.business_star_counts(spark, sf001)
    over = df.where(F.col("sum_one_star") + F.col("sum_two_star") + F.col("sum_three_star")
                    + F.col("sum_four_star") + F.col("sum_five_star") > F.col("reviews"))
    assert over.count() == 0


def test_deep_slices_use_dense_numbering_and_agree(spark):
    df = spark.range(0, 500, 1, 5).select((F.col("id") * 37 % 500).alias("k"), F.col("id").alias("v"))
    shallow = [r.k for r in N.row_slice(df, "k", 10, 20, ["k"]).collect()]
    assert shallow == list(range(10, 20))
    deep = sorted(r.k for r in N.row_slice(df, "k", 490, 100_001, ["k"]).collect())
    assert deep == list(range(490, 500))
