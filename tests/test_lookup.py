"""Lists of keys meet their entries block by block, each entry once a block."""

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from revstar.operators import lookup
from revstar.operators import model as M
from revstar.operators.lookup import look_up
from revstar.sources.storage import materialize


def test_a_block_gets_each_entry_once(spark):
    rows = spark.range(2000).selectExpr("id", "array('a', 'b', 'a', 'absent') AS words")
    entries = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, n int")

    def sizes(left, right):
        return pa.table({"rows": pa.array([len(left)], pa.int64()), "entries": pa.array([len(right)], pa.int64())})

    got = look_up(rows, "id", "words", entries, sizes, "rows long, entries long").collect()
    assert sum(r["rows"] for r in got) == 2000
    assert {r["entries"] for r in got} == {2}


def test_a_block_of_rows_stored_by_key_lies_in_one_partition(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BLOCK_ROWS", 50)
    rows = materialize(spark.range(2000).repartition(8, "id").select("id", F.spark_partition_id().alias("part"), F.array(F.lit("a")).alias("words")))
    entries = spark.createDataFrame([("a", 1)], "word string, n int")

    def parts(left, right):
        return pa.table({"rows": pa.array([len(left)], pa.int64()), "parts": pa.array([len(left["part"].unique())], pa.int64())})

    found = look_up(rows, "id", "words", entries, parts, "rows long, parts long")
    got = found.collect()
    assert sum(r["rows"] for r in got) == 2000
    assert {r["parts"] for r in got} == {1}
    assert found.rdd.getNumPartitions() >= 2000 / 50  # more rows give more tasks, not larger ones


def test_pooled_features_match_brute_force(spark):
    # Made-up ids and vectors for the test: id 9 has no vector, and one review has no words.
    vectors = {3: [1.0, -2.0], 4: [0.5, -4.0], 5: [-3.0, -1.0]}
    reviews = [("r1", [0, 0, 3, 4]), ("r2", [5, 5, 9]), ("r3", [0, 0]), ("r4", [4])]
    got = M.pooled_features(spark.createDataFrame(reviews, "review_id string, ids array<int>"),
                            spark.createDataFrame(list(vectors.items()), "token_id int, vec array<float>"), 2, carry=())
    got = {r.review_id: r.features.toArray() for r in got.collect()}
    for review, ids in reviews:
        held = np.array([vectors.get(i, [0.0, 0.0]) for i in ids if i] or [[0.0, 0.0]])
        np.testing.assert_allclose(got[review], np.append(held.mean(axis=0), held.max(axis=0)))
