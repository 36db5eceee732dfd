"""One business holding a third of all reviews: results stay exact and the plan reduces
reviews per business before any join, so the hot key never travels as raw rows."""

import collections
import os

from revstar.operators import analytics as AO
from revstar.plans import analytics as A
from revstar.plans.inputs import ReviewTables
from revstar.schemas import RAW_SCHEMAS


def _write_skewed(spark, folder):
    # Made-up businesses and reviews for the test: "hot" receives every third review.
    businesses = [(f"b{i}", f"Shop {i}", "", "Town A" if i % 2 else "Town B", "ST", "", 1.0, 2.0,
                   3.0, 1, 1, None, "Food") for i in range(30)]
    reviews = []
    for n in range(3000):
        business = "hot" if n % 3 == 0 else f"b{n % 30}"
        reviews.append((f"r{n}", n, business, f"u{n % 50}", float(n % 5 + 1), 0, 0, 0, "ok",
                        "2020-01-01 00:00:00"))
    businesses.append(("hot", "Hot", "", "Town A", "ST", "", 1.0, 2.0, 4.0, 1, 1, None, "Food"))
    spark.createDataFrame(businesses, RAW_SCHEMAS["business_raw"]).write.parquet(
        os.path.join(folder, "business_raw.parquet"))
    spark.createDataFrame(reviews, RAW_SCHEMAS["review_raw"]).repartition(6).write.parquet(
        os.path.join(folder, "review_raw.parquet"))
    return businesses, reviews


def test_hot_business_counts_are_exact(spark, scratch):
    businesses, reviews = _write_skewed(spark, scratch)
    city = {b[0]: b[3].lower() for b in businesses}
    expected = collections.Counter((city[r[2]], int(r[4])) for r in reviews)
    got = {r.city_key: r for r in A.all_city_star_pivot(spark, scratch).collect()}
    for (c, k), n in expected.items():
        assert getattr(got[c], f"total_{k}star_reviews") == n
    per_business = {r.business_id: r.reviews for r in A.business_star_counts(spark, scratch).collect()}
    assert per_business["hot"] == 1000


def test_reviews_are_reduced_per_business_before_the_join(spark, scratch):
    _write_skewed(spark, scratch)
    t = ReviewTables(spark, scratch)
    plan = AO.all_city_star_pivot(t.business, t.reviews(["business_id", "stars"]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    join_at = text.index("Join")
    assert "partial_count" in text[join_at:]


def test_hot_reviewer_friend_overlap_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    # Made-up data for the test: "hot" writes a third of all reviews and lists half of
    # all users as friends; other users review and befriend at random.
    users = [f"u{i}" for i in range(60)]
    reviews = []
    for n in range(1500):
        user = "hot" if n % 3 == 0 else rng.choice(users)
        reviews.append((f"b{rng.randrange(40)}", user))
    edges = [("hot", u) for u in users[::2]] + [(rng.choice(users), rng.choice(users)) for _ in range(120)]
    business = spark.createDataFrame([(f"b{i}", "Town") for i in range(40)], "business_id string, city string")
    got = {r.business_id: (r.reviewers, r.befriended_reviewers) for r in AO.friend_overlap_reviewers(
        business, spark.createDataFrame(reviews, "business_id string, user_id string"),
        spark.createDataFrame(edges, "user1_id string, user2_id string")).collect()}
    friends = collections.defaultdict(set)
    for a, b in edges:
        if a != b:
            friends[a].add(b)
            friends[b].add(a)
    by_business = collections.defaultdict(set)
    for b, u in reviews:
        by_business[b].add(u)
    for i in range(40):
        who = by_business[f"b{i}"]
        hit = sum(1 for u in who if friends[u] & (who - {u}))
        assert got[f"b{i}"] == (len(who), hit)


def test_hot_star_value_and_city_match_brute_force(spark):
    import random
    rng = random.Random(11)
    # Made-up rows for the test: five stars on a third of all reviews, and one city
    # holding a third of all businesses.
    reviews = []
    for n in range(2400):
        stars = 5 if n % 3 == 0 else rng.randrange(1, 6)
        words = [rng.choice(["good", "bad", "très", "ok!"]) for _ in range(rng.randrange(0, 9))]
        reviews.append((stars, rng.choice([" ", "  ", "\t"]).join(words)))
    rdf = spark.createDataFrame(reviews, "stars int, text string").repartition(6)
    got = {r.stars: r for r in AO.review_length_by_stars(rdf).collect()}
    for k in range(1, 6):
        texts = [t for s, t in reviews if s == k]
        assert got[k].reviews == len(texts)
        assert got[k].max_length == max(len(t) for t in texts)
        assert abs(got[k].mean_length - sum(len(t) for t in texts) / len(texts)) < 1e-9
        assert abs(got[k].mean_words - sum(len(t.split()) for t in texts) / len(texts)) < 1e-9
    plan = AO.review_length_by_stars(rdf)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan[plan.index("Exchange"):]

    business = [("Hot Town" if n % 3 == 0 else f"Town {n % 20}", rng.choice([0, 1, None]),
                 float(rng.randrange(1, 6))) for n in range(1500)]
    bdf = spark.createDataFrame(business, "city string, is_open int, stars double").repartition(6)
    rows = {r.city_key: r for r in AO.open_share_by_city(bdf).collect()}
    for city in {b[0] for b in business}:
        mine = [b for b in business if b[0] == city]
        opened = [b[2] for b in mine if b[1] == 1]
        closed = [b[2] for b in mine if b[1] == 0]
        r = rows[city.lower()]
        assert (r.businesses, r.open_businesses, r.closed_businesses) == (len(mine), len(opened), len(closed))
        assert abs(r.open_share - len(opened) / len(mine)) < 1e-12
        assert abs(r.mean_open_stars - sum(opened) / len(opened)) < 1e-9
        assert abs(r.mean_closed_stars - sum(closed) / len(closed)) < 1e-9


def test_friends_are_compared_from_the_one_with_fewer_reviews(spark):
    # Made-up data for the test: "hot" reviewed 200 businesses, and 100 users with one review each list it.
    reviewers = spark.createDataFrame([(f"b{i}", "hot") for i in range(200)] + [(f"b{i}", f"u{i}") for i in range(100)],
                                      "business_id string, user_id string")
    edges = spark.createDataFrame([(f"u{i}", "hot") for i in range(100)] + [("hot", "u5"), ("hot", "silent"), ("u1", "u1")],
                                  "user1_id string, user2_id string")
    pairs = AO.friends_by_reviews(reviewers, edges)
    assert sorted(map(tuple, pairs.collect())) == sorted((f"u{i}", "hot") for i in range(100))
    assert reviewers.join(pairs, "user_id").count() == 100


def test_likes_of_a_friend_listed_by_many_move_once_a_block(spark):
    # Made-up data for the test: "hot" likes 300 businesses, and 400 users list it as their friend.
    business = spark.createDataFrame([(f"b{i:03}", int(i != 2)) for i in range(300)], "business_id string, is_open int")
    reviews = [(f"b{i:03}", "hot", 5) for i in range(300)] + [("b000", "u0", 1), ("b007", "u1", 4), ("b009", "u1", None)]
    edges = [(f"u{i}", "hot") for i in range(400)] + [("u2", "u1"), ("u2", "u1"), ("u2", "u2"), ("u3", "silent")]
    found = AO.friend_recommendations(business, spark.createDataFrame(reviews, "business_id string, user_id string, stars int"),
                                      spark.createDataFrame(edges, "user1_id string, user2_id string"), k=3)
    got = collections.defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r.position):
        got[r.user_id].append((r.business_id, r.friends_liking))
    assert len(got) == 400
    assert got["u0"] == [("b001", 1), ("b003", 1), ("b004", 1)]
    assert got["u2"] == [("b007", 2), ("b000", 1), ("b001", 1)]
    assert got["u3"] == got["u1"] == [("b000", 1), ("b001", 1), ("b003", 1)]
    # pairs of user and liked business are counted inside the blocks, not by a shuffle that carries each of them
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Window" not in plan
