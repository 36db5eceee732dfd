import pytest

from revstar.operators import normalize as N
from revstar.operators import text as T
from revstar.plans import analytics, database, sentiment
from revstar.plans.inputs import ReviewTables
from tests.handmade import write_source


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_source(spark, str(tmp_path_factory.mktemp("handmade")))


def test_category_dimension_and_bridge(spark, source):
    dim = analytics.category_dimension(spark, source).orderBy("category_id").collect()
    assert [(r.category_id, r.category_name) for r in dim] == [(0, "Bars"), (1, "Restaurants"), (2, "Seafood")]
    assert analytics.category_bridge(spark, source).count() == 6


def test_friend_edges_skip_none_and_strip(spark, source):
    edges = sorted(tuple(r) for r in analytics.friend_edges(spark, source).collect())
    assert edges == [("u1", "u2"), ("u1", "u3"), ("u2", "u1")]


def test_city_review_totals_and_pivot(spark, source):
    totals = sorted(tuple(r) for r in analytics.city_review_totals(spark, source, "toronto").collect())
    assert totals == [(1, 1), (3, 1), (5, 2)]
    pivot = analytics.city_star_pivot(spark, source, "Toronto").collect()
    assert [tuple(pivot[0])] == [("Toronto", 1, 0, 1, 0, 2)]
    assert analytics.city_star_pivot(spark, source, "Nowhere").count() == 0


def test_monthly_counts_use_eastern_wall_time(spark, source):
    rows = sorted(tuple(r) for r in analytics.monthly_review_counts(spark, source, "Toronto", "Restaurants").collect())
    # r1 is 2020-02-29 22:00 Eastern, r2 2020-06-30 23:59:59, r3 2020-07-01 00:00.
    assert rows == [(2, 1), (6, 1), (7, 1), (12, 1)]


def test_jaccard_scores_every_flag_under_its_name(spark, source):
    scores = {r.attribute: r.jaccard for r in analytics.top_jaccard_open(spark, source, "Toronto", 18).collect()}
    assert scores["BikeParking"] == 1.0
    assert scores["HasTV"] == pytest.approx(1 / 3)
    assert all(v == 0.0 for k, v in scores.items() if k not in ("BikeParking", "HasTV"))
    assert len(scores) == 18


def test_top_cities_for_unknown_tag_fails(spark, source):
    with pytest.raises(ValueError, match="no matching tags"):
        analytics.top_cities_for_tag(spark, source, "nothing-like-this")


def test_vocabulary_and_padded_vectors(spark, source):
    t = ReviewTables(spark, source)
    reviews = t.reviews(["line_no", "stars", "text"]).where("stars != 3")
    tokens = T.remove_stop_words(T.tokenize(reviews), t.raw("stop_words"))
    vocab = {r.token: r.token_id for r in T.build_vocabulary(tokens, "line_no").collect()}
    assert vocab == {"__PAD__": 0, "__</e>__": 1, "__UNK__": 2, "Great": 3, "fish": 4, ",": 5,
                     "great": 6, "view": 7, "soup": 8, "cold": 9}
    vocabulary = T.build_vocabulary(tokens, "line_no")
    padded = T.pad_sequences(T.encode_tokens(tokens, vocabulary), "ids", "padded", 3)
    got = {r.review_id: r.padded for r in padded.collect()}
    assert got == {"r1": [5, 6, 7], "r3": [0, 8, 9], "r4": [0, 0, 3], "r5": [0, 0, 0]}


def test_users_parse_wall_time_and_bad_time_is_null(spark, source):
    users = {r.user_id: r.member_since for r in database.normalize_users(spark, source).collect()}
    assert str(users["u1"]) == "2015-01-01 00:00:00"
    assert users["u3"] is None


def test_patch_quarantines_conflicts_and_keeps_null_updates(spark, source):
    patched = {r.business_id: (r.latitude, r.longitude)
               for r in database.patch_business_coordinates(spark, source).collect()}
    assert patched["b1"] == (43.1, -79.1)
    assert patched["b2"] == (None, None)
    assert patched["b3"] == (43.6, -79.3)
    assert "zz" not in patched and len(patched) == 5


def test_lexicon_scores_follow_the_words(spark, source):
    scores = {r.review_id: r for r in sentiment.lexicon_scores(spark, source).collect()}
    assert scores["r1"].compound > 0.5
    assert scores["r3"].compound < 0
    assert scores["r5"].compound == 0.0 and scores["r5"].neu == 0.0


def test_row_slice_keeps_requested_known_columns(spark, source):
    raw = ReviewTables(spark, source).raw("review_raw")
    rows = N.row_slice(raw, "line_no", 1, 3, ["text", "line_no", "nope"]).collect()
    assert [tuple(r) for r in rows] == [(2, "The soup"), (3, "the soup was cold")]


def test_friend_overlap_counts_friends_among_one_business_reviewers(spark, source):
    rows = {r.business_id: (r.reviewers, r.befriended_reviewers, r.befriended_share)
            for r in analytics.friend_overlap_reviewers(spark, source).collect()}
    # u1 and u2 list each other and both reviewed b1 and b2; u3 is u1's friend but only
    # u3 reviewed b4; b3 and b5 have no reviews (b5 is a repeated line, kept once).
    assert rows == {"b1": (2, 2, 1.0), "b2": (2, 2, 1.0), "b3": (0, 0, None),
                    "b4": (1, 0, 0.0), "b5": (0, 0, None)}


def test_friend_overlap_ignores_self_listing_and_repeated_edges(spark):
    from revstar.operators.analytics import friend_overlap_reviewers
    business = spark.createDataFrame([("b1", "X")], "business_id string, city string")
    reviews = spark.createDataFrame(
        [("b1", "a"), ("b1", "a"), ("b1", "b"), ("b1", "c"), ("b1", None), ("b9", "d")],
        "business_id string, user_id string")
    # a lists itself; b lists d twice, and d only reviewed another business; c lists a.
    edges = spark.createDataFrame([("a", "a"), ("b", "d"), ("b", "d"), ("c", "a")],
                                  "user1_id string, user2_id string")
    row = friend_overlap_reviewers(business, reviews, edges).collect()
    assert [(r.reviewers, r.befriended_reviewers) for r in row] == [(3, 2)]


def test_category_rating_spread(spark, source):
    rows = {r.category_name: r for r in analytics.category_rating_spread(spark, source).collect()}
    assert set(rows) == {"Bars", "Restaurants", "Seafood"}
    bars, food, sea = rows["Bars"], rows["Restaurants"], rows["Seafood"]
    assert (bars.businesses, bars.site_stars_mean, bars.review_1star, bars.review_5star) == (2, 1.5, 1, 1)
    assert bars.review_stars_mean == 3.0
    assert [food[f"review_{k}star"] for k in range(1, 6)] == [1, 0, 1, 0, 2]
    assert food.rated_reviews == 4 and food.review_stars_mean == 3.5
    assert sea.site_stars_stddev == pytest.approx(0.5 / 2 ** 0.5)
    assert (sea.site_stars_min, sea.site_stars_max) == (4.5, 5.0)
    assert sea.review_stars_mean == pytest.approx(13 / 3)


def test_user_review_history(spark, source):
    rows = {r.user_id: r for r in analytics.user_review_history(spark, source).collect()}
    assert set(rows) == {"u1", "u2", "u3"}
    u1, u2, u3 = rows["u1"], rows["u2"], rows["u3"]
    assert (u1.reviews, u1.businesses, u1.rated_reviews, u1.mean_stars) == (2, 2, 2, 3.0)
    # First review 2020-02-29 22:00 and last 2020-07-01 00:00, US Eastern wall time.
    assert (str(u1.first_review), str(u1.last_review)) == ("2020-02-29 22:00:00", "2020-07-01 00:00:00")
    assert u1.active_days == 123
    assert u2.mean_stars == 4.0
    assert (u3.reviews, u3.active_days) == (1, 0)


def test_review_length_by_stars_counts_blank_runs_once(spark):
    from revstar.operators import analytics as A
    reviews = spark.createDataFrame([
        (1, "good"),
        (1, None),
        (1, "  two\t\twords  "),
        (5, "café  crème brûlée"),
        (None, "no stars at all"),
    ], "stars int, text string")
    rows = {r.stars: r for r in A.review_length_by_stars(reviews).collect()}
    assert sorted(rows) == [1, 5]
    assert rows[1].reviews == 3 and rows[1].max_length == 14
    assert rows[1].mean_length == pytest.approx((4 + 0 + 14) / 3)
    assert rows[1].mean_words == pytest.approx((1 + 0 + 2) / 3)
    assert (rows[5].reviews, rows[5].max_length, rows[5].mean_words) == (1, 18, 3.0)


def test_open_share_by_city_leaves_unknown_status_out_of_both_means(spark):
    from revstar.operators import analytics as A
    business = spark.createDataFrame([
        ("Toronto", 1, 4.0),
        ("toronto", 0, 2.0),
        ("TORONTO", None, 5.0),
        ("Dover", 1, None),
    ], "city string, is_open int, stars double")
    rows = {r.city_key: r for r in A.open_share_by_city(business).collect()}
    t = rows["toronto"]
    assert (t.businesses, t.open_businesses, t.closed_businesses) == (3, 1, 1)
    assert t.open_share == pytest.approx(1 / 3)
    assert (t.mean_open_stars, t.mean_closed_stars) == (4.0, 2.0)
    d = rows["dover"]
    assert (d.open_share, d.mean_open_stars, d.mean_closed_stars) == (1.0, None, None)


def test_repeat_reviewers_by_business_counts_returning_users_only(spark):
    from revstar.operators import analytics as A
    reviews = spark.createDataFrame([
        ("b1", "u1"), ("b1", "u1"), ("b1", "u1"),
        ("b1", "u2"),
        ("b1", None),
        ("b2", "u1"),
        ("b3", None),
    ], "business_id string, user_id string")
    rows = {r.business_id: r for r in A.repeat_reviewers_by_business(reviews).collect()}
    assert sorted(rows) == ["b1", "b2"]
    b1 = rows["b1"]
    assert (b1.reviews, b1.reviewers, b1.repeat_reviewers) == (4, 2, 1)
    assert b1.repeat_share == pytest.approx(3 / 4)
    assert (rows["b2"].repeat_reviewers, rows["b2"].repeat_share) == (0, 0.0)


def test_deleting_users_refuses_those_with_reviews(spark, scratch):
    # Invented users: "a" wrote a review, "b" and "c" did not; "b" lists itself.
    db = database.ReviewDatabase(spark, f"{scratch}/db", "users_" + scratch.rsplit("-", 1)[1].lower())
    db.write("users", spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "user_id string"))
    edges = [("a", "b"), ("b", "b"), ("b", "c"), ("a", "x"), ("d", "a")]
    db.write("relationships", spark.createDataFrame(edges, "user1_id string, user2_id string"))
    db.write("review", spark.createDataFrame([("a",), ("a",)], "user_id string"))
    asked = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "user_id string")
    got = sorted(tuple(r) for r in database.delete_users(spark, db, asked).collect())
    assert got == [("a", 2, False, 0), ("b", 0, True, 3), ("c", 0, True, 1)]
    assert sorted(r.user_id for r in db.read("users").collect()) == ["a", "d"]
    assert sorted(tuple(r) for r in db.read("relationships").collect()) == [("a", "x"), ("d", "a")]


def test_deleting_a_category_twice_changes_nothing_more(spark, scratch):
    db = database.ReviewDatabase(spark, f"{scratch}/db", "categories_" + scratch.rsplit("-", 1)[1].lower())
    db.write("category_ref", spark.createDataFrame([(0, "Bars"), (1, "bars")], "category_id int, category_name string"))
    db.write("business_category", spark.createDataFrame([("x", 0), ("x", 0), ("y", 1)], "business_id string, category_id int"))
    names = spark.createDataFrame([("Bars",), ("None such",)], "category_name string")
    first, again = ({tuple(r) for r in database.delete_categories(spark, db, names).collect()} for _ in range(2))
    assert first == {("category_ref", 1, 1), ("business_category", 2, 1)}
    assert again == {("category_ref", 0, 1), ("business_category", 0, 1)}
