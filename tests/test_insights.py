"""Ratings, keywords, search, attribute values and closures against plain versions of themselves."""

import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from revstar.operators.attributes import attribute_details
from revstar.operators.ratings import fair_ratings
from revstar.operators.search import business_keywords, index_totals, search, task_count, word_index
from revstar.operators import closures
from revstar.plans import insights as I
from revstar.plans.inputs import ReviewTables
from tests import oracle


@pytest.mark.parametrize("job,sql", [(I.business_rating_history, I.BUSINESS_RATING_HISTORY_SQL),
                                     (I.business_keywords, I.BUSINESS_KEYWORDS_SQL)], ids=["history", "keywords"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    source = oracle.data_dir(scale)
    oracle.assert_same(job(spark, source), sql, source)


def exact_ratings(rows):
    """Business offsets by one dense solve of the normal equations."""
    rows = [r for r in rows if r[2] is not None and 1 <= r[2] <= 5]
    at = {key: i for i, key in enumerate(sorted({("b", r[0]) for r in rows} | {("u", r[1]) for r in rows}))}
    matrix, right, mean = 5.0 * np.eye(len(at)), np.zeros(len(at)), sum(r[2] for r in rows) / len(rows)
    for business, user, stars in rows:
        b, u = at["b", business], at["u", user]
        for i, j in ((b, b), (b, u), (u, b), (u, u)):
            matrix[i, j] += 1
        right[[b, u]] += stars - mean
    offsets = np.linalg.solve(matrix, right)
    return {key[1]: mean + offsets[i] for key, i in at.items() if key[0] == "b"}


def assert_fair(found, rows):
    exact = exact_ratings(rows)
    assert {r.business_id for r in found} == exact.keys()
    assert max(abs(r.fair_stars / exact[r.business_id] - 1) for r in found) < 1e-3


def test_fair_ratings_solve_the_equations(spark):
    pick = random.Random(3)
    # two camps of busy users that hardly meet, a business with half of all reviews, repeats and unusable stars
    rows = [(f"b{pick.randrange(4) + 4 * (u % 2)}", f"u{u}", pick.randint(1, 5 - 2 * (u % 2))) for u in range(8) for _ in range(150)]
    rows += [("hot", f"v{i % 900}", 5 - i % 3) for i in range(1200)] + [("hot", "u0", 1), ("b0", "v1", None), ("none", "v2", 9)]
    found = fair_ratings(spark.createDataFrame(rows, "business_id string, user_id string, stars int")).collect()
    assert_fair(found, rows)
    assert {r.business_id: r.reviews for r in found}["hot"] == 1201


def test_fair_ratings_of_all_reviews(spark, data_root):
    source = f"{data_root}/sf0.001"
    rows = [(r.business_id, r.user_id, r.stars) for r in ReviewTables(spark, source).reviews(["business_id", "user_id", "stars"]).collect()]
    assert_fair(I.fair_business_ratings(spark, source).collect(), rows)


@pytest.mark.parametrize("stars", [[], [4, 4, 4]])
def test_equal_stars_stay_and_no_reviews_give_no_rows(spark, stars):
    rows = [(f"b{i % 2}", f"u{i}", s) for i, s in enumerate(stars)]
    found = fair_ratings(spark.createDataFrame(rows, "business_id string, user_id string, stars int")).collect()
    assert [r.fair_stars for r in found] == [4.0] * min(len(stars), 2)


# Made up for this test: attribute texts, many of them broken on purpose.
ATTRIBUTES = {
    "None": [(None, None)], "True": [(None, "True")], "u'none'": [(None, "none")], "'None'": [(None, "None")], "''": [(None, "")],
    "{}": [], "{ }": [], "{'garage': True, 'lot': None}": [("garage", "True"), ("lot", None)],
    "{u'a' : u'x, y: {z}' ,'b':-1.5}": [("a", "x, y: {z}"), ("b", "-1.5")], "{'a': 1, u'a': 2}": [("a", "2")],
    "{'a': 'None'}": [("a", "None")], "{'': ''}": [("", "")],
    **{text: [(None, text)] for text in (
        "{'a': {'b': 1}}", "{'a': 1,}", "{'a' 1}", "{'a': 1", "{'a': 1}\n", "{a: 1}", "'it's'", "'a\\'", 'u"x"', "", " None", "{'a': x y}",
        "{'a': 1} {'b': 2}", "{,}", "u'x'\n")},
    "{" + ", ".join(f"'k{i}': True" for i in range(20000)) + "}": [(f"k{i}", "True") for i in range(20000)],
}


def test_attribute_texts_are_read_like_literals(spark):
    raw = spark.createDataFrame([(str(i), {"x": text}) for i, text in enumerate(ATTRIBUTES)] + [("null", None), ("value", {"x": None})] * 2,
                                "business_id string, attributes map<string,string>")
    found = sorted((tuple(r) for r in attribute_details(raw).collect()), key=str)
    expected = [(str(i), "x", part, value) for i, rows in enumerate(ATTRIBUTES.values()) for part, value in rows] + [("value", "x", None, None)]
    assert found == sorted(expected, key=str)


def plain(text):
    tokens = re.findall(r"[^\W]+|[^\w\s]", text or "")
    return ["".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.combining(c)).lower() for t in tokens]


def ranked(texts, query):
    words = {key: Counter(plain(text)) for key, text in texts.items()}
    mean = sum(sum(w.values()) for w in words.values()) / len(words)
    scores = {}
    for word in set(plain(query)):
        n = sum(word in w for w in words.values())
        for key, w in words.items():
            if word in w:
                part = math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * w[word] / (w[word] + 0.3 + 0.9 * sum(w.values()) / mean)
                scores[key] = scores.get(key, 0) + part
    best = sorted((-round(score, 6), key) for key, score in scores.items())[:20]
    return [(i + 1, key, pytest.approx(-score, abs=2e-6)) for i, (score, key) in enumerate(best)]


def test_search_finds_the_best_matches(spark):
    pick = random.Random(8)
    kinds = ["Crème", "creme", "CRÈME", "jalapeño", "rude", "the", "the", "naïve", ",", "한국", "x"]
    texts = {f"r{i}": " ".join(pick.choices(kinds, k=pick.randint(1, 12))) for i in range(80)} | {"empty": "", "null": None}
    reviews = spark.createDataFrame(list(texts.items()), "review_id string, text string")
    queries = ["creme JALAPENO", "Crème", "creme", "the the", "nowhere", "", unicodedata.normalize("NFD", "한국")]
    found = search(word_index(reviews), index_totals(reviews), [*queries, "creme"]).orderBy("query", "position").collect()
    for query in queries:
        assert [tuple(r)[1:] for r in found if r.query == query] == ranked(texts, query)
    assert search(word_index(reviews.limit(0)), index_totals(reviews.limit(0)), ["creme"]).count() == 0


def test_second_search_reads_the_stored_index(spark, sf001, monkeypatch):
    first = I.search_reviews(spark, sf001).collect()
    monkeypatch.setattr(I.words, "word_index", None)
    assert I.search_reviews(spark, sf001).collect() == first and first
    plainer = I.search_reviews(spark, sf001, ["CRÈME jalapeño"]).collect()
    assert [tuple(r)[1:] for r in plainer] == [tuple(r)[1:] for r in first if r.query == "creme jalapeno"]


def test_words_of_every_business_are_no_keywords(spark):
    rows = [("a", "1", "Good good PIE 7"), ("a", "2", "good pie"), ("b", "3", "good Ärger"), ("b", "4", None)]
    found = business_keywords(spark.createDataFrame(rows, "business_id string, review_id string, text string")).collect()
    assert sorted(tuple(r)[:4] for r in found) == [("a", 1, "pie", 2), ("b", 1, "ärger", 1)]


def test_closed_businesses_rank_above_open_ones(spark, data_root, scratch):
    source = f"{data_root}/sf0.1"
    rows = I.predict_closures(spark, source).collect()
    closed, opened = ([r.probability for r in rows if r.held_out and r.closed == c] for c in (True, False))
    assert len(rows) == ReviewTables(spark, source).business.count()
    assert np.mean([(a > b) + 0.5 * (a == b) for a in closed for b in opened]) > 0.75


def test_held_out_status_changes_no_probability(spark, sf001, scratch):
    tables = ReviewTables(spark, sf001)
    reviews = tables.reviews(["business_id", "stars", "date"])
    traits = closures.business_traits(tables.business_records, reviews)
    turned = traits.selectExpr("* EXCEPT (closed)", "closed <> held_out AS closed")
    found = []
    for name, rows in (("as_is", traits), ("turned", turned)):
        closures.learn_closures(rows, f"{scratch}/{name}")
        found.append({r.business_id: r.probability for r in closures.score_closures(rows, f"{scratch}/{name}").collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-9) and all(0 <= p <= 1 for p in found[0].values())


def test_words_are_counted_within_their_review(spark):
    # Made-up reviews for the test.
    texts = {"r1": "so so good, SO good", "r2": "Café café", "r3": "", "r4": None}
    index = word_index(spark.createDataFrame(list(texts.items()), "review_id string, text string"))
    assert {(r.word, r.review_id): (r.times, r.length) for r in index.collect()} == {
        ("so", "r1"): (3, 6), ("good", "r1"): (2, 6), (",", "r1"): (1, 6), ("cafe", "r2"): (2, 2)}
    # no table of words fills the memory of a task that reads many reviews
    assert "Aggregate" not in index._jdf.queryExecution().executedPlan().toString()


def test_words_of_businesses_are_dealt_out_before_they_are_counted(spark):
    assert task_count(spark, 10) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert task_count(spark, 50_000_001) == 1001  # more reviews give more tasks, not larger ones
    # Made-up reviews for the test.
    reviews = spark.createDataFrame([("r1", "a", "soup soup"), ("r2", "b", "cake")], "review_id string, business_id string, text string")
    plan = business_keywords(reviews)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(business_id" in plan and "REPARTITION_BY_NUM" in plan
