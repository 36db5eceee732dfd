"""Rating, category, city and seasonality questions over the normalised tables.

Fact rows (reviews) are always aggregated per business before they meet the business
table (aggregation below the join): the partial aggregate collapses a hot business on
the map side, so a business holding a tenth of all reviews never
becomes one oversized join or shuffle partition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.functions.columns import city_key
from revstar.operators.ids import dense_index
from revstar.operators.lookup import list_starts, look_up, one_array
from revstar.schemas import FLAG_COLUMNS
from revstar.sources.storage import materialize

STAR_VALUES = [1, 2, 3, 4, 5]
PIVOT_NAMES = [f"total_{k}star_reviews" for k in STAR_VALUES]
SUM_NAMES = ["sum_one_star", "sum_two_star", "sum_three_star", "sum_four_star", "sum_five_star"]


def in_city(business: DataFrame, city: str) -> DataFrame:
    """Businesses whose city, lower-cased, equals the lower-cased parameter."""
    return business.where(city_key("city") == F.lower(F.lit(city)))


def star_counts_per_business(reviews: DataFrame) -> DataFrame:
    """Per business_id: all its reviews and the number with exactly 1..5 stars."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("stars") == k).alias(n) for k, n in zip(STAR_VALUES, SUM_NAMES)],
    )


def reviews_per_business_and_stars(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("stars").isNotNull()).groupBy("business_id", "stars").agg(
        F.count(F.lit(1)).alias("n"))


def city_review_totals(business: DataFrame, reviews: DataFrame, city: str) -> DataFrame:
    """(stars, total_count) of the reviews of a city's businesses; null stars left out."""
    ids = in_city(business, city).select("business_id")
    return (
        reviews_per_business_and_stars(reviews).join(ids, "business_id")
        .groupBy("stars").agg(F.sum("n").alias("total_count"))
        .orderBy("stars")
    )


def city_star_pivot(business: DataFrame, reviews: DataFrame, city: str) -> DataFrame:
    """One row of 1..5-star totals for a city; no row when it has no reviews."""
    ids = in_city(business, city).select("business_id")
    per_business = star_counts_per_business(reviews).join(ids, "business_id")
    return per_business.groupBy(F.lit(city).alias("city")).agg(
        *[F.sum(s).alias(p) for s, p in zip(SUM_NAMES, PIVOT_NAMES)])


def all_city_star_pivot(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """1..5-star totals for every city key with at least one review."""
    cities = business.select("business_id", city_key("city").alias("city_key"))
    per_business = star_counts_per_business(reviews).join(cities, "business_id")
    return per_business.groupBy("city_key").agg(
        *[F.sum(s).alias(p) for s, p in zip(SUM_NAMES, PIVOT_NAMES)])


def business_star_counts(reviews: DataFrame) -> DataFrame:
    return star_counts_per_business(reviews)


def like_no_escape(value, pattern: str):
    """Case-insensitive SQL LIKE where only % and _ are special (no escape character)."""
    escape = next(ch for ch in "\u0001\u0002\u0003" if ch not in pattern)
    return F.like(F.lower(value), F.lower(F.lit(pattern)), F.lit(escape))


def search_categories(dimension: DataFrame, pattern: str, limit: int | None = 10) -> DataFrame:
    """Categories whose name matches the pattern, the ``limit`` lowest ids."""
    found = dimension.where(like_no_escape(F.col("category_name"), pattern)).orderBy("category_id")
    return found.limit(limit) if limit is not None else found


def businesses_listing(bridge: DataFrame, category_ids: DataFrame) -> DataFrame:
    """Distinct business_id listing any of the given categories."""
    return bridge.join(category_ids, "category_id", "left_semi").select("business_id").distinct()


def top_cities_for_tag(business: DataFrame, bridge: DataFrame, dimension: DataFrame,
                       tag: str, k: int | None = None) -> DataFrame:
    """Cities by number of businesses carrying the first category matching ``tag``.

    Raises ``ValueError('no matching tags')`` when no category matches.
    """
    chosen = search_categories(dimension, tag, limit=None).agg(F.min("category_id")).first()[0]
    if chosen is None:
        raise ValueError("no matching tags")
    ids = businesses_listing(bridge, dimension.where(F.col("category_id") == chosen))
    ranked = (
        business.join(ids, "business_id").groupBy("city")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("city"))
    )
    return ranked.limit(k) if k is not None else ranked


def businesses_in_category(business: DataFrame, bridge: DataFrame, dimension: DataFrame,
                           category_name: str, city: str) -> DataFrame:
    ids = businesses_listing(bridge, dimension.where(F.col("category_name") == category_name))
    return in_city(business, city).join(ids, "business_id").select(
        "business_id", "name", "stars", "latitude", "longitude")


def city_attributes(business: DataFrame, flags: DataFrame, city: str,
                    limit: int | None = None) -> DataFrame:
    rows = in_city(business, city).join(flags, "business_id").select(
        "business_id", "name", "is_open", *FLAG_COLUMNS)
    return rows.orderBy("business_id").limit(limit) if limit is not None else rows


def reviews_per_business_and_month(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("date").isNotNull())
        .groupBy("business_id", F.month("date").alias("mnths"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_review_counts(business: DataFrame, reviews: DataFrame, bridge: DataFrame,
                          dimension: DataFrame, city: str, category_name: str) -> DataFrame:
    """Reviews per month of year (local wall time, years pooled) for a city and category."""
    listing = businesses_listing(bridge, dimension.where(F.col("category_name") == category_name))
    ids = in_city(business, city).select("business_id").join(listing, "business_id")
    return (
        reviews_per_business_and_month(reviews).join(ids, "business_id")
        .groupBy("mnths").agg(F.sum("n").alias("cnt"))
        .orderBy("mnths")
    )


def seasonality_by_city_category(business: DataFrame, reviews: DataFrame, bridge: DataFrame,
                                 dimension: DataFrame) -> DataFrame:
    """Month-of-year review counts for every (city key, category) pair."""
    pairs = bridge.distinct().join(
        business.select("business_id", city_key("city").alias("city_key")), "business_id")
    return (
        reviews_per_business_and_month(reviews).join(pairs, "business_id")
        .groupBy("city_key", "category_id", "mnths").agg(F.sum("n").alias("cnt"))
        .join(dimension, "category_id")
        .select("city_key", "category_name", "mnths", "cnt")
    )


def category_business_counts(bridge: DataFrame, dimension: DataFrame) -> DataFrame:
    """(category_name, cnt): distinct businesses listing each category."""
    return (
        bridge.distinct().groupBy("category_id").agg(F.count(F.lit(1)).alias("cnt"))
        .join(dimension, "category_id").select("category_name", "cnt")
    )


def top_categories(bridge: DataFrame, dimension: DataFrame, k: int = 50) -> DataFrame:
    return (
        category_business_counts(bridge, dimension)
        .orderBy(F.col("cnt").desc(), F.col("category_name")).limit(k)
    )


def category_city_ranking(business: DataFrame, bridge: DataFrame, dimension: DataFrame) -> DataFrame:
    """For every category, its cities by number of listing businesses, ties sharing a rank.

    The window is partitioned by category, and a category has at most one row per city.
    """
    counts = (
        bridge.distinct().join(business.select("business_id", "city"), "business_id")
        .groupBy("category_id", "city").agg(F.count(F.lit(1)).alias("cnt"))
    )
    by_count = Window.partitionBy("category_id").orderBy(F.col("cnt").desc())
    return (
        counts.withColumn("city_rank", F.rank().over(by_count).cast("int"))
        .join(dimension, "category_id")
        .select("category_name", "city", "cnt", "city_rank")
    )


def reconcile_review_counts(business: DataFrame, reviews: DataFrame) -> DataFrame:
    stored = reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("stored_count"))
    return (
        business.select("business_id", F.col("review_count").alias("claimed_count"))
        .join(stored, "business_id", "left")
        .select("business_id", "claimed_count",
                F.coalesce("stored_count", F.lit(0)).alias("stored_count"))
        .withColumn("difference", F.col("stored_count") - F.col("claimed_count"))
    )


def friend_degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree per user id in one aggregation (hot ids combine map-side)."""
    ends = edges.select(
        F.explode(F.array(
            F.struct(F.col("user1_id").alias("user_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
            F.struct(F.col("user2_id").alias("user_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
        )).alias("e"))
    return ends.groupBy(F.col("e.user_id").alias("user_id")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"))


def approx_distinct_reviewers_by_city(business: DataFrame, reviews: DataFrame,
                                      lg_config_k: int = 14) -> DataFrame:
    """Reviews and estimated distinct reviewers per city key.

    Each business first builds an HLL sketch of its reviewers; the sketches (not the
    reviews) are joined to the business table and unioned per city, so the plan is
    mergeable and a hot business is summarised map-side.  lgConfigK 14 keeps the
    relative error near 1%.
    """
    sketches = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("user_id", lg_config_k).alias("sk"))
    cities = business.select("business_id", city_key("city").alias("city_key"))
    return (
        sketches.join(cities, "business_id").groupBy("city_key")
        .agg(F.sum("n").alias("reviews"), F.hll_union_agg("sk").alias("sk"))
        .select("city_key", "reviews",
                F.greatest(F.hll_sketch_estimate("sk"), F.lit(1)).cast("double").alias("reviewers_est"))
    )


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of review length (code points) per star value."""
    valid = reviews.where(F.col("text").isNotNull() & F.col("stars").isin(STAR_VALUES))
    q = F.percentile_approx(F.length("text"), [0.5, 0.9], accuracy)
    return valid.groupBy("stars").agg(F.count(F.lit(1)).alias("reviews"), q.alias("q")).select(
        "stars", "reviews", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"))


def review_vote_totals(reviews: DataFrame) -> DataFrame:
    """Per star value: reviews and the total and mean useful, funny and cool votes.

    A null vote counts as no vote in the totals and is left out of the means.
    """
    votes = ["useful", "funny", "cool"]
    return reviews.where(F.col("stars").isNotNull()).groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias(f"{v}_total") for v in votes],
        *[F.avg(v).alias(f"{v}_mean") for v in votes],
    )


def open_share_by_city(business: DataFrame) -> DataFrame:
    """Per city key: businesses, open and closed ones, the open share, and the mean
    site rating of open and of closed businesses.

    A null ``is_open`` counts as neither open nor closed; the share is over all
    businesses of the city.
    """
    is_open, stars = F.col("is_open"), F.col("stars")
    return business.groupBy(city_key("city").alias("city_key")).agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count_if(is_open == 1).alias("open_businesses"),
        F.count_if(is_open == 0).alias("closed_businesses"),
        (F.count_if(is_open == 1) / F.count(F.lit(1))).alias("open_share"),
        F.avg(F.when(is_open == 1, stars)).alias("mean_open_stars"),
        F.avg(F.when(is_open == 0, stars)).alias("mean_closed_stars"),
    )


WORD_GAP = r"[ \t\n\r\f]+"


def review_length_by_stars(reviews: DataFrame) -> DataFrame:
    """Per star value: reviews, mean and longest text length in characters, and mean
    words (runs of non-blank characters).

    A null text counts as length 0 with no words; rows with null stars are left out.
    Few groups, so the partial aggregate leaves each map task a handful of rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.size(F.filter(F.split(text, WORD_GAP), lambda w: w != ""))
    return reviews.where(F.col("stars").isNotNull()).groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.length(text)).alias("mean_length"),
        F.max(F.length(text)).alias("max_length"),
        F.avg(words).alias("mean_words"),
    )


def rating_gap_by_business(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per business: the site's claimed rating against the mean of its stored reviews'
    valid (1-5) stars.  Reviews are reduced to one row per business before the join."""
    valid = reviews.where(F.col("stars").isin(STAR_VALUES))
    per_business = valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("rated_reviews"), F.avg("stars").alias("mean_review_stars"))
    return (
        business.select("business_id", city_key("city").alias("city_key"),
                        F.col("stars").alias("site_stars"))
        .join(per_business, "business_id", "left")
        .select("business_id", "city_key", "site_stars",
                F.coalesce("rated_reviews", F.lit(0)).alias("rated_reviews"), "mean_review_stars",
                (F.col("site_stars") - F.col("mean_review_stars")).alias("gap"))
    )


def yearly_city_trend(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per city key and calendar year of the local review time, with the change
    against the year before, which counts 0 when it had none; a city's first year has no change.  Reviews are counted per business
    and year first; the window runs per city over at most one row per year."""
    per_business = reviews.where(F.col("date").isNotNull()).groupBy(
        "business_id", F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    cities = business.select("business_id", city_key("city").alias("city_key"))
    per_city = per_business.join(cities, "business_id").groupBy("city_key", "year").agg(
        F.sum("n").alias("reviews"))
    order = Window.partitionBy("city_key").orderBy("year")
    gap = F.col("year") - F.lag("year").over(order)
    previous = F.when(gap == 1, F.lag("reviews").over(order)).when(gap > 1, 0)
    return per_city.withColumn("change", F.col("reviews") - previous)


def category_rating_spread(business: DataFrame, reviews: DataFrame, bridge: DataFrame,
                           dimension: DataFrame) -> DataFrame:
    """Per category: the spread of its businesses' site ratings (count, mean, sample
    standard deviation, range) and of its reviews' valid 1..5 stars (a count per star
    value and the mean).

    Reviews are reduced to one row of star counts per business before they meet the
    bridge, and a business listed twice under one category counts once, so a category
    holding a third of all businesses is summed map-side like any other.
    """
    counts = star_counts_per_business(reviews.where(F.col("stars").isin(STAR_VALUES)))
    pairs = bridge.select("business_id", "category_id").distinct()
    sites = business.select("business_id", F.col("stars").alias("site_stars"))
    rows = pairs.join(sites, "business_id", "left").join(counts, "business_id", "left")
    star_totals = [F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(f"review_{k}star")
                   for k, s in zip(STAR_VALUES, SUM_NAMES)]
    per_category = rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.count("site_stars").alias("rated_businesses"),
        F.avg("site_stars").alias("site_stars_mean"),
        F.stddev_samp("site_stars").alias("site_stars_stddev"),
        F.min("site_stars").alias("site_stars_min"),
        F.max("site_stars").alias("site_stars_max"),
        *star_totals,
    )
    rated = sum((F.col(f"review_{k}star") for k in STAR_VALUES), F.lit(0))
    weighted = sum((F.col(f"review_{k}star") * k for k in STAR_VALUES), F.lit(0))
    return (
        per_category.join(dimension.select("category_id", "category_name"), "category_id")
        .withColumn("rated_reviews", rated)
        .withColumn("review_stars_mean",
                    F.when(F.col("rated_reviews") > 0, weighted / F.col("rated_reviews")))
        .select("category_id", "category_name", "businesses", "rated_businesses",
                "site_stars_mean", "site_stars_stddev", "site_stars_min", "site_stars_max",
                *[f"review_{k}star" for k in STAR_VALUES], "rated_reviews", "review_stars_mean")
    )


def friends_by_reviews(reviewers: DataFrame, edges: DataFrame) -> DataFrame:
    """Each pair of friends who both wrote reviews once, whoever lists the other: ``user_id`` is the one who
    reviewed fewer businesses, ``friend_id`` the other."""
    written = reviewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = edges.where("user1_id <> user2_id").select(
        F.least("user1_id", "user2_id").alias("a"), F.greatest("user1_id", "user2_id").alias("b")).distinct()
    counted = (pairs.join(written.select(F.col("user_id").alias("a"), F.col("n").alias("a_n")), "a")
               .join(written.select(F.col("user_id").alias("b"), F.col("n").alias("b_n")), "b"))
    a_first = F.col("a_n") <= F.col("b_n")
    return counted.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("user_id"),
                          F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("friend_id"))


def friend_overlap_reviewers(business: DataFrame, reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Per business: its distinct reviewers and how many of them are friends (either one
    lists the other) of another reviewer of the same business.

    Each pair of friends is looked at once, from the friend who reviewed fewer businesses: each of
    these is kept if the other one reviewed it too (a semi join on business and friend).  So a
    user with very many reviews whom very many users list costs no more than the reviews of
    those users, and reviewers of one business are never paired with each other.
    """
    reviewers = materialize(reviews.where(F.col("user_id").isNotNull())
                            .select("business_id", "user_id").distinct())
    friends = friends_by_reviews(reviewers, edges)
    friend_reviews = reviewers.select("business_id", F.col("user_id").alias("friend_id"))
    befriended = (
        reviewers.join(friends, "user_id")
        .join(friend_reviews, ["business_id", "friend_id"], "left_semi")
        .select("business_id", F.explode(F.array("user_id", "friend_id")).alias("user_id")).distinct()
        .groupBy("business_id").agg(F.count(F.lit(1)).alias("befriended_reviewers"))
    )
    per_business = reviewers.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviewers"))
    return (
        business.select("business_id", city_key("city").alias("city_key"))
        .join(per_business, "business_id", "left")
        .join(befriended, "business_id", "left")
        .select("business_id", "city_key",
                F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
                F.coalesce("befriended_reviewers", F.lit(0)).alias("befriended_reviewers"))
        .withColumn("befriended_share",
                    F.when(F.col("reviewers") > 0, F.col("befriended_reviewers") / F.col("reviewers")))
    )


def user_review_history(users: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per user: reviews written, distinct businesses reviewed, mean of the valid 1..5
    stars, and the first and last review time with the days between them.

    Reviews are counted per (user, business) first, so a user holding a third of all
    reviews is combined map-side before the per-user aggregate; users without reviews
    keep a row with zero counts.
    """
    per_pair = reviews.where(F.col("user_id").isNotNull()).groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("stars").isin(STAR_VALUES)).alias("rated"),
        F.sum(F.when(F.col("stars").isin(STAR_VALUES), F.col("stars"))).alias("star_sum"),
        F.min("date").alias("first_review"), F.max("date").alias("last_review"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("n").alias("reviews"), F.count(F.lit(1)).alias("businesses"),
        F.sum("rated").alias("rated_reviews"), F.sum("star_sum").alias("star_sum"),
        F.min("first_review").alias("first_review"), F.max("last_review").alias("last_review"))
    return (
        users.select("user_id", "name").join(per_user, "user_id", "left")
        .select("user_id", "name",
                F.coalesce("reviews", F.lit(0)).alias("reviews"),
                F.coalesce("businesses", F.lit(0)).alias("businesses"),
                F.coalesce("rated_reviews", F.lit(0)).alias("rated_reviews"),
                F.when(F.col("rated_reviews") > 0, F.col("star_sum") / F.col("rated_reviews"))
                .alias("mean_stars"),
                "first_review", "last_review",
                F.datediff(F.to_date("last_review"), F.to_date("first_review")).alias("active_days"))
    )


def repeat_reviewers_by_business(reviews: DataFrame) -> DataFrame:
    """Per business: reviews, distinct reviewers, reviewers who came back (more than one
    review of the business) and the share of its reviews written by them.

    Reviews without a user are left out.  The first aggregate is keyed by (business,
    user), so a business holding a third of all reviews is spread over many tasks and
    summed map-side; the second sees at most one row per reviewer of a business.
    """
    per_pair = reviews.where(F.col("user_id").isNotNull()).groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"))
    repeat = F.col("n") > 1
    return per_pair.groupBy("business_id").agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("reviewers"),
        F.count_if(repeat).alias("repeat_reviewers"),
        (F.sum(F.when(repeat, F.col("n")).otherwise(0)) / F.sum("n")).alias("repeat_share"),
    )


def friend_recommendations(business: DataFrame, reviews: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """For each user the ``k`` open businesses that most of their friends like (more than three
    stars) and that they haven't reviewed, numbered from 1; ties go to the smaller id.

    Friends are those the user lists.  Each friend counts once per business.  Users are dealt
    into blocks, and a block gets the likes of a friend once, however many of its users list that
    friend.  So pairs of user and liked business are counted where they arise and never move.
    """
    numbered = dense_index(business.where("is_open = 1 AND business_id IS NOT NULL").select("business_id").distinct(),
                           ["business_id"], "number")
    rated = reviews.select("user_id", "business_id", "stars").join(numbered, "business_id").groupBy("user_id").agg(
        F.collect_set("number").alias("reviewed"), F.collect_set(F.when(F.col("stars") > 3, F.col("number"))).alias("likes"))
    rated = materialize(rated.where("user_id IS NOT NULL"))
    friends = edges.where("user1_id <> user2_id").groupBy(F.col("user1_id").alias("user_id")).agg(
        F.collect_set("user2_id").alias("friends"))
    rows = materialize(friends.join(rated.select("user_id", "reviewed"), "user_id", "left").withColumn(
        "reviewed", F.coalesce("reviewed", F.array().cast("array<bigint>"))))
    likes = rated.where(F.size("likes") > 0).select(F.col("user_id").alias("friends"), "likes")

    def best(users: pa.Table, known: pa.Table) -> pa.Table:
        listed, liked, reviewed = one_array(users["friends"]), one_array(known["likes"]), one_array(users["reviewed"])
        friend = pc.fill_null(pc.index_in(listed.flatten(), value_set=one_array(known["friends"])), -1).to_numpy(zero_copy_only=False)
        likes_of = np.split(liked.flatten().to_numpy(zero_copy_only=False), list_starts(liked)[1:-1])
        seen_by = np.split(reviewed.flatten().to_numpy(zero_copy_only=False), list_starts(reviewed)[1:-1])
        found = []
        for user, (mine, seen) in enumerate(zip(np.split(friend, list_starts(listed)[1:-1]), seen_by)):
            mine = mine[mine >= 0]
            if len(mine):
                top, liking = most_frequent(np.concatenate([likes_of[f] for f in mine]), seen, k)
                found.append((np.full(len(top), user), np.arange(1, len(top) + 1), top, liking))
        who, position, number, liking = (np.concatenate(c) for c in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"user_id": one_array(users["user_id"]).take(pa.array(who)), "position": pa.array(position, pa.int32()),
                         "number": number, "friends_liking": liking})

    found = look_up(rows, "user_id", "friends", likes, best, "user_id string, position int, number bigint, friends_liking bigint")
    return found.join(numbered, "number").select("user_id", "position", "business_id", "friends_liking")


def most_frequent(values: np.ndarray, without: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` most frequent values and how often each occurs, those in ``without`` left out; ties go to the smaller value."""
    values, times = np.unique(values, return_counts=True)
    if len(without):
        new = ~np.isin(values, without)
        values, times = values[new], times[new]
    if len(values) > k:  # all that may be among the first k, so that few are sorted
        often = times >= np.partition(times, -k)[-k]
        values, times = values[often], times[often]
    first = np.argsort(-times, kind="stable")[:k]
    return values[first], times[first]
