"""Analytical jobs over one input folder: each takes (spark, source_dir) and returns the
answer as a DataFrame.  Parameters default to example values; pass your own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.operators import analytics as A
from revstar.operators import graph, places
from revstar.operators import normalize as N
from revstar.operators import stats as X
from revstar.plans.inputs import ReviewTables
from revstar.schemas import ATTRIBUTE_KEYS, FLAG_COLUMNS

EXAMPLE_CITY = "Larkfield"
EXAMPLE_CATEGORY = "Seafood"
EXAMPLE_SEASON_CATEGORY = "Restaurants"
EXAMPLE_TAG = "seafood"
EXAMPLE_PATTERN = "%restaurant%"

_STAR_COLUMNS = ["business_id", "stars"]


def city_review_totals(spark: SparkSession, source_dir: str, city: str = EXAMPLE_CITY) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.city_review_totals(t.business, t.reviews(_STAR_COLUMNS), city)


def city_star_pivot(spark: SparkSession, source_dir: str, city: str = EXAMPLE_CITY) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.city_star_pivot(t.business, t.reviews(_STAR_COLUMNS), city)


def all_city_star_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.all_city_star_pivot(t.business, t.reviews(_STAR_COLUMNS))


def business_star_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.business_star_counts(t.reviews(_STAR_COLUMNS))


def search_categories(spark: SparkSession, source_dir: str, pattern: str = EXAMPLE_PATTERN,
                      limit: int = 10) -> DataFrame:
    return A.search_categories(ReviewTables(spark, source_dir).dimension, pattern, limit)


def top_cities_for_tag(spark: SparkSession, source_dir: str, tag: str = EXAMPLE_TAG) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.top_cities_for_tag(t.business, t.bridge, t.dimension, tag)


def businesses_in_category(spark: SparkSession, source_dir: str,
                           category_name: str = EXAMPLE_CATEGORY,
                           city: str = EXAMPLE_CITY) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.businesses_in_category(t.business, t.bridge, t.dimension, category_name, city)


def city_attributes(spark: SparkSession, source_dir: str, city: str = EXAMPLE_CITY,
                    limit: int | None = None) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.city_attributes(t.business, t.flags, city, limit)


def monthly_review_counts(spark: SparkSession, source_dir: str, city: str = EXAMPLE_CITY,
                          category_name: str = EXAMPLE_SEASON_CATEGORY) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.monthly_review_counts(t.business, t.reviews(["business_id", "date"]), t.bridge,
                                   t.dimension, city, category_name)


def seasonality_by_city_category(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.seasonality_by_city_category(t.business, t.reviews(["business_id", "date"]),
                                          t.bridge, t.dimension)


def top_categories(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.top_categories(t.bridge, t.dimension, k)


def category_city_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.category_city_ranking(t.business, t.bridge, t.dimension)


def reconcile_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.reconcile_review_counts(t.business, t.reviews(["business_id"]))


def friend_degrees(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.friend_degrees(ReviewTables(spark, source_dir).edges)


def approx_distinct_reviewers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.approx_distinct_reviewers_by_city(t.business, t.reviews(["business_id", "user_id"]))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.approx_review_length_quantiles(t.reviews(["stars", "text"]))


def review_vote_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.review_vote_totals(t.reviews(["stars", "useful", "funny", "cool"]))


def open_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.open_share_by_city(ReviewTables(spark, source_dir).business)


def review_length_by_stars(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.review_length_by_stars(t.reviews(["stars", "text"]))


def rating_gap_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.rating_gap_by_business(t.business, t.reviews(["business_id", "stars"]))


def yearly_city_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.yearly_city_trend(t.business, t.reviews(["business_id", "date"]))


def category_rating_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.category_rating_spread(t.business, t.reviews(["business_id", "stars"]), t.bridge,
                                    t.dimension)


def friend_overlap_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.friend_overlap_reviewers(t.business, t.reviews(["business_id", "user_id"]), t.edges)


def user_review_history(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.user_review_history(t.users, t.reviews(["business_id", "user_id", "stars", "date"]))


def repeat_reviewers_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.repeat_reviewers_by_business(t.reviews(["business_id", "user_id"]))


def friend_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return A.friend_recommendations(t.business, t.reviews(["business_id", "user_id", "stars"]), t.edges, k)


# Entity-level outputs of the normalisation step.

def user_influence(spark: SparkSession, source_dir: str) -> DataFrame:
    return graph.user_influence(ReviewTables(spark, source_dir).edges)


def nearby_competitors(spark: SparkSession, source_dir: str, km: float = 2.0) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return places.nearby_competitors(t.business, t.bridge, km)


def attribute_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return N.attribute_keys(ReviewTables(spark, source_dir).raw("business_raw"))


def attribute_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return ReviewTables(spark, source_dir).flags


def category_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return ReviewTables(spark, source_dir).dimension


def category_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    return ReviewTables(spark, source_dir).bridge


def friend_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    return ReviewTables(spark, source_dir).edges


def review_row_slice(spark: SparkSession, source_dir: str, start: int = 1000, stop: int = 2000,
                     columns: tuple[str, ...] = ("line_no", "stars", "text")) -> DataFrame:
    raw = ReviewTables(spark, source_dir).raw("review_raw")
    return N.row_slice(raw, "line_no", start, stop, list(columns))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the raw tables, used as test oracles.
# ---------------------------------------------------------------------------

NORMALIZED_VIEWS_SQL = r"""
business AS (
  SELECT DISTINCT ON (business_id) business_id, name, address, city, state, postal_code,
         latitude, longitude, stars, review_count, is_open, attributes, categories
  FROM business_raw
),
reviews AS (
  SELECT review_id, line_no, business_id, user_id, CAST(trunc(stars) AS INTEGER) AS stars,
         useful, funny, cool, text,
         timezone('America/New_York', timezone('UTC', try_strptime(date, '%Y-%m-%d %H:%M:%S'))) AS date
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) AS rn
        FROM review_raw) WHERE rn = 1
),
pieces AS (
  SELECT business_id,
         regexp_replace(unnest(string_split(categories, ',')), '^\s+|\s+$', '', 'g') AS category_name
  FROM business WHERE categories IS NOT NULL
),
dimension AS (
  SELECT CAST(row_number() OVER (ORDER BY category_name) - 1 AS INTEGER) AS category_id, category_name
  FROM (SELECT DISTINCT category_name FROM pieces WHERE length(category_name) > 0)
),
bridge AS (
  SELECT p.business_id, d.category_id FROM pieces p JOIN dimension d USING (category_name)
)
"""


def with_normalized_views(body: str) -> str:
    """Reference SQL over the normalised views defined above."""
    return "WITH " + NORMALIZED_VIEWS_SQL + body


_with = with_normalized_views


CITY_REVIEW_TOTALS_SQL = _with(f"""
SELECT r.stars, count(*) AS total_count
FROM reviews r JOIN business b USING (business_id)
WHERE lower(b.city) = lower('{EXAMPLE_CITY}') AND r.stars IS NOT NULL
GROUP BY r.stars
""")

CITY_STAR_PIVOT_SQL = _with(f"""
SELECT '{EXAMPLE_CITY}' AS city,
  count(*) FILTER (WHERE r.stars = 1) AS total_1star_reviews,
  count(*) FILTER (WHERE r.stars = 2) AS total_2star_reviews,
  count(*) FILTER (WHERE r.stars = 3) AS total_3star_reviews,
  count(*) FILTER (WHERE r.stars = 4) AS total_4star_reviews,
  count(*) FILTER (WHERE r.stars = 5) AS total_5star_reviews
FROM reviews r JOIN business b USING (business_id)
WHERE lower(b.city) = lower('{EXAMPLE_CITY}')
HAVING count(*) > 0
""")

ALL_CITY_STAR_PIVOT_SQL = _with("""
SELECT lower(b.city) AS city_key,
  count(*) FILTER (WHERE r.stars = 1) AS total_1star_reviews,
  count(*) FILTER (WHERE r.stars = 2) AS total_2star_reviews,
  count(*) FILTER (WHERE r.stars = 3) AS total_3star_reviews,
  count(*) FILTER (WHERE r.stars = 4) AS total_4star_reviews,
  count(*) FILTER (WHERE r.stars = 5) AS total_5star_reviews
FROM reviews r JOIN business b USING (business_id)
GROUP BY 1
""")

BUSINESS_STAR_COUNTS_SQL = _with("""
SELECT business_id, count(*) AS reviews,
  count(*) FILTER (WHERE stars = 1) AS sum_one_star,
  count(*) FILTER (WHERE stars = 2) AS sum_two_star,
  count(*) FILTER (WHERE stars = 3) AS sum_three_star,
  count(*) FILTER (WHERE stars = 4) AS sum_four_star,
  count(*) FILTER (WHERE stars = 5) AS sum_five_star
FROM reviews GROUP BY business_id
""")

SEARCH_CATEGORIES_SQL = _with(f"""
SELECT category_id, category_name FROM dimension
WHERE lower(category_name) LIKE lower('{EXAMPLE_PATTERN}')
ORDER BY category_id LIMIT 10
""")

TOP_CITIES_FOR_TAG_SQL = _with(f"""
, chosen AS (SELECT min(category_id) AS category_id FROM dimension
             WHERE lower(category_name) LIKE lower('{EXAMPLE_TAG}'))
SELECT b.city, count(DISTINCT b.business_id) AS cnt
FROM business b JOIN bridge USING (business_id) JOIN chosen USING (category_id)
GROUP BY b.city ORDER BY cnt DESC, b.city
""")

BUSINESSES_IN_CATEGORY_SQL = _with(f"""
SELECT business_id, name, stars, latitude, longitude FROM business
WHERE lower(city) = lower('{EXAMPLE_CITY}') AND business_id IN (
  SELECT business_id FROM bridge JOIN dimension USING (category_id)
  WHERE category_name = '{EXAMPLE_CATEGORY}')
""")

MONTHLY_REVIEW_COUNTS_SQL = _with(f"""
SELECT CAST(month(r.date) AS INTEGER) AS mnths, count(*) AS cnt
FROM reviews r JOIN business b USING (business_id)
WHERE r.date IS NOT NULL AND lower(b.city) = lower('{EXAMPLE_CITY}') AND b.business_id IN (
  SELECT business_id FROM bridge JOIN dimension USING (category_id)
  WHERE category_name = '{EXAMPLE_SEASON_CATEGORY}')
GROUP BY 1
""")

SEASONALITY_BY_CITY_CATEGORY_SQL = _with("""
, pairs AS (SELECT DISTINCT business_id, category_id FROM bridge)
SELECT lower(b.city) AS city_key, d.category_name, CAST(month(r.date) AS INTEGER) AS mnths,
       count(*) AS cnt
FROM reviews r JOIN business b USING (business_id) JOIN pairs p USING (business_id)
     JOIN dimension d USING (category_id)
WHERE r.date IS NOT NULL
GROUP BY 1, 2, 3
""")

TOP_CATEGORIES_SQL = _with("""
SELECT d.category_name, count(DISTINCT br.business_id) AS cnt
FROM bridge br JOIN dimension d USING (category_id)
GROUP BY d.category_name ORDER BY cnt DESC, d.category_name LIMIT 50
""")

CATEGORY_CITY_RANKING_SQL = _with("""
, counts AS (
  SELECT d.category_name, b.city, count(DISTINCT b.business_id) AS cnt
  FROM bridge br JOIN dimension d USING (category_id) JOIN business b USING (business_id)
  GROUP BY 1, 2)
SELECT category_name, city, cnt,
       CAST(rank() OVER (PARTITION BY category_name ORDER BY cnt DESC) AS INTEGER) AS city_rank
FROM counts
""")

RECONCILE_REVIEW_COUNTS_SQL = _with("""
SELECT b.business_id, b.review_count AS claimed_count, count(r.review_id) AS stored_count,
       count(r.review_id) - b.review_count AS difference
FROM business b LEFT JOIN reviews r USING (business_id)
GROUP BY b.business_id, b.review_count
""")

ATTRIBUTE_KEYS_SQL = """
SELECT DISTINCT unnest(map_keys(attributes)) AS attribute_key FROM business_raw
WHERE attributes IS NOT NULL
"""

CATEGORY_DIMENSION_SQL = _with("SELECT category_id, category_name FROM dimension")

CATEGORY_BRIDGE_SQL = _with("SELECT business_id, category_id FROM bridge")

FRIEND_EDGES_SQL = r"""
WITH users AS (SELECT DISTINCT ON (user_id) * FROM user_raw),
pieces AS (
  SELECT user_id AS user1_id,
         regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS user2_id
  FROM users)
SELECT user1_id, user2_id FROM pieces WHERE length(user2_id) > 0 AND user2_id <> 'None'
"""

FRIEND_DEGREES_SQL = "WITH edges AS (" + FRIEND_EDGES_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT user_id, sum(o) AS out_degree, sum(i) AS in_degree FROM (
  SELECT user1_id AS user_id, 1 AS o, 0 AS i FROM edges
  UNION ALL SELECT user2_id, 0, 1 FROM edges) GROUP BY user_id
"""

REVIEW_ROW_SLICE_SQL = """
SELECT line_no, stars, text FROM review_raw ORDER BY line_no LIMIT 1000 OFFSET 1000
"""


# ---------------------------------------------------------------------------
# Statistics jobs.
# ---------------------------------------------------------------------------

GEO_COLUMNS = ["latitude", "longitude", "stars"]


def top_jaccard_open(spark: SparkSession, source_dir: str, city: str = EXAMPLE_CITY,
                     k: int = 5) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return X.top_jaccard(A.in_city(t.business, city), t.flags, k)


def jaccard_all_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return X.jaccard_by_city(t.business, t.flags)


def l1_normalize_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return X.l1_normalize(t.business, GEO_COLUMNS, keep=["business_id"])


def singular_value_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    scaled = X.l1_normalize(t.business, GEO_COLUMNS)
    return X.singular_value_shares(scaled, [c + "_n" for c in GEO_COLUMNS])


def attribute_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which attribute flags occur together, as principal components of all of them."""
    flags = ReviewTables(spark, source_dir).flags
    return X.principal_components(flags.select(*[F.col(c).cast("int").alias(c) for c in FLAG_COLUMNS]), FLAG_COLUMNS)


def singular_value_shares_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    scaled = X.l1_normalize(t.business, GEO_COLUMNS, keep=["state"])
    return X.singular_value_shares(scaled, [c + "_n" for c in GEO_COLUMNS], ["state"])


L1_NORMALIZE_GEO_SQL = _with("""
SELECT business_id,
  CASE WHEN s = 0 THEN 0.0 ELSE latitude / s END AS latitude_n,
  CASE WHEN s = 0 THEN 0.0 ELSE longitude / s END AS longitude_n,
  CASE WHEN s = 0 THEN 0.0 ELSE stars / s END AS stars_n
FROM (SELECT *, abs(latitude) + abs(longitude) + abs(stars) AS s FROM business)
""")

_FLAG_SQL = ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE is_open = 1 OR f.{f}) = 0 THEN 1.0 ELSE "
    f"count(*) FILTER (WHERE is_open = 1 AND f.{f}) / count(*) FILTER (WHERE is_open = 1 OR f.{f}) "
    f"END AS {f}"
    for f in FLAG_COLUMNS
)

ATTRIBUTE_FLAGS_SQL = _with(", flags AS (SELECT business_id, " + ", ".join(
    f"coalesce(attributes['{k}'] IN ('True', 'true'), false) AS {n}"
    for k, n in zip(ATTRIBUTE_KEYS, FLAG_COLUMNS)
) + " FROM business) SELECT * FROM flags")

_FLAGS_CTE = ATTRIBUTE_FLAGS_SQL.rsplit(" SELECT * FROM flags", 1)[0]

JACCARD_ALL_CITIES_SQL = _FLAGS_CTE + f"""
, scores AS (SELECT lower(b.city) AS city_key, {_FLAG_SQL}
  FROM business b JOIN flags f USING (business_id) GROUP BY 1)
UNPIVOT scores ON COLUMNS(* EXCLUDE (city_key)) INTO NAME attribute VALUE jaccard
"""

TOP_JACCARD_OPEN_SQL = _FLAGS_CTE + f"""
, scores AS (SELECT {_FLAG_SQL}
  FROM business b JOIN flags f USING (business_id) WHERE lower(b.city) = lower('{EXAMPLE_CITY}'))
SELECT attribute, jaccard FROM (UNPIVOT scores ON COLUMNS(*) INTO NAME attribute VALUE jaccard)
ORDER BY jaccard DESC, attribute LIMIT 5
"""

CITY_ATTRIBUTES_SQL = _FLAGS_CTE + f"""
SELECT b.business_id, b.name, b.is_open, f.* EXCLUDE (business_id)
FROM business b JOIN flags f USING (business_id) WHERE lower(b.city) = lower('{EXAMPLE_CITY}')
"""

REVIEW_VOTE_TOTALS_SQL = _with("""
SELECT stars, count(*) AS reviews,
       coalesce(sum(useful), 0) AS useful_total, coalesce(sum(funny), 0) AS funny_total,
       coalesce(sum(cool), 0) AS cool_total,
       avg(useful) AS useful_mean, avg(funny) AS funny_mean, avg(cool) AS cool_mean
FROM reviews WHERE stars IS NOT NULL GROUP BY stars
""")

OPEN_SHARE_BY_CITY_SQL = _with("""
SELECT lower(city) AS city_key, count(*) AS businesses,
       count(*) FILTER (WHERE is_open = 1) AS open_businesses,
       count(*) FILTER (WHERE is_open = 0) AS closed_businesses,
       (count(*) FILTER (WHERE is_open = 1)) / count(*) AS open_share,
       avg(stars) FILTER (WHERE is_open = 1) AS mean_open_stars,
       avg(stars) FILTER (WHERE is_open = 0) AS mean_closed_stars
FROM business GROUP BY 1
""")

REVIEW_LENGTH_BY_STARS_SQL = _with("""
, t AS (SELECT stars, coalesce(text, '') AS text FROM reviews WHERE stars IS NOT NULL)
SELECT stars, count(*) AS reviews, avg(length(text)) AS mean_length,
       max(length(text)) AS max_length,
       avg(len(list_filter(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), lambda w: w <> '')))
         AS mean_words
FROM t GROUP BY stars
""")

RATING_GAP_BY_BUSINESS_SQL = _with("""
, per AS (SELECT business_id, count(*) AS rated_reviews, avg(stars) AS mean_review_stars
          FROM reviews WHERE stars BETWEEN 1 AND 5 GROUP BY 1)
SELECT b.business_id, lower(b.city) AS city_key, b.stars AS site_stars,
       coalesce(p.rated_reviews, 0) AS rated_reviews, p.mean_review_stars,
       b.stars - p.mean_review_stars AS gap
FROM business b LEFT JOIN per p USING (business_id)
""")

YEARLY_CITY_TREND_SQL = _with("""
, per AS (SELECT lower(b.city) AS city_key, CAST(year(r.date) AS INTEGER) AS year, count(*) AS reviews
          FROM reviews r JOIN business b USING (business_id) WHERE r.date IS NOT NULL GROUP BY 1, 2)
SELECT city_key, year, reviews, 
       reviews - CASE WHEN lag(year) OVER w = year - 1 THEN lag(reviews) OVER w
                      WHEN lag(year) OVER w IS NOT NULL THEN 0 END AS change
FROM per WINDOW w AS (PARTITION BY city_key ORDER BY year)
""")
CATEGORY_RATING_SPREAD_SQL = _with("""
, pairs AS (SELECT DISTINCT business_id, category_id FROM bridge),
per AS (SELECT business_id,
               count(*) FILTER (WHERE stars = 1) AS s1, count(*) FILTER (WHERE stars = 2) AS s2,
               count(*) FILTER (WHERE stars = 3) AS s3, count(*) FILTER (WHERE stars = 4) AS s4,
               count(*) FILTER (WHERE stars = 5) AS s5
        FROM reviews GROUP BY business_id),
agg AS (
  SELECT p.category_id, count(*) AS businesses, count(b.stars) AS rated_businesses,
         avg(b.stars) AS site_stars_mean, stddev_samp(b.stars) AS site_stars_stddev,
         min(b.stars) AS site_stars_min, max(b.stars) AS site_stars_max,
         coalesce(sum(s1), 0) AS review_1star, coalesce(sum(s2), 0) AS review_2star,
         coalesce(sum(s3), 0) AS review_3star, coalesce(sum(s4), 0) AS review_4star,
         coalesce(sum(s5), 0) AS review_5star
  FROM pairs p LEFT JOIN business b USING (business_id) LEFT JOIN per USING (business_id)
  GROUP BY p.category_id)
SELECT a.category_id, d.category_name, businesses, rated_businesses, site_stars_mean,
       site_stars_stddev, site_stars_min, site_stars_max,
       review_1star, review_2star, review_3star, review_4star, review_5star,
       review_1star + review_2star + review_3star + review_4star + review_5star AS rated_reviews,
       CASE WHEN review_1star + review_2star + review_3star + review_4star + review_5star > 0
            THEN (review_1star + 2 * review_2star + 3 * review_3star + 4 * review_4star
                  + 5 * review_5star) / (review_1star + review_2star + review_3star
                  + review_4star + review_5star) END AS review_stars_mean
FROM agg a JOIN dimension d USING (category_id)
""")

FRIEND_OVERLAP_REVIEWERS_SQL = _with("""
, users AS (SELECT DISTINCT ON (user_id) * FROM user_raw),
friend_pieces AS (
  SELECT user_id AS user1_id,
         regexp_replace(unnest(string_split(friends, ',')), '^\\s+|\\s+$', '', 'g') AS user2_id
  FROM users),
edges AS (SELECT user1_id, user2_id FROM friend_pieces WHERE length(user2_id) > 0 AND user2_id <> 'None'),
mutual AS (SELECT user1_id AS u, user2_id AS v FROM edges UNION SELECT user2_id, user1_id FROM edges),
rv AS (SELECT DISTINCT business_id, user_id FROM reviews WHERE user_id IS NOT NULL),
hit AS (
  SELECT DISTINCT a.business_id, a.user_id FROM rv a
  WHERE EXISTS (SELECT 1 FROM mutual m JOIN rv b ON b.user_id = m.v
                WHERE m.u = a.user_id AND m.v <> a.user_id AND b.business_id = a.business_id)),
n AS (SELECT business_id, count(*) AS reviewers FROM rv GROUP BY 1),
h AS (SELECT business_id, count(*) AS befriended_reviewers FROM hit GROUP BY 1)
SELECT b.business_id, lower(b.city) AS city_key, coalesce(n.reviewers, 0) AS reviewers,
       coalesce(h.befriended_reviewers, 0) AS befriended_reviewers,
       CASE WHEN coalesce(n.reviewers, 0) > 0
            THEN coalesce(h.befriended_reviewers, 0) / n.reviewers END AS befriended_share
FROM business b LEFT JOIN n USING (business_id) LEFT JOIN h USING (business_id)
""")
USER_REVIEW_HISTORY_SQL = _with("""
, users AS (SELECT DISTINCT ON (user_id) user_id, name FROM user_raw),
per AS (
  SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
         count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS rated_reviews,
         avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars,
         min(date) AS first_review, max(date) AS last_review
  FROM reviews WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, u.name, coalesce(p.reviews, 0) AS reviews, coalesce(p.businesses, 0) AS businesses,
       coalesce(p.rated_reviews, 0) AS rated_reviews, p.mean_stars, p.first_review, p.last_review,
       CAST(date_diff('day', CAST(p.first_review AS DATE), CAST(p.last_review AS DATE)) AS INTEGER)
         AS active_days
FROM users u LEFT JOIN per p USING (user_id)
""")

REPEAT_REVIEWERS_BY_BUSINESS_SQL = _with("""
, per AS (SELECT business_id, user_id, count(*) AS n FROM reviews
          WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT business_id, sum(n) AS reviews, count(*) AS reviewers,
       count(*) FILTER (WHERE n > 1) AS repeat_reviewers,
       sum(CASE WHEN n > 1 THEN n ELSE 0 END) / sum(n) AS repeat_share
FROM per GROUP BY business_id
""")

LISTED_FRIENDS_SQL = r"""
, users AS (SELECT DISTINCT ON (user_id) * FROM user_raw),
friend_pieces AS (
  SELECT user_id AS user1_id,
         regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS user2_id
  FROM users),
edges AS (SELECT user1_id, user2_id FROM friend_pieces WHERE length(user2_id) > 0 AND user2_id <> 'None')
"""

FRIEND_RECOMMENDATIONS_SQL = _with(LISTED_FRIENDS_SQL + """
, likes AS (SELECT DISTINCT user_id AS friend_id, business_id FROM reviews WHERE stars > 3),
liked AS (
  SELECT e.user1_id AS user_id, l.business_id, count(DISTINCT e.user2_id) AS friends_liking
  FROM edges e JOIN likes l ON l.friend_id = e.user2_id
  WHERE e.user1_id <> e.user2_id AND l.business_id IN (SELECT business_id FROM business WHERE is_open = 1)
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friends_liking DESC, business_id) AS place
  FROM liked l WHERE NOT EXISTS (
    SELECT 1 FROM reviews r WHERE r.user_id = l.user_id AND r.business_id = l.business_id))
SELECT user_id, CAST(place AS INTEGER) AS position, business_id, friends_liking FROM ranked WHERE place <= 10
""")

NEARBY_COMPETITORS_SQL = _with("""
, taken AS (SELECT * FROM business WHERE is_open = 1 AND NOT (latitude = 0 AND longitude = 0)),
near AS (
  SELECT DISTINCT a.business_id, b.business_id AS other, b.stars
  FROM taken a JOIN bridge p ON p.business_id = a.business_id
       JOIN bridge q ON q.category_id = p.category_id
       JOIN taken b ON b.business_id = q.business_id AND b.business_id <> a.business_id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 2)
SELECT t.business_id, any_value(t.stars) AS stars, count(n.other) AS competitors, avg(n.stars) AS competitor_stars
FROM taken t LEFT JOIN near n USING (business_id) GROUP BY 1
""")
