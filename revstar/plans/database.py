"""Building and maintaining the stored review database.

The database lives below the session's shared folder, one per input folder.  Every
table is a series of committed versions (see :mod:`revstar.sources.storage`), and
each table is also registered in the Spark catalog under the database's name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.operators import analytics as A
from revstar.operators import maintain as MT
from revstar.plans.analytics import with_normalized_views
from revstar.plans.inputs import JsonExports, ReviewTables, load_key
from revstar.schemas import REVIEW_COLUMNS, REVIEW_TABLE
from revstar.sources import files, jdbc, layout, storage

# Database of the single-entity normalisation jobs, kept apart from the full load.
NORMALIZED = "normalized_tables"

TABLES = ["business", "business_attributes", "category_ref", "business_category",
          "users", "relationships", "review"]
# Table writes of the full load submitted at the same time.
LOAD_WRITERS = 4


class ReviewDatabase:
    """A folder of versioned tables, registered as catalog database ``name``."""

    def __init__(self, spark: SparkSession, home: str, name: str):
        self.spark, self.home, self.name = spark, home, name

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str,
                   purpose: str = "review_database") -> "ReviewDatabase":
        """The database of ``source_dir``; jobs with different purposes keep apart."""
        home = storage.job_dir(spark, purpose, source_dir)
        return cls(spark, home, f"{purpose}_{home.rsplit('/', 1)[1]}")

    def table_dir(self, table: str) -> str:
        return f"{self.home}/{table}"

    def create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION '{self.home}'")

    def register(self, table: str) -> None:
        path = storage.current_version_path(self.spark, self.table_dir(table))
        self.create()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{table}")
        self.spark.sql(f"CREATE TABLE {self.name}.{table} USING parquet LOCATION '{path}'")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the next committed version of ``table`` and return it read back."""
        storage.publish(df, self.table_dir(table))
        self.register(table)
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows by column name (creating the table when absent) and return it."""
        storage.append_rows(df, self.table_dir(table))
        self.register(table)
        return self.read(table)

    def read(self, table: str) -> DataFrame | None:
        return storage.read_current(self.spark, self.table_dir(table))

    def done_marker(self, table: str, run_key: str) -> str:
        return f"{self.table_dir(table)}/_done_{run_key}"


def _business_outputs(t: ReviewTables) -> dict[str, DataFrame]:
    return {"business": t.business, "business_attributes": t.flags,
            "category_ref": t.dimension, "business_category": t.bridge}


def normalize_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store business, business_attributes, category_ref and business_category; return
    the stored business table."""
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir, NORMALIZED)
    for name, df in _business_outputs(t).items():
        db.write(name, df)
    return db.read("business")


def normalize_users(spark: SparkSession, source_dir: str) -> DataFrame:
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir, NORMALIZED)
    db.write("relationships", t.edges)
    return db.write("users", t.users)


def normalize_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir, NORMALIZED)
    return db.write("review", t.reviews())


def load_json_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Store every normalised table of a site's JSON-lines exports; return the review table."""
    t, db = JsonExports(spark, folder), ReviewDatabase.for_source(spark, folder, NORMALIZED)
    tables = _business_outputs(t) | {"users": t.users, "relationships": t.edges}
    for name, df in tables.items():
        db.write(name, df)
    return db.write("review", t.reviews().drop("line_no"))


def patch_business_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the coordinate corrections to the business table as a new version; keys
    with conflicting corrections are written to a quarantine table instead."""
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir, NORMALIZED)
    patched, conflicts = MT.patch_coordinates(t.business, t.raw("coord_patch"))
    storage.publish(conflicts, db.table_dir("coord_patch_quarantine"))
    return db.write("business", patched)


def load_review_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every normalised table in one restartable run and return row counts.

    Each table is committed whole; after a table commits, a marker records it for this
    input fingerprint.  A rerun (after a stop, or a second full run) skips tables
    whose current version was built from the same inputs and builds only the rest, so no table is
    half written and no row is stored twice.
    """
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir)
    db.create()
    run_key = load_key(spark, source_dir)
    builders = {
        "business": lambda: MT.patch_coordinates(t.business, t.raw("coord_patch"))[0],
        "coord_patch_quarantine": lambda: MT.patch_coordinates(t.business, t.raw("coord_patch"))[1],
        "business_attributes": lambda: t.flags,
        "category_ref": lambda: t.dimension,
        "business_category": lambda: t.bridge,
        "users": lambda: t.users,
        "relationships": lambda: t.edges,
        "review": lambda: t.reviews(),
    }

    def is_current(name: str) -> bool:
        marker = db.done_marker(name, run_key)
        return storage.path_exists(spark, marker) and (
            storage.read_text_file(spark, marker).strip() == storage.current_version_path(spark, db.table_dir(name)))

    pending = [name for name in builders if not is_current(name)]
    if {"category_ref", "business_category"} & set(pending):
        t.dimension  # fix the dense category ids once, before the writers share them

    def build_and_commit(name: str) -> None:
        path = storage.publish(builders[name](), db.table_dir(name))
        storage.write_text_file(spark, db.done_marker(name, run_key), path)

    # The tables are independent Spark jobs: submitted together, the small business-side
    # writes run beside the review write instead of leaving executors idle between jobs.
    with ThreadPoolExecutor(max_workers=LOAD_WRITERS) as pool:
        for done in [pool.submit(build_and_commit, name) for name in pending]:
            done.result()
    for name in builders:
        db.register(name)
    counts = [db.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), "row_count") for n in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def cascade_delete_city(spark: SparkSession, db: ReviewDatabase, city: str) -> DataFrame:
    """Delete the businesses of ``city`` (lower-cased match) and their dependent rows from
    business, business_attributes, business_category and review; write the new versions
    and return (table_name, rows_removed).  Users and relationships are untouched.

    Businesses are written last: after a stop on the way they still name what must go."""
    names = ["business", "business_attributes", "business_category", "review"]
    tables = {n: db.read(n) for n in names}
    doomed = A.in_city(tables["business"], city).select("business_id")
    remaining, removed = MT.cascade_delete(tables, doomed)
    counts = [removed[n].select(F.lit(n).alias("table_name"), "rows_removed").first() for n in names]
    for n in reversed(names):
        db.write(n, remaining[n])
    return spark.createDataFrame([tuple(r) for r in counts], "table_name string, rows_removed bigint")


def delete_categories(spark: SparkSession, db: ReviewDatabase, names: DataFrame) -> DataFrame:
    """Delete the categories named in ``names`` (``category_name``, compared exactly) and every
    business link to them; return (table_name, rows_removed, rows_left).  Other categories
    keep their ids, and businesses stay even without a category.  Links go first, so a run
    that was stopped can be repeated."""
    tables = {n: db.read(n) for n in ("category_ref", "business_category")}
    doomed = tables["category_ref"].join(names, "category_name", "left_semi")
    remaining, removed = MT.cascade_delete(tables, doomed, "category_id")
    counts = [(n, removed[n].first()["rows_removed"], db.write(n, remaining[n]).count()) for n in reversed(tables)]
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_left bigint")


def delete_users(spark: SparkSession, db: ReviewDatabase, asked: DataFrame) -> DataFrame:
    """Delete the users named in ``asked`` (``user_id``) and every friendship that names them.

    A user who has reviews is refused and keeps everything; that stops no other deletion.
    Returns a row per id: user_id, reviews, deleted, relationships_removed."""
    users, edges = db.read("users"), db.read("relationships")
    written = db.read("review").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    verdicts = storage.materialize(
        asked.select("user_id").distinct().join(written, "user_id", "left")
        .select("user_id", F.coalesce("n", F.lit(0)).alias("reviews")).withColumn("deleted", F.col("reviews") == 0))
    gone = verdicts.where("deleted").select("user_id")
    named = (edges.select(F.explode(F.array_distinct(F.array("user1_id", "user2_id"))).alias("user_id"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("named")))
    left = edges
    for end in ("user1_id", "user2_id"):
        left = left.join(gone.select(F.col("user_id").alias(end)), end, "left_anti")
    db.write("relationships", left.select(*edges.columns))  # before the users that name what must go
    db.write("users", users.join(gone, "user_id", "left_anti"))
    removed = F.when(F.col("deleted"), F.coalesce("named", F.lit(0))).otherwise(0)
    return verdicts.join(named, "user_id", "left").select(
        "user_id", "reviews", "deleted", removed.cast("bigint").alias("relationships_removed"))


def audit_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    t = ReviewTables(spark, source_dir)
    return MT.audit_constraints(t.raw("business_raw"), t.raw("user_raw"), t.raw("review_raw"), t.edges)


def quarantine_invalid_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the quarantine table of broken review lines and return it."""
    t = ReviewTables(spark, source_dir)
    rows = MT.quarantine_invalid_reviews(t.raw("review_raw"), t.raw("business_raw"), t.raw("user_raw"))
    target = storage.job_dir(spark, "review_quarantine", source_dir)
    storage.publish(rows, target)
    return storage.read_current(spark, target)


def merge_category_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge category names equal up to letter case; write the canonical category table
    and the relinked bridge, and return the bridge."""
    t, db = ReviewTables(spark, source_dir), ReviewDatabase.for_source(spark, source_dir, NORMALIZED)
    canonical, relinked = MT.merge_case_variants(t.dimension, t.bridge)
    db.write("category_ref_merged", canonical)
    return db.write("business_category_merged", relinked)


def write_clustered_tables(spark: SparkSession, source_dir: str, buckets: int = 16) -> DataFrame:
    """Store business partitioned by state (sorted by city) and review bucketed by
    business_id; return the stored business table read back."""
    t = ReviewTables(spark, source_dir)
    home = storage.job_dir(spark, "clustered")
    layout.write_partitioned_sorted(t.business, f"{home}/business", "state", "city")
    name = "clustered_review_" + home.rsplit("/", 1)[1]
    layout.write_bucketed_table(t.reviews(), name, f"{home}/review", "business_id", buckets)
    business = spark.read.parquet(f"{home}/business")
    return business.select(*t.business.columns)


def export_coordinates_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write business_id, latitude, longitude as headed CSV with 8-decimal floats; return
    the lines parsed back as text."""
    t = ReviewTables(spark, source_dir)
    path = storage.job_dir(spark, "coordinates_csv")
    columns = ["business_id", "latitude", "longitude"]
    files.write_csv(t.business.select(*columns), path, float_columns=["latitude", "longitude"])
    return files.read_csv_text(spark, path, columns)


def export_top_categories_csv(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """Write the top categories as headerless, fully quoted CSV; return the lines."""
    t = ReviewTables(spark, source_dir)
    path = storage.job_dir(spark, "top_categories_csv")
    ranked = A.top_categories(t.bridge, t.dimension, k)
    files.write_csv(ranked, path, header=False, quote_all=True)
    return files.read_lines(spark, path)


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def export_reviews_jdbc(spark: SparkSession, source_dir: str, partitions: int = 4) -> DataFrame:
    """Append the review table to an embedded Derby database (in this process, no
    server) in batches of 2,000 and read it back split into ``partitions`` ranges."""
    t = ReviewTables(spark, source_dir)
    home = storage.job_dir(spark, "review_jdbc")
    url = f"jdbc:derby:{home.replace('file:', '')}/db;create=true"
    props = {"driver": DERBY_DRIVER}
    reviews = t.reviews()
    jdbc.write_jdbc(reviews, url, "REVIEW", 2_000, props)
    bounds = reviews.agg(F.min("line_no"), F.max("line_no")).first()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REVIEW_TABLE.fields)
    back = jdbc.read_jdbc(spark, url, "REVIEW", schema, "line_no", bounds[0] or 0, bounds[1] or 0,
                          partitions, props)
    return back.select(*[F.col(c.upper()).alias(c) if c.upper() in back.columns else F.col(c)
                         for c in REVIEW_COLUMNS])


def read_review_database(spark: SparkSession, source_dir: str, table: str) -> DataFrame | None:
    return ReviewDatabase.for_source(spark, source_dir).read(table)



# ---------------------------------------------------------------------------
# Maintenance of stored tables given their new input.
# ---------------------------------------------------------------------------

def store_review_lines(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Store raw review lines as a review table version (latest line per review)."""
    from revstar.operators.normalize import normalize_reviews as normalize
    storage.publish(normalize(lines), table_dir)
    return storage.read_current(spark, table_dir)


def upsert_review_lines(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge a batch of raw review lines into the stored review table by review_id (the
    greatest line_no wins) and store the result as the next version."""
    from revstar.operators.normalize import normalize_reviews as normalize
    merged = MT.merge_latest(storage.read_current(spark, table_dir), normalize(lines))
    storage.publish(merged, table_dir)
    return storage.read_current(spark, table_dir)


def stage_coordinate_csv(spark: SparkSession, csv_path: str, name: str = "coord_staging") -> DataFrame:
    """Load headed coordinate CSV into a staging table typed like the business table's
    business_id, latitude and longitude columns, skipping the header line."""
    like = spark.createDataFrame([], "business_id string, latitude double, longitude double")
    return files.declare_staging_table(spark, name, like, csv_path)


def widen_stored_coordinates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rewrite the stored business table with double latitude and longitude as a new
    version (no row or value lost); applying it again changes nothing."""
    storage.publish(MT.widen_coordinates(storage.read_current(spark, table_dir)), table_dir)
    return storage.read_current(spark, table_dir)


def rename_stored_categories(spark: SparkSession, table_dir: str, corrections: DataFrame) -> DataFrame:
    """Apply (category_id, category_name) corrections to the stored category table:
    matched ids take the new name, nothing is inserted; stored as a new version."""
    current = storage.read_current(spark, table_dir)
    updated = MT.update_from(current, corrections, ["category_id"], ["category_name"])
    storage.publish(updated, table_dir)
    return storage.read_current(spark, table_dir)


def relink_stored_bridge(spark: SparkSession, table_dir: str, corrections: DataFrame,
                         quarantine_dir: str) -> DataFrame:
    """Apply (business_id, category_id) corrections to the stored bridge, matching on
    business_id alone; businesses with several different corrections are quarantined
    and left unchanged.  Stored as a new version."""
    current = storage.read_current(spark, table_dir)
    usable, conflicting = MT.split_conflicts(corrections, ["business_id"])
    storage.publish(conflicting, quarantine_dir)
    storage.publish(MT.update_from(current, usable, ["business_id"], ["category_id"]), table_dir)
    return storage.read_current(spark, table_dir)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the raw tables, used as test oracles.
# ---------------------------------------------------------------------------

_BUSINESS_COLUMNS_SQL = ("business_id, name, address, city, state, postal_code, latitude, "
                         "longitude, stars, review_count, is_open")

NORMALIZE_BUSINESS_SQL = with_normalized_views(f"SELECT {_BUSINESS_COLUMNS_SQL} FROM business")

NORMALIZE_USERS_SQL = """
SELECT user_id, name, try_strptime(member_since, '%Y-%m-%d %H:%M:%S') AS member_since
FROM (SELECT DISTINCT ON (user_id) * FROM user_raw)
"""

NORMALIZE_REVIEWS_SQL = with_normalized_views("SELECT * FROM reviews")

_PATCHED_CTE = """
, patch AS (SELECT DISTINCT business_id, latitude, longitude FROM coord_patch),
usable AS (SELECT * FROM patch WHERE business_id IN
           (SELECT business_id FROM patch GROUP BY 1 HAVING count(*) = 1)),
patched AS (
  SELECT b.business_id, b.name, b.address, b.city, b.state, b.postal_code,
         CASE WHEN u.business_id IS NULL THEN b.latitude ELSE u.latitude END AS latitude,
         CASE WHEN u.business_id IS NULL THEN b.longitude ELSE u.longitude END AS longitude,
         b.stars, b.review_count, b.is_open
  FROM business b LEFT JOIN usable u USING (business_id))
"""

PATCH_BUSINESS_COORDINATES_SQL = with_normalized_views(_PATCHED_CTE + "SELECT * FROM patched")

LOAD_REVIEW_DATABASE_SQL = with_normalized_views(_PATCHED_CTE + r"""
, users AS (SELECT DISTINCT ON (user_id) * FROM user_raw),
edges AS (
  SELECT * FROM (SELECT user_id AS user1_id,
                        regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS user2_id
                 FROM users) WHERE length(user2_id) > 0 AND user2_id <> 'None')
SELECT 'business' AS table_name, count(*) AS row_count FROM patched
UNION ALL SELECT 'business_attributes', count(*) FROM business
UNION ALL SELECT 'category_ref', count(*) FROM dimension
UNION ALL SELECT 'business_category', count(*) FROM bridge
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'relationships', count(*) FROM edges
UNION ALL SELECT 'review', count(*) FROM reviews
""")

AUDIT_CONSTRAINTS_SQL = r"""
WITH users AS (SELECT DISTINCT ON (user_id) * FROM user_raw),
edges AS (
  SELECT * FROM (SELECT user_id AS user1_id,
                        regexp_replace(unnest(string_split(friends, ',')), '^\s+|\s+$', '', 'g') AS user2_id
                 FROM users) WHERE length(user2_id) > 0 AND user2_id <> 'None')
SELECT 'business.pk' AS rule, (SELECT count(*) FROM (SELECT business_id FROM business_raw
       GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'users.pk', (SELECT count(*) FROM (SELECT user_id FROM user_raw GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'review.pk', (SELECT count(*) FROM (SELECT review_id FROM review_raw GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'review.stars_null', (SELECT count(*) FROM review_raw WHERE stars IS NULL)
UNION ALL SELECT 'review.date_null', (SELECT count(*) FROM review_raw WHERE date IS NULL)
UNION ALL SELECT 'review.business_fk', (SELECT count(*) FROM review_raw
          WHERE business_id NOT IN (SELECT business_id FROM business_raw))
UNION ALL SELECT 'review.user_fk', (SELECT count(*) FROM review_raw
          WHERE user_id NOT IN (SELECT user_id FROM user_raw))
UNION ALL SELECT 'relationships.user2_fk', (SELECT count(*) FROM edges
          WHERE user2_id NOT IN (SELECT user_id FROM user_raw))
"""

QUARANTINE_INVALID_REVIEWS_SQL = """
SELECT line_no, review_id, rule FROM (
  SELECT line_no, review_id, 'stars' AS rule FROM review_raw
   WHERE stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)
  UNION ALL SELECT line_no, review_id, 'date' FROM review_raw
   WHERE try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NULL
  UNION ALL SELECT line_no, review_id, 'text' FROM review_raw WHERE text IS NULL
  UNION ALL SELECT line_no, review_id, 'business' FROM review_raw
   WHERE business_id NOT IN (SELECT business_id FROM business_raw)
  UNION ALL SELECT line_no, review_id, 'user' FROM review_raw
   WHERE user_id NOT IN (SELECT user_id FROM user_raw))
"""

MERGE_CATEGORY_VARIANTS_SQL = with_normalized_views("""
, canon AS (SELECT category_id, min(category_id) OVER (PARTITION BY lower(category_name)) AS canonical_id
            FROM dimension)
SELECT DISTINCT b.business_id, c.canonical_id AS category_id
FROM bridge b JOIN canon c USING (category_id)
""")

WRITE_CLUSTERED_TABLES_SQL = NORMALIZE_BUSINESS_SQL

EXPORT_COORDINATES_CSV_SQL = with_normalized_views("""
SELECT business_id, printf('%.8f', latitude) AS latitude, printf('%.8f', longitude) AS longitude
FROM business
""")

EXPORT_TOP_CATEGORIES_CSV_SQL = with_normalized_views("""
, top AS (SELECT d.category_name, count(DISTINCT br.business_id) AS cnt
          FROM bridge br JOIN dimension d USING (category_id)
          GROUP BY d.category_name ORDER BY cnt DESC, d.category_name LIMIT 50)
SELECT '"' || replace(category_name, '"', '""') || '","' || CAST(cnt AS VARCHAR) || '"' AS line FROM top
""")

EXPORT_REVIEWS_JDBC_SQL = NORMALIZE_REVIEWS_SQL
