"""Streaming jobs over review lines arriving as files: the review table kept current,
per-city star totals that follow edits, late-tolerant daily counts and lexicon scores.

Every job reads the lines with the declared schema, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revstar.functions.columns import city_key, utc_to_local
from revstar.operators import normalize as N
from revstar.operators.analytics import PIVOT_NAMES, STAR_VALUES
from revstar.operators.maintain import merge_latest
from revstar.operators.sentiment import lexicon_scores
from revstar.schemas import REVIEW_RAW, REVIEW_TABLE
from revstar.sources import storage
from revstar.streaming.batch_log import BatchLog

LATE_DAYS = 400


def review_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review lines as a stream of Parquet files.  ``source`` is a folder that receives
    files, or one file (then its folder is watched for that file name only)."""
    reader = spark.readStream.schema(REVIEW_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_directory(spark, source):
        return reader.option("recursiveFileLookup", "true").parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _latest(df: DataFrame) -> DataFrame:
    """Latest stored version per review_id (greatest line_no)."""
    return merge_latest(df.limit(0), df)


# ---------------------------------------------------------------------------
# Review table
# ---------------------------------------------------------------------------

def ingest_reviews(spark: SparkSession, source: str, home: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every review line that has arrived under ``source`` to the review table kept
    in ``home``; return the table (one row per review_id, greatest line_no wins)."""
    log = BatchLog(spark, f"{home}/log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin(batch_id)
        log.write(attempt, "review", N.normalize_reviews(batch))
        log.commit(batch_id, attempt)

    _run(review_stream(spark, source, max_files_per_trigger), upsert, f"{home}/checkpoint")
    return review_table(spark, home)


def review_table(spark: SparkSession, home: str) -> DataFrame:
    return _latest(BatchLog(spark, f"{home}/log").read("review", REVIEW_TABLE))


# ---------------------------------------------------------------------------
# Per-city star totals following edits
# ---------------------------------------------------------------------------

_DELTA = T.StructType([T.StructField("city_key", T.StringType()), T.StructField("n", T.LongType())]
                      + [T.StructField(p, T.LongType()) for p in PIVOT_NAMES])


def city_star_counts_stream(spark: SparkSession, source: str, business: DataFrame, home: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per city key, 1..5-star totals over the latest version of every review.

    Spark's state store keeps the versions of each review, stamped with the time of the batch
    that brought them.  A batch sees the reviews it touched: -1 for the version that counted
    before it and +1 for the latest, so an edit moves a review between columns, and the work
    per batch grows with the batch, not with the history.  Totals are the sums of the moves.
    """
    log = BatchLog(spark, f"{home}/log")
    cities = business.select("business_id", city_key("city").alias("city_key"))
    versions = (review_stream(spark, source, max_files_per_trigger)
                .select("review_id", "line_no", "business_id", F.col("stars").cast("int").alias("stars"),
                        F.current_timestamp().alias("seen"))
                .groupBy("review_id")
                .agg(F.collect_list(F.struct("line_no", "business_id", "stars", "seen")).alias("versions")))

    def store(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        now = F.array_max(F.transform("versions", lambda v: v["seen"]))
        before = F.array_max(F.filter("versions", lambda v: v["seen"] < F.col("now")))
        moves = batch.withColumn("now", now).select(F.explode(F.array(
            F.struct(before.alias("version"), F.lit(-1).alias("sign")),
            F.struct(F.array_max("versions").alias("version"), F.lit(1).alias("sign")))).alias("move"))
        deltas = moves.select("move.version.*", "move.sign").join(cities, "business_id").groupBy("city_key").agg(
            F.sum("sign").cast("bigint").alias("n"),
            *[F.sum(F.when(F.col("stars") == k, F.col("sign")).otherwise(0)).cast("bigint").alias(p)
              for k, p in zip(STAR_VALUES, PIVOT_NAMES)])
        attempt = log.begin(batch_id)
        log.write(attempt, "delta", deltas)
        log.commit(batch_id, attempt)

    _run(versions, store, f"{home}/checkpoint", output_mode="update")
    totals = log.read("delta", _DELTA).groupBy("city_key").agg(
        F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in PIVOT_NAMES])
    return totals.where(F.col("n") > 0).select("city_key", *PIVOT_NAMES)


# ---------------------------------------------------------------------------
# Daily counts tolerating late lines
# ---------------------------------------------------------------------------

_DAILY = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("reviews", T.LongType()), T.StructField("batch_id", T.LongType()),
])


def daily_review_counts_stream(spark: SparkSession, source: str, home: str,
                               late_days: int = LATE_DAYS,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct reviews per business and local calendar day.

    A watermark on the day keeps the streaming state bounded while accepting lines up
    to ``late_days`` after their date (two days of margin cover day rounding).  The
    de-duplication of (business, day, review) and the count are Spark's own stateful
    operators; each batch's updated counts go to the batch log, and the latest count
    per key is the answer.
    """
    log = BatchLog(spark, f"{home}/log")
    lines = review_stream(spark, source, max_files_per_trigger)
    local = utc_to_local("date")
    events = (lines.select("business_id", "review_id", F.to_date(local).alias("day"))
              .where(F.col("day").isNotNull())
              .withColumn("day_ts", F.to_timestamp(F.col("day")))
              .withWatermark("day_ts", f"{late_days + 2} days")
              .dropDuplicates(["business_id", "review_id", "day_ts"]))
    counts = events.groupBy("business_id", "day_ts").agg(F.count(F.lit(1)).alias("reviews"))

    def store(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        attempt = log.begin(batch_id)
        log.write(attempt, "counts", batch.select(
            "business_id", F.to_date("day_ts").alias("day"), "reviews",
            F.lit(batch_id).cast("bigint").alias("batch_id")))
        log.commit(batch_id, attempt)

    _run(counts, store, f"{home}/checkpoint", output_mode="update")
    rows = log.read("counts", _DAILY)
    return rows.groupBy("business_id", "day").agg(
        F.max_by("reviews", "batch_id").alias("reviews"))


# ---------------------------------------------------------------------------
# Lexicon scores of the latest version
# ---------------------------------------------------------------------------

_SCORES = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("neg", T.DoubleType()), T.StructField("neu", T.DoubleType()),
    T.StructField("pos", T.DoubleType()), T.StructField("compound", T.DoubleType()),
])


def lexicon_scores_stream(spark: SparkSession, source: str, lexicon: DataFrame, home: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Valence scores per review as lines arrive; the latest version's score is kept."""
    log = BatchLog(spark, f"{home}/log")

    def score(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        latest = N.latest_lines(batch, ["text"])
        scored = lexicon_scores(latest, lexicon).join(latest.select("review_id", "line_no"), "review_id")
        attempt = log.begin(batch_id)
        log.write(attempt, "scores", scored.select(*_SCORES.fieldNames()))
        log.commit(batch_id, attempt)

    _run(review_stream(spark, source, max_files_per_trigger), score, f"{home}/checkpoint")
    return _latest(log.read("scores", _SCORES)).select("review_id", "neg", "neu", "pos", "compound")
