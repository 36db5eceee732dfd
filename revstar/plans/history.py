"""Jobs that keep the history of reviews, the dashboard's totals in step with it, and a review
table in step with the site's exports.

The history is append-only.  Dashboard tables are stored with the last line they count, and
a refresh catches up from there.  All of its tables become current together, by one small
file written last, so a refresh that was stopped is simply repeated and counts nothing twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.operators import history as H
from revstar.operators.normalize import normalize_reviews
from revstar.sources import storage


def append_review_history(spark: SparkSession, home: str, lines: DataFrame) -> DataFrame:
    """Append the new versions among a batch of raw review lines and return the whole history.

    Stored files stay as they are, and a batch that is sent again adds no row.
    """
    table = f"{home}/history"
    storage.append_rows(H.new_versions(lines, storage.read_current(spark, table)), table)
    return storage.read_current(spark, table).select(*H.HISTORY_COLUMNS)


def _snapshot(spark: SparkSession, home: str) -> dict:
    """Number, last line counted and table paths of the last finished refresh."""
    done = sorted(int(n) for n in storage.list_children(spark, f"{home}/refreshes") if n.isdigit())
    for number in reversed(done):
        text = storage.read_text_file(spark, f"{home}/refreshes/{number}")
        if text.endswith("\n"):  # a file cut short by a stop doesn't count
            return json.loads(text)
    return {"number": 0, "upto": None, "tables": {}}


def dashboard_table(spark: SparkSession, home: str, table: str) -> DataFrame:
    keys, _, seen = H.DASHBOARD[table]
    return spark.read.parquet(_snapshot(spark, home)["tables"][table]).select(*keys, *seen)


def refresh_dashboard(spark: SparkSession, home: str, business: DataFrame, bridge: DataFrame,
                      dimension: DataFrame) -> DataFrame:
    """Bring the dashboard's tables up to the end of the history below ``home``.

    Only reviews with new versions are read again, and only the keys they touch get new totals.
    Returns table_name, row_count and rows_changed (rows that appeared, went or got another value).
    """
    last, history = _snapshot(spark, home), storage.read_current(spark, f"{home}/history")
    newest = history.agg(F.max("line_no")).first()[0]
    moves = storage.materialize(H.review_moves(history, last["upto"]))
    tables, report = {}, []
    for name, change in H.dashboard_totals(moves, business, bridge, dimension).items():
        keys, exists, _ = H.DASHBOARD[name]
        before = last["tables"].get(name)
        stored = spark.read.parquet(before) if before else spark.createDataFrame([], change.schema)
        touched = storage.materialize(H.touched_rows(stored, change, name))
        changed, moved = touched.agg(F.count_if("changed"), F.count(F.lit(1))).first()
        if moved or not before:
            rows = touched.where(F.col(exists) > 0).drop("changed")
            before = storage.publish(stored.join(touched, keys, "left_anti").unionByName(rows), f"{home}/{name}")
        tables[name] = before
        report.append((name, spark.read.parquet(before).count(), changed))
    number = last["number"] + 1
    storage.write_text_file(spark, f"{home}/refreshes/{number}",
                            json.dumps({"number": number, "upto": newest, "tables": tables}) + "\n")
    return spark.createDataFrame(report, "table_name string, row_count bigint, rows_changed bigint")


EXPORT_PARTS = 64


def exported_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The review table that :func:`apply_export` keeps at ``path``."""
    return spark.read.parquet(path).where("review_id IS NOT NULL").drop("part")


def apply_export(spark: SparkSession, path: str, lines: DataFrame, parts: int = EXPORT_PARTS) -> DataFrame:
    """Make the stored review table equal to a full export of raw review lines.

    Reviews that the site has dropped go too.  Returns review_id and change ('added', 'removed' or 'changed')
    for every review that differs.  The table is cut into ``parts`` by a hash of the key (the first export sets their
    number), and only parts with a difference are written.  Both sides are compared by digests, so texts
    that stay aren't moved.  After a stop the job can be repeated, as the export holds every row.
    """
    reviews = normalize_reviews(lines).drop("line_no")
    columns = reviews.columns
    digest = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    if storage.path_exists(spark, path):
        kept = spark.read.parquet(path)
        # Every part has a row without a key, so that a part without reviews can be written as well.
        parts = kept.where("review_id IS NULL").count() or parts
        old = kept.where("review_id IS NOT NULL").select("review_id", digest.alias("before"))
    else:
        kept, old = None, spark.createDataFrame([], "review_id string, before string")
    part = F.pmod(F.xxhash64("review_id"), F.lit(parts)).cast("int")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    changes = storage.materialize(
        old.join(reviews.select("review_id", digest.alias("after")), "review_id", "full")
        .where(~F.col("before").eqNullSafe(F.col("after"))).select("review_id", change.alias("change"), part.alias("part")))
    touched = changes.select("part").distinct() if kept is not None else spark.range(parts).select(F.col("id").cast("int").alias("part"))
    rows = reviews.withColumn("part", part).join(touched, "part", "left_semi").select(*columns, "part")
    marks = touched.select(*[F.lit(None).cast(reviews.schema[c].dataType).alias(c) for c in columns], "part")
    if kept is None or not changes.isEmpty():
        storage.replace_parts(rows.unionByName(marks), path, "part")
    return changes.drop("part")
