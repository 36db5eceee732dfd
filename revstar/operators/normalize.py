"""Raw entity records to the relational tables: business, flags, category dimension
and bridge, users, friend edges and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revstar.functions.columns import parse_wall_time, strip_space, utc_to_local
from revstar.operators.ids import dense_index
from revstar.schemas import ATTRIBUTE_KEYS, BUSINESS_COLUMNS, FLAG_COLUMNS, REVIEW_COLUMNS

# Attribute values read as true.  JSON booleans arrive as the text 'true'.
TRUE_TEXTS = ["True", "true"]


def business_records(raw: DataFrame) -> DataFrame:
    """One raw record per business_id; repeated export lines are identical copies."""
    return raw.dropDuplicates(["business_id"])


def project_business(records: DataFrame) -> DataFrame:
    """The business table: the scalar columns, values unchanged."""
    return records.select(*BUSINESS_COLUMNS)


def normalize_business(raw: DataFrame) -> DataFrame:
    return project_business(business_records(raw))


def attribute_keys(raw: DataFrame) -> DataFrame:
    """Every key that occurs in a non-null attribute map."""
    return (
        raw.select(F.explode(F.map_keys("attributes")).alias("attribute_key"))
        .distinct()
    )


def attribute_flags(records: DataFrame, keys: list[str] = ATTRIBUTE_KEYS,
                    names: list[str] = FLAG_COLUMNS) -> DataFrame:
    """One boolean per attribute key: true only for the text 'True' (or 'true')."""
    flags = [
        F.coalesce(F.try_element_at("attributes", F.lit(k)).isin(TRUE_TEXTS), F.lit(False)).alias(n)
        for k, n in zip(keys, names)
    ]
    return records.select("business_id", *flags)


def category_names(raw: DataFrame) -> DataFrame:
    """(business_id, category_name) per listed piece: cut at commas, stripped, non-empty."""
    return (
        raw.where(F.col("categories").isNotNull())
        .select("business_id", F.explode(F.split("categories", ",")).alias("piece"))
        .select("business_id", strip_space("piece").alias("category_name"))
        .where(F.length("category_name") > 0)
    )


def category_dimension(raw: DataFrame) -> DataFrame:
    """Every distinct category name, numbered from 0 in binary (code point) order."""
    names = category_names(raw).select("category_name").distinct()
    return dense_index(names, ["category_name"], "category_id").select(
        F.col("category_id").cast("int").alias("category_id"), "category_name")


def category_bridge(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """One (business_id, category_id) per listed name; a name listed twice gives two rows.

    The dimension holds one row per distinct category name, so Spark's size-checked
    broadcast normally applies; a very large dimension falls back to a shuffle join.
    """
    return category_names(records).join(dimension, "category_name").select(
        "business_id", "category_id")


def user_records(raw: DataFrame) -> DataFrame:
    return raw.dropDuplicates(["user_id"])


def normalize_users(records: DataFrame) -> DataFrame:
    """The users table: member_since parsed as wall time; friends and elite dropped."""
    return records.select(
        "user_id", "name", parse_wall_time("member_since").alias("member_since"))


def friend_edges(records: DataFrame) -> DataFrame:
    """One directed (user1_id, user2_id) per listed friend; 'None' and empty pieces skipped."""
    return (
        records.select(F.col("user_id").alias("user1_id"),
                       F.explode(F.split("friends", ",")).alias("piece"))
        .select("user1_id", strip_space("piece").alias("user2_id"))
        .where((F.length("user2_id") > 0) & (F.col("user2_id") != "None"))
    )


def latest_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` per ``key`` (``order`` unique within a key).

    A ranking window limited to one row per key: Spark keeps only each key's top row
    before the shuffle and sorts once after it, which beats an aggregate that carries
    whole rows (such an aggregate falls back to sorting on both sides).
    """
    ranked = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(ranked)).where(F.col("_rank") == 1).drop("_rank")


def latest_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The line with the greatest line_no per review_id, with raw values.

    ``columns`` restricts what is carried through the shuffle.
    """
    keep = [c for c in REVIEW_COLUMNS
            if c in ("review_id", "line_no") or columns is None or c in columns]
    return latest_by(raw.select(*keep), "review_id", "line_no")


def normalize_reviews(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The review table: one row per review_id (latest line), whole-star ratings and
    dates converted from UTC to US Eastern wall time."""
    latest = latest_lines(raw, columns)
    out = []
    for c in latest.columns:
        if c == "stars":
            out.append(F.col("stars").cast("int").alias("stars"))
        elif c == "date":
            out.append(utc_to_local("date").alias("date"))
        else:
            out.append(F.col(c))
    return latest.select(*out)


def row_slice(df: DataFrame, order_by: str, start: int, stop: int,
              columns: list[str] | None = None) -> DataFrame:
    """Rows at positions [start, stop) in ``order_by`` order (which must be unique), with
    the requested columns that exist (unknown names are ignored), in table column order;
    rows come in ``order_by`` order.

    Only the order key is numbered; the keys at both ends of the slice then select its rows.
    """
    keep = [c for c in df.columns if columns is None or c in columns]
    if stop <= start:
        return df.select(*keep).limit(0)
    ranked = dense_index(df.select(order_by), [order_by], "_pos")
    first, last = ranked.where((F.col("_pos") >= start) & (F.col("_pos") < stop)).agg(F.min(order_by), F.max(order_by)).first()
    return df.where(F.col(order_by).between(first, last)).orderBy(order_by).select(*keep)
