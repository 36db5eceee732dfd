"""Keeping stored tables correct: keyed updates, merges, type changes, cascading
deletes, constraint audits and quarantine of invalid lines.

Parquet tables take no UPDATE, so every change is a new version of the table built
by joins: a matched row takes the new value (null included), others keep theirs,
and nothing is inserted by an update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import parse_wall_time
from revstar.operators.normalize import latest_by


def update_from(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """UPDATE target SET columns = source.columns FROM source WHERE keys match.

    The source must hold at most one row per key (see :func:`split_conflicts`).
    Matched rows take the source values even when null; unmatched rows are unchanged;
    source rows without a target row add nothing.  Column order and types are kept.
    """
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn(
        "_matched", F.lit(True))
    joined = target.join(src, keys, "left")
    out = [
        (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c))
         .cast(target.schema[c].dataType).alias(c)) if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def split_conflicts(corrections: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(usable, conflicting): identical lines count once; a key with two or more
    different lines is conflicting and all its distinct lines are set aside."""
    distinct = corrections.distinct()
    per_key = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    flagged = distinct.join(per_key, keys)
    usable = flagged.where(F.col("_n") == 1).drop("_n")
    conflicting = flagged.where(F.col("_n") > 1).drop("_n")
    return usable, conflicting


def patch_coordinates(business: DataFrame, patch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(patched business table, quarantined patch lines)."""
    usable, conflicting = split_conflicts(patch.select("business_id", "latitude", "longitude"),
                                          ["business_id"])
    return update_from(business, usable, ["business_id"], ["latitude", "longitude"]), conflicting


def merge_latest(stored: DataFrame, batch: DataFrame, key: str = "review_id",
                 order: str = "line_no") -> DataFrame:
    """Upsert by key: of all versions of a key in the stored table and the batch, the
    one with the greatest ``order`` wins.  New keys are inserted, keys absent from the
    batch are unchanged, and merging the same batch again changes nothing."""
    both = stored.unionByName(batch.select(*stored.columns))
    return latest_by(both, key, order).select(*stored.columns)


def change_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns to new types (e.g. ``{"latitude": "double"}``), keeping
    column order and every other column."""
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in df.columns])


def truncate_coordinates(business: DataFrame) -> DataFrame:
    """Latitude and longitude as int, fraction dropped toward zero."""
    return change_types(business, {"latitude": "int", "longitude": "int"})


def widen_coordinates(business: DataFrame) -> DataFrame:
    """Latitude and longitude as double; other columns unchanged."""
    return change_types(business, {"latitude": "double", "longitude": "double"})


def cascade_delete(tables: dict[str, DataFrame], doomed: DataFrame, key: str = "business_id"):
    """Remove every row whose ``key`` is in ``doomed`` from each table.

    Returns ({name: remaining rows}, {name: removed-row count frame}).  The doomed
    key set is small next to the fact tables, so anti and semi joins against it are
    broadcast by the planner when its measured size allows.
    """
    keys = doomed.select(key).distinct()
    remaining = {n: t.join(keys, key, "left_anti") for n, t in tables.items()}
    removed = {n: t.join(keys, key, "left_semi").agg(F.count(F.lit(1)).alias("rows_removed"))
               for n, t in tables.items()}
    return remaining, removed


def _fk_violations(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key matches no parent row, counted after a per-key
    pre-aggregation so a hot key is one row before the join."""
    per_key = child.groupBy(child_key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    return per_key.join(parents, child_key, "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).agg(
        F.count(F.lit(1)).alias("violations"))


def audit_constraints(business_raw: DataFrame, user_raw: DataFrame, review_raw: DataFrame,
                      edges: DataFrame) -> DataFrame:
    """(rule, violations) for the declared keys, not-null and reference rules."""
    checks = {
        "business.pk": _duplicate_keys(business_raw, "business_id"),
        "users.pk": _duplicate_keys(user_raw, "user_id"),
        "review.pk": _duplicate_keys(review_raw, "review_id"),
        "review.stars_null": review_raw.agg(F.count_if(F.col("stars").isNull()).alias("violations")),
        "review.date_null": review_raw.agg(F.count_if(F.col("date").isNull()).alias("violations")),
        "review.business_fk": _fk_violations(review_raw, "business_id", business_raw, "business_id"),
        "review.user_fk": _fk_violations(review_raw, "user_id", user_raw, "user_id"),
        "relationships.user2_fk": _fk_violations(edges, "user2_id", user_raw, "user_id"),
    }
    parts = [df.select(F.lit(rule).alias("rule"), F.col("violations").cast("bigint"))
             for rule, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unknown_keys(review_raw: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct values of ``column`` in the review lines that name no parent row."""
    used = review_raw.select(column).distinct()
    parents = parent.select(F.col(parent_key).alias(column)).distinct()
    return used.join(parents, column, "left_anti").withColumn(f"_bad_{column}", F.lit(True))


def quarantine_invalid_reviews(review_raw: DataFrame, business_raw: DataFrame,
                               user_raw: DataFrame) -> DataFrame:
    """(line_no, review_id, rule) for every raw line and each rule it breaks."""
    bad_business = _unknown_keys(review_raw, "business_id", business_raw, "business_id")
    bad_user = _unknown_keys(review_raw, "user_id", user_raw, "user_id")
    own_rules = F.array(
        F.when(F.col("stars").isNull() | ~F.col("stars").isin([1.0, 2.0, 3.0, 4.0, 5.0]), F.lit("stars")),
        F.when(parse_wall_time("date").isNull(), F.lit("date")),
        F.when(F.col("text").isNull(), F.lit("text")),
    )
    # A line's own rules are judged before the joins, so only ids and rule names are shuffled.
    lines = (review_raw.select("line_no", "review_id", "business_id", "user_id", own_rules.alias("_own"))
             .join(bad_business, "business_id", "left").join(bad_user, "user_id", "left"))
    rules = F.concat("_own", F.array(F.when(F.col("_bad_business_id"), F.lit("business")),
                                     F.when(F.col("_bad_user_id"), F.lit("user"))))
    return lines.select("line_no", "review_id", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def canonical_categories(dimension: DataFrame) -> DataFrame:
    """(category_id, canonical_id): names equal after lower-casing map to the smallest id."""
    return dimension.withColumn("_k", F.lower("category_name")).join(
        dimension.groupBy(F.lower("category_name").alias("_k")).agg(
            F.min("category_id").alias("canonical_id")), "_k").select("category_id", "canonical_id")


def merge_case_variants(dimension: DataFrame, bridge: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(canonical category table, relinked distinct bridge)."""
    mapping = canonical_categories(dimension)
    relinked = bridge.join(mapping, "category_id").select(
        "business_id", F.col("canonical_id").alias("category_id")).distinct()
    canonical = dimension.join(mapping.where(F.col("category_id") == F.col("canonical_id")),
                               "category_id", "left_semi")
    return canonical, relinked
