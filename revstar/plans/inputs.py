"""The normalised tables of one input folder, built lazily and shared within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from revstar.operators import normalize as N
from revstar.schemas import RAW_SCHEMAS, REVIEW_COLUMNS
from revstar.sources import storage
from revstar.sources.tables import line_position, read_json_lines, read_table

# Raw tables the stored review database is built from.
LOAD_INPUTS = ["business_raw", "user_raw", "review_raw", "coord_patch"]
# Bumped whenever normalisation changes, so stored tables of older code are not reused.
NORMALIZATION_VERSION = "n2"
# Stored tables equal to what the jobs would rebuild from the raw inputs.
REUSABLE = ["review", "category_ref", "business_category", "business_attributes"]


def database_home(spark: SparkSession, source_dir: str) -> str:
    return storage.job_dir(spark, "review_database", source_dir)


def load_key(spark: SparkSession, source_dir: str) -> str:
    """Identifies one load: the input files (path, size, time) and the normalisation code."""
    return storage.fingerprint(storage.input_fingerprint(spark, source_dir, LOAD_INPUTS),
                               NORMALIZATION_VERSION)


def loaded_tables(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Committed table versions of the stored database built from exactly these inputs."""
    home, key = database_home(spark, source_dir), load_key(spark, source_dir)
    found = {}
    for table in REUSABLE:
        marker = f"{home}/{table}/_done_{key}"
        if storage.path_exists(spark, marker):
            path = storage.read_text_file(spark, marker).strip()
            if storage.path_exists(spark, f"{path}/_SUCCESS"):
                found[table] = path
    return found


class ReviewTables:
    """Normalised views over the raw tables stored under ``source_dir``.

    Each property is a lazy DataFrame except the category dimension, whose dense
    ids are fixed once (checkpointed) so every table that refers to them agrees.

    When the stored review database was loaded from exactly these inputs, the review,
    category and flag tables are read from it instead of being rebuilt: the review
    de-duplication (a full shuffle of the review lines) then runs once per load, not
    once per job.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def stored(self) -> dict[str, str]:
        return loaded_tables(self.spark, self.source_dir)

    def _stored(self, table: str) -> DataFrame | None:
        path = self.stored.get(table)
        return self.spark.read.parquet(path) if path else None

    @cached_property
    def business_records(self) -> DataFrame:
        return N.business_records(self.raw("business_raw"))

    @cached_property
    def business(self) -> DataFrame:
        return N.project_business(self.business_records)

    @cached_property
    def flags(self) -> DataFrame:
        stored = self._stored("business_attributes")
        return stored if stored is not None else N.attribute_flags(self.business_records)

    @cached_property
    def dimension(self) -> DataFrame:
        stored = self._stored("category_ref")
        return stored if stored is not None else N.category_dimension(self.raw("business_raw"))

    @cached_property
    def bridge(self) -> DataFrame:
        stored = self._stored("business_category")
        return stored if stored is not None else N.category_bridge(self.business_records, self.dimension)

    @cached_property
    def user_records(self) -> DataFrame:
        return N.user_records(self.raw("user_raw"))

    @cached_property
    def users(self) -> DataFrame:
        return N.normalize_users(self.user_records)

    @cached_property
    def edges(self) -> DataFrame:
        return N.friend_edges(self.user_records)

    def reviews(self, columns: list[str] | None = None) -> DataFrame:
        """The review table, carrying only ``columns`` (all when None) through the dedupe."""
        stored = self._stored("review")
        if stored is not None:
            keep = [c for c in REVIEW_COLUMNS
                    if c in ("review_id", "line_no") or columns is None or c in columns]
            return stored.select(*keep)
        return N.normalize_reviews(self.raw("review_raw"), columns)


class JsonExports(ReviewTables):
    """The same views over a site's exports: JSON lines in ``<table>.json``, a file or a folder.

    Review lines carry no number.  Their order in the files says which version is the latest.
    """

    stored: dict[str, str] = {}

    def raw(self, name: str) -> DataFrame:
        path, fields = f"{self.source_dir.rstrip('/')}/{name}.json", RAW_SCHEMAS[name].fields
        lines = read_json_lines(self.spark, path, type(RAW_SCHEMAS[name])([f for f in fields if f.name != "line_no"]))
        return lines.withColumn("line_no", line_position()) if "line_no" in RAW_SCHEMAS[name].names else lines
