"""Readers for the raw input tables, always with their declared schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as Parquet under ``source_dir``.

    The declared schema is applied rather than inferred, so a missing column is
    null and a type change is an error instead of a silent cast.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))


def line_position() -> Column:
    """Sorts the lines of text files as they stand: by file name, then by place in the file."""
    return F.struct("_metadata.file_name", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read UTF-8 JSON lines with an explicit schema; malformed lines fail the job.

    Keys missing from a record are null; keys not in the schema are ignored.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_word_vector_text(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Read word-vector text (``word v1 ... v<dim>`` per line, single spaces between) as
    (token, line_no, vec array<float>).

    The last ``dim`` fields are the vector.  What stands before them is the token, unchanged,
    even if it holds spaces.  A line with too few fields, or with one that is no number, fails
    the job.  ``line_no`` sorts lines by file name and place, so a repeated word can keep its last.
    """
    parts = F.split("value", " ")
    checked = F.when(F.size(parts) > dim, parts).otherwise(
        F.raise_error(F.concat(F.lit("not a word vector: "), F.left("value", F.lit(80)))))
    return spark.read.text(path).select(checked.alias("parts"), line_position().alias("line_no")).select(
        F.array_join(F.slice("parts", 1, F.size("parts") - dim), " ").alias("token"), "line_no",
        F.slice("parts", -dim, dim).cast("array<float>").alias("vec"))
