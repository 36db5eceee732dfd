"""Turn raw documents into packed training sequences.

Five stages, each a function of (spark, docs, source folder) that returns what the next one
reads.  All but the last return documents: the same columns, with ``n_chars`` following the
text.  ``run`` applies them to the documents of a folder and stores every stage's result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.llm.components import stored
from revstar.llm.mixing import mix_documents
from revstar.llm.packing import pack_documents
from revstar.llm.quality_rules import judge_texts
from revstar.llm.repeated_passages import remove_repeated_passages
from revstar.llm.simhash import near_duplicates


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as a struct beside a number of its own, whatever its id is."""
    return stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
                  .withColumn("row", F.monotonically_increasing_id()), "numbered")


def _measured(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Documents equal in text, language and source share a verdict, so these and the id find it
    again: no copy of the texts is stored to number them.
    """
    verdicts = judge_texts(docs.select("doc_id", "text", "lang", "source"), "text", "lang", "source")
    kept = verdicts.where("kept").select("doc.*", "text_key")
    same = F.xxhash64(docs["text"]) == kept["text_key"]
    for column in ("doc_id", "lang", "source"):
        same &= docs[column].eqNullSafe(kept[column])
    return docs.join(kept, same, "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    rows = _numbered(docs)
    groups = near_duplicates(rows.select("row", "doc.text"), "row", "text")
    firsts = groups.where("id = component_id").select(F.col("id").alias("row"))
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document that loses every word goes."""
    left = remove_repeated_passages(docs, "doc_id", "text").where("n_removed = 0 OR n_removed < n_words")
    return _measured(left.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or thin out each source to its weight in the training mix."""
    return _measured(mix_documents(docs, "text", "source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize and pack: one row for each piece of a document, with its ids and its place."""
    packed = pack_documents(docs.select("doc_id", "text"), "text", os.environ["TOKENIZER_DIR"])
    return packed.select("doc.doc_id", "piece", "start", "ids", "sequence_id", "offset")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, source_dir), f"stage{number}")
    return docs
