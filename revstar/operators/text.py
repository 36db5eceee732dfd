"""Text features: tokens, stop-word removal, vocabulary, id sequences, padding and
embedding alignment.  All steps are built-in array functions, joins or Arrow functions on
whole blocks; no Python runs per row."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.operators.ids import dense_index
from revstar.operators.lookup import list_starts, look_up, one_array

# A token is a maximal run of letters, combining marks, digits or underscore, or any
# other single character that is not white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{M}\p{Nd}_]+|[^\p{L}\p{M}\p{Nd}_\s]"

# Reserved vocabulary entries and their ids.
PAD, END, UNKNOWN = "__PAD__", "__</e>__", "__UNK__"
RESERVED = [(PAD, 0), (END, 1), (UNKNOWN, 2)]
UNKNOWN_ID = 2


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Word and punctuation tokens, case kept; null or empty text gives an empty array."""
    tokens = F.regexp_extract_all(F.col(text), F.lit(TOKEN_PATTERN), 0)
    return df.withColumn(out, F.coalesce(tokens, F.array().cast("array<string>")))


def remove_stop_words(df: DataFrame, stop_words: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Drop every token exactly equal to a stop word; order and repeats are kept.

    The list, short by nature, goes to every row as one array, so no token leaves its row.
    """
    listed = stop_words.agg(F.collect_set("token").alias("_stop"))
    return df.crossJoin(listed).withColumn(
        tokens, F.filter(tokens, lambda token: ~F.array_contains("_stop", token))).drop("_stop")


def reserved_vocabulary(spark) -> DataFrame:
    return spark.createDataFrame(RESERVED, "token string, token_id int")


def build_vocabulary(df: DataFrame, order_by: str, tokens: str = "tokens") -> DataFrame:
    """(token, token_id): reserved entries 0-2, then every other token numbered from 3
    by first appearance (rows in ``order_by`` order, tokens in position order).

    Each token's first position is one hash aggregate (frequent tokens combine
    map-side, and a task keeps one entry per token); the dense numbering avoids a global
    window.  ``order_by`` holds whole numbers.
    """
    # row and place in one number: a hash aggregate can't hold a struct, and Spark would sort all tokens instead
    row = F.col(order_by).cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)")
    first = (
        df.select(row.alias("row"), F.posexplode(F.array_distinct(tokens)).alias("pos", "token"))
        .groupBy("token").agg(F.min(F.col("row") + F.col("pos")).alias("first"))
        .where(~F.col("token").isin([r[0] for r in RESERVED]))
    )
    numbered = dense_index(first, ["first"], "token_id", start=len(RESERVED))
    return reserved_vocabulary(df.sparkSession).unionByName(numbered.select("token", F.col("token_id").cast("int").alias("token_id")))


def encode_tokens(df: DataFrame, vocabulary: DataFrame, key: str = "review_id",
                  tokens: str = "tokens", out: str = "ids", carry: list[str] = ()) -> DataFrame:
    """(key, carry..., ids): each token replaced by its vocabulary id (unknown tokens by
    2), in order; rows without tokens get an empty array.

    Rows meet the part of the vocabulary that they use block by block.
    """
    def encoded(rows: pa.Table, known: pa.Table) -> pa.Table:
        lists = one_array(rows[tokens])
        found = pc.index_in(lists.flatten(), value_set=one_array(known["token"]))
        ids = pc.fill_null(one_array(known["token_id"]).take(found), UNKNOWN_ID)
        return rows.drop_columns(tokens).append_column(out, pa.ListArray.from_arrays(list_starts(lists), ids))

    rows = df.select(key, *carry, tokens)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != tokens]
    return look_up(rows, key, tokens, vocabulary.select("token", "token_id"), encoded,
                   ", ".join([*kept, f"`{out}` array<int>"]))


def pad_sequences(df: DataFrame, ids: str = "ids", out: str = "padded", max_len: int = 200) -> DataFrame:
    """The last ``max_len`` ids, left-padded with zeros to exactly ``max_len``."""
    padded = F.concat(F.array_repeat(F.lit(0), max_len), F.col(ids))
    return df.withColumn(out, F.slice(padded, -max_len, max_len))


def latest_word_vectors(raw: DataFrame) -> DataFrame:
    """One vector per token: the line with the greatest line_no wins."""
    return raw.groupBy("token").agg(F.max_by("vec", "line_no").alias("vec"))


def embedding_table(vocabulary: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    """(token_id, vec): the token's pretrained vector, or ``dim`` zeros when it has none."""
    zeros = F.array_repeat(F.lit(0.0).cast("float"), dim)
    return vocabulary.join(vectors, "token", "left").select(
        "token_id", F.coalesce("vec", zeros).alias("vec"))


def vocabulary_coverage(vocabulary: DataFrame, vectors: DataFrame) -> DataFrame:
    words = vocabulary.where(F.col("token_id") >= len(RESERVED))
    known = vectors.select("token").distinct().withColumn("_has", F.lit(1))
    joined = words.join(known, "token", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("vocab_tokens"),
        F.count("_has").alias("with_vector"),
    ).withColumn("coverage", F.when(F.col("vocab_tokens") > 0,
                                    F.col("with_vector") / F.col("vocab_tokens")))
