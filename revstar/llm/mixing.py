"""Mix sources to target weights, in blocks of about the same number of words.

Each source's documents form one long stream, cut into even blocks.  The mix is made of output
shards with a fixed number of slots.  Every shard draws from a multinomial distribution how
many of its slots each source gets.  A source's slots are numbered through all shards, and a
pseudorandom permutation of its block numbers says which block a slot holds; after as many
slots as the source has blocks, the next permutation begins.  So no block is used twice
before all were used once.

Chance alone would miss the targets a little.  A source gets no more slots than its target
is worth, its last slot holds only the words still missing, and a last round of shards holds
what the draws left open.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revstar.llm.components import stored
from revstar.llm.words import find_words, mix, text_slices

BLOCK_WORDS = 256
SHARD_SLOTS = 4096
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words wanted of each source: ``share`` of all words, dealt by weight, but at most ``most``
    times a source's own; what is above goes to the others by weight."""
    wanted = [0.0] * len(sizes)
    left, free = share * sum(sizes), {i for i, size in enumerate(sizes) if size}
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit >= most * sizes[i]}
        for i in full or free:
            wanted[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(wanted[i] for i in full)
        free -= full
    return wanted


def permuted(at: np.ndarray, size: int, key: int) -> np.ndarray:
    """Place of each number below ``size`` under a pseudorandom permutation of all of them."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    at, todo = at.astype(np.uint64), np.ones(len(at), dtype=np.bool_)
    while todo.any():  # a Feistel network permutes a power of four; go on until below ``size``
        left, right = at[todo] >> np.uint64(half), at[todo] & low
        for turn in range(4):
            salt = np.uint64((key * 4 + turn) & ((1 << 64) - 1))
            left, right = right, left ^ (mix(right + mix(np.array([salt]))) & low)
        at[todo] = left << np.uint64(half) | right
        todo &= at >= size
    return at.astype(np.int64)


def mixed_pieces(rows: DataFrame, source_list: DataFrame, seed: int = 0) -> DataFrame:
    """Which words of which rows fill the slots of the mix.

    ``rows`` has ``row``, ``source_no`` and ``size``; ``source_list`` has ``source_no``, ``source_size``,
    ``target`` and ``n_rows``.  Returns ``row``, ``shard``, ``source_no``, ``turn`` (how often the
    source had been used up before), and ``first`` and ``end``, a range of the row's words.
    """
    spark = rows.sparkSession
    facts = [r.asDict() for r in source_list.where("source_size > 0").orderBy("source_no").collect()]
    for x in facts:
        x["blocks"] = -(-x["source_size"] // BLOCK_WORDS)
        wanted = round(x["target"])
        x["slots"] = -(-wanted * x["blocks"] // x["source_size"])
        # Words of the last slot; the others hold whole blocks.
        x["rest"] = wanted - (x["slots"] - 1) * x["source_size"] // x["blocks"]
    slots = sum(x["slots"] for x in facts)
    chances = [x["slots"] / max(slots, 1) for x in facts]
    numbers, quotas = [x["source_no"] for x in facts], [x["slots"] for x in facts]
    drawn = slots // SHARD_SLOTS

    def draw(batches):
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts = np.random.default_rng([seed, shard]).multinomial(SHARD_SLOTS, chances)
                yield pa.RecordBatch.from_arrays([pa.array([shard] * len(numbers)), pa.array(numbers, pa.int64()),
                                                  pa.array(counts)], names=["shard", "source_no", "n"])

    draws = spark.range(drawn).mapInArrow(draw, "shard long, source_no long, n long")
    last = spark.createDataFrame([(drawn, n, q) for n, q in zip(numbers, quotas)], "shard long, source_no long, n long")
    quota = spark.createDataFrame([(x["source_no"], x["slots"], x["blocks"], x["rest"]) for x in facts],
                                  "source_no long, slots long, blocks long, rest long")
    # The closing shards are offered every slot a source may have; it takes those still open.
    order = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = (draws.union(last).withColumn("upto", F.sum("n").over(order)).join(quota, "source_no")
             .withColumn("begin", F.col("upto") - F.col("n")).withColumn("upto", F.least("upto", "slots"))
             .where("begin < upto").withColumn("rest", F.when(F.col("upto") == F.col("slots"), F.col("rest")).otherwise(BLOCK_WORDS))
             .select("shard", "source_no", "begin", "upto", "blocks", "rest")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "shard"))

    def fill(batches):
        for batch in batches:
            for shard, source, begin, upto, blocks, rest in zip(*(c.to_pylist() for c in batch.columns)):
                slot = np.arange(begin, upto)
                turn, block = slot // blocks, np.empty(len(slot), dtype=np.int64)
                for t in np.unique(turn):
                    now = turn == t
                    block[now] = permuted(slot[now] % blocks, blocks, (seed * 1_000_003 + source) * 64 + int(t))
                words = np.full(len(slot), BLOCK_WORDS)
                words[-1] = rest
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), shard)), pa.array(np.full(len(slot), source)), pa.array(turn), pa.array(block),
                     pa.array(words)], names=["shard", "source_no", "turn", "block", "words"])

    filled = taken.mapInArrow(fill, "shard long, source_no long, turn long, block long, words long")
    # Where each row begins in its source's stream: within a bucket of rows, after earlier buckets.
    wide = rows.join(source_list.select("source_no", "source_size", "n_rows"), "source_no").where("size > 0").withColumn(
        "bucket", F.pmod(F.xxhash64("row"), F.ceil(F.col("n_rows") / BUCKET_ROWS)))
    buckets = stored(wide.groupBy("source_no", "bucket").agg(F.sum("size").alias("total")), "buckets")
    ahead = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source_no", "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (wide.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(buckets.withColumn("outer", F.coalesce(F.sum("total").over(ahead), F.lit(0))), ["source_no", "bucket"])
              .withColumn("at", F.col("inner") + F.col("outer")))
    # The first ``longer`` blocks of a source have one word more than ``even``.
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    cut = (placed.withColumn("blocks", blocks).withColumn("even", F.expr("source_size div blocks"))
           .withColumn("longer", F.col("source_size") % F.col("blocks")))

    def block_at(word: str) -> Column:
        return F.expr(f"if({word} < longer * (even + 1), {word} div (even + 1), longer + ({word} - longer * (even + 1)) div even)")

    in_blocks = cut.withColumn("last", F.col("at") + F.col("size") - 1).withColumn(
        "block", F.explode(F.sequence(block_at("at"), block_at("last"))))
    begin = F.col("block") * F.col("even") + F.least("block", "longer") - F.col("at")
    length = F.col("even") + (F.col("block") < F.col("longer")).cast("int")
    # Each row of ``taken`` was filled into thousands, of which Spark knows nothing: no side may be broadcast.
    return in_blocks.join(filled.hint("merge"), ["source_no", "block"]).select(
        "row", "shard", "source_no", "turn", F.greatest(begin, F.lit(0)).alias("first"),
        F.least(begin + F.least(length, "words"), "size").alias("end")).where("first < end")


def source_targets(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Number, size and target of each source, by code point, null last; weights repeat in that
    order.  One row for each source reaches the driver."""
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    wanted = targets([r["size"] for r in found], [weights[i % len(weights)] for i in range(len(found))], share, most)
    # Written to a table, the list has a known size, by which Spark chooses how to join it.
    return stored(rows.sparkSession.createDataFrame(
        [(i, r["source"], r["size"], t, r["n"]) for i, (r, t) in enumerate(zip(found, wanted))],
        "source_no long, source string, source_size long, target double, n_rows long"), "sources")


def numbered(rows: DataFrame, source_list: DataFrame) -> DataFrame:
    return rows.join(source_list.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")


def mix_documents(docs: DataFrame, text_col: str, source_col: str, weights: Sequence[float] = (5, 2, 1),
                  share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed texts: a row of ``docs`` for each turn in which the mix uses some of it.

    A document that a turn uses whole comes back unchanged; otherwise its text is the parts
    used, joined by line feeds.  Texts without words are left out, as they add nothing to a mix.
    Other columns are kept as they are; repeated rows are documents of their own.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "documents")
    sizes = rows.select("row", "source", "size")
    sources = source_targets(sizes, weights, share, most)
    parts = (mixed_pieces(numbered(sizes, sources).select("row", "source_no", "size"), sources)
             .groupBy("row", "turn").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("parts"),
                                         F.sum(F.col("end") - F.col("first")).alias("taken")))

    def cut(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for row, end, data, offsets in text_slices(pa.chunked_array([batch["text"]])):
                words = find_words(data, offsets)
                for i in range(end - row):
                    if batch["taken"][row + i].as_py() < batch["size"][row + i].as_py():
                        texts[row + i] = _ranges(words, i, batch["parts"][row + i].as_py())
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], names=["doc", "new_text"])

    joined = rows.join(parts, "row").select("doc", F.col(f"doc.`{text_col}`").alias("text"), "size", "taken", "parts")
    kind = rows.schema["doc"].dataType.simpleString()
    mixed = joined.mapInArrow(cut, f"doc {kind}, new_text string")
    return mixed.select(*[F.col("new_text").alias(c) if c == text_col else F.col(f"doc.`{c}`") for c in docs.columns])


def _ranges(words, text: int, parts: list[dict]) -> str:
    """Some ranges of a text's words, with the white space inside them as it was."""
    merged: list[list[int]] = []
    for part in parts:
        if merged and merged[-1][1] == part["first"]:
            merged[-1][1] = part["end"]
        else:
            merged.append([part["first"], part["end"]])
    a = words.first[text]
    return b"\n".join(words.data[words.starts[a + x]: words.ends[a + y - 1]].tobytes() for x, y in merged).decode()


def document_shares(spark, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    rows = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                  .withColumn("row", F.col("doc_id")), "sizes")
    sources = source_targets(rows, (5, 2, 1), 1.5, 2.0)
    rows = numbered(rows, sources)
    taken = (mixed_pieces(rows.select("row", "source_no", "size"), sources)
             .groupBy("row").agg(F.sum(F.col("end") - F.col("first")).alias("taken")))
    return rows.join(taken, "row", "left").select("doc_id", "size", "source_size", "target",
                                                  F.coalesce("taken", F.lit(0)).alias("taken"))
