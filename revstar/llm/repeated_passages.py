"""Remove passages that an earlier document already holds.

A passage is a window of 13 consecutive words (a parameter).  Every word goes that lies in
a window whose words also stand, in that order, in a document with a smaller id.

Comparing all windows of all texts would shuffle a row for each word, so recompression
(see ``recompression``) first finds where texts can repeat each other at all:

1. Two rounds turn each text into symbols.  The words that a symbol's parse depended on
   are its phrase.  Texts that share a window share the phrases inside it, so a phrase
   found in one text only rules out all windows around it.
2. The windows that remain are verified: they are looked up by their own words, and the
   smallest document id that holds each one comes back.
3. Each text loses the words of its windows that a smaller id holds.

Phrases and windows are compared by 64-bit fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from revstar.llm.blocks import ASK_SCHEMA, answer, asks, block_counts, block_of, distinct, gathered
from revstar.llm.recompression import compress, letters
from revstar.llm.words import Words, find_words, range_hashes, text_slices

ROUNDS = 2
NOBODY = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int = 13) -> DataFrame:
    """Cut from every text the passages that a text with a smaller id holds.

    Returns a row per input row: ``doc`` (a struct of all its columns but the text),
    ``text`` (what is left, each removed stretch gone with the white space after it),
    ``n_words`` and ``n_removed``.  Texts that lose nothing come back unchanged, null and
    empty ones included.  Ids must be whole numbers; a null id counts as the largest.
    Rows with equal ids leave each other alone, and so do windows of one text.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    texts = docs.select(F.struct(*others).alias("doc"), F.col(text_col).alias("text"),
                        F.coalesce(F.col(id_col).cast("long"), F.lit(int(NOBODY))).alias("id"))
    n, shards = block_counts(texts, F.col("text"))
    texts = texts.withColumn("block", block_of(n, F.col("id"), F.octet_length("text")))
    result = (StructType().add("doc", texts.schema["doc"].dataType).add("text", StringType())
              .add("n_words", LongType()).add("n_removed", LongType()))

    def ask_phrases(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([_phrases(words, window)[0] for _, _, words in _parts(table)]))
        firsts = distinct(keys)
        often = np.minimum(np.diff(np.append(firsts, len(keys))), 2).astype(np.uint8)
        return asks(table["block"][0].as_py(), keys[firsts], often, shards)

    def ask_windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        phrases = gathered(shared, "keys", np.uint64)
        ids = table["id"].to_numpy()
        keys, holders = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for row, end, words in _parts(table):
            starts = _repeatable(words, phrases, window)
            keys.append(range_hashes(words.hashes(), starts, starts + window))
            holders.append(ids[row:end][words.text_of_word()[starts]])
        keys, holders = np.concatenate(keys), np.concatenate(holders)
        order = np.lexsort((holders, keys))
        keys, holders = keys[order], holders[order]
        new = np.ones(len(keys), dtype=np.bool_)
        new[1:] = (keys[1:] != keys[:-1]) | (holders[1:] != holders[:-1])
        keys, holders = keys[new], holders[new]
        # the two smallest ids tell which is first and that there are several, however many texts hold a window
        first_two = np.ones(len(keys), dtype=np.bool_)
        first_two[2:] = keys[2:] != keys[:-2]
        return asks(table["block"][0].as_py(), keys[first_two], holders[first_two], shards)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        keys, holders = gathered(found, "keys", np.uint64), gathered(found, "answers", np.int64)
        ids = table["id"].to_numpy()
        texts, counts, removed = [], [], []
        for row, end, words in _parts(table):
            gone = _held_before(words, keys, holders, ids[row:end], window)
            counts.append(words.counts())
            lost = np.append(0, np.cumsum(gone))[words.first]
            removed.append(np.diff(lost))
            texts += [table["text"][row + i] if not k else pa.scalar(_kept(words, i, gone), pa.string())
                      for i, k in enumerate(removed[-1])]
        return pa.table({"doc": table["doc"], "text": pa.array([x.as_py() for x in texts], pa.string()),
                         "n_words": np.concatenate(counts), "n_removed": np.concatenate(removed)})

    by_block = texts.groupBy("block")
    phrases = answer(by_block.applyInArrow(ask_phrases, ASK_SCHEMA), _in_two_places, np.uint8, silent=0)
    windows = answer(by_block.cogroup(phrases.groupBy("block")).applyInArrow(ask_windows, ASK_SCHEMA),
                     _first_holder, np.int64, silent=NOBODY)
    return by_block.cogroup(windows.groupBy("block")).applyInArrow(cut, result)


def _in_two_places(often: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return (np.add.reduceat(often.astype(np.int64), firsts) > 1).astype(np.uint8)


def _first_holder(holders: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The smallest id of the texts that hold a window, or nobody where only one does."""
    several = np.diff(np.append(firsts, len(holders))) > 1
    return np.where(several, np.minimum.reduceat(holders, firsts), NOBODY)


def _parts(table: pa.Table):
    for row, end, data, offsets in text_slices(table["text"]):
        yield row, end, find_words(data, offsets)


def _phrases(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that fit into a window: their fingerprints and word ranges."""
    hashes = words.hashes()
    symbols = compress(letters(hashes, words.text_of_word()), ROUNDS)
    fits = symbols.high - symbols.low <= window
    low, high = symbols.low[fits], symbols.high[fits]
    return range_hashes(hashes, low, high), low, high


def _repeatable(words: Words, shared: np.ndarray, window: int) -> np.ndarray:
    """Where windows start that no phrase of a single text rules out."""
    keys, low, high = _phrases(words, window)
    alone = ~_contained(keys, shared)
    steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(steps, np.maximum(high[alone] - window, 0), 1)
    np.add.at(steps, low[alone] + 1, -1)
    return np.flatnonzero(_whole_windows(words, window) & (np.cumsum(steps[:-1]) == 0))


def _whole_windows(words: Words, window: int) -> np.ndarray:
    """Whether a window that starts at a word ends within the same text."""
    return np.arange(len(words.starts)) + window <= np.repeat(words.first[1:], words.counts())


def _contained(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(keys), dtype=np.bool_)
    return among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys


def _held_before(words: Words, keys: np.ndarray, holders: np.ndarray, ids: np.ndarray,
                 window: int) -> np.ndarray:
    """Which words lie in a window that a text with a smaller id holds."""
    steps = np.zeros(len(words.starts) + 1, dtype=np.int64)
    starts = np.flatnonzero(_whole_windows(words, window))
    if len(keys) and len(starts):
        own = range_hashes(words.hashes(), starts, starts + window)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        starts = starts[(keys[at] == own) & (holders[at] < ids[words.text_of_word()[starts]])]
        steps[starts] += 1
        steps[starts + window] -= 1
    return np.cumsum(steps[:-1]) > 0


def _kept(words: Words, text: int, gone: np.ndarray) -> str:
    """A text without its removed words, the white space between kept ones as it was."""
    a, b = words.first[text], words.first[text + 1]
    change = np.flatnonzero(np.diff(np.concatenate([[True], gone[a:b], [True]]).astype(np.int8)))
    parts = []
    for i, j in zip(change[::2], change[1::2]):
        stop = words.starts[a + j] if a + j < b else words.ends[a + j - 1]
        parts.append(words.data[words.starts[a + i]: stop].tobytes())
    return b"".join(parts).decode()


def cleaned_documents(spark, source_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already held, and the SHA-256
    of the words that are left, joined by single spaces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs, "doc_id", "text").select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(left.cast("binary"), 256).alias("kept_sha256"))
