"""Corpus-wide facts about the keys of texts, looked up block by block.

Some operators must know, for every n-gram or phrase of every text, something about
all texts together: how often it occurs, or the first document that holds it.  One row
for each occurrence would shuffle many times the size of the texts.  Instead texts are
dealt into blocks of a few megabytes, and

1. each block sends every distinct key it has once, sorted and cut into shards by the
   key's leading bits, so a key that fills a third of the corpus costs one entry a block;
2. each shard combines what all blocks say about a key and answers each block, in the
   order in which it asked, so answers carry no keys;
3. each block meets its answers beside its texts.

All three steps are grouped Spark operations, so a lost executor's part is computed
again.  The texts are dealt into blocks by the same exchange in steps 1 and 3, which
Spark runs once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes of text for each block and each shard.  A block sends a row to every shard for which
# it has keys, so shards are few: at least so many that small inputs still spread.
BLOCK_BYTES, SHARD_BYTES, LEAST_SHARDS = 4_000_000, 16_000_000, 64
ASK_SCHEMA = "block int, shard int, keys binary, facts binary"
ANSWER_SCHEMA = "block int, shard int, keys binary, answers binary"


def block_counts(texts: DataFrame, text: Column) -> tuple[int, int]:
    """How many blocks and shards these texts get; at least two blocks for each shuffle partition."""
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(2 * partitions, -(-size // BLOCK_BYTES)), max(LEAST_SHARDS, -(-size // SHARD_BYTES))


def block_of(n: int, *spread: Column) -> Column:
    return F.pmod(F.xxhash64(*spread), F.lit(n)).cast("int")


def pack(values: np.ndarray) -> bytes:
    """Bytes of an array, first all lowest bytes, then the next: sorted or small values
    leave long equal runs, which the shuffle's compression removes."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(held: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(held, dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def distinct(ordered: np.ndarray) -> np.ndarray:
    """Where each new value of a sorted array begins."""
    new = np.ones(len(ordered), dtype=np.bool_)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)


def asks(block: int, keys: np.ndarray, facts: np.ndarray, shards: int) -> pa.Table:
    """Rows that carry a block's sorted distinct keys (64 bits) and a fact on each to the shards."""
    step = (1 << 64) // shards + 1
    cuts = np.searchsorted(keys, np.array([step * i for i in range(shards)], dtype=np.uint64))
    cuts = np.append(cuts, len(keys))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    return pa.table({
        "block": pa.array(np.full(len(full), block), pa.int32()),
        "shard": pa.array(full, pa.int32()),
        "keys": pa.array([pack(keys[cuts[i]: cuts[i + 1]]) for i in full], pa.binary()),
        "facts": pa.array([pack(facts[cuts[i]: cuts[i + 1]]) for i in full], pa.binary()),
    })


def answer(asked: DataFrame, combine: Callable, fact: type, silent: int | None = None) -> DataFrame:
    """What all blocks say about each key, sent back to every block that asked.

    ``combine(facts, firsts)`` gets the facts of one shard ordered by key, and where each
    key begins; it returns one answer per key.  Answers are in the order of the asks.  With
    ``silent``, answers of that value aren't sent, and the others come with their keys.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py(), np.uint64) for x in table["keys"]]
        ends = np.cumsum([len(x) for x in keys])
        keys = np.concatenate(keys)
        facts = np.concatenate([unpack(x.as_py(), fact) for x in table["facts"]])
        order = np.argsort(keys, kind="stable")
        firsts = distinct(keys[order])
        n = np.diff(np.append(firsts, len(keys)))
        if silent is None:
            del keys  # a shard's arrays take most of a task's memory, so each goes as soon as it can
        facts = facts[order]
        found = combine(facts, firsts)
        del facts, firsts
        told = np.empty(len(order), dtype=found.dtype)
        told[order] = np.repeat(found, n)
        del order
        parts = [slice(a, b) for a, b in zip(np.append(0, ends[:-1]), ends)]
        if silent is None:
            named, answers = [b""] * len(parts), [pack(told[x]) for x in parts]
        else:
            says = told != silent
            named = [pack(keys[x][says[x]]) for x in parts]
            answers = [pack(told[x][says[x]]) for x in parts]
        return pa.table({"block": table["block"], "shard": table["shard"],
                         "keys": pa.array(named, pa.binary()), "answers": pa.array(answers, pa.binary())})

    return asked.groupBy("shard").applyInArrow(run, ANSWER_SCHEMA)


def gathered(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """One array of a block's answers (or their keys), in the order of the block's sorted keys."""
    held = [unpack(table[column][int(i)].as_py(), kind) for i in np.argsort(table["shard"].to_numpy())]
    return np.concatenate(held) if held else np.zeros(0, dtype=kind)
