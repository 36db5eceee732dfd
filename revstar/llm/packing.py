"""Pack tokenized documents into sequences of a fixed length, by bounded-space best fit.

Each task keeps a fixed number of sequences open.  A piece goes into the open sequence that
it fills most; if it fits into none, a new one is opened, and the fullest is closed when
there are too many.  A bit set keyed by free space finds the best fit in a few steps.
"""

from __future__ import annotations

import base64
import json
import os
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOK_AHEAD = 4096  # pieces placed at a time, the longest first


class OpenSequences:
    """Sequences that still take pieces; ``limit`` of them at most."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit f is set while some open sequence has f places free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and its place there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def published_marks(tokenizer_dir: str) -> dict[str, int]:
    """Strings that the tokenizer reads as one id of their own, such as an end of text."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as lines:
        return {token["content"]: token["id"] for token in json.load(lines)["added_tokens"]}


def byte_pair_encoder(tokenizer_dir: str, marks: dict[str, int] | None = None) -> tiktoken.Encoding:
    """The byte-level tokenizer of 50,257 ids, from its rank file.  ``encode_ordinary`` reads texts as plain
    text throughout, ``encode`` with ``allowed_special="all"`` reads ``marks`` as their ids."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks or {})


def pack_documents(docs: DataFrame, text_col: str, tokenizer_dir: str, capacity: int = 1024,
                   end_id: int = 2, open_sequences: int = 1024, marks: dict[str, int] | None = None) -> DataFrame:
    """Tokenize every text and place it in a sequence of at most ``capacity`` tokens.

    A document is its ids and then ``end_id``.  Only documents longer than a sequence are
    cut, into full pieces but for the first.  Returns a row per piece: ``doc`` (a struct of
    the row's other columns), ``piece`` (from 0), ``start`` (the document's ids before it),
    ``ids`` (unsigned 32-bit little-endian), ``sequence_id`` and ``offset`` (its place there;
    the pieces of a sequence leave no gaps).  Null and empty texts are their end id alone;
    repeated rows are packed again.  ``tokenizer_dir`` must be readable on every executor.

    A text that holds one of ``marks`` gets its id there, as the published tokenizer does it.  Without them such
    strings are spelled out, so that untrusted texts can't end a document for the model.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("doc") if not others else
                       F.struct(*others).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = (StructType().add("doc", rows.schema["doc"].dataType).add("piece", IntegerType())
              .add("start", LongType()).add("ids", BinaryType()).add("sequence_id", LongType())
              .add("offset", LongType()))

    def pieces(batch, encode):
        for row, text in enumerate(batch["text"]):
            ids = np.append(encode(text.as_py()), end_id).astype("<u4")
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                yield row, piece, a, ids[a:b]

    def pack(batches):
        encode = partial(byte_pair_encoder(tokenizer_dir, marks).encode, allowed_special="all")
        bins = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            found = pieces(batch, encode)
            while held := list(islice(found, LOOK_AHEAD)):
                held.sort(key=lambda x: -len(x[3]))
                placed = [bins.place(len(ids)) for *_, ids in held]
                row, piece, start, ids = zip(*held)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array([x.tobytes() for x in ids], pa.binary()),
                     pa.array([first + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                    names=schema.names)

    return rows.mapInArrow(pack, schema)


def packed_documents(spark, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, "text", tokenizer_dir, marks=published_marks(tokenizer_dir)).select(
        "doc.doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
