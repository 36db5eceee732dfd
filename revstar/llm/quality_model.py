"""Text quality by a factorisation machine.

A text's features are its distinct words, hashed into a fixed number of columns and scaled
to length 1 together, and a few statistics of its structure.  The machine has a weight for
each feature and, for each two features, the product of their short factor vectors.  The sum
over all pairs is half the difference of the squared sum and the sum of squares of the
factors, so a text is scored in time linear in its words.

The model is fitted on a bounded sample of labelled texts and is small whatever the corpus
is, so it travels with the tasks that score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.blocks import distinct
from revstar.llm.words import Words, find_words, text_slices

COLUMNS = 1 << 14
STATISTICS = 8
FACTORS = 8
SAMPLE_ROWS = 8192  # labelled texts that the model is fitted on, at most
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=_~^\\@"))


@dataclass
class Features:
    """Sparse rows: row i has the entries first[i]:first[i + 1]."""

    first: np.ndarray
    column: np.ndarray
    value: np.ndarray


def text_features(texts: pa.ChunkedArray):
    """Features of whole texts, slice by slice."""
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, lower=True)
        rows = len(offsets) - 1
        own = words.text_of_word()
        buckets = words.hashes() & np.uint64(COLUMNS - 1)
        keys = np.sort(own.astype(np.uint64) * np.uint64(COLUMNS) + buckets)
        keys = keys[distinct(keys)]
        row = (keys // np.uint64(COLUMNS)).astype(np.int64)
        kinds = np.bincount(row, minlength=rows)
        statistics = _structure(data, offsets, words, kinds)
        first = np.append(0, np.cumsum(kinds + STATISTICS))
        column = np.empty(first[-1], dtype=np.int64)
        value = np.empty(first[-1], dtype=np.float32)
        place = first[:-1, None] + np.arange(STATISTICS)
        column[place], value[place] = COLUMNS + np.arange(STATISTICS), statistics
        at = np.arange(len(row)) + STATISTICS * (row + 1)
        column[at] = keys % np.uint64(COLUMNS)
        value[at] = 1 / np.sqrt(kinds[row])
        yield Features(first, column, value)


def _structure(data: np.ndarray, offsets: np.ndarray, words: Words, kinds: np.ndarray) -> np.ndarray:
    """Shares and logarithms between about 0 and 1 that describe how a text is built."""
    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[offsets])

    count = np.maximum(words.counts(), 1)
    size = np.maximum(np.diff(offsets), 1)
    lines = per_text(data == 10) + 1
    return np.stack([
        np.log1p(words.counts()) / 10, np.log(size / count) / 4, np.minimum(per_text(SYMBOLS[data]) / count, 2),
        per_text((data - np.uint8(65)) < 26) / size, np.minimum(per_text((data == 33) | (data == 63)) / count, 1),
        kinds / count, np.minimum(per_text((data - np.uint8(48)) < 10) / size, 1), np.log1p(count / lines) / 10,
    ], axis=1)


class FactorisationMachine:
    def __init__(self, seed: int = 0):
        size = COLUMNS + STATISTICS
        self.bias = 0.0
        self.linear = np.zeros(size, dtype=np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32)

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and its summed factors."""
        pulled = self.factors[x.column] * x.value[:, None]
        total = np.add.reduceat(pulled, x.first[:-1], axis=0)
        squares = np.add.reduceat(np.einsum("ij,ij->i", pulled, pulled), x.first[:-1])
        linear = np.add.reduceat(self.linear[x.column] * x.value, x.first[:-1])
        return self.bias + linear + ((total * total).sum(axis=1) - squares) / 2, total

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0].astype(np.float64), -30, 30)))

    def fit(self, rows: list[Features], labels: np.ndarray, rounds: int = 12, step: float = 0.1,
            shrink: float = 1e-5, seed: int = 0) -> None:
        """Adaptive gradient steps over small batches of single-row features."""
        size = COLUMNS + STATISTICS
        seen = np.full((size, FACTORS + 1), 1e-6, dtype=np.float32)
        bias_seen, order = 1e-6, np.random.default_rng(seed)
        for _ in range(rounds):
            for some in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 64)):
                x = stacked([rows[i] for i in some])
                odds, total = self.sums(x)
                error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]) / len(some)
                row = np.repeat(np.arange(len(some)), np.diff(x.first))
                weight = (error[row] * x.value)[:, None]
                pulled = total[row] - self.factors[x.column] * x.value[:, None]
                used, at = np.unique(x.column, return_inverse=True)
                slope = np.zeros((len(used), FACTORS + 1), dtype=np.float32)
                np.add.at(slope, at, np.concatenate([weight, weight * pulled], axis=1))
                slope[:, 0] += shrink * self.linear[used]
                slope[:, 1:] += shrink * self.factors[used]
                seen[used] += slope * slope
                slope *= step / np.sqrt(seen[used])
                self.linear[used] -= slope[:, 0]
                self.factors[used] -= slope[:, 1:]
                bias_seen += error.sum() ** 2
                self.bias -= step * error.sum() / np.sqrt(bias_seen)


def stacked(rows: list[Features]) -> Features:
    sizes = np.array([len(x.column) for x in rows])
    return Features(np.append(0, np.cumsum(sizes)), np.concatenate([x.column for x in rows]),
                    np.concatenate([x.value for x in rows]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit a model on labelled texts.

    At most ``sample_rows`` of them are used, picked by a hash of the id; only their features
    reach the driver.  Null labels are left out.  Without any label every text scores one half.
    """
    picked = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(picked), "id").select("id", "label", "text"))

    def describe(batches):
        for batch in batches:
            at = 0
            for x in text_features(pa.chunked_array([batch["text"]])):
                count = len(x.first) - 1
                cuts = list(zip(x.first[:-1], x.first[1:]))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][at: at + count].cast(pa.string()), batch["label"][at: at + count].cast(pa.int32()),
                     pa.array([x.column[a:b].astype(np.uint16).tobytes() for a, b in cuts], pa.binary()),
                     pa.array([x.value[a:b].tobytes() for a, b in cuts], pa.binary())],
                    names=["id", "label", "column", "value"])
                at += count

    found = sorted(texts.mapInArrow(describe, "id string, label int, column binary, value binary").collect())
    model = FactorisationMachine()
    if found:
        rows = []
        for r in found:
            column = np.frombuffer(r["column"], dtype=np.uint16).astype(np.int64)
            rows.append(Features(np.array([0, len(column)]), column, np.frombuffer(r["value"], dtype=np.float32)))
        model.fit(rows, np.array([r["label"] for r in found], dtype=np.float32))
    return model


def score_quality(docs: DataFrame, id_col: str, text_col: str, model: FactorisationMachine) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for better texts) of every row.

    Whole texts are read; null and empty ones are scored by their structure alone, repeated
    rows alike, and other columns are never looked at.
    """
    def score(batches):
        for batch in batches:
            scores = [np.zeros(0), *(model.score(x) for x in text_features(pa.chunked_array([batch["text"]])))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(scores))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def held_out(key: str) -> Column:
    """The fifth of rows whose CRC-32 of the id is divisible by 5."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out("doc_id"))
    model = fit_quality(docs, labels, "doc_id", "text", "quality")
    return score_quality(docs, "doc_id", "text", model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
