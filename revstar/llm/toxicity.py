"""Toxic texts, learned from confirmed toxic examples and unlabelled text alone.

Nobody has to confirm that a text is harmless.  Unlabelled text is a mixture: a share of it, the
class prior, is toxic too.  So the risk of calling harmless text toxic is that on unlabelled text
less the part that toxic examples account for.  A flexible classifier can push this difference
below zero, which only means that it learns the examples by heart; a step that finds it negative
therefore goes back up instead (non-negative risk estimation).

Classifiers see how much evidence a text holds, not its words.  Each word, and its beginnings of
two lengths, which related words share, is hashed to a column.  A column's evidence is the log
ratio between the shares of toxic and of unlabelled texts that hold it.  A text is described by
how many of its words fall into each step of evidence.  While fitting, a text's own words are
left out of its evidence, so rare words of an example prove nothing.

Models are fitted on a bounded sample and have a fixed size, whatever the corpus.  Scoring takes
one pass over each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.words import find_words, range_hashes, text_slices

COLUMN_BITS = 18
COLUMNS = 1 << COLUMN_BITS
BEGINNINGS = (4, 6)  # bytes of a word that make a column of their own
KINDS = 1 + len(BEGINNINGS)
STEPS = np.array([1.0, 1.75, 2.5, 3.25, 4.0])
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 2048, 8192  # texts that a model is fitted on, at most


def word_columns(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slices of texts as a row of columns for each word, and the number of words of each text."""
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, lower=True)
        shift = np.uint64(64 - COLUMN_BITS)
        found = np.empty((len(words.starts), KINDS), dtype=np.int32)
        found[:, 0] = words.hashes() >> shift
        for kind, size in enumerate(BEGINNINGS, 1):
            found[:, kind] = range_hashes(words.data, words.starts, np.minimum(words.starts + size, words.ends)) >> shift
        yield found, words.counts()


def texts_holding(texts: list[np.ndarray]) -> np.ndarray:
    """For each kind and column, the number of texts that hold it."""
    held = np.zeros((KINDS, COLUMNS), dtype=np.int64)
    for columns in texts:
        for kind in range(KINDS):
            held[kind, np.unique(columns[:, kind])] += 1
    return held


def evidence(toxic: np.ndarray, of_toxic: int, other: np.ndarray, of_other: int) -> np.ndarray:
    """The step of evidence, from 0, of columns that so many toxic and unlabelled texts hold."""
    ratio = np.log((toxic + 0.5) / (of_toxic + 1)) - np.log((other + 0.5) / (of_other + 1))
    return np.searchsorted(STEPS, ratio)


def described(steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Features of texts from the steps of their words: shares and logarithms of the words at each step."""
    row, width, found = np.repeat(np.arange(len(sizes)), sizes), len(STEPS) + 1, [np.log1p(sizes)[:, None] / 10]
    for kind in range(KINDS):
        at = np.bincount(row * width + steps[:, kind], minlength=len(sizes) * width).reshape(-1, width)[:, 1:]
        found += [10 * at / np.maximum(sizes, 1)[:, None], np.log1p(at) / 2]
    return np.concatenate(found, axis=1)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def risk_slopes(toxic: np.ndarray, other: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the estimated risk in the log odds of toxic and of unlabelled texts.

    With logistic losses for the answers toxic (l+) and harmless (l-) the risk is
    prior * l+(toxic) + max(0, l-(other) - prior * l-(toxic)).
    """
    harmless = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, toxic).mean()
    if harmless < 0:  # back up, along this part alone
        return prior * chance(toxic) / len(toxic), -chance(other) / len(other)
    return np.full(len(toxic), -prior / len(toxic)), chance(other) / len(other)


class Network:
    """One hidden layer of rectified units."""

    def __init__(self, width: int, seed: int, units: int = 16):
        pick = np.random.default_rng(seed)
        self.parts = [pick.normal(0, width ** -0.5, (width, units)), np.zeros(units),
                      pick.normal(0, units ** -0.5, units), np.zeros(1)]

    def odds(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.parts[0] + self.parts[1], 0) @ self.parts[2] + self.parts[3][0]

    def slopes(self, x: np.ndarray, slope: np.ndarray) -> list[np.ndarray]:
        inner = x @ self.parts[0] + self.parts[1]
        back = slope[:, None] * self.parts[2] * (inner > 0)
        return [x.T @ back, back.sum(axis=0), np.maximum(inner, 0).T @ slope, np.array([slope.sum()])]

    def fit(self, toxic: np.ndarray, other: np.ndarray, prior: float, rounds: int = 150, step: float = 0.01,
            shrink: float = 1e-4, seed: int = 0) -> None:
        """Adaptive moment steps over batches that mix toxic and unlabelled texts."""
        pick, turn, batches = np.random.default_rng(seed), 0, max(1, min(len(other) // 1024, len(toxic)))
        mean, square = [np.zeros_like(p) for p in self.parts], [np.zeros_like(p) for p in self.parts]
        for _ in range(rounds):
            for some, more in zip(np.array_split(pick.permutation(len(toxic)), batches),
                                  np.array_split(pick.permutation(len(other)), batches)):
                a, b = toxic[some], other[more]
                slopes = [self.slopes(x, s) for x, s in zip((a, b), risk_slopes(self.odds(a), self.odds(b), prior))]
                turn += 1
                for i, part in enumerate(self.parts):
                    slope = slopes[0][i] + slopes[1][i] + shrink * part
                    mean[i] += 0.1 * (slope - mean[i])
                    square[i] += 0.001 * (slope * slope - square[i])
                    part -= step * mean[i] / (1 - 0.9 ** turn) / (np.sqrt(square[i] / (1 - 0.999 ** turn)) + 1e-8)


class ToxicityModel:
    """Steps of evidence of all columns, and networks whose scores are averaged."""

    def __init__(self, toxic: dict, other: dict, prior: float, networks: int = 3):
        """``toxic`` and ``other`` map ids to texts in word columns; an id may be in both."""
        in_toxic, in_other = texts_holding(list(toxic.values())), texts_holding(list(other.values()))
        self.steps = evidence(in_toxic, len(toxic), in_other, len(other)).astype(np.int8)
        kinds = np.arange(KINDS)

        def without_self(texts: dict) -> np.ndarray:
            return np.concatenate([described(evidence(
                in_toxic[kinds, columns] - (key in toxic), len(toxic) - (key in toxic),
                in_other[kinds, columns] - (key in other), len(other) - (key in other)), np.array([len(columns)]))
                for key, columns in texts.items()])

        self.networks = []
        if toxic and other:
            a, b = without_self(toxic), without_self(other)
            for seed in range(networks):
                self.networks.append(Network(a.shape[1], seed))
                self.networks[-1].fit(a, b, prior, seed=seed)

    def score(self, columns: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        if not self.networks:
            return np.zeros(len(sizes))
        x = described(self.steps[np.arange(KINDS), columns], sizes)
        return np.mean([chance(network.odds(x)) for network in self.networks], axis=0)


def fit_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
                 most_toxic: int = SAMPLE_TOXIC, most_unlabelled: int = SAMPLE_UNLABELLED) -> ToxicityModel:
    """Fit on the texts of ``docs`` whose ids are ``confirmed`` as toxic, and on ``docs`` as unlabelled text.

    ``prior`` is the share of toxic texts among ``docs``.  At most ``most_toxic`` and ``most_unlabelled``
    texts are used, picked by a hash of the id; only columns of their words reach the driver.  Null
    ids are left out, a repeated id counts once.  Without a confirmed text, or with no texts, every score is 0.
    """
    def picked(ids: DataFrame, most: int, toxic: bool) -> DataFrame:
        ids = ids.select(F.col(id_col).alias("id")).where("id IS NOT NULL")
        return ids.distinct().orderBy(F.xxhash64("id"), "id").limit(most).withColumn("toxic", F.lit(toxic))

    # Both samples are bounded, so they may travel to the texts.
    sample = picked(confirmed, most_toxic, True).union(picked(docs, most_unlabelled, False))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), "id").select(F.col("id").cast("string").alias("id"), "toxic", "text"))

    def columns(batches):
        for batch in batches:
            at = 0
            for found, sizes in word_columns(pa.chunked_array([batch["text"]])):
                ends = np.cumsum(sizes)
                held = [found[end - size: end].tobytes() for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([batch["id"][at: at + len(sizes)], batch["toxic"][at: at + len(sizes)],
                                                  pa.array(held, pa.binary())], names=["id", "toxic", "columns"])
                at += len(sizes)

    parts: tuple[dict, dict] = ({}, {})
    for row in sorted(texts.mapInArrow(columns, "id string, toxic boolean, columns binary").collect()):
        parts[not row["toxic"]][row["id"]] = np.frombuffer(row["columns"], dtype=np.int32).reshape(-1, KINDS)
    return ToxicityModel(*parts, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for likelier toxic) of every row.

    Whole texts are read.  Null and empty texts have no evidence and are scored alike, as are
    repeated rows; other columns are never looked at.
    """
    def score(batches):
        for batch in batches:
            scores = [np.zeros(0), *(model.score(*x) for x in word_columns(pa.chunked_array([batch["text"]])))]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(scores))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def held_out(key: str) -> Column:
    """The third of rows whose CRC-32 of the id leaves 1 modulo 3."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the confirmed toxic ones that are not held out.

    The class prior is the share of toxic texts among the labels that are not held out.
    """
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    known = labels.where(~held_out("doc_id"))
    prior = known.agg(F.avg((F.col("toxic") == 1).cast("int"))).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out("doc_id")), known.where("toxic = 1"), prior)
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
