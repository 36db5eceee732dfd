"""Scores of texts under an n-gram language model learned from the same corpus.

The model is a weighted backoff automaton.  A state stands for a context of up to
``order - 1`` tokens seen in training; it has an arc for each token seen after that
context, and a failure arc to the state of the context without its first token.  The
root has an arc for every token.  A text is read once from left to right: the scorer
carries its state, takes the arc of the next token or follows failure arcs until there
is one, and adds up the log probabilities on its way.

Weights come from linear interpolation.  With c the training counts,

    p(w | context) = weight * c(context w) / c(context) + (1 - weight) * p(w | shorter context)
    p(w) = (c(w) + 0.5) / (N + 0.5 * (V + 1))

for N tokens of V kinds; V + 1 leaves room for the unknown token.  So a failure arc
weighs log(1 - weight), and the arc of a seen n-gram its whole interpolated sum.

Each block of texts asks for the counts of its own n-grams only (see ``blocks``), so no
task ever holds the whole model, however large the corpus is.  The shards are asked in rounds,
as all n-grams of all blocks take several times the disk of the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.blocks import (ASK_SCHEMA, answer, asks, block_counts, block_of, distinct,
                                gathered)
from revstar.llm.components import freed_shuffles, stored
from revstar.llm.words import find_words, mix, text_slices

ROUNDS = 2
BEGIN, END = np.uint64(0x51ED270B0A1F3C6D), np.uint64(0x2545F4914F6CDD1D)

SCORE_SCHEMA = ("id {id}, trained boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")


def tokens_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all tokens, each text between a begin and an end mark, and where texts begin."""
    parts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, data, offsets in text_slices(texts):
        words = find_words(data, offsets, lower=True)
        row = words.text_of_word()
        tokens = np.empty(len(words.starts) + 2 * (len(offsets) - 1), dtype=np.uint64)
        tokens[np.arange(len(row)) + 2 * row + 1] = words.hashes()
        ends = words.first[1:] + 2 * np.arange(1, len(offsets))
        tokens[ends - 1] = END
        tokens[words.first[:-1] + 2 * np.arange(len(offsets) - 1)] = BEGIN
        parts.append(tokens)
        sizes.append(words.counts() + 2)
    return np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64)


def ngram_keys(tokens: np.ndarray, first: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the positions where such an n-gram ends, and its key.

    Keys are even, which leaves the lowest bit for a mark.
    """
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    found, whole = [], tokens
    for n in range(1, order + 1):
        if n > 1:
            whole = np.append(np.uint64(0), mix(whole[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]))
        ends = np.flatnonzero(place >= n - 1)
        found.append((ends, whole[ends] & ~np.uint64(1)))
    return found


def distinct_keys(grams: list[tuple[np.ndarray, np.ndarray]], counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and how often each ends at a position to be counted."""
    marked = np.concatenate([keys | counted[ends] for ends, keys in grams])
    marked.sort()
    keys = marked & ~np.uint64(1)
    firsts = distinct(keys)
    return keys[firsts], np.add.reduceat(marked & np.uint64(1), firsts).astype(np.uint32)


def counts_by_place(grams: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Spread the counts of the sorted distinct keys over the places where their n-grams end."""
    keys = np.concatenate([keys for _, keys in grams])
    order = np.argsort(keys)
    own = np.empty(len(keys))
    own[order] = np.repeat(counts, np.diff(np.append(distinct(keys[order]), len(keys))))
    found, at = [], 0
    for ends, _ in grams:
        found.append(np.zeros(size))
        found[-1][ends] = own[at: at + len(ends)]
        at += len(ends)
    return found


class Automaton:
    """The part of the model that the texts of one block can reach.

    A state is a context, so at any place of a text its length names it.  ``arcs`` has, for each
    token of the block, the weight of its arc from the context of each length, root first;
    a weight of 1 marks that there is none.
    """

    def __init__(self, counts: list[np.ndarray], train_tokens: int, vocabulary: int, weight: float):
        """``counts[n - 1]``: how often training texts hold the n tokens up to each place."""
        self.floor = np.log10((counts[0] + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))
        self.known = counts[0] > 0
        self.deepest = len(counts) - 1
        self.log_back = float(np.log10(1 - weight))
        self.arcs, chance = [self.floor], 10.0 ** self.floor
        for shorter, longer in zip(counts, counts[1:]):
            context = np.maximum(np.append(1.0, shorter[:-1]), 1.0)
            chance = weight * longer / context + (1 - weight) * chance
            self.arcs.append(np.where(longer > 0, np.log10(chance), 1.0))

    def read(self, begin: int, end: int) -> float:
        """log10 probability of the tokens begin + 1 .. end - 1, after the begin mark."""
        log_back, deepest = self.log_back, self.deepest
        depth, total = min(int(self.known[begin]), deepest), 0.0
        places = zip(*(arcs[begin + 1: end].tolist() for arcs in self.arcs))
        for arcs, known in zip(places, self.known[begin + 1: end].tolist()):
            while arcs[depth] > 0:  # follow failure arcs
                total += log_back
                depth -= 1
            total += arcs[depth]
            if not known:
                depth = 0
            elif depth < deepest:
                depth += 1
        return total


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Tokens and distinct tokens of the training texts, end marks included."""
    def kinds(batches):
        for batch in batches:
            held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            for at in range(0, batch.num_rows, 1000):  # all tokens of a batch would take much memory
                tokens, first = tokens_of(pa.chunked_array([batch.column(0).slice(at, 1000)]))
                own, n = np.unique(np.delete(tokens, first[:-1]), return_counts=True)
                held, counts = np.append(held, own), np.append(counts, n)
            order = np.argsort(held)
            held, counts = held[order], counts[order]
            firsts = distinct(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held[firsts].view(np.int64)),
                 pa.array(np.add.reduceat(counts, firsts) if len(firsts) else counts)], names=["token", "n"])

    found = (texts.where("trained").select("text").mapInArrow(kinds, "token long, n long")
             .groupBy("token").agg(F.sum("n").alias("n"))
             .agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first())
    return found[0], found[1]


def score_texts(docs: DataFrame, id_col: str, text_col: str, trains: Column,
                order: int = 3, weight: float = 0.3) -> DataFrame:
    """Score every text under the model learned from the rows where ``trains`` holds.

    Returns a row per input row: ``id``, ``trained``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the sum of
    log10 p(w), context ignored) and ``score`` (log10 probability of the text).

    Letters A-Z are read as a-z.  A null or empty text is only its end.  A null in
    ``trains`` counts as false.  Repeated rows each count and are each returned; other
    columns are ignored.  With no training rows every token has probability 1.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trained"))
    n, shards = block_counts(texts, F.col("text"))
    # Long n-grams seldom repeat, so the same text has more keys: blocks and shards are of less text.
    n, shards = n * max(order - 1, 1), shards * order
    with freed_shuffles(docs.sparkSession):
        train_tokens, vocabulary = corpus_size(texts)
    texts = texts.withColumn("block", block_of(n, F.col("id"), F.octet_length("text")))
    id_type = texts.schema["id"].dataType.simpleString()

    def asked(turn: int) -> DataFrame:
        def ask(table: pa.Table) -> pa.Table:
            tokens, first = tokens_of(table["text"])
            trained = table["trained"].to_numpy().astype(np.uint64)
            keys, counts = distinct_keys(ngram_keys(tokens, first, order), np.repeat(trained, np.diff(first)))
            rows = asks(table["block"][0].as_py(), keys, counts, shards)
            return rows.filter(pa.array(rows["shard"].to_numpy() % ROUNDS == turn))

        return texts.groupBy("block").applyInArrow(ask, ASK_SCHEMA)

    def total(counts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(counts, firsts, dtype=np.uint64)

    def read(table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, first = tokens_of(table["text"])
        counts = counts_by_place(ngram_keys(tokens, first, order), gathered(answers, "answers", np.uint64), len(tokens))
        model = Automaton(counts, train_tokens, vocabulary, weight)
        starts = first[:-1] + 1  # the begin mark is no token
        ranges = np.stack([starts, np.append(first[1:-1], len(tokens))], axis=1).ravel()[:-1]
        return pa.table({
            "id": table["id"], "trained": table["trained"], "n_tokens": np.diff(first) - 1,
            "n_known": np.add.reduceat(model.known.astype(np.int64), ranges)[::2],
            "train_tokens": np.full(table.num_rows, train_tokens),
            "base_score": np.add.reduceat(model.floor, ranges)[::2],
            "score": pa.array([model.read(a, b) for a, b in zip(first[:-1].tolist(), first[1:].tolist())], pa.float64()),
        })

    with freed_shuffles(docs.sparkSession):
        answers = reduce(DataFrame.union, [stored(answer(asked(turn), total, np.uint32), "answers") for turn in range(ROUNDS)])
    return (texts.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(read, SCORE_SCHEMA.format(id=id_type)))


def held_out_scores(spark, source_dir: str) -> DataFrame:
    """Score all documents with a model learned from four fifths of them.

    The fifth whose CRC-32 of the id leaves 1 modulo 5 is held out of training, so its
    scores show how well the model reads new text.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(docs, "doc_id", "text", ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("trained")).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
