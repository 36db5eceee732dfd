"""Group words with their spelling variants: words one edit apart, the rare ones led to the common.

Near words are found by composing finite-state machines.  The vocabulary is a minimal acyclic
acceptor; a transducer copies words with exactly one letter inserted, deleted or replaced; the
acceptor once more takes only copies that are words.  Each accepted path is a pair of near words.

One machine for a whole vocabulary would not fit a task, so it is cut at its initial states.  Of
two near words of about c letters, all letters outside one half are the same.  So each word
is entered twice for each length c, once with either half left free, and the fixed letters name an
initial state, from which the acceptor reads the free half.  Buckets of initial states are
minimised and composed in tasks of their own.  An initial state with too many words is replaced by
two that leave half as many letters free, down to one letter, so its size has a bound.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.components import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words entered in each task's machine, and under one initial state before it is split.  Neither
# affects results.
BUCKET_WORDS, STATE_WORDS = 32_768, 8_192
NEAR_SCHEMA = "word string, n_near long, form string, form_n long"


def letter_runs(text: Column, least: int = 1) -> Column:
    """Maximal runs of ``least`` or more letters (A-Z, a-z, U+00C0 to U+00FF), A-Z in lower case.  Null has none."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


class Acceptor:
    """A minimal acyclic acceptor of sorted distinct words, with an initial state for each group.

    Words are numbered in order.  ``skip`` of an arc says how many words of its state come before
    those that take it, so the sum along a path is a word's number.  ``marks`` of a state has a bit
    for each possible sum of letters of its words; states without a common bit share no word.
    """

    def __init__(self, words: list[str], firsts: list[int]):
        known: dict[tuple, int] = {}
        sizes, marks, self.initial = [], [], []

        def state(node: list[int]) -> int:
            """The number of the only state with these arcs (a final mark, then letters and targets)."""
            key = tuple(node)
            found = known.get(key)
            if found is None:
                found = known[key] = len(known)
                size, mark = node[0], node[0]
                for letter, to in zip(node[1::2], node[2::2]):
                    size += sizes[to]
                    turn = letter * 11 & 63
                    mark |= (marks[to] << turn | marks[to] >> 64 - turn) & 0xFFFFFFFFFFFFFFFF
                sizes.append(size)
                marks.append(mark)
            return found

        for begin, end in zip(firsts, firsts[1:] + [len(words)]):
            before: list[int] = []
            path = [[0]]  # open states along the word read last
            for word in words[begin:end]:
                letters = list(map(ord, word))
                same = 0
                for x, y in zip(before, letters):
                    if x != y:
                        break
                    same += 1
                while len(path) > same + 1:
                    to = state(path.pop())
                    path[-1] += (before[len(path) - 1], to)
                path += [[0] for _ in letters[same:]]
                path[-1][0] = 1
                before = letters
            while len(path) > 1:
                to = state(path.pop())
                path[-1] += (before[len(path) - 1], to)
            self.initial.append(state(path[0]))

        lengths = np.fromiter(map(len, known), np.int64, len(known))
        flat = np.fromiter(chain.from_iterable(known), np.int64, int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths
        self.final = flat[starts].astype(np.bool_)
        self.marks = np.array(marks, dtype=np.uint64)
        self.first = np.append(0, np.cumsum(lengths // 2))
        arcs = np.delete(flat, starts).reshape(-1, 2)
        self.letter, self.target = arcs[:, 0], arcs[:, 1]
        owner = np.repeat(np.arange(len(known)), lengths // 2)
        self.key = owner << 21 | self.letter
        passed = np.append(0, np.cumsum(np.array(sizes, dtype=np.int64)[self.target]))
        self.skip = passed[:-1] - passed[self.first[owner]] + self.final[owner]

    def arcs_of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All arcs that leave these states, and the place of each one's state."""
        begin, n = self.first[states], self.first[states + 1] - self.first[states]
        place = np.repeat(np.arange(len(states)), n)
        return place, np.arange(len(place)) + np.repeat(begin - (np.cumsum(n) - n), n)


def near_words(machine: Acceptor, firsts: np.ndarray, open_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of words of a group that are one edit apart, each pair once.

    The composed machine is run breadth-first over all paths at once.  Until the edit both copies
    stand in one state.  An edit is made at the first letter that differs, so a pair has one path.
    A letter added after the whole of the other word counts only where ``open_end`` holds.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]

    def accept(a, b, x, y):
        both = machine.final[a] & machine.final[b]
        found.append((x[both], y[both]))
        alive = (machine.marks[a] & machine.marks[b]) != 0
        return a[alive], b[alive], x[alive], y[alive]

    def step(a, b, x, y, barred=None):
        """Both copies take the same letter, other than the barred one."""
        place, arc = machine.arcs_of(a)
        if barred is not None:
            free = machine.letter[arc] != barred[place]
            place, arc = place[free], arc[free]
        wanted = b[place] << 21 | machine.letter[arc]
        other = np.minimum(np.searchsorted(machine.key, wanted), len(machine.key) - 1)
        hit = machine.key[other] == wanted if len(machine.key) else np.zeros(0, np.bool_)
        place, arc, other = place[hit], arc[hit], other[hit]
        return accept(machine.target[arc], machine.target[other], x[place] + machine.skip[arc], y[place] + machine.skip[other])

    same, number = np.array(machine.initial), firsts
    edited = [np.zeros(0, np.int64)] * 4
    while len(same) or len(edited[0]):
        edited = step(*edited)
        place, arc = machine.arcs_of(same)
        to, ahead = machine.target[arc], number[place] + machine.skip[arc]
        # Replaced: the copies take different arcs of one state.
        more = machine.first[same[place] + 1] - arc - 1
        low = np.repeat(np.arange(len(arc)), more)
        high = low + 1 + np.arange(len(low)) - np.repeat(np.cumsum(more) - more, more)
        replaced = accept(to[low], to[high], ahead[low], ahead[high])
        # Added: one copy takes an arc, the other waits, and goes on with another letter or ends.
        stays, waits = same[place], number[place]
        ends = machine.final[stays] & machine.final[to] & open_end[waits]
        found.append((waits[ends], ahead[ends]))
        alive = (machine.marks[stays] & machine.marks[to]) != 0
        added = step(stays[alive], to[alive], waits[alive], ahead[alive], machine.letter[arc][alive])
        edited = [np.concatenate(x) for x in zip(edited, replaced, added)]
        same, number = to, ahead
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def compose(table: pa.Table) -> pa.Table:
    """For each word of a bucket with near words there: how many, and the most frequent of them."""
    table = table.sort_by([("fixed", "ascending"), ("free", "ascending")])
    fixed, words = table["fixed"].to_pylist(), table["word"].to_pylist()
    firsts = [i for i, key in enumerate(fixed) if not i or fixed[i - 1] != key]
    a, b = near_words(Acceptor(table["free"].to_pylist(), firsts), np.array(firsts), table["last"].to_numpy())
    longer, n = table["longer"].to_numpy(), table["n"].to_numpy()
    own = ~(longer[a] & longer[b])  # two longer words meet among words of their own length
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    by_use = np.array(sorted(range(len(words)), key=words.__getitem__), dtype=np.int64)
    by_use = by_use[np.argsort(-n[by_use], kind="stable")]
    rank = np.empty(len(words), dtype=np.int64)
    rank[by_use] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, rank[b])
    near = np.bincount(a, minlength=len(words))
    some = np.flatnonzero(near)
    form = by_use[best[some]]
    return pa.table({"word": table["word"].take(some), "n_near": near[some],
                     "form": table["word"].take(form), "form_n": n[form]})


def entries(vocabulary: DataFrame, least: int, state_words: int) -> DataFrame:
    """Each word under its initial states: ``fixed`` letters, ``free`` letters between them, whether
    the word is ``longer`` than the length c of that state, and whether no fixed letter comes ``last``."""
    rows = (vocabulary.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("c", F.length("word") - F.col("longer").cast("int")).where(F.col("c") >= least)
            .withColumn("range", F.explode(F.expr("array(struct(0 AS a, c div 2 AS b), struct(c div 2 AS a, c AS b))")))
            .select("word", "n", "longer", "c", F.col("range.a").cast("int").alias("a"), F.col("range.b").cast("int").alias("b")))
    fixed = F.expr("concat_ws(' ', c, a, b, concat(left(word, a), right(word, c - b)))")
    while True:
        keyed = rows.withColumn("state", F.xxhash64(fixed))
        crowded = stored(keyed.where("b - a > 1").groupBy("state").count().where(F.col("count") > state_words)
                         .select("state", F.lit(True).alias("crowded")), "states")
        if crowded.isEmpty():
            break
        halves = F.expr("if(crowded, array(struct(a, (a + b) div 2 AS b), struct((a + b) div 2 AS a, b)), array(struct(a, b)))")
        rows = stored(keyed.join(crowded, "state", "left").withColumn("range", F.explode(halves))
                      .select("word", "n", "longer", "c", F.col("range.a").cast("int").alias("a"),
                              F.col("range.b").cast("int").alias("b")), "entries")
    return rows.select("word", "n", "longer", fixed.alias("fixed"), (F.col("b") == F.col("c")).alias("last"),
                       F.expr("substring(word, a + 1, length(word) - a - (c - b))").alias("free"))


def roots(forms: DataFrame, most: int) -> DataFrame:
    """Where each word's chain of forms ends.  ``forms`` has ``word`` and ``form``; a chain has at most ``most`` steps.

    Each round doubles the steps taken, so few joins are enough.
    """
    found = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(most, 1)))):
        found = stored(found, "roots")
        ahead = found.toDF("root", "next")
        found = found.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found


def spelling_forms(words: DataFrame, word_col: str = "word", least_letters: int = 7, least_uses: int = 2,
                   ratio: int = 10, state_words: int = STATE_WORDS) -> DataFrame:
    """The usual spelling of every word, from the occurrences of words in ``words``.

    Words of ``least_letters`` or more code points that occur ``least_uses`` times are near if one inserted,
    deleted or replaced code point turns one into the other.  A word's ``form`` is its most frequent near
    word (ties: the smallest by code point) if that is ``ratio`` (over 1) times as frequent, else null; ``root`` is where its
    forms lead.  Also returns ``n``, ``n_near`` (near words) and ``form_n``.  Nulls are ignored; so are
    other columns; an empty table gives no rows.
    """
    vocabulary = stored(words.select(F.col(word_col).alias("word")).where(F.length("word") >= least_letters)
                        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_uses), "vocabulary")
    size, top = vocabulary.agg(F.count("*"), F.max("n")).first()
    buckets = -(-4 * size // BUCKET_WORDS) or 1
    near = (entries(vocabulary, least_letters, state_words)
            .groupBy(F.pmod(F.xxhash64("fixed"), F.lit(buckets)).alias("bucket")).applyInArrow(compose, NEAR_SCHEMA))
    alone = vocabulary.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"),
                              F.lit(None).cast("long").alias("form_n"))
    usual = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    near = near.select("word", F.lit(None).cast("long").alias("n"), "n_near", "form", "form_n")
    found = stored(alone.union(near).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), usual.alias("usual"))
                   .withColumn("usual", F.when(-F.col("usual.less") >= ratio * F.col("n"), F.col("usual")))
                   .select("word", F.col("usual.form").alias("form"), "n", "n_near", (-F.col("usual.less")).alias("form_n")), "forms")
    steps = int(math.log((top or 1) / least_uses, ratio) + 1e-9)
    ends = roots(found.where("form IS NOT NULL"), steps)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
