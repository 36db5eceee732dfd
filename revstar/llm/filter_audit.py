"""How much each of several text filters removes, alone and together with the others.

Filters overlap: a text that one removes may fail three more.  So what a filter removes
depends on those applied before it.  Here every text is judged by every filter once.  All
that any order of filters can show then follows from the number of texts that each set of
filters, a coalition, would remove: a step removes the difference of two coalitions.

The fair share of a filter in what all remove together is its Shapley value.  Shares are the
efficiency-constrained least squares fit to all coalitions under the Shapley kernel.  Its
normal equations are solved once in rationals, for all right-hand sides, and give whole
numbers by which Spark multiplies the removals of each part of the corpus.  So results are
exact, and a million parts cost no more than a small aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.components import stored

COPY = "E"  # the filter that judges texts against all others
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that judge a text by itself, by letter; a null text is empty.

    A: under 50 words; B: under 65 % of its words are distinct; C: over 5 % of its characters
    are capitals A-Z; D: it holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 65 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def bits(failures: Sequence[Column]) -> Column:
    """The set of filters that a text fails: bit i for filter i."""
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures)), F.lit(0))


def judged(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``id``, ``part`` (null: empty), ``failed`` and a digest of the text of every row; the
    texts themselves are read once and not moved."""
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        bits(list(text_failures(F.col(text_col)).values())).alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"))


def failure_counts(rows: DataFrame, copy_bit: int) -> DataFrame:
    """Texts for each ``part``, set of failed filters and label.

    ``rows`` has ``id``, ``part``, ``failed``, ``digest``, ``good`` and ``toxic``.  Of equal texts
    all but the one of the smallest id fail as copies too (rows that repeat an id: all but one).
    One text of each digest is found by an aggregate that combines before it shuffles, so no
    task gathers the copies of a text, however many there are.
    """
    kind = ["part", "failed", "good", "toxic"]
    firsts = rows.groupBy("digest").agg(F.min(F.struct("id", *kind)).alias("first")).select("first.*")
    as_copy = F.col("failed").bitwiseOR(copy_bit)
    counted = [rows.select("part", as_copy.alias("failed"), "good", "toxic", F.lit(1).alias("n")),
               firsts.select("part", as_copy.alias("failed"), "good", "toxic", F.lit(-1).alias("n")),
               firsts.select(*kind, F.lit(1).alias("n"))]
    return counted[0].union(counted[1]).union(counted[2]).groupBy(*kind).agg(F.sum("n").alias("n"))


def coalition_removals(counts: DataFrame, filters: int) -> DataFrame:
    """For each ``part``: its texts, and arrays that say how many each coalition of filters removes
    (``removed``), of these with a good and a toxic label, at the place its bits spell."""
    def removals(marked: str) -> Column:
        return F.expr("array(" + ", ".join(f"sum(if({marked} AND failed & {s} <> 0, n, 0))"
                                           for s in range(1 << filters)) + ")")

    return counts.groupBy("part").agg(F.sum("n").alias("docs"), removals("true").alias("removed"),
                                      removals("good").alias("good"), removals("toxic").alias("toxic"))


def shapley_weights(players: int) -> list[list[int]]:
    """Row i holds the weights of all coalitions in ``players!`` times the share of player i.

    Shares x minimise the sum over coalitions S of k(S) (v(S) - x(S))**2, where x(S) adds up the
    shares of S, k is the Shapley kernel, and x of all players equals v of all.  The normal
    equations, with a multiplier for the constraint, are eliminated for all v at once.
    """
    coalitions, everyone = range(1 << players), (1 << players) - 1
    rows = [[Fraction(0)] * (players + 1 + len(coalitions)) for _ in range(players + 1)]
    for s in coalitions[1:-1]:
        size = s.bit_count()
        kernel = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if s >> i & 1]
        for i in members:
            rows[i][players + 1 + s] += kernel
            for j in members:
                rows[i][j] += kernel
    for i in range(players):
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][players + 1 + everyone] = Fraction(1)
    for i in range(players + 1):
        pivot = next(j for j in range(i, players + 1) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j in range(players + 1):
            if j != i and rows[j][i]:
                rows[j] = [x - rows[j][i] * y for x, y in zip(rows[j], rows[i])]
    shares = [[x * factorial(players) for x in row[players + 1:]] for row in rows[:players]]
    if any(x.denominator != 1 for row in shares for x in row):
        raise ArithmeticError("shares of whole removals must be whole")
    return [[int(x) for x in row] for row in shares]


def step_report(removals: DataFrame, names: str) -> DataFrame:
    """A row for each part, order of the filters and step, from what coalitions remove.

    ``kept`` texts are left after the step and ``removed`` go in it; ``redundant`` ones fail its
    filter but went before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost``
    are labelled among the removed; ``shapley`` adds up what the filter removes over all orders.
    """
    everyone = (1 << len(names)) - 1
    shares = F.expr("array(" + ", ".join(" + ".join(f"removed[{s}] * {w}L" for s, w in enumerate(row) if w)
                                         for row in shapley_weights(len(names))) + ")")
    orders = F.split(F.lit(",".join(map("".join, permutations(names)))), ",")
    earlier = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    place = F.instr(F.lit(names), F.substring("filter_order", F.col("step"), F.lit(1))) - 1
    rows = (removals.withColumn("shares", shares).withColumn("filter_order", F.explode(orders))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
            .withColumn("before", bits([F.contains(earlier, F.lit(name)) for name in names]))
            .withColumn("place", place).withColumn("alone", F.expr("shiftleft(1, place)"))
            .withColumn("after", F.col("before") + F.col("alone")).withColumn("others", everyone - F.col("alone")))

    def between(column: str, low: str, high: Column) -> Column:
        return F.get(column, high) - F.get(column, F.col(low))

    removed = between("removed", "before", F.col("after"))
    return rows.select(
        "part", "filter_order", "step", (F.col("docs") - F.get("removed", F.col("after"))).alias("kept"),
        removed.alias("removed"), (F.get("removed", F.col("alone")) - removed).alias("redundant"),
        between("removed", "others", F.lit(everyone)).alias("unique_fails"),
        between("good", "before", F.col("after")).alias("good_lost"),
        between("toxic", "before", F.col("after")).alias("toxic_lost"), F.get("shares", F.col("place")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """The report of ``step_report`` for the filters of ``text_failures`` and that of copies (E).

    ``labels`` has the id, ``quality`` and ``toxic``, where 1 marks good and toxic texts; a text
    without a label, or with a null one, is neither; of repeated labels the greatest counts.  Other columns are
    ignored, and an empty table gives no rows.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = stored(judged(docs, id_col, text_col, part_col), "failures").join(marks, "id", "left").select(
        "id", "part", "failed", "digest", *[F.coalesce(F.col(c) == 1, F.lit(False)).alias(name)
                                            for c, name in (("quality", "good"), ("toxic", "toxic"))])
    names = "".join(text_failures(F.lit(""))) + COPY
    counts = failure_counts(rows, 1 << names.index(COPY))
    return step_report(coalition_removals(counts, len(names)), names)


def document_filter_audit(spark, source_dir: str) -> DataFrame:
    """Audit five filters over all documents, for each source."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit_filters(docs, labels)
