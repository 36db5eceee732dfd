"""Quality rules: fixed limits, then robust outliers of each language and source.

Every text is described by a few statistics.  Texts that are too short, or mostly repeat
themselves, fail at once.  The others are compared with their like: for each language and
source a minimum covariance determinant estimate gives centre and spread of the bulk of
texts, and a text whose Mahalanobis distance from it is improbably large is rejected.

All of it is DataFrame functions.  The estimate starts at medians and repeats concentration
steps: take the 75 percent of texts nearest to the centre, and estimate centre and spread
from those alone, which lowers the determinant each time.  Only sums and quantile sketches
of a group are gathered, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.llm.components import stored

SPACE = r"[\x20\x09-\x0D]+"
WHITE = " \t\n\x0b\x0c\r"

# Share of texts that an estimate is made from, and what its variances are multiplied by to
# hold for all texts of a normal distribution in five dimensions.
BULK, CONSISTENCY = 0.75, 1.4121
STEPS = 5
# A squared distance that one text in a thousand exceeds, in five dimensions.
FARTHEST = 20.515

# Statistics compared, and the least standard deviation each is credited with: most texts
# have no symbols at all, which must not make the first one an outlier.
SPREADS = {"word_length": 0.2, "symbols": 0.75, "dup_lines": 0.25, "repeats": 1.5, "capitals": 0.1}


def bound(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def of_windows(hashes: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bound(marked, of_sorted))

    def of_sorted(marked: Column) -> Column:
        twice = F.filter(marked, lambda w, k: F.get(marked, k - 1)["h"].eqNullSafe(w["h"])
                         | F.get(marked, k + 1)["h"].eqNullSafe(w["h"]))
        return bound(F.sort_array(F.transform(twice, lambda w: w["i"])), covered)

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                          lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(bound(windows, of_windows))


def text_statistics(text: Column) -> Column:
    """A struct of whole-text counts; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    bare = F.btrim(text, F.lit(WHITE))
    words = F.when(F.length(bare) > 0, F.split(bare, SPACE)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE))) > 0)

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).cast("long").alias("n_repeat_words"))

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).cast("long").alias("n_lines"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    return F.struct(bound(words, of_words).alias("words"), bound(lines, of_lines).alias("lines"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def judge_texts(docs: DataFrame, text_col: str, *group_by: str) -> DataFrame:
    """Describe every text and say whether it is kept.

    Returns a row per input row: ``doc`` (a struct of all its columns but the text), ``text_key``
    (a hash of the text), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.  Null and empty texts have no words and
    fail.  Rows with a null language or source form groups like any other; in a group of a
    few texts only those far beyond the usual spread are rejected.  Repeated rows each count.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    found = docs.select(F.struct(*others).alias("doc"), F.xxhash64(text_col).alias("text_key"),
                        F.struct(*[F.col(f"`{c}`") for c in group_by]).alias("kin"),
                        text_statistics(F.col(text_col)).alias("s"))
    facts = stored(found.select("doc", "text_key", "kin", "s.words.*", "s.lines.*", "s.n_symbols", "s.n_capitals"), "texts")
    facts = facts.withColumn("base_failed", (F.col("n_words") < 50)
                             | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    count = F.greatest("n_words", F.lit(1))
    values = {
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / count),
        "symbols": F.log1p(100 * F.col("n_symbols") / count),
        "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.log1p(100 * F.col("n_repeat_words") / count),
        "capitals": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    }
    facts = facts.withColumns(values)
    shape = robust_shape(facts.where("not base_failed").select("kin", *SPREADS))
    near = squared_distance() <= FARTHEST
    return (facts.join(shape, "kin", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
            .select("doc", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def squared_distance() -> Column:
    """Squared Mahalanobis distance of a row that stands beside its group's centre and whitening rows."""
    names = list(SPREADS)
    total = F.lit(0.0)
    for i in range(len(names)):
        part = sum((F.col("white")[i][j] * (F.col(x) - F.col("centre")[j]) for j, x in enumerate(names[: i + 1])), F.lit(0.0))
        total = total + part * part
    return total


def robust_shape(rows: DataFrame) -> DataFrame:
    """Centre and whitening matrix of the bulk of each group, by concentration steps."""
    names, size = list(SPREADS), len(SPREADS)
    start = rows.groupBy("kin").agg(F.array(*[F.percentile_approx(x, 0.5, 10000) for x in names]).alias("centre"))
    unit = F.array(*[F.array(*[F.lit(1 / SPREADS[x] if i == j else 0.0) for j in range(size)])
                     for i, x in enumerate(names)])
    shape = stored(start.withColumn("white", unit), "shape")
    for _ in range(STEPS):
        far = rows.join(shape, "kin").select("kin", *names, squared_distance().alias("distance"))
        # Stored, its size is known to be small: joining it then moves none of the texts' rows.
        limit = stored(far.groupBy("kin").agg(F.percentile_approx("distance", BULK, 10000).alias("limit")), "limits")
        bulk = far.join(limit, "kin").where(F.col("distance") <= F.col("limit"))
        moments = bulk.groupBy("kin").agg(
            F.array(*[F.avg(x) for x in names]).alias("centre"),
            F.array(*[F.array(*[F.covar_pop(x, y) for y in names[: i + 1]]) for i, x in enumerate(names)]).alias("cov"))
        shape = stored(whitened(moments), "shape")
    return shape


def whitened(moments: DataFrame) -> DataFrame:
    """Replace covariances by the inverse of their Cholesky factor, one row of it at a time."""
    size, spreads = len(SPREADS), list(SPREADS.values())
    cov = [[F.col("cov")[i][j] * CONSISTENCY + (spreads[i] ** 2 if i == j else 0.0) for j in range(i + 1)]
           for i in range(size)]
    # Row i of the factor is [low_i0 .. low_ii]; row i of its inverse follows from earlier rows.
    for i in range(size):
        for j in range(i + 1):
            rest = cov[i][j] - sum((F.col(f"low{i}{k}") * F.col(f"low{j}{k}") for k in range(j)), F.lit(0.0))
            moments = moments.withColumn(f"low{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"low{j}{j}"))
    for i in range(size):
        for j in range(i + 1):
            part = F.lit(1.0) if i == j else -sum((F.col(f"low{i}{k}") * F.col(f"inv{k}{j}") for k in range(j, i)), F.lit(0.0))
            moments = moments.withColumn(f"inv{i}{j}", part / F.col(f"low{i}{i}"))
    rows = [F.array(*[F.col(f"inv{i}{j}") if j <= i else F.lit(0.0) for j in range(size)]) for i in range(size)]
    return moments.select("kin", "centre", F.array(*rows).alias("white"))


def document_verdicts(spark, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return judge_texts(docs, "text", "lang", "source").select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
