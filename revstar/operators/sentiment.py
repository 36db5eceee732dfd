"""Sentiment corpus, splits, lexicon scoring and evaluation of predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revstar.functions import lexicon_rules as R
from revstar.functions.columns import code_points, star_label, unit_hash

SPLIT_SEED = "1"
TEST_SHARE = 0.2
VALIDATION_SHARE = 0.16  # 20% of the remaining 80%
SPLITS = ["train", "validation", "test"]


def drop_neutral(reviews: DataFrame, stars: str = "stars") -> DataFrame:
    """Remove three-star reviews; null stars stay in."""
    return reviews.where(~F.col(stars).eqNullSafe(3))


def corpus(reviews: DataFrame) -> DataFrame:
    """The sentiment corpus: non-neutral reviews."""
    return drop_neutral(reviews)


def with_split(df: DataFrame, key: str = "review_id", seed: str = SPLIT_SEED) -> DataFrame:
    """Reproducible split from md5(seed || key): 20% test, 16% validation, 64% train.

    It depends only on the key, never on partitioning, ordering or the run.
    """
    x = unit_hash(seed, key)
    split = (F.when(x < TEST_SHARE, "test")
             .when(x < TEST_SHARE + VALIDATION_SHARE, "validation")
             .otherwise("train"))
    return df.withColumn("split", split)


def label_sentiment(df: DataFrame, stars: str = "stars") -> DataFrame:
    """Add ``label``: 1 when stars > 3, else 0 (null stars give 0)."""
    return df.withColumn("label", star_label(stars))


with_label = label_sentiment


def class_balance(labelled: DataFrame) -> DataFrame:
    """(split, label, reviews) per split plus split 'all' for the whole corpus."""
    per_split = labelled.groupBy("split", "label").agg(F.count(F.lit(1)).alias("reviews"))
    overall = per_split.groupBy("label").agg(F.sum("reviews").alias("reviews")).select(
        F.lit("all").alias("split"), "label", "reviews")
    return per_split.unionByName(overall)


# ---------------------------------------------------------------------------
# Lexicon scoring
# ---------------------------------------------------------------------------

_ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
_EDGE_PUNCT = rf"^{_ASCII_PUNCT}+|{_ASCII_PUNCT}+$"


def _is_caps(w: Column) -> Column:
    return (w == F.upper(w)) & (w != F.lower(w))


def _words(text: Column) -> Column:
    """White-space separated words, outer ASCII punctuation stripped unless that leaves
    two characters or fewer (so emoticons survive); one-character words dropped.  Curly
    apostrophes count as straight ones."""
    raw = F.split(F.replace(F.coalesce(text, F.lit("")), F.lit("\u2019"), F.lit("'")), r"\s+")

    def bare(word):
        stripped = F.regexp_replace(word, _EDGE_PUNCT, "")
        return F.when(F.length(stripped) <= 2, word).otherwise(stripped)

    return F.filter(F.transform(raw, bare), lambda w: F.length(w) > 1)


def _emphasis(text: Column) -> Column:
    t = F.coalesce(text, F.lit(""))
    bangs = F.length(t) - F.length(F.regexp_replace(t, "!", ""))
    quests = F.length(t) - F.length(F.regexp_replace(t, r"\?", ""))
    return (F.least(bangs, F.lit(R.MAX_EXCLAMATIONS)) * R.EXCLAMATION_BOOST
            + F.when(quests > 1, F.least(quests * R.QUESTION_BOOST, F.lit(R.MAX_QUESTION_EMPHASIS)))
            .otherwise(0.0))


def _shifted(arr: Column, k: int, element_type: str) -> Column:
    """Array whose element i is ``arr[i - k]`` (null for the first k)."""
    pad = F.array_repeat(F.lit(None).cast(element_type), k)
    return F.slice(F.concat(pad, arr), 1, F.size(arr))


def lexicon_scores(reviews: DataFrame, lexicon: DataFrame, key: str = "review_id",
                   text: str = "text") -> DataFrame:
    """(key, neg, neu, pos, compound) per review, by the valence lexicon and its rules.

    Each review's words are zipped with the three words before them (array shifts,
    linear in the review), exploded, looked up in the lexicon and summed back per review.  When the input is
    already partitioned by ``key`` (the review table is), the final aggregate needs no
    extra shuffle.
    """
    lags = range(1, len(R.BOOST_DISTANCE_DAMPING) + 1)
    words = reviews.select(key, _words(F.col(text)).alias("w"), _emphasis(F.col(text)).alias("ep"))
    arrays = words.select(
        key, "ep",
        F.transform("w", lambda x: F.lower(x)).alias("lw"),
        F.transform("w", _is_caps).alias("caps"),
    )
    zipped = arrays.select(
        key, "ep",
        (F.exists("caps", lambda c: c) & ~F.forall("caps", lambda c: c)).alias("mixed"),
        F.array_position("lw", "but").alias("but_at"),
        F.arrays_zip(
            F.col("lw").alias("lw"), F.col("caps").alias("caps"),
            *[_shifted(F.col("lw"), k, "string").alias(f"p{k}") for k in lags],
            *[_shifted(F.col("caps"), k, "boolean").alias(f"c{k}") for k in lags],
        ).alias("z"),
    )
    per_word = zipped.select(key, "ep", "mixed", "but_at",
                             F.posexplode_outer("z").alias("pos", "z")).select(
        key, "ep", "mixed", "but_at", "pos", "z.*")

    boosters = F.create_map(*[x for w in R.BOOSTERS_UP for x in (F.lit(w), F.lit(R.BOOST_UP))],
                            *[x for w in R.BOOSTERS_DOWN for x in (F.lit(w), F.lit(R.BOOST_DOWN))])
    negations = F.array(*[F.lit(w) for w in R.NEGATIONS])
    mixed = F.col("mixed")
    boost, negate = F.lit(0.0), F.lit(1.0)
    for k, damp in zip(lags, R.BOOST_DISTANCE_DAMPING):
        prev = F.col(f"p{k}")
        b = F.coalesce(F.element_at(boosters, F.coalesce(prev, F.lit(""))), F.lit(0.0))
        b = b + F.when((b != 0) & mixed & F.coalesce(F.col(f"c{k}"), F.lit(False)),
                       F.signum(b) * R.CAPS_BOOST).otherwise(0.0)
        boost = boost + b * damp
        is_neg = F.coalesce(F.array_contains(negations, prev) | prev.endswith("n't"), F.lit(False))
        negate = negate * F.when(is_neg, F.lit(R.NEGATION_SCALE)).otherwise(1.0)
    but_at, pos1 = F.col("but_at"), F.col("pos") + 1
    but = (F.when(but_at == 0, 1.0).when(pos1 < but_at, R.BEFORE_BUT)
           .when(pos1 > but_at, R.AFTER_BUT).otherwise(1.0))
    caps = F.when(mixed & F.coalesce(F.col("caps"), F.lit(False)), R.CAPS_BOOST).otherwise(0.0)

    lex = lexicon.select(F.col("token").alias("lw"), "valence")
    scored = per_word.join(lex, "lw", "left")
    v0 = F.coalesce(F.col("valence"), F.lit(0.0))
    sign = F.signum(v0)
    v = F.when(v0 == 0, F.lit(0.0)).otherwise((v0 + sign * caps + sign * boost) * negate * but)
    per_word_v = scored.select(key, "ep", F.col("lw").isNotNull().alias("is_word"), v.alias("v"))
    sums = per_word_v.groupBy(key).agg(
        F.first("ep").alias("ep"),
        F.sum("v").alias("s"),
        F.sum(F.when(F.col("v") > 0, F.col("v") + 1).otherwise(0.0)).alias("pos_sum"),
        F.sum(F.when(F.col("v") < 0, F.col("v") - 1).otherwise(0.0)).alias("neg_sum"),
        F.count_if(F.col("is_word") & (F.col("v") == 0)).alias("neu_n"),
    )
    s, ep = F.coalesce(F.col("s"), F.lit(0.0)), F.col("ep")
    s = F.when(s > 0, s + ep).when(s < 0, s - ep).otherwise(s)
    compound = F.least(F.greatest(s / F.sqrt(s * s + R.NORMALIZATION_ALPHA), F.lit(-1.0)), F.lit(1.0))
    pos_sum = F.when(F.col("pos_sum") > F.abs("neg_sum"), F.col("pos_sum") + ep).otherwise(F.col("pos_sum"))
    neg_sum = F.when(F.col("pos_sum") < F.abs("neg_sum"), F.col("neg_sum") - ep).otherwise(F.col("neg_sum"))
    total = pos_sum + F.abs(neg_sum) + F.col("neu_n")

    def share(x):
        return F.when(total > 0, x / total).otherwise(F.lit(0.0))

    return sums.select(key, share(F.abs(neg_sum)).alias("neg"), share(F.col("neu_n")).alias("neu"),
                       share(pos_sum).alias("pos"), compound.alias("compound"))


def lexicon_label(scores: DataFrame, threshold: float = 0.5, key: str = "review_id") -> DataFrame:
    """1 when compound is strictly above ``threshold``; a null compound gives 0."""
    return scores.select(key, F.coalesce((F.col("compound") > threshold).cast("int"),
                                         F.lit(0)).alias("lexicon_binary"))


def label_agreement(labelled: DataFrame, prediction: str, label: str = "label") -> DataFrame:
    """(reviews, agree, false_positive, false_negative, accuracy) of a binary predictor."""
    p, y = F.col(prediction), F.col(label)
    return labelled.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(p == y).alias("agree"),
        F.count_if((p == 1) & (y == 0)).alias("false_positive"),
        F.count_if((p == 0) & (y == 1)).alias("false_negative"),
    ).withColumn("accuracy", F.when(F.col("reviews") > 0, F.col("agree") / F.col("reviews")))


def evaluate(predictions: DataFrame, probability: str = "probability", label: str = "label",
             prediction: str = "predictions", eps: float = 1e-7) -> DataFrame:
    """(reviews, loss, accuracy): mean clipped binary cross-entropy and accuracy."""
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    return predictions.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(loss).alias("loss"),
        F.avg((F.col(prediction) == y).cast("double")).alias("accuracy"),
    )


def compare_predictions(corpus_reviews: DataFrame, lexicon_labels: DataFrame,
                        predictions: DataFrame, key: str = "review_id") -> DataFrame:
    """Each review's text and stars beside both predictors and the true label."""
    return (
        corpus_reviews.select(key, "text", "stars")
        .join(lexicon_labels.select(key, "lexicon_binary"), key)
        .join(predictions.select(key, "predictions"), key)
        .select(key, "text", "stars", "lexicon_binary", "predictions",
                star_label("stars").alias("true_binary"),
                code_points("text").cast("int").alias("review_length"))
    )


OUTCOMES = ["correct", "false_positive", "false_negative"]


def error_breakdown(results: DataFrame, prediction: str = "predictions") -> DataFrame:
    """(outcome, reviews, avg_length) for correct, false-positive and false-negative rows;
    always three rows, an empty outcome with 0 reviews and a null mean."""
    p, y = F.col(prediction), F.col("true_binary")
    outcome = (F.when(p == y, "correct").when((p == 1) & (y == 0), "false_positive")
               .when((p == 0) & (y == 1), "false_negative"))
    counts = results.agg(*[
        F.struct(F.count_if(outcome == o).alias("n"),
                 F.avg(F.when(outcome == o, F.col("review_length"))).alias("m")).alias(o)
        for o in OUTCOMES])
    return counts.unpivot([], OUTCOMES, "outcome", "s").select(
        "outcome", F.col("s.n").alias("reviews"), F.col("s.m").alias("avg_length"))


def lexicon_gaps(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean stars of the reviews that hold each lower-cased token, beside its lexicon valence.

    ``reviews`` has ``stars`` and ``tokens``.  A review counts once for a token however often it
    repeats it, so very common words are summed before the shuffle; reviews without valid
    stars are left out.
    """
    words = F.array_distinct(F.transform("tokens", lambda t: F.lower(t)))
    held = reviews.where(F.col("stars").between(1, 5)).select("stars", F.explode(words).alias("token"))
    return (held.groupBy("token").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
            .join(lexicon.select("token", "valence"), "token", "left"))
