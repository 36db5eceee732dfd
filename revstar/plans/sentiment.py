"""Sentiment jobs: corpus and splits, text features, lexicon scoring, classifier
training, scoring and error analysis.  Each job takes (spark, source_dir).

Trained artifacts (vocabulary, model, history) are kept as committed versions under
the session's shared folder, keyed by the input folder, so scoring jobs reuse the
model that training saved and never refit it silently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.operators import model as M
from revstar.operators import normalize as N
from revstar.operators import sentiment as S
from revstar.operators import stats as X
from revstar.operators import text as T
from revstar.plans.analytics import with_normalized_views as _with
from revstar.plans.inputs import ReviewTables
from revstar.sources import storage
from revstar.sources.tables import read_word_vector_text

MAX_LEN = 200
STEPS = 20
REG_GRID = [1e-4, 1e-3, 1e-2]
# Bumped whenever features or model change, so older artifacts are not reused.
ARTIFACT_VERSION = "features-v3"


class SentimentData:
    """Corpus, features and saved artifacts of one input folder."""

    def __init__(self, spark: SparkSession, source_dir: str, max_len: int = MAX_LEN):
        self.spark = spark
        self.tables = ReviewTables(spark, source_dir)
        self.max_len = max_len
        inputs = storage.input_fingerprint(spark, source_dir, ["review_raw", "stop_words", "word_vectors"])
        self.home = storage.job_dir(spark, "sentiment", source_dir, inputs, ARTIFACT_VERSION)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A table of these inputs: the saved one, built and saved first when there is none yet."""
        if storage.read_current(self.spark, f"{self.home}/{name}") is None:
            storage.publish(build(), f"{self.home}/{name}")
        return storage.read_current(self.spark, f"{self.home}/{name}")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.tables.reviews(["line_no", "stars", "text"])

    @cached_property
    def corpus(self) -> DataFrame:
        """Non-neutral reviews with split and label."""
        return S.with_label(S.with_split(S.corpus(self.reviews)))

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.tables.raw("stop_words")

    def clean_tokens(self, df: DataFrame) -> DataFrame:
        return T.remove_stop_words(T.tokenize(df), self.stop_words)

    @cached_property
    def corpus_tokens(self) -> DataFrame:
        """Stop-word-free tokens of the corpus, stored: the vocabulary and the encoder read them."""
        return self.stored("tokens", lambda: self.clean_tokens(self.corpus).select(
            "review_id", "line_no", "split", "label", "tokens"))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return self.stored("vocabulary", lambda: T.build_vocabulary(
            self.corpus_tokens.where(F.col("split") == "train"), "line_no"))

    def encode(self, df_tokens: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
        vocab = self.vocabulary if vocabulary is None else vocabulary
        return T.encode_tokens(df_tokens, vocab, carry=["split", "label"])

    def features(self, df_tokens: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
        encoded = self.encode(df_tokens, vocabulary)
        padded = T.pad_sequences(encoded, "ids", "padded", self.max_len)
        return padded.select("review_id", "split", "label", F.col("padded").alias("ids"))

    @cached_property
    def text_vectors(self) -> DataFrame:
        return self.features(self.corpus_tokens)

    @cached_property
    def saved_vectors(self) -> DataFrame:
        """The text vectors, stored: encoding runs once for all that train on them or score them."""
        return self.stored("features", lambda: self.text_vectors)

    @cached_property
    def word_vectors(self) -> DataFrame:
        return T.latest_word_vectors(self.tables.raw("word_vectors"))

    @cached_property
    def dim(self) -> int:
        row = self.word_vectors.select(F.size("vec").alias("d")).first()
        return int(row["d"]) if row else 0

    @cached_property
    def embeddings(self) -> DataFrame:
        return T.embedding_table(self.vocabulary, self.word_vectors, self.dim)

    @cached_property
    def pooled(self) -> DataFrame:
        """Features of the whole corpus, stored for the iterative fits."""
        features = self.stored("pooled", lambda: M.pooled_features(self.saved_vectors, self.embeddings, self.dim))
        # Iterative fits read these rows once per optimiser step; keep them cached
        # (spilling to disk when large) on top of the stored ones.
        return features.persist(StorageLevel.MEMORY_AND_DISK)

    def split_rows(self, split: str) -> DataFrame:
        return self.pooled.where(F.col("split") == split)

    # -- saved model ------------------------------------------------------------

    def saved_model(self):
        path = storage.current_version_path(self.spark, f"{self.home}/model")
        return LogisticRegressionModel.load(path) if path else None

    def grid(self):
        return M.grid_search(self.split_rows("train"), REG_GRID, max_iter=STEPS)

    def train(self, reg: float | None = None):
        """Fit step by step, save and reload the best step; returns (history, model)."""
        if reg is None:
            reg = next(p for p, _, best in self.grid() if best)
            reg = float(reg.split("=", 1)[1])
        path = storage.next_version_path(self.spark, f"{self.home}/model")
        history, model = M.select_best_model(self.split_rows("train"), self.split_rows("validation"),
                                             reg, STEPS, path)
        storage.write_text_file(self.spark, f"{path}/_SUCCESS", "")
        rows = self.spark.createDataFrame(
            history, "step int, train_loss double, train_accuracy double, val_loss double, "
                     "val_accuracy double, chosen boolean")
        storage.publish(rows, f"{self.home}/history")
        return rows, model

    def model(self):
        """The saved model, trained and saved first when there is none yet."""
        saved = self.saved_model()
        if saved is None:
            self.train()
            saved = self.saved_model()
        return saved

    def predictions(self) -> DataFrame:
        """Test-split predictions of the saved model."""
        return M.score(self.model(), self.split_rows("test"))


# ---------------------------------------------------------------------------
# Corpus and text-feature jobs
# ---------------------------------------------------------------------------

def split_dataset(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).corpus.select("review_id", "split")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.class_balance(SentimentData(spark, source_dir).corpus)


def tokenize_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    reviews = ReviewTables(spark, source_dir).reviews(["text"])
    return T.tokenize(reviews).select("review_id", "tokens")


def lexicon_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words whose reviews rate otherwise than the lexicon values them, or that it lacks."""
    t = ReviewTables(spark, source_dir)
    return S.lexicon_gaps(T.tokenize(t.reviews(["stars", "text"])), t.raw("lexicon"))


def remove_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    return data.clean_tokens(data.tables.reviews(["text"])).select("review_id", "tokens")


def build_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).vocabulary


def encode_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    return data.encode(data.corpus_tokens).select("review_id", "ids")


def pad_sequences(spark: SparkSession, source_dir: str, max_len: int = MAX_LEN) -> DataFrame:
    data = SentimentData(spark, source_dir)
    encoded = data.encode(data.corpus_tokens).select("review_id", "ids")
    return T.pad_sequences(encoded, "ids", "padded", max_len).select("review_id", "padded")


def text_to_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).text_vectors


def load_word_vector_text(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Pretrained vectors from the text files in which they are published, one per token."""
    return T.latest_word_vectors(read_word_vector_text(spark, path, dim))


def read_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).word_vectors


def embedding_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).embeddings


def vocabulary_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    return T.vocabulary_coverage(data.vocabulary, data.word_vectors)


def persist_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the features and vocabulary, read both back in a fresh session, check the
    vocabulary survived unchanged and return the features read back."""
    data = SentimentData(spark, source_dir)
    out = storage.job_dir(spark, "persist_features")
    data.text_vectors.write.parquet(f"{out}/features")
    data.vocabulary.write.parquet(f"{out}/vocabulary")
    fresh = spark.newSession()
    vocab_back = fresh.read.parquet(f"{out}/vocabulary")
    if vocab_back.exceptAll(data.vocabulary).limit(1).count() or \
            data.vocabulary.exceptAll(vocab_back).limit(1).count():
        raise RuntimeError("vocabulary changed on the round trip")
    return fresh.read.parquet(f"{out}/features")


# ---------------------------------------------------------------------------
# Lexicon jobs
# ---------------------------------------------------------------------------

def _lexicon_scores(data: SentimentData) -> DataFrame:
    return S.lexicon_scores(data.reviews, data.tables.raw("lexicon"))


def lexicon_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _lexicon_scores(SentimentData(spark, source_dir))


def lexicon_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.lexicon_label(_lexicon_scores(SentimentData(spark, source_dir)))


def lexicon_label_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    labels = S.lexicon_label(_lexicon_scores(data))
    return S.label_agreement(data.corpus.join(labels, "review_id"), "lexicon_binary")


# ---------------------------------------------------------------------------
# Classifier jobs
# ---------------------------------------------------------------------------

def grid_search(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = SentimentData(spark, source_dir).grid()
    return spark.createDataFrame(rows, "params string, mean_accuracy double, best boolean")


def select_best_model(spark: SparkSession, source_dir: str) -> DataFrame:
    history, _ = SentimentData(spark, source_dir).train(M.DEFAULT_REG)
    return history


def train_sentiment_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features, tuning, step-wise training, saving; then metrics per split of the
    reloaded model."""
    data = SentimentData(spark, source_dir)
    storage.publish(data.text_vectors, f"{data.home}/features")
    data.train()
    model = data.saved_model()
    scored = M.score(model, data.pooled, keep=("split", "label"))
    per_split = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(-(F.col("label") * F.log(F.least(F.greatest("probability", F.lit(1e-7)), F.lit(1 - 1e-7)))
                + (1 - F.col("label")) * F.log(1 - F.least(F.greatest("probability", F.lit(1e-7)),
                                                           F.lit(1 - 1e-7))))).alias("loss"),
        F.avg((F.col("predictions") == F.col("label")).cast("double")).alias("accuracy"))
    return per_split


def compare_classifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a linear and a neural classifier on the train split, and save the one of the lower
    validation loss.  Returns a row per model and split: reviews, loss, accuracy and whether it was chosen."""
    data = SentimentData(spark, source_dir)
    path = storage.next_version_path(spark, f"{data.home}/better_model")
    chosen, models = M.keep_better({"linear": M.classifier(), "neural": M.neural_classifier(2 * data.dim)},
                                   data.split_rows("train"), data.split_rows("validation"), path)
    storage.write_text_file(spark, f"{path}/_SUCCESS", "")
    rows = []
    for name, model in models.items():
        for split in ("train", "validation", "test"):
            m = M.metrics(model, data.split_rows(split))
            rows.append((name, split, m["reviews"], m["loss"], m["accuracy"], name == chosen))
    return spark.createDataFrame(rows, "model string, split string, reviews bigint, loss double, accuracy double, chosen boolean")


def predict_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return SentimentData(spark, source_dir).predictions()


def evaluate_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    joined = data.predictions().join(data.saved_vectors.select("review_id", "label"), "review_id")
    return S.evaluate(joined)


def holdout_slice_scoring(spark: SparkSession, source_dir: str, start: int = 1000,
                          stop: int = 2000) -> DataFrame:
    """Score the corpus reviews whose winning line lies at positions [start, stop) of the
    raw lines, with the saved vocabulary and model."""
    data = SentimentData(spark, source_dir)
    lines = N.row_slice(data.tables.raw("review_raw"), "line_no", start, stop, ["line_no"])
    chosen = data.corpus.join(lines, "line_no", "left_semi")
    tokens = storage.materialize(data.clean_tokens(chosen).select("review_id", "split", "label", "tokens"))
    vectors = storage.materialize(data.features(tokens, data.vocabulary))
    feats = M.pooled_features(vectors, data.embeddings, data.dim)
    return M.score(data.model(), feats, keep=("label",))


def compare_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    data = SentimentData(spark, source_dir)
    return _compare(data)


def _compare(data: SentimentData) -> DataFrame:
    # Labels of the corpus, the only ones compared: they need the same columns as the reviews that they
    # are joined to, so Spark moves the texts once for both.
    labels = S.lexicon_label(S.lexicon_scores(data.corpus, data.tables.raw("lexicon")))
    return S.compare_predictions(data.corpus, labels, data.predictions())


def error_breakdown(spark: SparkSession, source_dir: str, prediction: str = "predictions") -> DataFrame:
    return S.error_breakdown(_compare(SentimentData(spark, source_dir)), prediction)


def point_biserial_length(spark: SparkSession, source_dir: str) -> DataFrame:
    results = _compare(SentimentData(spark, source_dir))
    correct = (F.col("predictions") == F.col("true_binary")).cast("int")
    return X.point_biserial(results.withColumn("x", correct), "x", "review_length")


def sentiment_error_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both predictors against the true labels, by outcome; writes the lexicon scores,
    the comparison rows and the correlation row beside the report."""
    data = SentimentData(spark, source_dir)
    out = storage.job_dir(spark, "sentiment_error_report")
    _lexicon_scores(data).write.parquet(f"{out}/lexicon_scores")
    labels = S.lexicon_label(spark.read.parquet(f"{out}/lexicon_scores"))
    S.compare_predictions(data.corpus, labels, data.predictions()).write.parquet(f"{out}/comparison")
    results = spark.read.parquet(f"{out}/comparison")
    correct = (F.col("predictions") == F.col("true_binary")).cast("int")
    X.point_biserial(results.withColumn("x", correct), "x", "review_length").write.parquet(
        f"{out}/correlation")
    model = S.error_breakdown(results, "predictions").select(F.lit("model").alias("predictor"), "*")
    lexicon = S.error_breakdown(results, "lexicon_binary").select(F.lit("lexicon").alias("predictor"), "*")
    return model.unionByName(lexicon)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the raw tables, used as test oracles.
# ---------------------------------------------------------------------------

_TOKEN_RE = r"[\p{L}\p{M}\p{Nd}_]+|[^\p{L}\p{M}\p{Nd}_\s]"

TEXT_VIEWS_SQL = r"""
, corpus AS (
  SELECT *, CASE WHEN stars > 3 THEN 1 ELSE 0 END AS label,
         CASE WHEN x < 0.2 THEN 'test' WHEN x < 0.36 THEN 'validation' ELSE 'train' END AS split
  FROM (SELECT *, ('0x' || substr(md5('1' || review_id), 1, 8))::UBIGINT / 4294967296.0 AS x
        FROM reviews WHERE stars IS DISTINCT FROM 3)
),
stop AS (SELECT list(token) AS words FROM stop_words),
tokens AS (
  SELECT review_id, coalesce(regexp_extract_all(text, '""" + _TOKEN_RE + r"""'), []::VARCHAR[]) AS tokens
  FROM reviews
),
clean AS (
  SELECT t.review_id, list_filter(t.tokens, lambda x: NOT list_contains(s.words, x)) AS tokens
  FROM tokens t CROSS JOIN stop s
),
corpus_tokens AS (SELECT c.review_id, c.line_no, c.split, c.label, k.tokens
                  FROM corpus c JOIN clean k USING (review_id)),
exploded AS (
  SELECT review_id, line_no, split, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos
  FROM corpus_tokens
),
firsts AS (
  SELECT token, line_no, pos FROM (
    SELECT token, line_no, pos, row_number() OVER (PARTITION BY token ORDER BY line_no, pos) AS rn
    FROM exploded WHERE split = 'train')
  WHERE rn = 1 AND token NOT IN ('__PAD__', '__</e>__', '__UNK__')
),
vocab AS (
  SELECT '__PAD__' AS token, 0 AS token_id UNION ALL SELECT '__</e>__', 1 UNION ALL SELECT '__UNK__', 2
  UNION ALL SELECT token, CAST(row_number() OVER (ORDER BY line_no, pos) + 2 AS INTEGER) FROM firsts
),
enc AS (
  SELECT e.review_id, list(coalesce(v.token_id, 2) ORDER BY e.pos) AS ids
  FROM exploded e LEFT JOIN vocab v USING (token) GROUP BY e.review_id
),
encoded AS (
  SELECT c.review_id, c.split, c.label, coalesce(enc.ids, []::INTEGER[]) AS ids
  FROM corpus c LEFT JOIN enc USING (review_id)
),
padded AS (
  SELECT review_id, split, label,
         list_slice(list_concat([0 for x in range(200)], ids), len(ids) + 1, len(ids) + 200) AS padded
  FROM encoded
),
vectors AS (SELECT token, arg_max(vec, line_no) AS vec FROM word_vectors GROUP BY token)
"""


def _text(body: str) -> str:
    return _with(TEXT_VIEWS_SQL + body)


SPLIT_DATASET_SQL = _text("SELECT review_id, split FROM corpus")

CLASS_BALANCE_SQL = _text("""
SELECT split, label, count(*) AS reviews FROM corpus GROUP BY 1, 2
UNION ALL SELECT 'all', label, count(*) FROM corpus GROUP BY 2
""")

TOKENIZE_REVIEWS_SQL = _text("SELECT review_id, tokens FROM tokens")

LEXICON_GAPS_SQL = _text("""
SELECT h.token, count(*) AS reviews, avg(h.stars) AS mean_stars, any_value(l.valence) AS valence
FROM (SELECT DISTINCT t.review_id, r.stars, lower(t.token) AS token
      FROM (SELECT review_id, unnest(tokens) AS token FROM tokens) t JOIN reviews r USING (review_id)
      WHERE r.stars BETWEEN 1 AND 5) h LEFT JOIN lexicon l ON l.token = h.token
GROUP BY h.token
""")

REMOVE_STOP_WORDS_SQL = _text("SELECT review_id, tokens FROM clean")

BUILD_VOCABULARY_SQL = _text("SELECT token, CAST(token_id AS INTEGER) AS token_id FROM vocab")

ENCODE_TOKENS_SQL = _text("SELECT review_id, ids FROM encoded")

PAD_SEQUENCES_SQL = _text("SELECT review_id, padded FROM padded")

TEXT_TO_VECTORS_SQL = _text("SELECT review_id, split, label, padded AS ids FROM padded")

READ_WORD_VECTORS_SQL = _text("SELECT token, vec FROM vectors")

EMBEDDING_TABLE_SQL = _text("""
SELECT CAST(v.token_id AS INTEGER) AS token_id,
       coalesce(w.vec, [0.0 for x in range(50)]::FLOAT[]) AS vec
FROM vocab v LEFT JOIN vectors w USING (token)
""")

VOCABULARY_COVERAGE_SQL = _text("""
SELECT count(*) AS vocab_tokens, count(w.token) AS with_vector,
       CASE WHEN count(*) > 0 THEN count(w.token) / count(*) END AS coverage
FROM vocab v LEFT JOIN vectors w USING (token) WHERE v.token_id >= 3
""")
