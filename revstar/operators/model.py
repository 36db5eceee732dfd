"""Binary sentiment classifier on frozen word vectors, with MLlib.

A review's features are the mean and the element-wise maximum of the pretrained
vectors of its (padded, non-pad) token ids; the classifier is logistic regression
with cross-entropy loss and an L2 penalty.  Reviews are pooled in blocks, each beside
the vectors of its words, so feature building scales with the corpus, and fitting is
MLlib's distributed L-BFGS.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revstar.functions.columns import hash_bucket
from revstar.operators.lookup import list_starts, look_up, one_array
from revstar.operators.sentiment import evaluate

FOLD_SEED = "2"
DEFAULT_REG = 1e-3
POOLED_AT_ONCE = 512  # reviews whose token vectors a task holds at a time


def pooled_features(df: DataFrame, embeddings: DataFrame, dim: int, ids: str = "ids",
                    key: str = "review_id", carry: tuple[str, ...] = ("split", "label")) -> DataFrame:
    """(key, carry..., features): mean and max of the review's token vectors, pads
    skipped; a review with no tokens gets zeros, and so does a token without a vector.

    Vectors never leave the block of reviews that they were sent to; one row of
    features per review does.
    """
    def pooled(rows: pa.Table, known: pa.Table) -> pa.Table:
        lists = one_array(rows["_ids"])
        vectors = np.zeros((len(known) + 1, dim))  # the last: no vector
        vectors[:-1] = one_array(known["vec"]).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
        found = pc.fill_null(pc.index_in(lists.flatten(), value_set=one_array(known["token_id"])), len(known)).to_numpy()
        starts, features = list_starts(lists), np.zeros((len(rows), 2 * dim))
        full = np.flatnonzero(np.diff(starts))
        for some in np.array_split(full, -(-len(full) // POOLED_AT_ONCE)) if len(full) else []:
            first = starts[some[0]]
            held, at = vectors[found[first: starts[some[-1] + 1]]], starts[some] - first
            features[some, :dim] = np.add.reduceat(held, at) / np.diff(starts)[some, None]
            features[some, dim:] = np.maximum.reduceat(held, at)
        ends = np.arange(0, features.size + 1, 2 * dim, dtype=np.int32) if dim else np.zeros(len(rows) + 1, np.int32)
        return rows.drop_columns("_ids").append_column("features", pa.ListArray.from_arrays(ends, features.ravel()))

    rows = df.select(key, *carry, F.filter(ids, lambda x: x != 0).alias("_ids"))
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "_ids"]
    found = look_up(rows, key, "_ids", embeddings.select("token_id", "vec"), pooled,
                    ", ".join([*kept, "features array<double>"]))
    return found.withColumn("features", array_to_vector("features"))


def classifier(reg: float = DEFAULT_REG, max_iter: int = 100) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                              elasticNetParam=0.0, maxIter=max_iter, standardization=True)


def neural_classifier(width: int, hidden: int = 24, max_iter: int = 60, seed: int = 1) -> Pipeline:
    """A network with one hidden layer of sigmoid units over centred and scaled features."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    network = MultilayerPerceptronClassifier(featuresCol="scaled", labelCol="label", layers=[width, hidden, 2],
                                             maxIter=max_iter, seed=seed)
    return Pipeline(stages=[scaler, network])


def keep_better(candidates: dict[str, Estimator], train: DataFrame, validation: DataFrame,
                model_path: str) -> tuple[str, dict]:
    """Fit every candidate, save the one of the lowest validation loss (ties, or no validation rows: the
    first) and load it again; return its name and all models by name."""
    models = {name: Pipeline(stages=[estimator]).fit(train) for name, estimator in candidates.items()}
    losses = {name: metrics(model, validation)["loss"] for name, model in models.items()}
    best = min(models, key=lambda name: losses[name] if losses[name] is not None else 0.0)
    models[best].write().save(model_path)
    models[best] = PipelineModel.load(model_path)
    return best, models


def score(model, features: DataFrame, key: str = "review_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, keep..., probability, predictions): probability of label 1, class 1 above 0.5."""
    out = model.transform(features)
    p1 = vector_to_array("probability")[1]
    return out.select(key, *keep, p1.alias("probability"),
                      (p1 > 0.5).cast("int").alias("predictions"))


def metrics(model, features: DataFrame) -> dict:
    row = evaluate(score(model, features, keep=("label",))).first()
    return {"reviews": row["reviews"], "loss": row["loss"], "accuracy": row["accuracy"]}


def grid_search(train: DataFrame, regs: list[float], folds: int = 3, key: str = "review_id",
                parallelism: int = 2, max_iter: int = 100):
    """Cross-validated accuracy per L2 strength; folds from md5('2' || key) mod ``folds``.

    Returns [(params text, mean accuracy, best)] in grid order; best is the highest
    mean accuracy, ties to the first grid point.
    """
    est = classifier(max_iter=max_iter)
    grid = ParamGridBuilder().addGrid(est.regParam, regs).build()
    with_folds = train.withColumn("fold", hash_bucket(FOLD_SEED, key, folds))
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, numFolds=folds, foldCol="fold",
                        evaluator=MulticlassClassificationEvaluator(
                            labelCol="label", predictionCol="prediction", metricName="accuracy"),
                        parallelism=parallelism, seed=1)
    fitted = cv.fit(with_folds)
    scores = list(fitted.avgMetrics)
    best = max(range(len(scores)), key=lambda i: (scores[i], -i))
    return [(f"regParam={r}", float(s), i == best) for i, (r, s) in enumerate(zip(regs, scores))]


def select_best_model(train: DataFrame, validation: DataFrame, reg: float, steps: int,
                      model_path: str, patience: int | None = None):
    """Fit with 1..``steps`` optimiser iterations, record train and validation metrics,
    save the step with the lowest validation loss (ties to the earliest), reload it.
    With ``patience``, stop after that many steps without a lower validation loss.

    Returns (history rows, reloaded model).
    """
    history, best_step, best_loss, best_model = [], None, None, None
    for step in range(1, steps + 1):
        model = classifier(reg, max_iter=step).fit(train)
        tr, va = metrics(model, train), metrics(model, validation)
        history.append([step, tr["loss"], tr["accuracy"], va["loss"], va["accuracy"]])
        if best_loss is None or va["loss"] < best_loss:
            best_step, best_loss, best_model = step, va["loss"], model
        elif patience is not None and step - best_step >= patience:
            break
    best_model.write().save(model_path)
    reloaded = LogisticRegressionModel.load(model_path)
    rows = [tuple(h) + (h[0] == best_step,) for h in history]
    return rows, reloaded
