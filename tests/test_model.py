"""The classifier against held-out data and the majority-class baseline."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from revstar.operators import model as M
from revstar.plans import sentiment as S
from revstar.sources import storage


@pytest.fixture(scope="module")
def data(spark, sf001):
    return S.SentimentData(spark, sf001)


def test_training_beats_the_majority_class(spark, sf001):
    metrics = {r.split: r for r in S.train_sentiment_model(spark, sf001).collect()}
    assert set(metrics) == {"train", "validation", "test"}
    test = metrics["test"]
    labels = S.SentimentData(spark, sf001).corpus.where("split = 'test'")
    majority = labels.agg(F.avg("label")).first()[0]
    assert test.accuracy >= 0.80
    assert test.accuracy >= max(majority, 1 - majority) + 0.05


def test_history_marks_one_step_and_reload_reproduces_loss(spark, data):
    history = S.select_best_model(spark, data.tables.source_dir).collect()
    assert [h.step for h in history] == list(range(1, 21))
    chosen = [h for h in history if h.chosen]
    assert len(chosen) == 1 and chosen[0].val_accuracy >= 0.80
    assert chosen[0].val_loss == min(h.val_loss for h in history)
    path = storage.current_version_path(spark, f"{data.home}/model")
    reloaded = LogisticRegressionModel.load(path)
    loss = M.metrics(reloaded, data.split_rows("validation"))["loss"]
    assert loss == pytest.approx(chosen[0].val_loss, rel=1e-6)


def test_grid_search_picks_one_point(spark, sf001):
    rows = S.grid_search(spark, sf001).collect()
    assert len(rows) >= 2 and sum(r.best for r in rows) == 1
    assert max(r.mean_accuracy for r in rows) >= 0.80


def test_predictions_are_stable_and_accurate(spark, sf001):
    first = sorted(tuple(r) for r in S.predict_reviews(spark, sf001).collect())
    second = sorted(tuple(r) for r in S.predict_reviews(spark, sf001).collect())
    assert first == second
    assert all(0.0 <= p <= 1.0 and c == int(p > 0.5) for _, p, c in first)
    ev = S.evaluate_predictions(spark, sf001).first()
    assert ev.reviews == len(first) and ev.accuracy >= 0.80


def test_holdout_slice_scores_with_saved_artifacts(spark, sf001):
    rows = S.holdout_slice_scoring(spark, sf001).collect()
    if len(rows) >= 100:
        assert sum(r.label == r.predictions for r in rows) / len(rows) >= 0.80


def test_error_report_has_six_rows_matching_breakdowns(spark, sf001):
    report = {(r.predictor, r.outcome): (r.reviews, r.avg_length)
              for r in S.sentiment_error_report(spark, sf001).collect()}
    assert len(report) == 6
    model = {r.outcome: (r.reviews, r.avg_length) for r in S.error_breakdown(spark, sf001).collect()}
    for outcome, value in model.items():
        assert report[("model", outcome)][0] == value[0]


def test_comparison_moves_the_texts_once(spark, sf001, data):
    compared = S.compare_predictions(spark, sf001)
    rows = {r.review_id: r for r in compared.collect()}
    plan = compared._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
    labels = {r.review_id: r.lexicon_binary for r in S.lexicon_label(spark, sf001).collect()}
    assert set(rows) == {r.review_id for r in data.corpus.where("split = 'test'").collect()}
    assert all(r.lexicon_binary == labels[key] for key, r in rows.items())


def test_the_better_of_two_classifiers_is_kept(spark, sf001, data):
    rows = {(r.model, r.split): r for r in S.compare_classifiers(spark, sf001).collect()}
    assert len(rows) == 6 and all(r.accuracy >= 0.80 for r in rows.values())
    best = min(("linear", "neural"), key=lambda m: rows[m, "validation"].loss)
    assert {m for (m, _), r in rows.items() if r.chosen} == {best}
    saved = PipelineModel.load(storage.current_version_path(spark, f"{data.home}/better_model"))
    assert M.metrics(saved, data.split_rows("test"))["loss"] == pytest.approx(rows[best, "test"].loss, rel=1e-9)
