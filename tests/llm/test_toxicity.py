import random

import numpy as np

from revstar.llm.toxicity import fit_toxicity, risk_slopes, score_toxicity

RUDE = ["numbskull", "numbskulls", "dolt", "dolts", "nitwit"]  # made up for the test, like all texts here


def texts(count, seed):
    """Rows of an id, a text and whether it is rude; every fifth is."""
    pick, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(pick.choice(["ta", "ri", "mo", "ken", "sul"]) for _ in range(pick.choice([2, 3]))) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(5):
                words[pick.randrange(60)] = pick.choice(RUDE)
        rows.append((seed * 10_000 + i, " ".join(words), i % 5 == 0))
    return rows


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 0.5) for i, t, _ in rows], "doc_id long, text string, id string, score double")


def test_learns_from_toxic_and_unlabelled_texts(spark):
    known, new = texts(800, 1), texts(400, 2)
    confirmed = spark.createDataFrame([(i,) for i, _, rude in known if rude and i % 2] + [(None,), (5,)], "doc_id long")
    model = fit_toxicity(table(spark, known), confirmed, 0.2)
    scores = {r.id: r.score for r in score_toxicity(table(spark, new), model).collect()}
    rude = [scores[i] >= 0.7 for i, _, is_rude in new if is_rude]
    clean = [scores[i] >= 0.7 for i, _, is_rude in new if not is_rude]
    assert np.mean(rude) > 0.9 and np.mean(clean) < 0.03

    odd = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, new[0][1], 0), (4, new[0][1], 0), (5, "dolt " * 200_000, 0)]
    found = sorted((r.id, r.score) for r in score_toxicity(table(spark, odd), model).collect())
    assert [i for i, _ in found] == [1, 2, 3, 4, 4, 5] and all(0 <= s <= 1 for _, s in found)
    assert found[0][1] == found[1][1] == found[2][1] and found[3] == found[4]
    assert score_toxicity(table(spark, []), model).count() == 0


def test_without_examples_nothing_is_toxic(spark):
    rows, none = table(spark, texts(10, 3)), spark.createDataFrame([], "doc_id long")
    assert {r.score for r in score_toxicity(rows, fit_toxicity(rows, none, 0.1)).collect()} == {0.0}
    assert {r.score for r in score_toxicity(rows, fit_toxicity(rows.limit(0), none, 0.1)).collect()} == {0.0}


def test_slopes_follow_the_corrected_risk():
    def parts(toxic, other, prior):
        return (prior * np.logaddexp(0, -toxic).mean(),
                np.logaddexp(0, other).mean() - prior * np.logaddexp(0, toxic).mean())

    pick = np.random.default_rng(0)
    for shift in (0, 6):  # the second makes the part on unlabelled texts negative
        toxic, other, prior, step = pick.normal(shift, 1, 5), pick.normal(-shift, 1, 7), 0.3, 1e-6
        low = parts(toxic, other, prior)
        assert (low[1] < 0) == bool(shift)
        for group, slopes in zip((toxic, other), risk_slopes(toxic, other, prior)):
            for i, slope in enumerate(slopes):
                group[i] += step
                high = parts(toxic, other, prior)
                group[i] -= step
                rise = -(high[1] - low[1]) if shift else sum(high) - sum(low)
                assert abs(rise / step - slope) < 1e-4
