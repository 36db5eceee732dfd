import random
from collections import Counter

import pytest

from revstar.llm.spelling import letter_runs, spelling_forms


def near(u, v):
    if len(u) == len(v):
        return sum(x != y for x, y in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return len(v) - len(u) == 1 and any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def expected(occurrences, least=7, uses=2, ratio=10):
    """Every word against every other one."""
    n = {w: k for w, k in Counter(occurrences).items() if w and len(w) >= least and k >= uses}
    forms, out = {}, {}
    for u in n:
        others = [v for v in n if near(u, v)]
        best = min(others, key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] < ratio * n[u]:
            best = None
        forms[u], out[u] = best, (n[u], len(others), n.get(best))
    for u in n:
        root = u
        while forms[root]:
            root = forms[root]
        out[u] = (forms[u], root, *out[u])
    return out


def found(spark, occurrences, **options):
    table = spark.createDataFrame([(w, "x", 1) for w in occurrences], "word string, form string, n int")
    rows = spelling_forms(table, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("state_words", [8192, 3])  # 3 splits crowded initial states down to single letters
def test_every_pair_of_near_words(spark, state_words):
    pick = random.Random(5)
    words = []
    for _ in range(400):
        word = "".join(pick.choice("abé") for _ in range(pick.choice([6, 7, 7, 8, 9, 12])))
        words += [word] * pick.choice([1, 2, 3, 25])
    words += ["a" * k for k in (7, 8, 9, 10, 300, 301) for _ in range(2 + k)] + [None, "", "short"]
    assert found(spark, words, state_words=state_words) == expected(words)


def test_forms_lead_through_several_words(spark):
    words = ["definately"] * 2 + ["definitely"] * 2000 + ["definitelly"] * 20 + ["definitellly"] * 2
    got = found(spark, words)
    assert got["definitellly"][:2] == ("definitelly", "definitely")
    assert got == expected(words)


def test_empty_table(spark):
    assert found(spark, []) == {}


def test_letter_runs_take_whole_runs_of_latin_letters(spark):
    texts = [("The ÉCOLEs d'été-99 naïveté",), ("",), (None,), ("ab×cd÷ef ΩmegaĀx",)]
    rows = spark.createDataFrame(texts, "text string").select("text", letter_runs("text", 2).alias("runs")).collect()
    assert [r.runs for r in rows] == [["the", "Écoles", "été", "naïveté"], [], None, ["ab×cd÷ef", "mega"]]
