from itertools import permutations

import pytest

from revstar.llm.filter_audit import audit_filters, shapley_weights

DOCS = "doc_id long, text string, source string, failed int, digest string"
LABELS = "doc_id long, quality int, toxic int"


def fails(text, copied):
    """The filters that a text fails, judged word by word."""
    for gap in "\t\n\x0b\x0c\r":
        text = text.replace(gap, " ")
    words = [w for w in text.split(" ") if w]
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
             "D": any(c in "#$%&*|" for c in text), "E": copied}
    return {k for k, v in found.items() if v}


def expected(docs, labels):
    """Every order applied to every part, text by text."""
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    seen, judged = {}, []
    for i, text, source in sorted(docs, key=lambda r: r[0]):
        text = text or ""
        judged.append((source or "", fails(text, text in seen), *marks.get(i, (False, False))))
        seen[text] = i
    out = {}
    for part in {p for p, *_ in judged}:
        own, share = [r[1:] for r in judged if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                share[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in own) - len(gone), sum(r[0] == {f} for r in own),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def rows_of(report):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in report.collect()}


@pytest.fixture()
def docs():
    long = " ".join(f"w{i}" for i in range(60))
    return [(1, long, "a"), (2, long, "b"), (3, long, "a"), (4, None, "a"), (5, "", None), (6, " \t\x0b\n", "a"),
            (7, long + " #", "b"), (8, "SHOUT " * 80, "a"), (9, "SHOUT " * 80, "a"), (10, "é " * 49 + "$", "b"),
            (11, "one word", None), (12, " ".join(["x", "y"] * 500), "b"), (13, long.upper(), "b"), (14, "|" + long, "")]


def test_every_step_equals_filtering_text_by_text(spark, docs):
    labels = [(1, 1, 0), (3, 1, 1), (8, 0, 1), (9, None, 1), (10, 1, None), (99, 1, 1)]
    # Columns named like the operator's own must not disturb it.
    table = spark.createDataFrame([(*d, 7, "x") for d in docs], DOCS)
    found = rows_of(audit_filters(table, spark.createDataFrame(labels, LABELS)))
    assert found == expected(docs, labels)


def test_empty_tables(spark, docs):
    none = spark.createDataFrame([], LABELS)
    assert audit_filters(spark.createDataFrame([], DOCS), none).count() == 0
    found = rows_of(audit_filters(spark.createDataFrame([(*d, 0, "") for d in docs], DOCS), none))
    assert found == expected(docs, [])


def test_one_text_in_thousands_of_copies(spark):
    copies = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text", "'s' AS source")
    report = audit_filters(copies, spark.createDataFrame([(0, 1, 0), (0, 1, 0)], LABELS))
    row = report.where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.shapley) == (1, 2999, 0, 2999 * 60)


def test_shares_equal_mean_marginal_removals():
    for players in (2, 3, 4):
        value = [0] + [(s * 7919) % 101 for s in range(1, 1 << players)]
        exact = [0] * players
        for order in permutations(range(players)):
            seen = 0
            for i in order:
                exact[i] += value[seen | 1 << i] - value[seen]
                seen |= 1 << i
        assert [sum(w * v for w, v in zip(row, value)) for row in shapley_weights(players)] == exact
