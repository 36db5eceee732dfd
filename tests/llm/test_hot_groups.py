"""Passages that every text holds, and close vectors among many tasks."""

import numpy as np
from pyspark.sql import functions as F

from revstar.llm import vector_links
from revstar.llm.repeated_passages import remove_repeated_passages


def test_a_passage_of_all_texts_stays_in_the_first_only(spark):
    footer = " ".join(f"made{i}" for i in range(20))
    docs = spark.createDataFrame([(i, f"own{i} {footer} {'' if i % 3 else footer}") for i in range(200, 0, -1)], "doc_id long, text string")
    removed = {r.doc.doc_id: (r.n_words, r.n_removed) for r in remove_repeated_passages(docs, "doc_id", "text").collect()}
    assert removed.pop(1) == (21, 0)
    # from 3 on, texts that repeat the footer also share the windows across the seam, whose first holder is 3
    seam = removed.pop(3)
    assert seam == (41, 40)
    assert all(gone == words - 1 for words, gone in removed.values())


def test_close_pairs_are_found_in_any_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TASK_ROWS", 100)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 16)
    rng = np.random.default_rng(2)
    first, other = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rng.normal(size=(2, 600, 64)))
    aside = other - (other * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    near = 0.981 * first + np.sqrt(1 - 0.981 ** 2) * aside
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, near]))]
    rows += [(2000 + i, (first[0] + 0.001 * v).tolist()) for i, v in enumerate(other[:60])]  # one large group
    found = vector_links.link_vectors(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v", F.lit(1)).collect()
    links = {r.id: (r.component_id, r.n_links) for r in found}
    assert sum(links[600 + i][0] == i for i in range(600)) >= 0.99 * 600
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert links[0][1] == (unit @ unit[0] >= 0.98).sum() - 1 >= 60
