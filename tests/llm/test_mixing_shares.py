"""Words that the mix takes of each document, against targets worked out by hand."""

import os

import pytest

from revstar.llm.mixing import document_shares


def filled_up(sizes, weights, total):
    """Deal ``total`` by weight in small steps, each source up to twice its size."""
    wanted, left = dict.fromkeys(sizes, 0.0), total
    while left > 1e-6:
        free = [s for s in sizes if wanted[s] < 2 * sizes[s] - 1e-9]
        if not free:
            break
        step = min(left, *[(2 * sizes[s] - wanted[s]) * sum(weights[x] for x in free) / weights[s] for s in free])
        for s in free:
            wanted[s] += step * weights[s] / sum(weights[x] for x in free)
        left -= step
    return wanted


def test_small_and_large_sources_meet_their_targets(spark, scratch):
    sizes = {"a": [300, 4000, 1, 0], "b": [700] * 9, "c": [20, 13], "d": [5], None: [90_000, 40]}
    rows = [(i, " ".join(["w"] * n) if n else None, source)
            for i, (source, n) in enumerate((s, n) for s, all_n in sizes.items() for n in all_n)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(os.path.join(scratch, "documents.parquet"))
    found = document_shares(spark, scratch).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    source_of = {i: source for i, _, source in rows}
    total = {s: sum(n) for s, n in sizes.items()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    wanted = filled_up(total, weights, 1.5 * sum(total.values()))
    assert min(wanted.values()) < 50
    for source in sizes:
        own = [r for r in found if source_of[r.doc_id] == source]
        assert [r.target for r in own] == pytest.approx([wanted[source]] * len(own))
        assert {r.source_size for r in own} == {total[source]}
        assert sum(r.taken for r in own) == pytest.approx(wanted[source], abs=1 + total[source] / 256)
    assert all(r.taken <= 2 * r.size for r in found)
    assert sorted(map(tuple, document_shares(spark, scratch).collect())) == sorted(map(tuple, found))
