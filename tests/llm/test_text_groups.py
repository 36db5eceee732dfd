"""Operators on texts against brute force, over small rows built here."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import xxhash

from revstar.llm.components import connected_components
from revstar.llm.language_model import score_texts
from revstar.llm.repeated_passages import remove_repeated_passages
from revstar.llm.simhash import near_duplicates, near_links
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, id string, score string, block string"


def rows():
    """Made-up texts: copies, near copies, shared passages, runs of one word, and odd cases."""
    rng = np.random.default_rng(3)
    kinds = [f"W{i}é" for i in range(300)]
    passage = " ".join(rng.choice(kinds, 40))
    texts = [" ".join(rng.choice(kinds, n)) for n in (5, 12, 13, 14, 60, 200, 400)]
    texts += [texts[5], texts[5] + " more", texts[6].replace(kinds[3], "other"), passage + " " + texts[3],
              texts[4] + "\n\n" + passage + "\t" + texts[1], "a " * 50, "b a " + "a " * 60, "", None, None, " \n ",
              texts[5], "x" * 5000 + " y", texts[6].upper()]
    return [(100 - i, t, None, "clash", "clash", "clash") for i, t in enumerate(texts)]


def test_repeated_passages_match_brute_force(spark):
    docs = rows()
    first = {}
    words = {i: WORD.findall(t or "") for i, t, *_ in docs}
    for i, w in words.items():
        for k in range(len(w) - 12):
            g = tuple(w[k: k + 13])
            first[g] = min(first.get(g, i), i)
    got = remove_repeated_passages(spark.createDataFrame(docs, SCHEMA), "doc_id", "text").collect()
    assert len(got) == len(docs)
    for r in got:
        w = words[r.doc.doc_id]
        gone = [any(first[tuple(w[s: s + 13])] < r.doc.doc_id
                    for s in range(max(0, k - 12), min(k, len(w) - 13) + 1)) for k in range(len(w))]
        assert (r.n_words, r.n_removed) == (len(w), sum(gone))
        assert WORD.findall(r.text or "") == [x for x, g in zip(w, gone) if not g]
        assert r.doc.block == "clash"
        if not sum(gone):
            assert r.text == dict((d[0], d[1]) for d in docs)[r.doc.doc_id]


def test_near_duplicates_match_all_pairs(spark):
    docs = rows() + [(500, "one two three", None, None, None, None), (500, "one two three", None, None, None, None)]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    prints = {}
    for i, text, *_ in docs:
        w = WORD.findall((text or "").translate(lower))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k: k + 4]).encode(), 42) for k in range(max(len(w) - 3, 1))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = near_duplicates(spark.createDataFrame(docs, SCHEMA), "doc_id", "text").collect()
    assert len(got) == len(docs)
    assert {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_odd_distances_link_all_near_fingerprints(spark):
    rng = np.random.default_rng(7)
    some = [int(x) for x in rng.integers(0, 1 << 62, 6)]
    some += [x ^ sum(1 << int(b) for b in rng.choice(12, n, replace=False)) for x in some for n in (1, 2, 3, 4, 4, 5)]
    for distance, prints in ((1, [4, 9, 12, 13]), (3, sorted(set(some)))):
        group = {a: a for a in prints}
        for _ in prints:
            group = {a: min(group[b] for b in prints if (a ^ b).bit_count() <= distance) for a in prints}
        links = near_links(spark.createDataFrame([(a,) for a in prints], "print long"), distance)
        found = {r.node: r.component for r in connected_components(links).collect()}
        assert {a: found.get(a, a) for a in prints} == group


def reference_scores(docs, order, weight):
    """The same model written out with counters over whole tokens."""
    tokens = {i: ["<s>", *WORD.findall((t or "").lower()), "</s>"] for i, t, *_ in docs}
    counts = Counter()
    for i, w in tokens.items():
        if i % 5:
            counts.update(tuple(w[k: k + n]) for n in range(1, order + 1) for k in range(len(w) - n + 1))
    single = {g: c for g, c in counts.items() if len(g) == 1 and g != ("<s>",)}
    total, kinds = sum(single.values()), len(single)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (kinds + 1))
        if not counts[gram[:-1]]:
            return chance(gram[1:])
        return weight * counts[gram] / counts[gram[:-1]] + (1 - weight) * chance(gram[1:])

    return {i: (len(w) - 1, sum(math.log10(chance((x,))) for x in w[1:]),
                sum(math.log10(chance(tuple(w[max(0, k - order + 1): k + 1]))) for k in range(1, len(w))))
            for i, w in tokens.items()}


def test_language_model_matches_counters(spark):
    docs = [d for d in rows() if not d[1] or d[1].isascii() or d[1].lower() == d[1].translate(
        str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))]
    for order in (1, 2, 3):
        expected = reference_scores(docs, order, 0.3)
        got = score_texts(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", F.col("doc_id") % 5 != 0, order=order)
        for r in got.collect():
            n, base, score = expected[r.id]
            assert r.n_tokens == n
            assert math.isclose(r.base_score, base, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(r.score, score, rel_tol=1e-9, abs_tol=1e-9), (order, r)


def test_scores_use_two_words_of_context(spark):
    # Made-up texts: only the word before "b" tells whether "c" or "d" follows.
    docs = [(i, t, None, None, None, None) for i, t in enumerate(["a b c", "x b d"] * 10 + ["a b c", "a b d"])]
    got = {r.id: r.score for r in score_texts(spark.createDataFrame(docs, SCHEMA), "doc_id", "text", F.col("doc_id") < 20).collect()}
    assert got[20] > got[21] + 0.1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none, "doc_id", "text").count() == 0
    assert near_duplicates(none, "doc_id", "text").count() == 0
    assert score_texts(none, "doc_id", "text", F.lit(True)).count() == 0
