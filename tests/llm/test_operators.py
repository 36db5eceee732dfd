"""Packing, mixing, archives, vectors, chat and quality over small rows built here."""

import base64
import hashlib
import os
import zlib
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revstar.llm.archives import read_archives, write_archives
from revstar.llm.chat import CONTROL, conversation_digests, escaped, format_conversations, unescaped
from revstar.llm.mixing import mix_documents, permuted, targets, word_count
from revstar.llm.packing import (OpenSequences, byte_pair_encoder, pack_documents, packed_documents,
                                 published_marks)
from revstar.llm.quality_model import document_quality
from revstar.llm.quality_rules import judge_texts
from revstar.llm.vector_links import link_vectors

DOCS = "doc_id long, text string, lang string, source string, ids string, piece string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@given(st.lists(st.integers(1, 50), max_size=200), st.integers(1, 5))
def test_open_sequences_fill_without_gaps(lengths, limit):
    bins, used = OpenSequences(50, limit), {}
    for n in lengths:
        sequence, offset = bins.place(n)
        assert used.get(sequence, 0) == offset
        used[sequence] = offset + n
        assert used[sequence] <= 50 and bins.open <= limit


@cache
def encoders():
    published = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    return byte_pair_encoder(TOKENIZERS, published_marks(TOKENIZERS)), published


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
@settings(deadline=None)
@given(st.lists(st.one_of(st.text(), st.just("<|endoftext|>"))).map("".join))
def test_encoder_equals_the_published_tokenizer(text):
    own, published = encoders()
    assert own.encode(text, allowed_special="all") == published.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packed_ids_are_gapless_and_equal_the_published_tokenizer(spark, scratch):
    texts = ["a<|endoftext|>b", None, "", *[f"text {i} " * (i * 7 % 900) for i in range(60)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    places = {}
    for p in packed_documents(spark, scratch, TOKENIZERS).collect():
        ids = [*encoders()[1].encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 2][p.start: p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(own[-1]) <= 1024
    plain = pack_documents(spark.createDataFrame([("a<|endoftext|>b",)], "text string"), "text", TOKENIZERS).first()
    assert len(plain.ids) // 4 == 10  # spelled out


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_packed_documents_can_be_put_together_again(spark):
    texts = [None, "", "short text", "word " * 3000, "word " * 1023, "word " * 1022, "word " * 3000]
    docs = spark.createDataFrame([(i, t, None, None, "x", "y") for i, t in enumerate(texts)], DOCS)
    pieces = pack_documents(docs, "text", TOKENIZERS).orderBy("doc.doc_id", "piece").collect()
    encode = byte_pair_encoder(TOKENIZERS).encode_ordinary
    for i, text in enumerate(texts):
        own = [np.frombuffer(p.ids, "<u4") for p in pieces if p.doc.doc_id == i]
        assert np.concatenate(own).tolist() == [*encode(text or ""), 2]
        assert all(len(x) == 1024 for x in own[1:]) and len(own[0]) <= 1024


def test_targets_share_the_excess():
    assert targets([100, 100], [1, 1], 1.5, 2) == [150, 150]
    assert targets([10, 100, 0], [5, 1, 1], 1.5, 2) == [20, 145, 0]
    assert targets([], [], 1.5, 2) == []


@given(st.integers(1, 500), st.integers(0, 10 ** 6))
def test_permutation_hits_every_place_once(size, key):
    assert sorted(permuted(np.arange(size), size, key)) == list(range(size))


def test_mix_repeats_texts_to_their_weight(spark):
    rows = [(i, f"w{i} " * 700, "en", s, None, None) for i, s in enumerate(["a"] * 10 + ["b"] * 10 + [None] * 3)]
    docs = spark.createDataFrame(rows + [(99, None, None, "a", None, None), (98, " ", None, None, None, None)], DOCS)
    mixed = mix_documents(docs, "text", "source")
    assert mixed.columns == docs.columns
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    wanted = dict(zip(["a", "b", None], targets([7000, 7000, 2100], [5, 2, 1], 1.5, 2)))
    assert all(abs(words[s] - wanted[s]) <= 256 for s in wanted)
    assert mix_documents(docs.limit(0), "text", "source").count() == 0


def test_archives_read_back(spark, scratch):
    html = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nx", "<p>é</p>", "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x/{i}\n", h, "z") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, digest string")
    write_archives(pages, f"{scratch}/warc")
    got = {r.page_id: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    held = [(h or "").encode() for h in html]
    for i, payload in enumerate(held):
        last = max(k for k, x in enumerate(held) if x == payload)
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 20))
    near = base[:15] + rng.normal(size=(15, 20)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), None, [], [0.0] * 20, [float("nan")] * 20,
               [1.0, None], [3.0, 4.0], [6.0, 8.0]]
    rows = [(i, v, None if i == 3 else i % 2 if i < 40 else 0, "x") for i, v in enumerate(vectors)]
    got = link_vectors(spark.createDataFrame(rows, "id long, v array<double>, label int, node string"), "id", "v", F.col("label"))

    def linked(a, b):
        (_, x, l, _), (_, y, m, _) = a, b
        if l is None or l != m or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        return bool(x @ y >= 0.98 * np.sqrt((x @ x) * (y @ y))) and x.any() and y.any()

    near_to = {a[0]: [b[0] for b in rows if b[0] != a[0] and linked(a, b)] for a in rows}
    group = {i: i for i in near_to}
    for _ in rows:
        group = {i: min([group[i], *(group[j] for j in near_to[i])]) for i in group}
    assert {r.id: (r.n_links, r.component_id, r.kept) for r in got.collect()} == {
        i: (len(near_to[i]), group[i], group[i] == i) for i in near_to}


def test_control_strings_are_escaped_reversibly(spark):
    # Made-up texts that try to pose as control strings.
    texts = ["".join(x) for x in [CONTROL, ["\\", *CONTROL], ["<\\|", "<\\\\|>"], ["<|", "|>", "\\"], ["<<|>>"]]] + [""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    safe = escaped(F.col("text"))
    got = df.select("text", safe.alias("safe"), unescaped(safe).alias("back")).collect()
    assert all(r.text == r.back and not any(c in r.safe for c in CONTROL) for r in got)


def word_tokens():
    """Counts for tests: a token for each word, and four marks."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) + 4


def test_long_conversations_keep_every_turn_once(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "be brief")] + [(1, t, ["user", "assistant"][t % 2 == 0], f"t{t} " * (900 if t == 6 else 90))
                                              for t in range(1, 20)]
    turns += [(2, 0, None, None), (2, 0, None, None), (None, None, "assistant", "alone")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(df).collect()}
    said = "".join(f"{r}\n{t}\n" for _, _, r, t in turns[:20])
    learned = "".join(t for _, _, r, t in turns[:20] if r == "assistant")
    assert got[1].n_turns == 20 and got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_chars == len(learned) and got[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert got[2].n_turns == 2 and got[None].loss_chars == 5
    windows = format_conversations(df, tokens=word_tokens()).where("conv_id = 1").orderBy("window").collect()
    assert len(windows) > 1 and all(w.formatted.startswith("<|system|>\nbe brief") for w in windows)
    assert all(len(w.formatted.split()) <= 1024 for w in windows)
    # Each window repeats as many of the turns before it as fit; a turn has 4 tokens besides its words.
    tokens = [len(t.split()) + 4 for _, _, _, t in turns[:20]]
    ends = [w.window - 1 for w in windows[1:]] + [20]
    for w, end in zip(windows[1:], ends[1:]):
        first = w.window - w.n_repeated  # place of the earliest repeated turn besides the system turn, from 0
        assert tokens[0] + sum(tokens[first: end]) <= 1024
        assert first == 1 or tokens[0] + sum(tokens[first - 1: end]) > 1024


def test_long_system_turns_take_from_the_room(spark):
    # Made-up chat turns.
    turns = [(1, 0, "system", "rule " * 600)] + [(1, t, ["user", "assistant"][t % 2], f"t{t} " * 90) for t in range(1, 20)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = format_conversations(df, tokens=word_tokens()).collect()
    assert all(len(w.formatted.split()) <= 1024 and w.formatted.startswith("<|system|>\nrule") for w in windows)
    assert sum(len(w.mask) for w in windows) == 10


def test_conversations_within_the_budget_stay_whole(spark):
    # Made-up chat turns; with the marks, conversation 1 has exactly 1024 tokens and 2 has one more.
    sizes = {1: [500, 100, 300, 108], 2: [500, 100, 300, 109]}
    turns = [(c, t, ["user", "assistant"][t % 2], f"t{t} " * n) for c, own in sizes.items() for t, n in enumerate(own)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = {c: format_conversations(df, tokens=word_tokens()).where(F.col("conv_id") == c).collect() for c in sizes}
    assert len(windows[1]) == 1 and windows[1][0].n_repeated == 0 and len(windows[1][0].mask) == 2
    assert len(windows[2]) > 1


@pytest.mark.skipif(not TOKENIZERS, reason="no tokenizer files")
def test_windows_fit_the_budget_in_real_tokens(spark, data_root):
    # Made-up turns without spaces, beside the given conversations.
    dense = spark.createDataFrame([(-1, t, ["user", "assistant"][t % 2], "漢字仮名交じり文" * 8) for t in range(12)],
                                  "conv_id long, turn long, role string, text string")
    turns = spark.read.parquet(os.path.join(data_root, "sf0.1", "conversations.parquet"))
    windows = format_conversations(dense.union(turns.select(*[F.col(f.name).cast(f.dataType) for f in dense.schema]))).collect()
    encode = byte_pair_encoder(TOKENIZERS).encode_ordinary
    sizes = {(w.conv_id, w.window): len(encode(w.formatted)) for w in windows if w.formatted.count("<|end|>") > 2}
    assert len([k for k in sizes if k[0] == -1]) > 1 and all(n <= 1024 for k, n in sizes.items() if k[0] == -1)
    assert sum(n > 1024 for n in sizes.values()) <= 0.01 * len(sizes)


def test_quality_rules_reject_outliers_only(spark):
    rng = np.random.default_rng(1)
    plain = [" ".join("".join(rng.choice(list("abcdefgh"), rng.integers(2, 9))) for _ in range(150)) for _ in range(60)]
    odd = [" ".join(f"{w}###" for w in plain[0].split()), plain[1].upper(), "same words here " * 40, "short", None, ""]
    docs = spark.createDataFrame([(i, t, None, "s", "x", "y") for i, t in enumerate(plain + odd)], DOCS)
    got = {r.doc.doc_id: r for r in judge_texts(docs, "text", "lang", "source").collect()}
    assert [i for i, r in got.items() if r.kept and i >= 60] == []
    assert all(got[i].kept for i in range(60))
    assert got[62].n_repeat_words == 120 and got[62].base_failed and got[64].n_words == 0
    assert judge_texts(docs.limit(0), "text", "lang", "source").count() == 0


def test_quality_model_finds_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[1] > 0.97 and shares[0] < 0.1
