from pyspark.sql import functions as F

from revstar.operators import sentiment as S
from revstar.operators import text as T
from revstar.operators.ids import dense_index


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return T.tokenize(df).first().tokens


def test_tokenizer_splits_words_and_punctuation(spark):
    assert _tokens(spark, "Great fish, great view!") == ["Great", "fish", ",", "great", "view", "!"]
    assert _tokens(spark, "O'Malley's") == ["O", "'", "Malley", "'", "s"]
    assert _tokens(spark, "crème\tbrûlée\r\nok  😀!") == ["crème", "brûlée", "ok", "😀", "!"]
    assert _tokens(spark, "") == [] and _tokens(spark, None) == []


def test_stop_words_are_case_sensitive_and_keep_repeats(spark):
    df = spark.createDataFrame([("r1", ["The", "the", "x", "x", "the"]), ("r2", ["the"])],
                               "review_id string, tokens array<string>")
    stop = spark.createDataFrame([("the",)], "token string")
    got = {r.review_id: r.tokens for r in T.remove_stop_words(df, stop).collect()}
    assert got == {"r1": ["The", "x", "x"], "r2": []}


def test_pad_keeps_the_end(spark):
    df = spark.createDataFrame([("a", [5, 6, 7, 8]), ("b", [3]), ("c", [])], "review_id string, ids array<int>")
    got = {r.review_id: r.padded for r in T.pad_sequences(df, max_len=3).collect()}
    assert got == {"a": [6, 7, 8], "b": [0, 0, 3], "c": [0, 0, 0]}


def test_reserved_names_keep_reserved_ids(spark):
    df = spark.createDataFrame([(1, ["__UNK__", "a"]), (2, ["b", "a"])], "line_no long, tokens array<string>")
    vocab = dict(T.build_vocabulary(df, "line_no").select("token", "token_id").collect())
    assert vocab == {"__PAD__": 0, "__</e>__": 1, "__UNK__": 2, "a": 3, "b": 4}


def test_vocabulary_follows_rows_then_places(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(T, "dense_index", lambda df, *a, **k: plans.append(df) or dense_index(df, *a, **k))
    df = spark.createDataFrame([(1 << 40, ["d", "a"]), (7, ["b", "b", "c", "a"]), (9, [])], "line_no long, tokens array<string>")
    vocab = dict(T.build_vocabulary(df, "line_no").where("token_id > 2").collect())
    assert vocab == {"b": 3, "c": 4, "a": 5, "d": 6}
    # tokens are never sorted, which would take memory or disk for each of them
    assert "Sort" not in plans[0]._jdf.queryExecution().executedPlan().toString()


def test_lexicon_words_keep_emoticons_and_cut_each_text_once(spark):
    # Made-up text for the test.
    df = spark.createDataFrame([("“It isn’t (good)!! :) a",), (None,)], "text string").select(S._words(F.col("text")).alias("w"))
    assert [r.w for r in df.collect()] == [["“It", "isn't", "good", ":)"], []]
    assert df._jdf.queryExecution().executedPlan().toString().count("split(") == 1
