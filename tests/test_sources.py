import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from revstar.operators.text import latest_word_vectors
from revstar.plans import database
from revstar.schemas import REVIEW_RAW
from revstar.sources import tables


def test_json_lines_use_the_declared_schema(spark, scratch):
    path = os.path.join(scratch, "reviews.json")
    # Made-up review records for the test; the second lacks keys, the third has an extra one.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"review_id": "r1", "line_no": 1, "stars": 4.0, "text": "Tasty crème"}\n')
        fh.write('{"review_id": "r2", "line_no": 2}\n')
        fh.write('{"review_id": "r3", "line_no": 3, "extra": true}\n')
    df = tables.read_json_lines(spark, path, REVIEW_RAW)
    rows = {r.review_id: r for r in df.collect()}
    assert df.schema == REVIEW_RAW
    assert rows["r1"].text == "Tasty crème" and rows["r2"].stars is None and len(rows) == 3


def test_malformed_json_fails(spark, scratch):
    path = os.path.join(scratch, "bad.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"review_id": "r1", "line_no": 1}\n{"review_id": \n')
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        tables.read_json_lines(spark, path, REVIEW_RAW).collect()


def test_word_vector_text_keeps_last_line(spark, scratch):
    path = os.path.join(scratch, "vectors.txt")
    # Made-up three-dimensional vectors for the test.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("good 0.1 0.2 0.3\n,  1 2 3\ngood 0.5 0.5 0.5\nnew york 1 0 0\n")
    raw = tables.read_word_vector_text(spark, path, 3)
    got = {r.token: [round(x, 6) for x in r.vec] for r in latest_word_vectors(raw).collect()}
    assert got == {"good": [0.5, 0.5, 0.5], ", ": [1.0, 2.0, 3.0], "new york": [1.0, 0.0, 0.0]}


@pytest.mark.parametrize("line", ["short 1 2", "word 1 x 3", ""])
def test_malformed_word_vector_fails(spark, scratch, line):
    path = os.path.join(scratch, "vectors.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(f"good 0.1 0.2 0.3\n{line}\n")
    with pytest.raises(PySparkException, match="not a word vector|CAST_INVALID_INPUT"):
        tables.read_word_vector_text(spark, path, 3).collect()


def test_exported_reviews_keep_the_last_line_over_all_files(spark, scratch):
    # Made-up exports: the edit stands in the file that is smaller but later by name.
    files = {"business_raw": ['{"business_id": "b", "city": "X", "categories": "Tea, Cake"}'],
             "user_raw": ['{"user_id": "u", "friends": "None", "member_since": "2020-01-01 00:00:00"}'],
             "review_raw": ['{"review_id": "r", "text": "first \\"words\\" \\n here", "stars": 1.0}\n{"review_id": "s", "text": ""}',
                            '{"review_id": "r", "text": "é", "stars": 5.0, "extra": 1}']}
    for name, parts in files.items():
        os.makedirs(os.path.join(scratch, f"{name}.json"))
        for i, text in enumerate(parts):
            with open(os.path.join(scratch, f"{name}.json", f"part-{i}.json"), "w", encoding="utf-8") as fh:
                fh.write(text + "\n")
    got = {r.review_id: (r.text, r.stars) for r in database.load_json_exports(spark, scratch).collect()}
    assert got == {"r": ("é", 5), "s": ("", None)}
