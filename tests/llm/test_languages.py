"""Language identification on documents that were held out, and on odd ones."""

import numpy as np
import pytest

from shelfwatch.llm import languages as l

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = l.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 250 and np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_codewords_are_far_apart():
    for n in (2, 3, 4, 5, 6, 40):
        code = l.codewords(n)
        apart = (code[:, None] != code[None]).sum(axis=2) + code.shape[1] * np.eye(n, dtype=int)
        assert apart.min() >= (code.shape[1] + 1) // 2 if n <= 5 else apart.min() > code.shape[1] / 4
        assert (abs(code.sum(axis=0)) < n).all()


def test_many_languages_and_mixed_texts(spark):
    # Made-up languages: each has its own letters, next to some that all share.
    rng = np.random.default_rng(2)
    text = lambda k: " ".join("".join(rng.choice(list("aeio" + "bcdfghjklmnp"[k : k + 3]), 5)) for _ in range(30))
    rows = [(i, text(i % 8), f"lang{i % 8}") for i in range(800)]
    rows += [(9001, text(0) + " " + text(7), None), (9002, None, "lang1"), (9003, "", None), (9004, "12 + 3 = 15!", "lang2"), (None, text(3), None), (9005, (text(5) + "\n") * 3000, None)]
    found = l.identify_languages(spark.createDataFrame(rows + rows[:3], SCHEMA)).collect()
    assert len(found) == len(rows) + 3
    by_id = {r.doc_id: r for r in found}
    assert np.mean([by_id[i].lang_pred == f"lang{i % 8}" for i in range(800) if by_id[i].held_out]) > 0.97
    assert [tuple(by_id[i])[2:] for i in (9002, 9003, 9004)] == [("und", 0.0, False)] * 3
    assert by_id[None].lang_pred == "lang3" and by_id[9005].lang_pred == "lang5"
    assert by_id[9001].score < by_id[9005].score


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)], [(i, "some text", "en") for i in range(9)]])
def test_few_rows_and_other_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS draw", "1 AS score", "0 AS chance")
    found = l.identify_languages(docs).collect()
    assert [r.lang_pred for r in found] == ["und" if r[2] is None else r[2] for r in rows]
