"""Phrase mining against counting every phrase in plain Python."""

import re
from collections import Counter

import numpy as np

from shelfwatch.llm import collocations as c

SCHEMA = "doc_id long, text string, lang string"


def counted_by_hand(rows, least, longest, percent, top):
    """The contract of the operator, with Python's own integers and one pass per phrase length."""
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    f, total = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in found.items():
        longer = [n for (other, *around), n in found.items() if other == lang and len(around) > len(words) and f" {' '.join(words)} " in f" {' '.join(around)} "]
        if any(100 * n >= percent * a for n in longer):
            continue
        cuts = [(1000000 * a * a // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, f[(lang, *words[:k])], f[(lang, *words[k:])], total[lang], score))
    ranked = []
    for lang in {row[0] for row in out}:
        best = sorted((row for row in out if row[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))[:top]
        ranked += [(lang, i + 1, *row[1:]) for i, row in enumerate(best)]
    return sorted(ranked)


def check(spark, rows, **options):
    options = {"least": 10, "longest": 3, "percent": 50, "top": 2000} | options
    got = sorted(tuple(r) for r in c.collocations(spark.createDataFrame(rows, SCHEMA), **options).collect())
    assert got == counted_by_hand(rows, **options)
    return got


def test_random_and_odd_texts(spark):
    # Made-up words: some phrases always stay together, some texts are odd.
    rng = np.random.default_rng(5)
    vocabulary = np.array(["new york city", "São Paulo", "ad hoc", "x", "y", "Y", "z", "the", "of", "...", "a,b", "\t", "\n", "ß", "the the", " "])
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(0, 40))), ["en", "de", None][i % 3]) for i in range(300)]
    rows += [(1, None, "en"), (1, None, None), (None, "", "fr"), (7, "the of " * 30_000, "en"), (7, "w" * 100_000, "und"), *rows[:20]]
    assert check(spark, rows)
    assert len(check(spark, rows, longest=5, least=12, percent=90)) > 20
    assert {row[1] for row in check(spark, rows, top=3)} == {1, 2, 3}


def test_no_rows_and_other_columns(spark):
    docs = spark.createDataFrame([], SCHEMA + ", n long, rank string, id string, phrase string")
    assert c.collocations(docs).collect() == []
    few = spark.createDataFrame([("a b",)] * 10, "text string").selectExpr("text", "'en' AS lang", "1 AS n", "2 AS id", "'p' AS phrase", "0 AS first", "0 AS score")
    assert [tuple(r) for r in c.collocations(few).collect()] == [("en", 1, "a b", 10, 10, 10, 20, 1000000)]


def test_crowded_tiles_count_like_sparse_ones():
    rng = np.random.default_rng(1)
    left = np.r_[rng.integers(0, 1500, 600_000), rng.integers(0, 90_000, 5_000)]
    right = np.r_[rng.integers(0, 1500, 600_000), rng.integers(0, 90_000, 5_000)]
    a, b, n = c.count_tiles(left, right)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))
    assert len(a) == len(set(zip(a.tolist(), b.tolist())))
