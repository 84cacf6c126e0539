"""Spelling variants against comparing every word with every other."""

import re
from collections import Counter

import numpy as np

from shelfwatch.llm import spelling as s


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def compared_by_hand(texts, shortest, least, times):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in found.items() if len(w) >= shortest and k >= least}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w]) or 0) for w in n)


def check(spark, texts, **options):
    options = {"shortest": 6, "least": 5, "times": 5} | options
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in s.spelling_variants(docs, **options).collect())
    assert got == compared_by_hand(texts, **options)
    return got


def test_random_words_and_odd_texts(spark):
    # Made-up words of few letters, so that many are one edit apart, at the ends too.
    rng = np.random.default_rng(3)
    letters = np.array(list("abéÿ"))
    words = ["".join(rng.choice(letters, k)) for k in rng.integers(5, 12, 1200)]
    texts = [" ".join(rng.choice(words, 400, p=rng.dirichlet(np.full(len(words), 0.3)))) for _ in range(30)]
    texts += ["Separate " * 200 + "seperate, " * 30 + "seperat3 seperat " * 6, "École! " * 9, "aaaaaa " * 80 + "aaaaaaa " * 9, "x" * 200_000 + " " + "y" * 50, None, "", " \n"]
    got = check(spark, texts)
    assert ("seperat", "seperate", "separate", 12, 1, 30) not in got and ("seperate", "separate", "separate", 30, 2, 200) in got
    check(spark, texts, shortest=4, least=2, times=2)


def test_long_gram_lists_lose_no_pair(spark):
    # Made-up words that nearly all share their ends.
    rng = np.random.default_rng(8)
    words = sorted({"".join(rng.choice(list("abcdefgh"), k)) + "ation" for k in rng.integers(1, 5, 1500)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    expected = {(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b)}
    for longest_list in (3, 64, 10_000):
        got = [(r.a, r.b) for r in s.near_words(table, longest_list).collect()]
        assert len(got) == len(set(got)) and set(got) == expected


def test_no_rows_and_other_columns(spark):
    assert s.spelling_variants(spark.createDataFrame([], "text string, word string, n int")).collect() == []
    docs = spark.createDataFrame([("colours " * 5, "w", 1, "f")], "text string, word string, n int, form string")
    assert [tuple(r) for r in s.spelling_variants(docs).collect()] == [("colours", None, "colours", 5, 0, None)]
