"""Exact copies, near copies and repeated lines against brute force on small tables."""

import random
import re
from itertools import combinations

import pytest

from shelfwatch.llm.exact_copies import exact_copies
from shelfwatch.llm.near_copies import near_copies, without_copies
from shelfwatch.llm.repeated_lines import without_repeated_lines

SCHEMA = "doc_id long, text string, key string, n long, row string"


def make(spark, texts, schema=SCHEMA):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in texts], schema)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    rows = [None, "", " \t\n", "One two", "one TWO", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([5, 9, 40, 120]))
        rows.append(" ".join(base))
        for _ in range(rng.randrange(12)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    return list(enumerate(rows + [" ".join(rng.choices(words, k=30_000))]))


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def test_near_copies_equal_all_pairs(spark, texts):
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    docs = make(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in root if root[i] == i)


def test_repeated_rows_and_missing_ids(spark):
    docs = make(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "x"), (2, "A b c d e f")])
    assert sorted(r.doc_id for r in without_copies(docs).collect() if r.doc_id is not None) == [1]
    exact = exact_copies(docs).collect()
    assert sorted((r.group_size, r.kept) for r in exact if r.keep_id == 1) == [(3, False), (3, True), (3, True)]


@pytest.mark.parametrize("counters", [2, 1000])
def test_exact_copies(spark, texts, counters):
    rows = texts + [(1000 + i, "same") for i in range(50)]
    last, size = {}, {}
    for i, t in rows:
        last[t or ""], size[t or ""] = i, size.get(t or "", 0) + 1
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_copies(make(spark, rows), counters).collect()}
    assert got == {i: (last[t or ""], size[t or ""], last[t or ""] == i) for i, t in rows}


def test_repeated_lines(spark):
    line = "one two three four five six seven eight"
    docs = [
        (1, f"{line}\nshort line\n\nshort line"),
        (2, line.replace("four", "4")),
        (3, line.replace(" four", "") + "\nown"),
        (4, line + " nine\nlonger " + line + " nine"),
        (5, line.replace("two", "2").replace("six", "6")),
        (6, None),
        (7, ""),
        (8, "short lime"),
    ]
    got = {r.doc_id: (r.text, r.removed) for r in without_repeated_lines(make(spark, docs)).collect()}
    # The seven words that document 3 has are too few to count as a changed line.
    assert got == {
        1: (f"{line}\nshort line\n", [3]), 2: ("", [0]), 3: (docs[2][1], []), 4: ("", [0, 1]), 5: (docs[4][1], []), 6: (None, []), 7: ("", []), 8: ("short lime", []),
    }


def test_repeated_lines_count_edits_in_words(spark):
    line = "one two three four five six seven eight nine"
    moved = "two three four five one six seven eight nine"
    link = "http://h/" + "x" * 200
    docs = [
        (1, line), (2, moved), (3, moved.replace("one", "1")), (4, line.replace("nine", link)), (5, f"{link} {line}"),
        (6, "a b c d e f g h i"), (7, "a b c d e f g h"), (8, "a b c d e f g h " + link),
    ]
    got = {r.doc_id: r.removed for r in without_repeated_lines(make(spark, docs)).collect()}
    assert got == {1: [], 2: [], 3: [0], 4: [0], 5: [0], 6: [], 7: [0], 8: [0]}


def test_empty_tables(spark):
    none = make(spark, [])
    for operator in (exact_copies, near_copies, without_copies, without_repeated_lines):
        assert operator(none).count() == 0
