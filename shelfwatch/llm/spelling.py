"""Spelling variants: words one letter apart from a much more frequent word.

Words are found by an index of grams of variable length. A gram starts with
three letters and grows as long as too many words hold it, so no list of words
with a common gram is long. One edit changes only the grams that cover its
place. A word whose edits change at most b of its grams therefore shares one of
its b + 1 rarest grams with every word one edit away, and only these lists are
merged and verified.

Grams go round the end of the word, past an end mark, so that a gram such as
"ation" and the end can still grow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tables import saved
from shelfwatch.llm.words import U64

# Letters of Western European languages: one byte each in Latin-1.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
END = 1
# Grams have 3 to 8 letters, so that each fits a 64-bit number.
SHORTEST_GRAM, LONGEST_GRAM = 3, 8
# A gram held by more words than this grows. The bound rises with the vocabulary so that the dictionary stays in size.
LONGEST_LIST = 64
MOST_GRAMS = 1 << 20


def _counted(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n: Counter[str] = Counter()
        for text in pc.ascii_lower(batch.column(0)).drop_null():
            n.update(LETTERS.findall(text.as_py()))
        words = [w for w in n if len(w) >= shortest]
        yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array([n[w] for w in words], pa.int64())})


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times: word, n."""
    texts = docs.select(F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _counted(b, shortest), "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """For the words of each length: their rows, and their grams of 1, 2, ... letters from every place, packed into numbers."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        letters = np.frombuffer("".join(words.take(pa.array(rows)).to_pylist()).encode("latin-1"), dtype=np.uint8).reshape(-1, n)
        ring = np.hstack([letters, np.full((len(rows), 1), END, dtype=np.uint8)]).astype(U64)
        grams = [ring]
        for k in range(1, LONGEST_GRAM):
            grams.append(grams[-1] << U64(8) | np.roll(ring, -k, axis=1))
        yield rows, grams


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [g.ravel() for _, grams in _by_length(batch.column(0)) for g in grams[SHORTEST_GRAM - 1 :]]
        if found:
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


@dataclass
class GramDictionary:
    """The grams that too many words hold, sorted, and how many do."""

    grams: np.ndarray
    counts: np.ndarray

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Number of places with each gram, 0 if it is not too frequent."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, self.counts[at], 0)


def gram_dictionary(words: DataFrame, longest_list: int = LONGEST_LIST) -> GramDictionary:
    """Of all grams of the words, the too frequent ones: about 6 x ``MOST_GRAMS`` at most."""
    counts = saved(words.select("word").mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")
    places = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] // (LONGEST_GRAM - SHORTEST_GRAM + 1)
    found = counts.where(F.col("n") > max(longest_list, places // MOST_GRAMS)).toArrow()
    grams, n = found["gram"].to_numpy().view(U64), found["n"].to_numpy()
    order = np.argsort(grams)
    return GramDictionary(np.r_[grams[order], ~U64(0)], np.r_[n[order], 0])


def searched_grams(grams: list[np.ndarray], longest: int, dictionary: GramDictionary) -> tuple[np.ndarray, np.ndarray]:
    """Row and gram of the lists in which each word of one length must be looked up."""
    chosen = grams[SHORTEST_GRAM - 1].copy()
    count = dictionary.count(chosen)
    length = np.full(chosen.shape, SHORTEST_GRAM)
    for k in range(SHORTEST_GRAM, longest):
        growing = (count > 0) & (length == k)
        chosen[growing] = grams[k][growing]
        count[growing] = dictionary.count(chosen[growing])
        length[growing] += 1
    covering = sum(np.roll(length > k, k, axis=1).astype(np.int64) for k in range(longest))
    most_changed = covering[:, :-1].max(axis=1)
    order = np.lexsort((chosen, count), axis=1)
    rows, places = np.nonzero(np.arange(chosen.shape[1]) <= most_changed[:, None])
    return rows, chosen[rows, order[rows, places]]


def _entries(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """The index: every word under the grams by which it must be found.

    Grams are shorter than the words, so one always stays whole. Words of n and
    n + 1 letters need the same limit to meet, so a word has entries for two.
    """
    for batch in batches:
        for rows, grams in _by_length(batch.column(0)):
            n = grams[0].shape[1] - 1
            for longest in sorted({min(LONGEST_GRAM, n - 1), min(LONGEST_GRAM, n)}):
                row, gram = searched_grams(grams, longest, shared.value)
                at = pa.array(rows[row])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(row), longest, dtype=np.int32)), pa.array(gram.view(np.int64)), batch.column(0).take(at), batch.column(1).take(at)],
                    ["longest", "gram", "word", "n"],
                )


def near_words(words: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """All pairs of words (a, n_a, b, n_b) that one inserted, deleted or replaced letter sets apart, each once.

    ``words`` (word, n) are distinct, of four letters or more.
    """
    shared = words.sparkSession.sparkContext.broadcast(gram_dictionary(words, longest_list))
    entries = saved(words.select("word", "n").mapInArrow(lambda b: _entries(b, shared), "longest int, gram long, word string, n long").distinct(), "gram-lists")
    side = lambda k: entries.select("longest", "gram", F.col("word").alias(k), F.col("n").alias(f"n_{k}"))
    return side("a").join(side("b"), ["longest", "gram"]).where((F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Where the forms (word, form) lead: word, root. Each round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word with the word it is probably a variant of.

    Words are runs of letters of the whole texts, A-Z read as a-z, with at least
    ``shortest`` letters (four or more) and ``least`` occurrences. A word's form
    is the most frequent word one edit away (of equals, the first in code-point
    order), if it is at least ``times`` as frequent; its root is where forms
    lead in the end, or the word itself. Null and empty texts have no words, and
    repeated rows count each time. Returns word, form, root, n, n_near (words
    one edit away) and form_n.
    """
    words = saved(word_counts(docs, shortest, least), "words")
    pairs = saved(near_words(words), "near-words")
    near = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")).union(pairs.select("b", "a", "n_a"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    variant = -F.col("best.rank") >= times * F.col("n")
    found = saved(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("best.near")).alias("form"), F.when(variant, -F.col("best.rank")).alias("form_n")
        ),
        "forms",
    )
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
