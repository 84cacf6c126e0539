"""Benchmark items that leaked into documents, found within a bound of word edits.

An item and a stretch of text within the bound share at least three words in a
row, so only item-sized windows around such runs are looked at; no match is lost.
The CGK embedding walks through a window word by word, moving on or staying by
random bits that depend on the word, and so turns few edits into few differing
places. Keys of a few sampled places select the items to compare with; walks are
repeated until the target recall is reached. The edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents
from shelfwatch.llm.words import LETTERS, U64, hashed_words, mix, window_hashes

RUN = 3
SAMPLED = 2
KEYS_PER_WALK = 4
# Items searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 50_000


def most_edits(length: np.ndarray, share: float) -> np.ndarray:
    """Edits allowed for items of this many words: the share of them, but few enough to leave a run of three.

    n edits leave n + 1 pieces, of which one has three words if the item has 3 n + 3.
    """
    return np.maximum(0, np.minimum(np.floor(length * share + 1e-9), (length - RUN) // RUN)).astype(np.int64)


def walk_keys(words: np.ndarray, length: np.ndarray, walk: int) -> np.ndarray:
    """Keys of sampled places of one CGK walk over each row of words (rows end in zeros): one column per key."""
    rng = np.random.default_rng(7000 + walk)
    steps = 2 * words.shape[1]
    bits = rng.integers(1, 2**63, steps, dtype=np.uint64) * U64(2) + U64(1)
    places = np.floor(rng.random(SAMPLED * KEYS_PER_WALK)[None] * 2 * length[:, None]).astype(np.int64)
    seen = np.zeros(places.shape, dtype=np.uint64)
    rows, at = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
    for t in range(steps):
        word = np.where(at < length, words[rows, np.minimum(at, words.shape[1] - 1)], U64(0))
        seen = np.where(places == t, word[:, None], seen)
        at += ((word * bits[t]) >> U64(63)).astype(np.int64)
    keys = np.repeat(length[:, None].astype(np.uint64), KEYS_PER_WALK, axis=1) + np.arange(KEYS_PER_WALK, dtype=np.uint64) * U64(1 << 32)
    for k in range(SAMPLED):
        keys = mix(keys ^ seen[:, k * KEYS_PER_WALK : (k + 1) * KEYS_PER_WALK])
    return keys


def least_edits(items: np.ndarray, length: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row, the fewest word edits that turn the item into some stretch of the text beside it."""
    j = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(items), len(j)), dtype=np.int64)
    out = np.zeros(len(items), dtype=np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i : i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - j, axis=1) + j
        ended = length == i + 1
        out[ended] = row[ended].min(axis=1)
    return out


@dataclass
class Items:
    """Benchmark items ready for the search."""

    ids: np.ndarray
    words: np.ndarray  # one row per item, zeros after its last word
    length: np.ndarray
    share: float
    walks: int = 1

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], share: float, recall: float) -> Items:
        """Items of three words or more, and as many walks as find the target share of items with the most edits."""
        rows = []
        for block in hashed_words(pc.utf8_lower(pa.array(texts, pa.string())), LETTERS):
            rows += [block.hashes[a:b] for a, b in zip(block.at[:-1], block.at[1:])]
        kept = [i for i, r in enumerate(rows) if len(r) >= RUN]
        length = np.array([len(rows[i]) for i in kept], dtype=np.int64)
        words = np.zeros((len(kept), int(length.max(initial=1))), dtype=np.uint64)
        for k, i in enumerate(kept):
            words[k, : length[k]] = rows[i]
        items = cls(np.array([ids[i] for i in kept]), words, length, share)
        items.walks = items._walks_for(recall)
        return items

    def _walks_for(self, recall: float, most: int = 64, trials: int = 500) -> int:
        """Try the walks on copies of items with the most edits allowed, made at random."""
        if not len(self.ids):
            return 1
        rng = np.random.default_rng(11)
        chosen = rng.integers(0, len(self.ids), trials)
        words, length = self.words[chosen], self.length[chosen]
        edited = words.copy()
        for k, n in enumerate(most_edits(length, self.share)):
            row = list(words[k, : length[k]])
            for _ in range(n):
                place, kind = rng.integers(0, len(row)), rng.integers(0, 3)
                row[place : place + (kind != 1)] = [] if kind == 2 else [U64(rng.integers(1, 2**62))]
            row = (row + [U64(0)] * length[k])[: length[k]]
            edited[k, : length[k]] = row
        found = np.zeros(trials, dtype=bool)
        for walk in range(most):
            found |= (walk_keys(words, length, walk) == walk_keys(edited, length, walk)).any(axis=1)
            if found.mean() >= recall:
                return walk + 1
        return most

    def index(self) -> None:
        """Runs of three words with their places, and keys of every walk, sorted for lookup."""
        runs = [(window_hashes(w[:n], RUN), np.full(n - RUN + 1, k), np.arange(n - RUN + 1)) for k, (w, n) in enumerate(zip(self.words, self.length))]
        run, item, place = (np.concatenate(x) for x in zip(*runs))
        pairs = np.unique(np.stack([run, (self.length[item] << 20 | place).astype(np.uint64)]), axis=1)
        self.runs, self.run_length, self.run_place = pairs[0], (pairs[1] >> U64(20)).astype(np.int64), (pairs[1] & U64((1 << 20) - 1)).astype(np.int64)
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.runs >> U64(44)).astype(np.int64)] = True
        self.keys = []
        for walk in range(self.walks):
            for column in walk_keys(self.words, self.length, walk).T:
                order = np.argsort(column, kind="stable")
                self.keys.append((column[order], order))

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Text row, size and start of every window around a run shared with an item, with its words and those beside it."""
        extra = int(most_edits(self.length, self.share).max())
        rows, sizes, starts, parts = [], [], [], []
        for block in hashed_words(pc.utf8_lower(texts), LETTERS):
            run = window_hashes(block.hashes, RUN)
            near = np.flatnonzero(self.maybe[(run >> U64(44)).astype(np.int64)])
            a, b = np.searchsorted(self.runs, run[near]), np.searchsorted(self.runs, run[near], side="right")
            word = np.repeat(near, b - a)
            entry = np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a) + np.arange((b - a).sum())
            text = np.searchsorted(block.at, word, side="right") - 1
            start = np.maximum(block.at[text], word - self.run_place[entry])
            if not len(start):
                continue
            found = np.unique(start << 20 | self.run_length[entry])
            start, size = found >> 20, found & ((1 << 20) - 1)
            text = np.searchsorted(block.at, start, side="right") - 1
            place = start[:, None] - extra + np.arange(self.words.shape[1] + 2 * extra)
            inside = (place >= block.at[text][:, None]) & (place < block.at[text + 1][:, None])
            parts.append(np.where(inside, block.hashes[np.clip(place, 0, len(block.hashes) - 1)], U64(0)))
            rows.append(block.first + text)
            sizes.append(size)
            starts.append(start - block.at[text])
        if not rows:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 1), np.uint64), extra
        return np.concatenate(rows), np.concatenate(sizes), np.concatenate(starts), np.concatenate(parts), extra

    def search(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text row, item, first word and edits of every item found; the best place for each text and item."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.ids):
            return none, none, none, none
        if not hasattr(self, "keys"):
            self.index()
        row, size, start, words, extra = self.windows(texts)
        if not len(row):
            return none, none, none, none
        window = np.where(np.arange(self.words.shape[1]) < size[:, None], words[:, extra : extra + self.words.shape[1]], U64(0))
        pairs = []
        for walk in range(self.walks):
            for k, column in enumerate(walk_keys(window, size, walk).T):
                keys, order = self.keys[walk * KEYS_PER_WALK + k]
                a, b = np.searchsorted(keys, column), np.searchsorted(keys, column, side="right")
                entry = np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a) + np.arange((b - a).sum())
                pairs.append(np.unique(np.repeat(np.arange(len(column)), b - a) * len(self.ids) + order[entry]))
        pairs = np.unique(np.concatenate(pairs))
        at, item = pairs // len(self.ids), pairs % len(self.ids)
        edits = np.concatenate([least_edits(self.words[item[i : i + 5000]], self.length[item[i : i + 5000]], words[at[i : i + 5000]]) for i in range(0, len(at), 5000)] or [none])
        good = np.flatnonzero(edits <= most_edits(self.length[item], self.share))
        at, item, edits = at[good], item[good], edits[good]
        order = np.lexsort((start[at], edits, item, row[at]))
        at, item, edits = at[order], item[order], edits[order]
        first = np.r_[True, (row[at][1:] != row[at][:-1]) | (item[1:] != item[:-1])][: len(at)]
        return row[at][first], self.ids[item[first]], start[at][first], edits[first]

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("ids", "words", "length", "share", "walks")}


def item_blocks(benchmark: DataFrame, share: float, recall: float) -> Iterator[Items]:
    """The benchmark in blocks that each fit one pass; items without id, text or three words are left out."""
    known = benchmark.select("item_id", F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    n = known.count()
    blocks = max(1, -(-n // ITEMS_PER_PASS))
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield Items.of([r[0] for r in rows], [r[1] for r in rows], share, recall)


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = 0.99) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word and edits.

    An item is found if at most ``share`` of its words need editing to match a
    stretch of the text; words are runs of letters and digits in either case.
    Where so many edits could leave no three words in a row, fewer are allowed:
    with a share of 0.2, items of five words must match without an edit.
    Documents without a leak, also null and empty texts, have no row. Copies of
    a document each have their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(items: Items):
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row, item, start, edits = items.search(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(item, pa.int64()), pa.array(start, pa.int64()), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "first_word", "edits"],
                )

        return found

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    passes = [texts.mapInArrow(search(items), f"doc_id {kind}, item_id long, first_word long, edits int") for items in item_blocks(benchmark, share, recall)]
    return reduce(DataFrame.unionByName, passes)


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.2, recall: float = 0.99) -> DataFrame:
    """The rows of docs in whose text no benchmark item is found."""

    def clean(items: Items):
        def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), dtype=bool)
                keep[items.search(batch.column("text"))[0]] = False
                yield batch.filter(pa.array(keep))

        return kept

    for items in item_blocks(benchmark, share, recall):
        docs = docs.mapInArrow(clean(items), docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items in all documents."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
