"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of 64 words. Each passage is described by its
words (the share that several labelled documents use) and by how it is written
(letter case, marks, digits, repetition), and encoded by a small network. Copies
of good documents with random letters serve as further bad examples, so that
text which only looks well written is refused. Gated attention, learned from document labels alone, weighs the
passages, and the weighted mean decides. One bad stretch in a long document is
therefore seen at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.labelled import Adam, best_cut, calibrated, score_documents, training_sample
from shelfwatch.llm.tables import documents
from shelfwatch.llm.words import hashed_words, text_bytes, window_hashes

PASSAGE_WORDS = 64
THRESHOLD = 0.7

# Byte classes whose shares describe a passage.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"|", b"#$%&*<>{}[]\\^~=+_/@", b".,;:", b"\n"]
_CLASS = np.zeros((len(_CLASSES), 256), dtype=np.uint8)
for _i, _chars in enumerate(_CLASSES):
    _CLASS[_i, list(_chars)] = 1
N_FEATURES = len(_CLASSES) + 8
NO_WORDS = np.zeros(0, dtype=np.uint64)


def common_words(texts: pa.Array, least: int = 3) -> np.ndarray:
    """Sorted hashes of the words that at least ``least`` of the texts use."""
    used = [NO_WORDS]
    for block in hashed_words(texts):
        owner = np.repeat(np.arange(block.stop - block.first), np.diff(block.at))
        order = np.lexsort((owner, block.hashes))
        word, owner = block.hashes[order], owner[order]
        used.append(word[np.r_[True, (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])][: len(word)]])
    words, n = np.unique(np.concatenate(used), return_counts=True)
    return words[n >= least]


def with_random_letters(texts: pa.Array, rng: np.random.Generator) -> pa.Array:
    """The texts with every letter a-z replaced by a random one."""
    data, at = text_bytes(texts)
    data = data.copy()
    letters = (data >= 97) & (data <= 122)
    data[letters] = rng.integers(97, 123, letters.sum(), dtype=np.uint8)
    return pa.array([data[a:b].tobytes().decode() for a, b in zip(at[:-1], at[1:])], pa.string())


def passage_features(texts: pa.Array, known: np.ndarray = NO_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and the first passage of each text.

    ``known`` are the sorted hashes of common words.

    A text without words has one passage of zeros but for the flag in the last
    column.
    """
    rows, counts = [], np.ones(len(texts), dtype=np.int64)
    for first, stop, data, hashes, at, begin, end in hashed_words(texts):
        n_words = np.diff(at)
        n = np.maximum(1, -(-n_words // PASSAGE_WORDS))
        counts[first:stop] = n
        bag = np.repeat(np.arange(stop - first), n)
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = at[bag] + k * PASSAGE_WORDS
        size = np.minimum(at[bag + 1] - start, PASSAGE_WORDS)
        x = np.zeros((len(bag), N_FEATURES), dtype=np.float32)
        x[:, -1] = size == 0
        full = np.flatnonzero(size > 0)
        if len(full):
            a, s = start[full], size[full]
            lo, hi = begin[a], end[a + s - 1]
            chars = (hi - lo).astype(np.float32)
            for c in range(len(_CLASSES)):
                total = np.r_[0, np.cumsum(_CLASS[c][data], dtype=np.int64)]
                x[full, c] = (total[hi] - total[lo]) / chars
            if len(known):
                common = np.r_[0, np.cumsum(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)]
                x[full, -8] = (common[a + s] - common[a]) / s
            again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])]
            x[full, -7] = (again[a + s] - again[np.minimum(a + 1, a + s)]) / s
            grid = a[:, None] + np.arange(PASSAGE_WORDS)
            words = np.where(np.arange(PASSAGE_WORDS) < s[:, None], hashes[np.minimum(grid, len(hashes) - 1)], np.uint64(0))
            words.sort(axis=1)
            x[full, -6] = ((words[:, 1:] == words[:, :-1]) & (words[:, 1:] != 0)).sum(axis=1) / s
            x[full, -5] = chars / s / 10
            x[full, -4] = _repeats(hashes, at)[full]
            x[full, -3] = np.log1p(n_words[bag[full]]) / 10
            x[full, -2] = s / PASSAGE_WORDS
        rows.append(x)
    firsts = np.cumsum(counts) - counts
    return (np.concatenate(rows) if rows else np.zeros((0, N_FEATURES), np.float32)), firsts


def _repeats(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Share of each passage's five-word runs that occur earlier in the same text."""
    runs = window_hashes(hashes, 5)
    n_words = np.diff(at)
    n = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    seen = np.zeros(len(hashes) + 1, dtype=np.float32)
    for i in np.flatnonzero(n_words >= 5):
        own = runs[at[i] : at[i + 1] - 4]
        order = np.argsort(own, kind="stable")
        seen[at[i] + order[1:]] = own[order[1:]] == own[order[:-1]]
    total = np.r_[0, np.cumsum(seen)]
    bag = np.repeat(np.arange(len(n)), n)
    a = at[bag] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * PASSAGE_WORDS
    b = np.minimum(a + PASSAGE_WORDS, at[bag + 1])
    return (total[b] - total[a]) / np.maximum(1, b - a)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output layer, with the scale of the features."""

    params: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray
    known: np.ndarray
    cut: float = 0.5

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.params
        bags = np.diff(np.r_[firsts, len(x)])
        h = np.tanh(((x - self.mean) / self.spread) @ p["w"] + p["b"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        a = (t * g) @ p["a"]
        e = np.exp(a - np.repeat(np.maximum.reduceat(a, firsts), bags))
        a = e / np.repeat(np.add.reduceat(e, firsts), bags)
        z = np.add.reduceat(a[:, None] * h, firsts)
        return h, t, g, a, z, _sigmoid(z @ p["o"] + p["c"])

    def predict(self, texts: pa.Array) -> np.ndarray:
        x, firsts = passage_features(texts, self.known)
        return self.forward(x, firsts)[-1].astype(np.float64) if len(firsts) else np.zeros(0)

    def score(self, texts: pa.Array) -> np.ndarray:
        return calibrated(self.predict(texts), self.cut, THRESHOLD)


def _gradients(model: AttentionModel, x: np.ndarray, firsts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
    p = model.params
    h, t, g, a, z, out = model.forward(x, firsts)
    bags = np.diff(np.r_[firsts, len(x)])
    d = (out - y) * weight / weight.sum()
    dz = np.repeat(d[:, None] * p["o"], bags, axis=0)
    da = (dz * h).sum(axis=1)
    da = a * (da - np.repeat(np.add.reduceat(a * da, firsts), bags))
    dt, dg = da[:, None] * p["a"] * g * (1 - t * t), da[:, None] * p["a"] * t * g * (1 - g)
    dh = (a[:, None] * dz + dt @ p["v"].T + dg @ p["u"].T) * (1 - h * h)
    scaled = (x - model.mean) / model.spread
    return {"w": scaled.T @ dh, "b": dh.sum(axis=0), "v": h.T @ dt, "u": h.T @ dg, "a": (t * g).T @ da, "o": z.T @ d, "c": d.sum(keepdims=True)}


def fit_quality(texts: pa.Array, y: np.ndarray, hidden: int = 16, epochs: int = 30, seed: int = 5) -> AttentionModel:
    """Learn the model from labelled texts; every fifth is kept to find the cut.

    With one class only, or no rows, the model is untrained and its scores say
    nothing.
    """
    rng = np.random.default_rng(seed)
    known, n_real = common_words(texts), len(y)
    if len(np.unique(y)) == 2:
        made = with_random_letters(texts.take(pa.array(np.flatnonzero(y == 1)[::4])), rng)
        texts, y = pa.concat_arrays([texts, made]), np.r_[y, np.zeros(len(made), np.float32)]
    x, firsts = passage_features(texts, known)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    params = {"w": draw(N_FEATURES, hidden), "b": np.zeros(hidden, np.float32), "v": draw(hidden, hidden), "u": draw(hidden, hidden)}
    params |= {"a": draw(hidden), "o": draw(hidden), "c": np.zeros(1, np.float32)}
    if not len(x):
        return AttentionModel(params, np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32), known)
    model = AttentionModel(params, x.mean(axis=0), x.std(axis=0) + 1e-2, known)
    if len(np.unique(y)) < 2:
        return model
    weight = np.where(y == 1, 0.5 / (y == 1).mean(), 0.5 / (y == 0).mean()).astype(np.float32)
    # The cut rests on real documents alone.
    real = np.arange(n_real)
    learn, check = np.r_[real[real % 5 > 0], n_real : len(y)], real[real % 5 == 0]
    ends = np.r_[firsts[1:], len(x)]
    adam = Adam(params, 0.01)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            n = ends[part] - firsts[part]
            rows = np.repeat(firsts[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            adam.step(_gradients(model, x[rows], np.cumsum(n) - n, y[part], weight[part]))
    p = model.forward(x, firsts)[-1]
    model.cut = best_cut(p[check], y[check], default=best_cut(p[real], y[real]))
    return model


def quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> AttentionModel:
    """The model fitted to at most ``sample_rows`` labelled documents."""
    return fit_quality(*training_sample(docs, labels, "quality", sample_rows))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (score >= 0.7) for every document.

    A null text is scored as an empty one. Rows that repeat are scored alike.
    """
    return score_documents(docs, quality_model(docs, labels, sample_rows).score, THRESHOLD)


def good_documents(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """The rows of docs that score at least 0.7."""
    model = quality_model(docs, labels, sample_rows)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column("text").cast(pa.string())) >= THRESHOLD))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned from labels."""
    return quality_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
