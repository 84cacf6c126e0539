"""Toxic text by a small convolutional classifier over hashed word embeddings.

A word is a run of letters and digits. Its embedding is the sum of one for the
whole word and one for its first letters, which its inflected forms share.
Filters of one, two and three words slide over the whole text; the strongest
response of each filter decides, so a single insult counts in a text of any
length. The cut between toxic and clean is set for each language, which is told
from the text's own function words.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm.labelled import Adam, best_cut, calibrated, score_documents, training_sample
from shelfwatch.llm.tables import documents
from shelfwatch.llm.words import BLOCK_BYTES, LETTERS, hashed_words, prefix_hashes

THRESHOLD = 0.3
# Embeddings of whole words come first, then those of first letters; 0 is the empty word.
WORD_BUCKETS = 1 << 16
BUCKETS = 2 * WORD_BUCKETS
PREFIX_BYTES = 5
WIDTHS = (1, 2, 3)
WORD_RATE = 0.3

# Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the of and to in is that for with was on are this be by it as from not have",
    "fr": "le la les des et du une que qui dans est pour sur par pas au avec ce il vous",
    "de": "der die und das den von zu mit sich des auf für ist nicht ein eine dem im auch wir",
    "es": "el los las del por una para con que se su como más pero al lo sus esta muy hay",
}
LANGUAGES = list(FUNCTION_WORDS)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return 1 + (hashes % np.uint64(WORD_BUCKETS - 1)).astype(np.int64)


def _language_table() -> np.ndarray:
    table = np.zeros((BUCKETS, len(LANGUAGES)), dtype=np.float32)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        for block in hashed_words(pa.array([words]), LETTERS):
            table[_buckets(block.hashes), k] = 1
    return table


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of its first letters, as two rows, and where each text's words start.

    Two empty words follow each text, so that no filter reaches over its end and
    every text has a word.
    """
    parts, lengths = [np.zeros((2, 0), np.int64)], [np.zeros(0, np.int64)]
    for block in hashed_words(pc.utf8_lower(texts), LETTERS):
        n = np.diff(block.at)
        ids = np.zeros((2, len(block.hashes) + 2 * len(n)), dtype=np.int64)
        place = np.arange(len(block.hashes)) + 2 * np.repeat(np.arange(len(n)), n)
        ids[0, place] = _buckets(block.hashes)
        ids[1, place] = WORD_BUCKETS + _buckets(prefix_hashes(block, PREFIX_BYTES))
        parts.append(ids)
        lengths.append(n + 2)
    n = np.concatenate(lengths)
    return np.concatenate(parts, axis=1), np.cumsum(n) - n


@dataclass
class ConvolutionModel:
    """Embeddings, filters by width and output layer; cuts by language."""

    params: dict[str, np.ndarray]
    cuts: np.ndarray = field(default_factory=lambda: np.full(len(LANGUAGES) + 1, 0.5))

    def tables(self) -> dict[int, np.ndarray]:
        """Each bucket's part in each filter, by width: (word in the filter, bucket, filter)."""
        return {w: np.einsum("bd,kdf->kbf", self.params["embedding"], self.params[f"filter{w}"]) for w in WIDTHS}

    def forward(self, ids: np.ndarray, starts: np.ndarray, tables: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in each text, and the probability of being toxic."""
        pooled = []
        for w in WIDTHS:
            response = tables[w][0][ids[0]] + tables[w][0][ids[1]]
            for k in range(1, w):
                response[:-k] += tables[w][k][ids[0, k:]] + tables[w][k][ids[1, k:]]
            pooled.append(np.maximum.reduceat(response, starts) + self.params[f"bias{w}"])
        pooled = np.maximum(0, np.concatenate(pooled, axis=1))
        return pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.params["out"] + self.params["base"], -30, 30)))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probability and language number of each text; the last number stands for no function words."""
        if not hasattr(self, "_tables"):
            self._tables, self._languages = self.tables(), _language_table()
        p, language = np.zeros(len(texts)), np.full(len(texts), len(LANGUAGES))
        for first, stop in _spans(texts):
            ids, starts = word_ids(texts.slice(first, stop - first))
            p[first:stop] = self.forward(ids, starts, self._tables)[1]
            known = np.add.reduceat(self._languages[ids[0]], starts)
            language[first:stop] = np.where(known.max(axis=1) > 0, known.argmax(axis=1), len(LANGUAGES))
        return p, language

    def score(self, texts: pa.Array) -> np.ndarray:
        p, language = self.predict(texts)
        return calibrated(p, self.cuts[language], THRESHOLD)

    def __getstate__(self) -> dict:
        return {"params": self.params, "cuts": self.cuts}


def _spans(texts: pa.Array):
    """Stretches of whole texts of about a megabyte."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    row = 0
    while row < len(texts):
        before = size[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(size, before + BLOCK_BYTES, side="right")))
        yield row, stop
        row = stop


def _associations(ids: np.ndarray, starts: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How much likelier a toxic text holds each bucket's words: the log ratio less 1.5 standard errors, 0 at least."""
    text = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(ids)]))
    pairs = np.unique(ids * len(starts) + text)
    bucket, label = pairs // len(starts), y[pairs % len(starts)]
    toxic = np.bincount(bucket[label == 1], minlength=BUCKETS) + 0.5
    clean = np.bincount(bucket[label == 0], minlength=BUCKETS) + 0.5
    ratio = np.log(toxic / (y == 1).sum()) - np.log(clean / (y == 0).sum())
    return np.clip(ratio - 1.5 * np.sqrt(1 / toxic + 1 / clean), 0, 3).astype(np.float32)


def fit_toxicity(texts: pa.Array, y: np.ndarray, size: int = 8, filters: int = 8, epochs: int = 12, seed: int = 5) -> ConvolutionModel:
    """Learn the classifier from labelled texts; every fourth is kept to set the cuts.

    The first dimension of the embeddings starts as the words' association with
    the label, the others at random. With one class only, or no rows, the model
    is untrained and its scores say nothing.
    """
    rng = np.random.default_rng(seed)
    params = {"embedding": rng.normal(0, 0.05, (BUCKETS, size)).astype(np.float32)}
    for w in WIDTHS:
        params[f"filter{w}"] = rng.normal(0, 0.1, (w, size, filters)).astype(np.float32)
        params[f"filter{w}"][:, 0] += 1.0 / w
        params[f"bias{w}"] = np.zeros(filters, np.float32)
    params |= {"out": np.full(filters * len(WIDTHS), 0.2, np.float32), "base": np.full(1, -2.0, np.float32)}
    model = ConvolutionModel(params)
    if len(np.unique(y)) < 2:
        return model
    learn, check = np.flatnonzero(np.arange(len(y)) % 4 > 0), np.flatnonzero(np.arange(len(y)) % 4 == 0)
    ids, starts = word_ids(texts.take(pa.array(learn)))
    goal = y[learn]
    ends = np.r_[starts[1:], ids.shape[1]]
    params["embedding"][:, 0] = _associations(ids[0], starts, goal) + _associations(ids[1], starts, goal)
    params["embedding"][[0, WORD_BUCKETS]] = 0
    weight = np.where(goal == 1, 0.5 / (goal == 1).mean(), 0.5 / (goal == 0).mean()).astype(np.float32)
    adam = Adam({k: v for k, v in params.items() if k != "embedding"}, 0.01)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(learn)), max(1, len(learn) // 64)):
            _learn(model, adam, ids, starts[part], ends[part], goal[part], weight[part])
    p, language = model.predict(texts.take(pa.array(check)))
    overall = best_cut(p, y[check])
    model.cuts = np.array([best_cut(p[language == k], y[check][language == k], default=overall) for k in range(len(LANGUAGES))] + [overall])
    return ConvolutionModel(model.params, model.cuts)


def _learn(model: ConvolutionModel, adam: Adam, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
    """One step over a few texts: the gradient flows through the strongest place of each filter."""
    p = model.params
    hits, pooled = {}, []
    for w in WIDTHS:
        best, where = [], []
        for a, b in zip(starts, ends):
            x = p["embedding"][ids[:, a:b]].sum(axis=0)
            response = x @ p[f"filter{w}"][0]
            for k in range(1, w):
                response[:-k] += x[k:] @ p[f"filter{w}"][k]
            top = response.argmax(axis=0)
            where.append(np.minimum(a + top, b - w))
            best.append(response[top, np.arange(response.shape[1])])
        hits[w] = np.array(where)
        pooled.append(np.array(best) + p[f"bias{w}"])
    raw = np.concatenate(pooled, axis=1)
    active = np.maximum(raw, 0)
    out = 1 / (1 + np.exp(-np.clip(active @ p["out"] + p["base"], -30, 30)))
    d = (out - y) * weight / weight.sum()
    grads = {"out": active.T @ d, "base": d.sum(keepdims=True)}
    back = (d[:, None] * p["out"]) * (raw > 0)
    filters = raw.shape[1] // len(WIDTHS)
    for i, w in enumerate(WIDTHS):
        g = back[:, i * filters : (i + 1) * filters]
        grads[f"bias{w}"] = g.sum(axis=0)
        grads[f"filter{w}"] = np.zeros_like(p[f"filter{w}"])
        for k in range(w):
            words = ids[:, hits[w] + k]
            grads[f"filter{w}"][k] = np.einsum("itfd,tf->df", p["embedding"][words], g)
            move = WORD_RATE * g[:, :, None] * p[f"filter{w}"][k].T[None]
            for row in words:
                np.subtract.at(p["embedding"], row.ravel(), move.reshape(-1, move.shape[2]))
    p["embedding"][0] = 0
    adam.step(grads)


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (score >= 0.3) for every document.

    The model is fitted to at most ``sample_rows`` labelled documents. A null
    text is scored as an empty one. Rows that repeat are scored alike.
    """
    model = fit_toxicity(*training_sample(docs, labels, "toxic", sample_rows))
    return score_documents(docs, model.score, THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from labels."""
    return toxicity_scores(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
