"""Labelled training samples and the wrapper that scores every document."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tables import held_out


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` documents, half of each class, none of them held out.

    The documents are the first in the order of a hash of their id, so reruns
    agree. Rows without id or label are passed over; a text never exceeds its
    document. This sample is the only part of the corpus the driver sees.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows // 2) for k in (0, 1)]
    table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
        .select("doc_id", "text", "label")
        .toArrow()
        .combine_chunks()
        .sort_by("doc_id")
    )
    return pa.array(table["text"].to_pylist(), pa.string()), table["label"].to_numpy().astype(np.float32)


def score_documents(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of docs."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)), pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .mapInArrow(scored, f"doc_id {kind}, score double")
        .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
    )


def calibrated(p: np.ndarray, cut: np.ndarray | float, threshold: float) -> np.ndarray:
    """Stretch scores in [0, 1] so that ``cut`` lands on ``threshold``, keeping their order."""
    return np.where(p < cut, threshold * p / np.maximum(cut, 1e-9), threshold + (1 - threshold) * (p - cut) / np.maximum(1 - cut, 1e-9))


def best_cut(p: np.ndarray, y: np.ndarray, default: float = 0.5, least: int = 20) -> float:
    """The cut with the fewest errors when both classes count alike; ``default`` with under ``least`` rows of a class."""
    if (y == 1).sum() < least or (y == 0).sum() < least:
        return default
    order = np.argsort(p, kind="stable")
    p, y = p[order], y[order]
    missed = np.r_[0, np.cumsum(y == 1)] / (y == 1).sum()
    alarms = 1 - np.r_[0, np.cumsum(y == 0)] / (y == 0).sum()
    cuts = np.r_[p[0] / 2, (p[1:] + p[:-1]) / 2, (p[-1] + 1) / 2]
    apart = np.r_[True, p[1:] > p[:-1], True]
    cost = np.where(apart, missed + alarms, np.inf)
    best = np.flatnonzero(cost <= cost.min() + 1e-12)
    return float(np.clip(cuts[best[len(best) // 2]], 0.01, 0.99))


class Adam:
    """Adam steps over a dict of parameter arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.t = params, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in params.items()}
        self.v = {k: np.zeros_like(v) for k, v in params.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.t) / (1 - 0.9**self.t)
        for k, g in grads.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            self.params[k] -= scale * self.m[k] / (np.sqrt(self.v[k]) + 1e-8)
