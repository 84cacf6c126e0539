"""The language of a text by error-correcting output codes.

Every language has a codeword of bits, far from all others. For each bit a
binary classifier over hashed letter n-grams tells the languages with a 1 from
those with a 0. A text gets the language whose codeword costs the classifiers
the least loss, so a few wrong bits do no harm. If the second language costs
nearly as little, the text is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.labelled import Adam
from shelfwatch.llm.tables import documents
from shelfwatch.llm.words import BLOCK_BYTES, LETTERS, U64, mix, text_bytes

NO_LANGUAGE = "und"
BUCKETS = 1 << 12
LONGEST_GRAM = 4
# Documents looked at together, which bounds the table of their n-gram counts.
DOCS_AT_ONCE = 512

# Letters in lower case; everything else reads as one kind of space.
_FOLDED = np.where(LETTERS, np.arange(256), 32).astype(np.uint8)
_FOLDED[65:91] += 32
_FOLDED[48:58] = 32
_STEP = np.random.default_rng(7).integers(1, 2**63, LONGEST_GRAM, dtype=np.uint64) * U64(2) + U64(1)


def gram_profiles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The hashed n-gram counts of whole texts, dampened and scaled to length 1, in stretches that start at a row."""
    data, at = text_bytes(texts)
    row = 0
    while row < len(texts):
        stop = min(max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, side="right")) - 1), row + DOCS_AT_ONCE, len(texts))
        letters = _FOLDED[data[at[row] : at[stop]]]
        owner = np.repeat(np.arange(stop - row), np.diff(at[row : stop + 1]))
        first_gap = np.r_[True, letters[1:] + letters[:-1] != 64][: len(letters)]  # of several spaces, only the first counts
        letters, owner = letters[first_gap].astype(U64) + U64(1), owner[first_gap]
        found, total = [], np.zeros(len(letters), dtype=U64)
        for n in range(min(LONGEST_GRAM, len(letters))):
            total = total[: len(letters) - n] + letters[n:] * _STEP[n]
            bucket = (mix(total) >> U64(52)).astype(np.int64)
            found.append((owner[n:] * BUCKETS + bucket)[owner[: len(total)] == owner[n:]])
        counts = np.bincount(np.concatenate([*found, np.zeros(0, dtype=np.int64)]), minlength=(stop - row) * BUCKETS)
        shares = np.sqrt(counts.reshape(-1, BUCKETS))
        yield row, shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)
        row = stop


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A row of bits (1 or -1) for each language, and no column of equal bits.

    Up to five languages get every way to split them in two; more get the
    random code, of 200, whose closest rows are farthest apart.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1 == 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    half = np.repeat(np.where(np.arange(languages) % 2 == 0, 1.0, -1.0)[:, None], int(np.ceil(10 * np.log2(languages))), axis=1)
    closest = lambda code: (code @ code.T - 2 * half.shape[1] * np.eye(languages)).max()
    return min((rng.permuted(half, axis=0) for _ in range(200)), key=closest)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # one column of n-gram weights for each bit
    bias: np.ndarray
    trust: np.ndarray  # how much each bit counts, by its errors in training

    def costs(self, profiles: np.ndarray) -> np.ndarray:
        """The weighted loss of every language's codeword, for every text."""
        margin = profiles @ self.weights + self.bias
        return np.logaddexp(0, -margin) @ (self.trust * (self.code > 0)).T + np.logaddexp(0, margin) @ (self.trust * (self.code < 0)).T

    def chances(self, profiles: np.ndarray) -> np.ndarray:
        cost = self.costs(profiles)
        odds = np.exp(cost.min(axis=1, keepdims=True) - cost)
        return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(profiles: np.ndarray, names: np.ndarray, rounds: int = 300) -> LanguageModel:
    """Fit all bits' classifiers at once; every language has the same weight, however many texts it has."""
    languages, own, held = np.unique(names, return_inverse=True, return_counts=True)
    code = codewords(len(languages))
    target, weight = code[own].astype(np.float32), (1 / held[own] / max(len(languages), 1))[:, None].astype(np.float32)
    params = {"w": np.zeros((BUCKETS, code.shape[1]), np.float32), "b": np.zeros(code.shape[1], np.float32)}
    adam = Adam(params, 0.1)
    for _ in range(rounds):
        margin = profiles @ params["w"] + params["b"]
        slope = -target * weight / (1 + np.exp(np.clip(target * margin, -50, 50)))
        adam.step({"w": profiles.T @ slope + 1e-5 * params["w"], "b": slope.sum(axis=0)})
    wrong = np.minimum(((target * (profiles @ params["w"] + params["b"]) <= 0) * weight).sum(axis=0), 0.49)
    trust = np.log((1.01 - wrong) / (0.01 + wrong))
    # Two languages differ in many bits; together these count as one decision.
    apart = np.abs(code[:, None] - code[None]) @ trust / 2
    trust = trust / max(apart.sum() / max(len(code) * (len(code) - 1), 1), 1e-9)
    return LanguageModel([str(x) for x in languages], code, params["w"], params["b"], trust)


def kept_for_test(doc_id: Column) -> Column:
    """Whether a document is never learned from: crc32 of its id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_sample(docs: DataFrame, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """n-gram profiles and languages of about ``texts`` documents, equally many of each language.

    Documents are picked by a hash of their id, so reruns agree. Profiles are
    made where the texts are and all have one size, so the driver holds no text.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where(
        F.col("lang").isNotNull() & ~kept_for_test(F.col("doc_id"))
    )
    held = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}  # one row for each language
    if not held:
        return np.zeros((0, BUCKETS), dtype=np.float32), np.zeros(0, dtype=object)
    chances = docs.sparkSession.createDataFrame([(lang, texts / len(held) / n) for lang, n in held.items()], "lang string, chance double")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) / float(1 << 53)

    def profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in gram_profiles(batch.column(2)):
                packed = pa.array([x.astype(np.float32).tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[row : row + len(found)], batch.column(1)[row : row + len(found)], packed], ["lang", "draw", "profile"])

    picked = known.withColumn("draw", draw).join(F.broadcast(chances), "lang").where((F.col("draw") < F.col("chance")) & F.col("text").rlike(r"\p{L}"))
    table = picked.select("lang", "draw", "text").mapInArrow(profiled, "lang string, draw double, profile binary").toArrow()
    table = table.sort_by([("draw", "ascending"), ("lang", "ascending"), ("profile", "ascending")])
    profiles = np.frombuffer(b"".join(table["profile"].to_pylist()), dtype=np.float32).reshape(-1, BUCKETS)
    return profiles, np.array(table["lang"].to_pylist(), dtype=object)


def identify_languages(docs: DataFrame, sample_texts: int = 4000, clear: float = 2.0) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ambiguous for every row of docs.

    The classifiers learn from about ``sample_texts`` documents with a language.
    Whole texts are read. A null text, and one without a letter, is 'und' with
    score 0; so is every text if no language is known. The score is the chosen
    language's share of the odds; a text is ambiguous if the second language has
    more than 1 / ``clear`` of it. Repeated rows are judged alike.
    """
    model = fit_languages(*language_sample(docs, sample_texts))
    names = np.array([*model.languages, NO_LANGUAGE], dtype=object)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            best, score, ambiguous = np.full(len(texts), len(names) - 1), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            for row, found in gram_profiles(texts) if model.languages else ():
                chance = model.chances(found)
                order = np.sort(np.c_[np.zeros(len(chance)), chance], axis=1)
                here = slice(row, row + len(found))
                best[here], score[here], ambiguous[here] = chance.argmax(axis=1), order[:, -1], order[:, -2] * clear > order[:, -1]
            silent = ~pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best[silent], score[silent], ambiguous[silent] = len(names) - 1, 0, False
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array(ambiguous)], ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(judged, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
    return rows.select("doc_id", kept_for_test(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that name theirs."""
    return identify_languages(documents(spark, data_dir))
