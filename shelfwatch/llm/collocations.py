"""Phrases whose words occur together more often than apart, for each language.

A text is a row of units: first its words, then its frequent pairs of words, and
so on. Every step counts pairs of neighbouring units, which are the phrases one
word longer. Units are numbered by frequency, so a pair has an address in a
square that is cut into tiles. Crowded tiles are counted into dense arrays; the
rest is sorted as a list of addresses. Frequent pairs are the units of the next
step and are numbered anew.

Units are told apart by 64-bit hashes: among a hundred million words, two share
one with a chance of about 1 in 4,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, saved
from shelfwatch.llm.words import U64, Block, hashed_words, mix

BREAKS = [*b".,;:!?", *range(10, 14)]
_IS_BREAK = np.isin(np.arange(256), BREAKS)
_IN_WORD = ~np.isin(np.arange(256), [*BREAKS, *b" \t"])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

NO_LANGUAGE = "und"
# Units that every task knows by number; the others are numbered within a task.
RANKED = 1 << 20
# Bits of the table that tells, with few errors, which units are frequent.
SEEN_BITS = 1 << 27
TILE_BITS = 11
# A tile is counted densely if it has a pair for every so many of its places.
CROWDED = 8
PAIRS_AT_ONCE = 1 << 21
# A unit's hash turns by so many bits for every word before it in a phrase.
TURN = 21


def _unit_ids(block: Block, languages: np.ndarray) -> np.ndarray:
    """Hash of every word together with its text's language."""
    return mix(block.hashes ^ np.repeat(languages[block.first : block.stop], np.diff(block.at)))


def _language_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    names = b"".join(blake2b(v.encode(), digest_size=8).digest() for v in coded.dictionary.to_pylist())
    return np.frombuffer(names, dtype=U64)[coded.indices.to_numpy()]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's distinct words with their language and count."""
    for batch in batches:
        languages = _language_hashes(batch.column(0))
        for block in hashed_words(batch.column(1), _IN_WORD):
            ids, first, n = np.unique(_unit_ids(block, languages), return_index=True, return_counts=True)
            size = block.end[first] - block.begin[first]
            ends = np.cumsum(size)
            letters = _LOWER[block.data[np.arange(size.sum()) + np.repeat(block.begin[first] - (ends - size), size)]]
            texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(np.r_[0, ends].astype(np.int64)), pa.py_buffer(letters))
            row = block.first + np.searchsorted(block.at, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(ids.view(np.int64)), texts.cast(pa.string()), pa.array(n)], ["lang", "id", "phrase", "n"]
            )


@dataclass
class Frequent:
    """What every task knows of the frequent units, in a size that does not grow with the corpus."""

    ids: np.ndarray  # of the most frequent units, sorted
    rank: np.ndarray  # their numbers, 0 for the most frequent
    seen: np.ndarray  # packed bits: whether any frequent unit has this part of its hash

    def hold(self, ids: np.ndarray) -> np.ndarray:
        bit = ids & U64(SEEN_BITS - 1)
        return (self.seen[bit >> U64(3)] >> (bit & U64(7)).astype(np.uint8)) & 1 == 1


def frequent_units(units: DataFrame) -> Frequent:
    """Numbers for the most frequent rows of units (id, n) and a table of bits that covers them all."""
    top = units.select("id", "n").orderBy(F.desc("n"), "id").limit(RANKED).select("id").toArrow()["id"].to_numpy().view(U64)
    bit = F.col("id").bitwiseAND(SEEN_BITS - 1) + 1
    parts = units.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    seen = np.zeros(SEEN_BITS // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = (row.part - 1) * len(row.bits)
        seen[at : at + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)[: len(seen) - at]
    order = np.argsort(top)
    return Frequent(top[order], order, seen)


def count_tiles(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of unit numbers and how often each occurs."""
    side = int(max(left.max(initial=0), right.max(initial=0))) + 1
    wide = (side >> TILE_BITS) + 1
    tile = (left >> TILE_BITS) * wide + (right >> TILE_BITS)
    tiles, in_tile = np.unique(tile, return_counts=True)
    crowded = tiles[in_tile * CROWDED >= 1 << 2 * TILE_BITS]
    address = left * side + right
    parts = [np.unique(address[~np.isin(tile, crowded)], return_counts=True)]
    within = (1 << TILE_BITS) - 1
    for t in crowded:
        here = tile == t
        dense = np.bincount((left[here] & within) << TILE_BITS | (right[here] & within), minlength=1 << 2 * TILE_BITS)
        found = np.flatnonzero(dense)
        rows, columns = (t // wide << TILE_BITS) + (found >> TILE_BITS), (t % wide << TILE_BITS) + (found & within)
        parts.append((rows * side + columns, dense[found]))
    address, n = (np.concatenate(x) for x in zip(*parts))
    return address // side, address % side, n


def _turned(ids: np.ndarray, bits: int) -> np.ndarray:
    bits %= 64
    return ids << U64(bits) | ids >> U64(64 - bits) if bits else ids


def _neighbours(block: Block, languages: np.ndarray, frequent: Frequent, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the frequent units of ``words`` words that start one word apart in the same piece."""
    ids = _unit_ids(block, languages)
    if len(ids) <= words:
        return ids[:0], ids[:0]
    breaks = np.r_[0, np.cumsum(_IS_BREAK[block.data])]
    piece = breaks[block.begin] + np.repeat(np.arange(len(block.at) - 1), np.diff(block.at))
    count = len(ids) - words + 1
    units = np.zeros(count, dtype=U64)
    for k in range(words):
        units ^= _turned(ids[k : k + count], TURN * k)
    known = frequent.hold(units)
    both = known[:-1] & known[1:] & (piece[: count - 1] == piece[words:])
    return units[:-1][both], units[1:][both]


def _numbered(ids: np.ndarray, frequent: Frequent) -> tuple[np.ndarray, np.ndarray]:
    """A number for every id, and the id of every number."""
    distinct, place = np.unique(ids, return_inverse=True)
    at = np.minimum(np.searchsorted(frequent.ids, distinct), len(frequent.ids) - 1)
    order = np.argsort(np.where(frequent.ids[at] == distinct, frequent.rank[at], RANKED), kind="stable")
    number = np.empty(len(distinct), dtype=np.int64)
    number[order] = np.arange(len(distinct))
    return number[place], distinct[order]


def _pairs(batches: Iterator[pa.RecordBatch], shared: Broadcast, words: int) -> Iterator[pa.RecordBatch]:
    """Counts of neighbouring units, some millions of them at a time."""
    frequent: Frequent = shared.value
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def counted() -> pa.RecordBatch:
        left, right = (np.concatenate(x) for x in zip(*held))
        number, ids = _numbered(np.r_[left, right], frequent)
        a, b, n = count_tiles(number[: len(left)], number[len(left) :])
        return pa.RecordBatch.from_arrays([pa.array(ids[a].view(np.int64)), pa.array(ids[b].view(np.int64)), pa.array(n)], ["first", "second", "n"])

    for batch in batches:
        languages = _language_hashes(batch.column(0))
        for block in hashed_words(batch.column(1), _IN_WORD):
            held.append(_neighbours(block, languages, frequent, words))
            if sum(len(x) for x, _ in held) >= PAIRS_AT_ONCE:
                yield counted()
                held = []
    if held:
        yield counted()


def _joined(rows: DataFrame, key: str, units: DataFrame, widest: int = 10_000) -> DataFrame:
    """rows with the unit that ``key`` names, as a struct of that name.

    The most frequent units, each the start or end of very many phrases, are
    sent to all tasks instead of gathering their phrases in one.
    """
    named = units.select(F.col("id").alias(key), F.struct("*").alias("unit"))
    top = saved(named.orderBy(F.desc("unit.n"), key).limit(widest), "frequent-units")
    common = rows.join(F.broadcast(top), key)
    others = rows.join(F.broadcast(top.select(key)), key, "left_anti").join(named, key)
    return common.unionByName(others).drop(key).withColumnRenamed("unit", key)


def _longer_id(start: Column, last: Column, words: int) -> Column:
    bits = TURN * (words - 1) % 64
    return start.bitwiseXOR(F.shiftleft(last, bits).bitwiseOR(F.shiftrightunsigned(last, 64 - bits)))


def phrase_counts(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """All words (lang, phrase, n), and for each length the phrases that occur ``least`` times.

    Phrases carry lang, phrase, n, the counts of their shorter beginnings
    (``starts``) and ends (``ends``), both by where a cut would fall, and the
    ids of the phrases without the last and without the first word.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    words = saved(texts.mapInArrow(_words, "lang string, id long, phrase string, n long").groupBy("lang", "id", "phrase").agg(F.sum("n").alias("n")), "words")
    none = F.array().cast("array<long>")
    units = words.where(F.col("n") >= least).select("lang", "id", "phrase", "n", F.col("phrase").alias("word"), F.col("id").alias("last"), none.alias("starts"), none.alias("ends"))
    found = []
    for length in range(2, longest + 1):
        shared = docs.sparkSession.sparkContext.broadcast(frequent_units(units))
        pairs = (
            texts.mapInArrow(lambda batches, shared=shared, words=length - 1: _pairs(batches, shared, words), "first long, second long, n long")
            .groupBy("first", "second")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least)
        )
        pairs = saved(pairs.select("first", "second", "n", F.col("first").alias("without_last"), F.col("second").alias("without_first")), "frequent-pairs")
        both = _joined(saved(_joined(pairs, "first", units), "first-units"), "second", units)
        units = saved(
            both.select(
                "first.lang",
                _longer_id(F.col("first.id"), F.col("second.last"), length).alias("id"),
                F.concat_ws(" ", "first.phrase", "second.word").alias("phrase"),
                "n", "second.word", "second.last",
                F.concat("first.starts", F.array("first.n")).alias("starts"),
                F.concat(F.array("second.n"), "second.ends").alias("ends"),
                "without_last", "without_first",
            ),
            "phrases",
        )
        found.append(units)
    return words, found


def _without_parts(phrases: list[DataFrame], percent: int) -> DataFrame:
    """Phrases that are not mostly part of one longer phrase; one with a single word more is enough to tell."""
    kept = None
    for shorter, longer in zip(phrases, [*phrases[1:], None]):
        if longer is not None:
            around = longer.select(F.explode(F.array("without_last", "without_first")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("around"))
            shorter = shorter.join(around, "id", "left").where(F.coalesce(100 * F.col("around") < percent * F.col("n"), F.lit(True))).drop("around")
        kept = shorter if kept is None else kept.unionByName(shorter)
    return kept


def collocations(docs: DataFrame, least: int = 10, longest: int = 3, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language.

    Texts are read with A-Z as a-z and cut into pieces at . , ; : ! ? and line
    ends; words lie between spaces and tabs. A phrase that occurs a >= ``least``
    times is cut in two where floor(1000000 * a * a / (l * r)) is lowest, l and
    r being the counts of the parts; that is its score. Phrases inside a longer
    one with ``percent`` of their count are left out. A null language counts as
    'und', a null text as empty; repeated rows count each time. Returns lang,
    rank, phrase, a, l, r, n (words of the language) and score.
    """
    words, phrases = phrase_counts(docs, least, longest)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    exact = lambda c: f"cast({c} AS decimal(18, 0))"
    score = f"cast(1000000 AS decimal(7, 0)) * ({exact('n')} * {exact('n')}) div ({exact('s')} * {exact('ends[i]')})"
    cuts = f"array_min(transform(starts, (s, i) -> named_struct('score', {score}, 'cut', i, 'l', s, 'r', ends[i])))"
    scored = saved(
        _without_parts(phrases, percent).withColumn("cut", F.expr(cuts)).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"), "scored-phrases"
    )
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of many parts of a language, then the best of these.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    some = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(documents(spark, data_dir))
