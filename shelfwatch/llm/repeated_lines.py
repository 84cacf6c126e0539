"""Lines that occur earlier in the corpus, equal or with one word changed.

Equal lines meet by their hash. For changed lines, every line is represented by
the hashes of its deletion neighbourhood: the line itself and the line without
each one of its words. Lines one edit apart share such a hash, with the word left
out at one place of both, or of only one of them. Only lines that
have their first or second half in common with another line can be one edit
apart, so only those are given a neighbourhood; no match is lost.

Hashes of a neighbourhood are sums over the words and their positions, so all
of them follow from running sums in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.functions import bounded_broadcast
from shelfwatch.llm.tables import documents, saved

# Shorter lines must be equal to count as repeated.
LEAST_WORDS = 8
# Tables of documents to change are broadcast up to this many rows, and joined by a shuffle beyond.
BROADCAST_ROWS = 200_000


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no and line (trimmed) of every line that isn't blank, with its hash."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (
        docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
        .select("doc_id", "line_no", F.trim(F.regexp_replace("line", r"[\t\r]", " ")).alias("line"))
        .where("line != ''")
        .withColumn("hash", F.xxhash64("line"))
    )


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _halves() -> Column:
    """Hashes of the first and last half of a line; the half of a line one word shorter is among them."""
    keys = []
    for half in ("cast(floor(words / 2) AS int)", "cast(floor((words - 1) / 2) AS int)"):
        keys.append(F.expr(f"xxhash64('first', {half}, substring_index(line, ' ', {half}))"))
        keys.append(F.expr(f"xxhash64('last', {half}, substring_index(line, ' ', -{half}))"))
    return F.when(F.col("words") >= LEAST_WORDS, F.array_distinct(F.array(*keys))).otherwise(F.array().cast("array<bigint>"))


def _neighbourhoods(lines: DataFrame) -> DataFrame:
    """hash, variant and gap: the line (gap -1), and the line without each of its words (gap: the word's place), as hashes."""
    place = lambda seed, at: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "word", at), 24)
    words = lines.select("hash", "words", F.posexplode(F.split("line", " ")).alias("at", "word"))
    before = Window.partitionBy("hash").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("hash").orderBy("at").rowsBetween(1, Window.unboundedFollowing)
    whole = Window.partitionBy("hash").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    words = words.select(
        "hash", "words", "at",
        *[place(s, F.col("at")).alias(f"here{s}") for s in (1, 2)], *[place(s, F.col("at") - 1).alias(f"back{s}") for s in (1, 2)],
    )
    left = lambda s: F.coalesce(F.sum(f"here{s}").over(before), F.lit(0)) + F.coalesce(F.sum(f"back{s}").over(after), F.lit(0))
    summed = words.select("hash", "words", "at", *[left(s).alias(f"without{s}") for s in (1, 2)], *[F.sum(f"here{s}").over(whole).alias(f"upto{s}") for s in (1, 2)])
    without = F.struct(F.xxhash64(F.col("words") - 1, "without1", "without2").alias("variant"), F.col("at").alias("gap"))
    full = F.when(F.col("at") == F.col("words") - 1, F.struct(F.xxhash64("words", "upto1", "upto2").alias("variant"), F.lit(-1).alias("gap")))
    return summed.select("hash", F.explode(F.array_compact(F.array(without, full))).alias("found")).select("hash", "found.*")


def _one_word_apart(a: str, b: str) -> Column:
    """Whether lines a and b are equal after their first differing word, which one of them may lack."""
    at = f"array_position(zip_with(split({a}, ' '), split({b}, ' '), (x, y) -> x <=> y), false)"
    rest = lambda line, skip: f"slice(split({line}, ' '), at + {skip}, size(split({line}, ' ')))"
    same = " OR ".join(f"{rest(a, i)} = {rest(b, j)}" for i, j in ((1, 1), (1, 0), (0, 1)))
    return F.expr(f"exists(array(cast({at} AS int)), at -> at > 0 AND ({same}))")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, hash, keep_doc_id and keep_line_no of every line with an earlier line like it.

    Lines are compared without white space at their ends and ordered by doc_id
    and line_no (from 0). Lines are alike if they are equal or, with eight words
    or more, if one word is added, dropped or replaced.
    A line points to the earliest line like it, which may itself point to an
    earlier one. Blank lines don't count. Rows that repeat a doc_id count once
    for each equal line.
    """
    places = saved(_lines(docs).withColumn("words", _words(F.col("line"))).select("doc_id", "line_no", "hash", _halves().alias("halves")), "lines")
    distinct = saved(
        places.groupBy("hash").agg(F.min(F.struct("doc_id", "line_no", "halves")).alias("first"), F.count("*").alias("copies")).select("hash", "first.*", "copies"),
        "distinct-lines",
    )
    halves = distinct.select("hash", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1")
    close = saved(halves.join(common, "half").select("hash").distinct().join(distinct.select("hash", "doc_id", "line_no"), "hash"), "close-lines")
    wanted = close.groupBy("doc_id").agg(F.collect_set("hash").alias("wanted"))
    texts = saved(
        _lines(docs.select("doc_id", "text").join(bounded_broadcast(wanted.select("doc_id"), BROADCAST_ROWS), "doc_id", "left_semi"))
        .join(close, ["doc_id", "line_no", "hash"])
        .dropDuplicates(["hash"])
        .withColumn("words", _words(F.col("line"))),
        "close-texts",
    )
    variants = saved(_neighbourhoods(texts).join(close, "hash"), "line-neighbourhoods")
    place = F.struct("doc_id", "line_no", "hash")
    without = variants.where("gap >= 0")
    earliest = without.groupBy("variant", "gap").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    replaced = without.join(earliest, ["variant", "gap"]).select("first", place.alias("later"))
    whole = variants.where("gap < 0").select("variant", place.alias("whole"))
    added = without.join(whole, "variant").select(F.least("whole", place).alias("first"), F.greatest("whole", place).alias("later"))
    pairs = (
        replaced.union(added)
        .where("first < later")
        .select("first", F.col("later.hash").alias("hash"))
        .groupBy("hash")
        .agg(F.min("first").alias("first"))
        .select("hash", F.col("first.hash").alias("first_hash"))
    )
    checked = (
        pairs.join(texts.select("hash", "line"), "hash")
        .join(texts.select(F.col("hash").alias("first_hash"), F.col("line").alias("first_line"), F.struct("doc_id", "line_no").alias("near")), "first_hash")
        .where(_one_word_apart("line", "first_line"))
        .select("hash", "near")
    )
    keep = distinct.join(checked, "hash", "left").where("copies > 1 OR near IS NOT NULL").select("hash", F.coalesce("near", F.struct("doc_id", "line_no")).alias("keep"))
    return (
        places.select("doc_id", "line_no", "hash")
        .join(keep, "hash")
        .where("keep < struct(doc_id, line_no)")
        .select("doc_id", "line_no", "hash", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text without its repeated lines, n_lines before, and removed (their numbers) for every row of docs.

    A null text stays null. Documents without repeated lines keep their text as
    it is, and so do rows without a doc_id.
    """
    removed = saved(repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed")), "repeated-lines")
    lines = F.split(F.col("text").cast("string"), "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return (
        docs.select("doc_id", "text", lines.alias("lines"))
        .join(bounded_broadcast(removed, BROADCAST_ROWS), "doc_id", "left")
        .select(
            "doc_id",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")).alias("text"),
            F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        )
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that occurred before."""
    return without_repeated_lines(documents(spark, data_dir))
