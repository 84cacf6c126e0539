"""Exact duplicate documents, with the most copied texts settled without a shuffle.

A Misra-Gries summary of every partition finds the digests that may be
frequent. Their exact group sizes and winners fit in a small table that is
broadcast, so the rows of a text copied a billion times never meet in one task.
All other digests have few rows each and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, saved


def _frequent(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Misra-Gries summary of one partition: at most ``counters`` digests with a lower bound of their counts."""
    kept: Counter[str] = Counter()
    for batch in batches:
        for item in pc.value_counts(batch.column(0)).to_pylist():
            kept[item["values"]] += item["counts"]
        if len(kept) > counters:
            least = sorted(kept.values(), reverse=True)[counters]
            kept = Counter({k: n - least for k, n in kept.items() if n > least})
    yield pa.RecordBatch.from_pydict({"digest": pa.array(kept.keys(), pa.string()), "n": pa.array(kept.values(), pa.int64())})


def exact_copies(docs: DataFrame, counters: int = 1000) -> DataFrame:
    """Group documents whose texts are identical and keep the one with the largest doc_id.

    A null text counts as empty. Returns one row per input row: doc_id, keep_id,
    group_size, kept and text_sha256. Rows that repeat one doc_id and text are
    the same document and are all marked alike. A digest held by more than one
    row in ``counters`` of a partition always reaches the broadcast table,
    which has at most ``counters`` rows.
    """
    rows = saved(docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest")), "digests")
    found = (
        rows.select("digest")
        .mapInArrow(partial(_frequent, counters=counters), "digest string, n long")
        .groupBy("digest")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "digest")
        .limit(counters)
    )
    winners = (
        rows.join(F.broadcast(found.select("digest")), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    split = rows.join(F.broadcast(saved(winners, "frequent-digests")), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (
        split.where("group_size IS NULL")
        .select("doc_id", "digest")
        .select("doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"), "digest")
    )
    return (
        split.where("group_size IS NOT NULL")
        .select("doc_id", "keep_id", "group_size", "digest")
        .unionByName(rest)
        .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), F.col("digest").alias("text_sha256"))
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(documents(spark, data_dir))
