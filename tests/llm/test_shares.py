"""Sharding, mixing and the whole pipeline."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

from shelfwatch.llm.mixing import mix_documents, mix_sizes
from shelfwatch.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, source string, plan string, key string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, s, None, "x") for i, t, s in rows], SCHEMA)


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i}", None) for i in range(500)] + [(1000 + i, "same", None) for i in range(20)] + [(7, None, None), (None, "", None), (None, None, None)]
    got = shard_documents(docs(spark, rows), cell_rows=50).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and set(slots) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert len({r.shard for r in got if r.doc_id is not None and 1000 <= r.doc_id < 1020}) == 1
    assert len(shard_documents(docs(spark, rows[:3])).collect()) == 3


def test_one_more_shard_moves_few_rows(spark):
    rows = docs(spark, [(i, f"text {i}", None) for i in range(20_000)])
    before, after = (shard_documents(rows, n).select("doc_id", F.col("shard").alias(name)) for n, name in ((16, "a"), (17, "b")))
    moves = before.join(after, "doc_id").where("a != b").groupBy((F.col("b") < 16).alias("among_old")).count().collect()
    moved = {r.among_old: r["count"] / 20_000 for r in moves}
    # The new shard must take 1 row in 17; hardly any other moves.
    assert 0.05 < moved[False] < 0.07 and moved[True] < 0.05


def test_a_hot_text_fills_several_shards(spark):
    got = shard_documents(docs(spark, [(i, "same" if i % 3 else f"t{i}", None) for i in range(900)]), cell_rows=40).groupBy("shard").count().collect()
    assert {r["count"] for r in got} == {56, 57}


def test_mix_reaches_targets(spark):
    sizes = {"a": 3000, "b": 300, "c": 30, None: 3000, "e": 0}
    rows = [(k * 10_000 + i, "w " * (1 + i % 3), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)] + [(99_999, None, "e")]
    got = mix_sizes(docs(spark, rows)).collect()
    assert len(got) == len(rows) and all(r.taken <= 3 * r.size for r in got)
    total = sum(r.size for r in got)
    source = {r[0]: r[2] for r in rows}
    for s in sizes:
        own = [r for r in got if source[r.doc_id] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 3
        assert own[0].target <= 3 * own[0].source_size + 1e-6
    assert abs(sum({source[r.doc_id]: r.target for r in got}.values()) - total) < 1e-6
    mixed = mix_documents(docs(spark, rows))
    assert mixed.columns == docs(spark, []).columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in got)


def test_empty_tables(spark):
    for operator in (shard_documents, mix_sizes, mix_documents):
        assert operator(docs(spark, [])).count() == 0


def test_pipeline(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = corpus_pipeline.run(spark, folder)
    assert got.count() > 500 and got.select("shard").distinct().count() == 16
