"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

The join is a prefix filter with several matches. Shingles are ordered by how
many texts hold them, rarest first, so only shingles that at least two texts
share count, and most texts drop out because too few of theirs are shared. What
is left searches by the first shingles of each text. Where these are common, a
text's prefix is lengthened and that many more matches are required before the
sets are compared.

Groups need no list of all pairs. Each text is first compared with one leader
per prefix shingle; a second join looks only at texts that are still in
different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, saved
from shelfwatch.llm.words import U64, mix, shingle_sets

SHINGLE_WORDS = 5
# Two texts are linked if 100 * intersection >= 80 * union.
PERCENT = 80
# A text's sketch has a bit for each stretch of the hash range: whether an odd number of its shared shingles fall there.
SKETCH_BITS = 1024
LOW = U64(0xFFFFFFFF)
# Shingles handled together in one task.
PART_SHINGLES = 4_000_000


def set_key(shingles: np.ndarray) -> int:
    """A hash of the whole set; texts with equal sets share it."""
    return int(mix(np.array([mix(shingles ^ U64(0x5851F42D4C957F2D)).sum(dtype=U64) + U64(len(shingles))], dtype=U64)).view(np.int64)[0])


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), set_key(s)) for _, s in shingle_sets(batch.column(1), SHINGLE_WORDS)]
        columns = [batch.column(0), pa.array([n for n, _ in sets], pa.int64()), pa.array([k for _, k in sets], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key"])


def _packed(part: np.ndarray, owner: np.ndarray, keys: np.ndarray, sizes: np.ndarray, values: dict[str, np.ndarray], extra: dict[str, int]) -> pa.RecordBatch:
    """One row per part with its values as bytes, and the key and set size of the texts that own runs of them.

    part and owner (an index into keys) are sorted together.
    """
    new = np.flatnonzero(np.r_[True, (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])])[: len(part)]
    runs = np.diff(np.r_[new, len(part)]).astype(np.uint32)
    firsts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])[: len(part)]
    value_at, run_at = np.r_[firsts, len(part)], np.r_[np.searchsorted(new, firsts), len(new)]
    cut = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
    columns = {"part": pa.array(part[firsts], pa.int32())} | {k: pa.array(np.full(len(firsts), v), pa.int32()) for k, v in extra.items()}
    columns |= {k: cut(v, value_at) for k, v in values.items()}
    columns |= {"keys": cut(keys[owner[new]], run_at), "sizes": cut(sizes[owner[new]].astype(np.uint32), run_at), "runs": cut(runs, run_at)}
    return pa.RecordBatch.from_pydict(columns)


def _part(values: np.ndarray, parts: int) -> np.ndarray:
    """Equal stretches of the hash range, numbered from 0."""
    return ((values >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)


def _shingles(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The shingles of every text, packed by part; texts with equal sets within a batch count once."""
    for batch in batches:
        seen: dict[int, np.ndarray] = {}
        for _, s in shingle_sets(batch.column(0), SHINGLE_WORDS):
            if len(s):
                seen.setdefault(set_key(s), s)
        if seen:
            sizes = np.array([len(s) for s in seen.values()])
            found, owner = np.concatenate(list(seen.values())), np.repeat(np.arange(len(seen)), sizes)
            part = _part(found, parts)
            order = np.argsort(part.astype(np.uint32), kind="stable")
            tokens = (found[order] & LOW).astype(np.uint32)
            yield _packed(part[order], owner[order], np.array(list(seen), dtype=np.int64), sizes, {"tokens": tokens}, {})


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, dtype=kind) for x in table[column].to_pylist()])


def _shared(table: pa.Table, parts: int) -> pa.Table:
    """Of one part of the shingles, those held by two texts or more, packed for the texts."""
    keys, place = np.unique(_read(table, "keys", np.int64), return_inverse=True)
    sizes = np.zeros(len(keys), dtype=np.int64)
    sizes[place] = _read(table, "sizes", np.uint32)
    found = np.unique(_read(table, "tokens", np.uint32).astype(U64) << U64(32) | np.repeat(place, _read(table, "runs", np.uint32)).astype(U64))
    token, owner = found >> U64(32), (found & LOW).astype(np.int64)
    firsts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    holders = np.diff(np.r_[firsts, len(token)])
    holders = np.repeat(holders, holders)
    token, owner, holders = token[holders > 1], owner[holders > 1], holders[holders > 1]
    part = _part(keys.view(U64), parts)[owner]
    order = np.lexsort((owner, part))
    values = {"tokens": token[order].astype(np.uint32), "holders": holders[order].astype(np.uint32)}
    return pa.Table.from_batches([_packed(part[order], owner[order], keys, sizes, values, {"origin": table["part"][0].as_py()})])


def _searching(table: pa.Table) -> pa.Table:
    """Texts that can have a partner, with their prefix and all their shared shingles, rarest first."""
    runs = [np.frombuffer(x, dtype=np.uint32) for x in table["runs"].to_pylist()]
    key, size = np.repeat(_read(table, "keys", np.int64), np.concatenate(runs)), np.repeat(_read(table, "sizes", np.uint32), np.concatenate(runs)).astype(np.int64)
    origin = np.repeat(table["origin"].to_numpy().astype(U64), [int(r.sum()) for r in runs])
    token, holders = (origin << U64(32) | _read(table, "tokens", np.uint32).astype(U64)).view(np.int64), _read(table, "holders", np.uint32).astype(np.int64)
    order = np.lexsort((token, holders, key))
    key, size, token, holders = key[order], size[order], token[order], holders[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    count = np.diff(np.r_[first, len(key)])
    n = size[first]
    least = -(-n * PERCENT // 100)  # a partner shares at least so many shingles
    own = n - count  # held by no other text, and so first in the order
    spent = np.r_[0, np.cumsum(holders)]
    shorter = np.clip(n - least + 1 - own, 0, count)
    cost = spent[first + shorter] - spent[first]
    need = np.minimum(least, 1 + np.floor(np.log2(1 + cost / 8)).astype(np.int64))
    prefix = np.clip(n - least + need - own, 0, count)
    fits = np.flatnonzero(count >= least)

    def lists(length: np.ndarray) -> pa.Array:
        at = np.repeat(first[fits] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), pa.array(token[at], pa.int64()))

    bit = np.repeat(np.arange(len(first)), count) * SKETCH_BITS + (token & (SKETCH_BITS - 1))
    odd = np.bincount(bit, minlength=len(first) * SKETCH_BITS).reshape(-1, SKETCH_BITS)[fits] % 2 == 1
    sketch = np.packbits(odd, axis=1).reshape(-1).view(np.int64)
    return pa.table(
        {
            "sketch": pa.ListArray.from_arrays(pa.array(np.arange(len(fits) + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(sketch)),
            "key": pa.array(key[first][fits], pa.int64()), "n": pa.array(n[fits], pa.int64()), "own": pa.array(own[fits], pa.int64()),
            "need": pa.array(need[fits], pa.int64()), "prefix": lists(prefix[fits]), "shingles": lists(count[fits]),
        }
    )


def searching_texts(texts: DataFrame, shingles: int) -> DataFrame:
    """sketch, key, n, own, need, prefix and shingles of every distinct text that shares enough to have a partner.

    ``shingles`` is the number of all texts' shingles together; it decides into
    how many parts they are dealt, so that none grows with the corpus.
    """
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shingles // PART_SHINGLES))
    packed = "keys binary, sizes binary, runs binary"
    return (
        texts.select(F.col("text").cast("string").alias("text"))
        .mapInArrow(partial(_shingles, parts=parts), f"part int, tokens binary, {packed}")
        .repartition(parts, "part")
        .groupBy("part")
        .applyInArrow(lambda table: _shared(table, parts), f"part int, origin int, tokens binary, holders binary, {packed}")
        .repartition(parts, "part")
        .groupBy("part")
        .applyInArrow(_searching, "sketch array<long>, key long, n long, own long, need long, prefix array<long>, shingles array<long>")
    )


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar enough."""
    side = lambda k: texts.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("shingles").alias(f"s_{k}"))
    return (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .withColumn("both", F.size(F.array_intersect("s_a", "s_b")))
        .where(F.expr(f"100 * both >= {PERCENT} * (n_a + n_b - both)"))
        .select("a", "b")
    )


# Whether texts x and y can be similar at all, by set sizes and the shingles that each has alone.
_POSSIBLE = f"({PERCENT} + 100) * least(x.n - x.own, y.n - y.own) >= {PERCENT} * (x.n + y.n)"


# The sketches differ in no more bits than the sets differ in shared shingles.
_APART = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH_BITS // 64))
_CLOSE = f"({PERCENT} + 100) * (x.own + y.own + {_APART}) <= (100 - {PERCENT}) * (x.n + y.n)"


def _enough(hits: DataFrame) -> DataFrame:
    """Pairs that match in as many prefix shingles as the shorter of their prefixes asks for."""
    return hits.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need").select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of links (a, b) reaches: node, root."""
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = saved(closer.join(jump, "root", "left").select("node", F.least("root", F.coalesce("next", "root")).alias("root"), "old"), "roots")
        roots = moved.select("node", "root")
        if moved.where("root < old").isEmpty():
            return roots


def linked_texts(texts: DataFrame) -> DataFrame:
    """Groups among the searching texts: node (a set key) and root, for texts with a link."""
    entries = saved(texts.select(F.explode("prefix").alias("token"), "key", "n", "own", "need"), "prefixes")
    leaders = entries.groupBy("token").agg(F.min(F.struct("own", "key", "n", "need")).alias("y"), F.count("*").alias("held")).where("held > 1")
    led = (
        entries.alias("x")
        .join(leaders, "token")
        .where("x.key != y.key")
        .where(_POSSIBLE)
        .select(F.expr("x.key AS a"), F.expr("y.key AS b"), F.expr("least(x.need, y.need) AS need"))
    )
    links = saved(_similar(_enough(led), texts), "leader-links")
    roots = components(links)
    placed = saved(
        entries.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key")), "placed-prefixes"
    )
    # In each list of texts with one shingle, most belong to one group; only the others are compared with all.
    sizes = placed.groupBy("token", "root").agg(F.count("*").alias("held"))
    largest = sizes.groupBy("token").agg(F.max(F.struct("held", "root")).alias("top"), F.count("*").alias("groups")).where("groups > 1")
    mixed = placed.join(largest.select("token", F.col("top.root").alias("main")), "token").join(texts.select("key", "sketch"), "key")
    rest = (
        mixed.where("root != main").alias("x")
        .join(mixed.alias("y"), (F.expr("x.token = y.token AND x.root != y.root AND (y.root = y.main OR x.key < y.key)")) & F.expr(_POSSIBLE) & F.expr(_CLOSE))
        .select(F.expr("least(x.key, y.key) AS a"), F.expr("greatest(x.key, y.key) AS b"), F.expr("least(x.need, y.need) AS need"))
    )
    more = saved(_similar(_enough(rest), texts), "other-links")
    return roots if more.isEmpty() else components(links.union(more))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs.

    A text's set holds its distinct runs of five words, or its whole sequence if
    it has fewer; words differ in A-Z and a-z only by case. component_id is the
    smallest doc_id that links reach. Texts without words, null ones too, have
    no set and are alone. Rows without a doc_id take part and get the smallest
    doc_id of their group.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    profiles = saved(texts.mapInArrow(_profiles, f"doc_id {kind}, n_shingles long, key long"), "profiles")
    shingles = profiles.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    roots = linked_texts(saved(searching_texts(texts, shingles), "searching-texts"))
    placed = profiles.join(roots.withColumnRenamed("node", "key"), "key", "left").select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root"))
    placed = saved(placed, "groups")
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"), F.count("*").alias("held")).where("held > 1")
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies: that of the smallest doc_id. Rows without doc_id or words stay."""
    groups = near_copies(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    once = Window.partitionBy("row.doc_id").orderBy(F.xxhash64("row.text"))
    kept = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id") == copies["doc_id"], "left_anti")
    return kept.withColumn("nth", F.row_number().over(once)).where("nth = 1 OR row.doc_id IS NULL").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(documents(spark, data_dir))
