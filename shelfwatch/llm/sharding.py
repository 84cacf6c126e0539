"""Shards of equal row count from a consistent-hash ring with bounded loads.

Every shard owns many points of a ring; a text belongs to the next point
clockwise from its hash, so changing the number of shards moves few rows. No
shard takes more than its equal share: rows that find their shard full go on
clockwise to the next one with room.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import documents, saved

# The ring has 2^12 places; a place's rows are ranked together in one task.
RING_BITS = 12


def ring(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """The shard that owns each place of the ring: place, home. Always 2^12 rows.

    A point's place depends on its shard and number alone, so one more shard
    only adds its own points.
    """
    places = spark.range(1 << RING_BITS).select(F.col("id").alias("place"))
    point = [F.col("shard"), F.floor(F.col("id") / shards)]
    owners = (
        spark.range(shards * points)
        .withColumn("shard", (F.col("id") % shards).cast("int"))
        .select(
            F.shiftrightunsigned(F.xxhash64(F.lit("ring point"), *point), 64 - RING_BITS).alias("place"),
            "shard",
            F.xxhash64(F.lit("draw"), *point).alias("draw"),
        )
        .groupBy("place")
        .agg(F.min_by("shard", "draw").alias("shard"))
    )
    ahead = Window.orderBy("place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return places.join(owners, "place", "left").select(
        "place",
        F.coalesce(F.first("shard", ignorenulls=True).over(ahead), F.first("shard", ignorenulls=True).over(whole)).alias("home"),
    )


def _room(shards: int) -> Column:
    """Rows that the shard ``home`` takes of ``total`` rows."""
    return F.floor(F.col("total") / shards) + (F.col("home") < F.col("total") % shards).cast("long")


def _walk(cells: DataFrame, owners: DataFrame, shards: int) -> DataFrame:
    """One row: which shard takes which stretch of the overflowing rows, going twice round the ring.

    ``stretches`` lists (first, end, shard, slot): the overflowing rows numbered
    first to end - 1 in ring order take slots of the shard from ``slot`` on.
    """
    stays = cells.groupBy("home").agg(F.sum("stay").alias("stay"))
    rooms = (
        cells.sparkSession.range(shards)
        .select(F.col("id").cast("int").alias("home"))
        .join(stays, "home", "left")
        .join(cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total")))
        .select("home", _room(shards).alias("room"), F.coalesce("stay", F.lit(0)).alias("stay"))
        .agg(F.sort_array(F.collect_list(F.struct("home", (F.col("room") - F.col("stay")).alias("free"), "stay"))).alias("rooms"))
    )
    steps = (
        owners.join(cells.groupBy("place").agg(F.sum("over").alias("over")), "place", "left")
        .select(F.struct("place", "home", F.coalesce("over", F.lit(0)).cast("long").alias("over")).alias("step"))
        .agg(F.sort_array(F.collect_list("step")).alias("lap"))
    )
    return steps.join(rooms).selectExpr(
        """aggregate(
             concat(lap, transform(lap, s -> named_struct('place', s.place, 'home', s.home, 'over', 0L))),
             named_struct('free', transform(rooms, r -> r.free), 'slot', transform(rooms, r -> r.stay), 'served', 0L, 'waiting', 0L,
                          'taken', cast(array() AS array<struct<first: bigint, end: bigint, shard: int, slot: bigint>>)),
             (a, s) -> CASE WHEN a.waiting + s.over = 0 THEN a
               WHEN a.free[s.home] = 0 THEN named_struct('free', a.free, 'slot', a.slot, 'served', a.served, 'waiting', a.waiting + s.over, 'taken', a.taken)
               ELSE named_struct(
                 'free', transform(a.free, (f, i) -> if(i = s.home, f - least(f, a.waiting + s.over), f)),
                 'slot', transform(a.slot, (f, i) -> if(i = s.home, f + least(a.free[i], a.waiting + s.over), f)),
                 'served', a.served + least(a.free[s.home], a.waiting + s.over),
                 'waiting', a.waiting + s.over - least(a.free[s.home], a.waiting + s.over),
                 'taken', concat(a.taken, array(named_struct('first', a.served, 'end', a.served + least(a.free[s.home], a.waiting + s.over),
                                                             'shard', s.home, 'slot', a.slot[s.home])))) END,
             a -> a.taken) AS stretches"""
    )


def shard_documents(docs: DataFrame, shards: int = 16, points: int = 128, cell_rows: int = 20_000) -> DataFrame:
    """Give every row a shard and a slot in it; shard row counts differ by one at most.

    Equal texts share a place on the ring and are seated before texts that
    occur once, so they stay in one shard unless they alone overfill it. Rows of
    a text with more than ``cell_rows`` copies are ranked in several tasks. A
    null text has the hash of an empty one and size 1. Repeated rows each take
    a slot. Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('rows'),
    shard, slot (gapless from 0) and grown_shard (null: shards depend on all rows).
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        docs.select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("point"),
        ),
        "ring-points",
    )
    owners = saved(ring(docs.sparkSession, shards, points), "ring")
    copied = rows.groupBy("point").agg(F.count("*").alias("copies")).where("copies > 1")
    placed = (
        rows.join(copied, "point", "left")
        .select(
            "doc_id", "size", "text_crc32", "point",
            F.shiftrightunsigned("point", 64 - RING_BITS).alias("place"),
            F.col("copies").isNull().alias("single"),
            F.pmod(F.xxhash64("doc_id", F.lit("part")), F.ceil(F.coalesce("copies", F.lit(1)) / cell_rows)).alias("part"),
        )
    )
    cell = ["place", "single", "part"]
    ranked = saved(placed.withColumn("rank", F.row_number().over(Window.partitionBy(*cell).orderBy("point", "doc_id")) - 1), "ring-ranks")
    counts = ranked.groupBy(*cell).agg(F.count("*").alias("n")).join(F.broadcast(owners), "place")
    earlier = Window.partitionBy("home").orderBy("single", "place", "part").rowsBetween(Window.unboundedPreceding, -1)
    seated = (
        counts.join(counts.agg(F.sum("n").alias("total")))
        .select(
            *cell, "home", "n",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"),
            _room(shards).alias("room"),
        )
        .withColumn("stay", F.greatest(F.lit(0), F.least("n", F.col("room") - F.col("base"))))
        .withColumn("over", F.col("n") - F.col("stay"))
    )
    clockwise = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = saved(seated.withColumn("over_base", F.coalesce(F.sum("over").over(clockwise), F.lit(0))), "ring-cells")
    return (
        ranked.join(cells, cell)
        .join(F.broadcast(_walk(cells, owners, shards)))
        .withColumn("turn", F.col("over_base") + F.col("rank") - F.col("stay"))
        .withColumn("moved", F.expr("if(rank < stay, null, filter(stretches, s -> s.first <= turn AND turn < s.end)[0])"))
        .select(
            "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
            F.coalesce("moved.shard", "home").cast("int").alias("shard"),
            F.coalesce(F.expr("moved.slot + turn - moved.first"), F.col("base") + F.col("rank")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards."""
    return shard_documents(documents(spark, data_dir))
