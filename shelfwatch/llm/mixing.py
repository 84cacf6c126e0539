"""Mix sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, once or twice.
The rest of the target is filled by Efraimidis-Spirakis sampling: each document
draws an exponential key divided by its quality weight, and the documents with
the smallest keys are taken until the budget of words is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tables import WORD, documents, saved

# Keys fall into this many cells; only the cell where the budget ends is sorted.
CELLS = 1024
MOST_REPEATS = 3


def prose_weight(text: Column | str) -> Column:
    """Quality weight in (0, 1]: 1 for plain prose, less the more marks such as # $ % & * | ! a word has."""
    text = F.col(text) if isinstance(text, str) else text
    marks = F.regexp_count(text, F.lit(r"[#$%&*|!]+"))
    return F.coalesce(1.0 / (1.0 + marks / F.greatest(F.lit(1), F.regexp_count(text, F.lit(" +")))), F.lit(1.0))


def draw_key(doc_id: Column | str, weight: Column, seed: int) -> Column:
    """The document's exponential key: -ln(u) / weight, with u in (0, 1) fixed by doc_id and seed."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / weight


def _cell(key: Column | str) -> Column:
    return F.floor((1.0 - F.exp(-(F.col(key) if isinstance(key, str) else key))) * CELLS).cast("int")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and
    share all words. A target stops at three times its source's size; what is
    over is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double")).withColumn(
        "most", F.col("source_size") * MOST_REPEATS
    )
    fullest = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    full = ranked.withColumn("full", F.col("most") <= level * F.col("weight"))
    shared = F.sum("source_size").over(whole) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(whole)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    return full.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(shared * F.col("weight") / weights).alias("target"),
    )


def mixing_plan(rows: DataFrame) -> DataFrame:
    """How much of each source to take, from rows (source, size, key).

    Returns source, source_size, target, epochs (whole passes), last_cell and
    last_key: beyond the whole passes, a document is taken once more if its cell
    comes before last_cell, or is last_cell and its key is at most last_key.
    """
    cells = saved(rows.groupBy("source", _cell("key").alias("cell")).agg(F.sum("size").alias("words")), "mix-cells")
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    targets = saved(
        targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")).withColumn("budget", budget),
        "mix-targets",
    )
    so_far = Window.partitionBy("source").orderBy("cell")
    last = (
        cells.withColumn("upto", F.sum("words").over(so_far))
        .alias("c")
        .join(targets.alias("t"), F.expr("c.source <=> t.source"))
        .where("upto > budget")
        .groupBy("t.source")
        .agg(F.min(F.struct("cell", F.expr("budget - (upto - words)").alias("left"))).alias("at"))
        .select("source", "at.cell", "at.left")
    )
    by_key = Window.partitionBy("l.source").orderBy("key")
    cut = (
        rows.alias("r")
        .join(last.alias("l"), F.expr("r.source <=> l.source") & (_cell("key") == F.col("l.cell")))
        .select(F.col("l.source"), "key", "left", (F.sum("size").over(by_key) - F.col("size") / 2).alias("middle"))
        .where("middle <= left")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return saved(
        targets.alias("t")
        .join(last.alias("l"), F.expr("t.source <=> l.source"), "left")
        .join(cut.alias("k"), F.expr("t.source <=> k.source"), "left")
        .select(
            "t.source", "source_size", "target", "epochs",
            F.coalesce("l.cell", F.lit(CELLS)).alias("last_cell"),
            F.coalesce("last_key", F.lit(-1.0)).alias("last_key"),
        ),
        "mix-plan",
    )


def _times(key: Column, plan: str) -> Column:
    """How often the mix takes a document with this key, by the plan of its source."""
    p = F.col(plan)
    more = (_cell(key) < p["last_cell"]) | ((_cell(key) == p["last_cell"]) & (key <= p["last_key"]))
    return p["epochs"] + more.cast("int")


def mix_sizes(docs: DataFrame, weight: Column | None = None, seed: int = 17) -> DataFrame:
    """The words that the mix takes of every document.

    ``weight`` is a positive quality weight over the columns of docs (default:
    prose_weight of the text). A null text has size 0, and a document of size 0
    is never more than 0 words. Rows that repeat a doc_id share one draw.
    Returns doc_id, size, source_size, target and taken.
    """
    weight = prose_weight("text") if weight is None else weight
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = saved(docs.select("doc_id", "source", size.alias("size"), draw_key("doc_id", weight, seed).alias("key")), "mix-keys")
    return (
        rows.alias("r")
        .join(mixing_plan(rows).select(F.struct("*").alias("plan")), F.expr("r.source <=> plan.source"))
        .select("doc_id", "size", "plan.source_size", "plan.target", (F.col("size") * _times(F.col("key"), "plan")).alias("taken"))
    )


def mix_documents(docs: DataFrame, weight: Column | None = None, seed: int = 17) -> DataFrame:
    """The mixed corpus: rows of docs, each repeated as often as the mix takes it."""
    weight = prose_weight("text") if weight is None else weight
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = saved(docs.select("source", size.alias("size"), draw_key("doc_id", weight, seed).alias("key")), "mix-keys")
    plan = mixing_plan(rows).select(F.struct("*").alias("plan"))
    return (
        docs.select(F.struct("*").alias("row"), draw_key("doc_id", weight, seed).alias("key"))
        .join(plan, F.expr("row.source <=> plan.source"))
        .withColumn("times", _times(F.col("key"), "plan"))
        .where("times > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_sizes(documents(spark, data_dir))
