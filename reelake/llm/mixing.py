"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target size over
its present size. The documents of a source are laid in a row, their expected copies are
summed up along it, one random offset is added, and a document is emitted once for each whole
number that its stretch crosses. Documents lie in order of size, so that the mix takes small
and large ones alike and its size misses the target by less than one document.

The running sum needs no task that holds a whole source: documents are counted in cells of
nearly equal size, and a cell's start is the sum of the cells before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelake.llm.common import WORD_PATTERN, free_name, read_table, written

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0
STEPS_PER_DOUBLING = 32
CELLS_PER_STEP = 64


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """(source, source_size, target) from documents (source, size).

    Sources in code-point order, NULL last, take the weights in turn. Together they get
    `share` times all words, by weight; a source stops at `max_repeats` times its own size and
    the others share the excess by weight. Filled so, every source below its limit gets the
    same amount per weight, and sources reach their limits in order of limit over weight: the
    amount follows from running sums in that order. These windows see one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    s = per_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = s.withColumn("level", left / open_weight)
    # The first source whose limit lies above its share ends the filling; its level holds for all after it.
    final = F.min(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.struct(F.col("limit") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(final["level"] * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for documents (doc_id, source, text).

    Every row of `docs` gives one row; a NULL source is a source of its own, and a NULL or
    empty text has size 0. Rows that repeat a doc_id are documents of their own, with results
    that may differ only between themselves. The same rows and seed give the same mix.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    step = F.floor(F.log2(F.col("size") + 1) * STEPS_PER_DOUBLING)
    noise = F.xxhash64("doc_id", F.lit(seed))
    cell = (step * CELLS_PER_STEP + F.pmod(noise, F.lit(CELLS_PER_STEP))).cast("long")
    placed = sized.withColumn("cell", cell).withColumn("noise", noise)

    targets = source_targets(sized, weights, share, max_repeats)
    cells = placed.groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("source", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    plan = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("s"), F.col("cell").alias("c"), "start", "source_size", "target"
    )

    inside = Window.partitionBy("source", "cell").orderBy("noise", "doc_id", "size")
    x = placed.withColumn("place", F.row_number().over(inside))
    x = x.join(plan, x["source"].eqNullSafe(plan["s"]) & (x["cell"] == plan["c"]))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    crossed = lambda k: F.floor(k * rate + offset)
    copies = crossed(F.col("start") + F.col("place")) - crossed(F.col("start") + F.col("place") - 1)
    return x.select("doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"))


def repeat_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each row of `docs` as often as the mix takes it, numbered by `copy`.

    `settings` are those of `mix_sources`. Rows that share a doc_id are taken equally often. A
    column `copy` that `docs` has from an earlier mix is replaced.
    """
    copies, mixed_id = free_name(docs, "_copies"), free_name(docs, "_mixed_id")
    mix = mix_sources(docs, **settings).groupBy(F.col("doc_id").alias(mixed_id)).agg(F.max("copies").alias(copies))
    joined = docs.join(mix.where(F.col(copies) > 0), F.col("doc_id").eqNullSafe(F.col(mixed_id)))
    kept = [c for c in docs.columns if c.lower() != "copy"]
    return joined.select(*kept, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))).alias("copy"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
