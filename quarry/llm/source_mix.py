"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis). A source first gives as many complete epochs as its
target holds; the rest of the target is filled with documents in key order,
found by a prefix sum over their sizes. Keys come from a seeded hash of the id,
so reruns agree.

The prefix sum is cut into ranges of the key, whose totals are summed first, so
a source with a large share of all rows is spread over many tasks. Null sources
form one source, last in order; null and empty texts have size 0 and take
nothing; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written

KEY_RANGES = 4096


def count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")), F.lit(0)).cast("long")


def symbol_quality(text: Column) -> Column:
    """Quality weight from 1 to 4: the fewer markup symbols, the higher."""
    kept = F.length(F.regexp_replace(text, "[#*$%&|<>]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(1 + 3 * F.greatest(F.lit(0.0), 1 - 20 * (1 - kept)), F.lit(1.0))


def source_targets(sizes: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                   max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per source of (source, source_size).

    Sources in code point order get ``weights`` in turn and share ``share``
    times all sizes. A target stops at ``max_epochs`` times its source's size;
    the excess is shared again by weight. The sources that stop are those with
    the smallest limit per weight, so running sums over that order find the
    final level without repeated passes. Both windows see one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    df = sizes.withColumn("weight", w).withColumn("limit", limit)
    df = df.withColumn("ratio", F.col("limit") / F.col("weight"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    df = df.withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                       / F.sum("weight").over(onward))
    stops = F.col("ratio") <= F.col("level")
    final = F.min(F.when(~stops, F.struct("ratio", "source", "level"))).over(every)["level"]
    return (df.withColumn("target", F.when(stops, F.col("limit")).otherwise(F.col("weight") * final))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                max_epochs: float = 2.0, seed: int = 42) -> DataFrame:
    """How many words the mix takes of each of (doc_id, source, size, quality).

    ``quality`` is the sampling weight, 1 or more. Returns doc_id, size,
    source, source_size, target, taken, epochs (complete passes) and
    in_last_epoch (whether the fractional pass takes the document too).
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
    key = -F.log(u) / F.greatest(F.col("quality"), F.lit(1.0))
    df = docs.withColumn("key", key).withColumn(
        "range", F.least(F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int"))
    ranges = df.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             share, weights, max_epochs)
    targets = targets.withColumn("epochs", F.coalesce(
        F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    plan = (ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
            .select("r.source", "r.range", "r.offset", "t.source_size", "t.target", "t.epochs"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id")
    df = df.withColumn("upto", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    df = (df.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.range = p.range"))
          .select("d.doc_id", "d.size", "d.source", "d.quality", "d.upto", "p.offset",
                  "p.source_size", "p.target", "p.epochs"))
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    last = F.col("offset") + F.col("upto") - F.col("size") / 2 <= rest
    return (df.withColumn("in_last_epoch", last & (rest > 0) & (F.col("size") > 0))
            .withColumn("taken", (F.col("size") * (F.col("epochs") + F.col("in_last_epoch").cast("int"))).cast("long"))
            .drop("upto", "offset"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, quality) of each document, written once."""
    return written(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                               symbol_quality(F.col("text")).alias("quality")), "mix_sizes")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes of every document."""
    mix = mix_sources(sized_documents(read_documents(spark, folder)))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "epochs", "in_last_epoch")
