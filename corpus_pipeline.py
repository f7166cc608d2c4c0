"""From raw documents to token shards in training order.

``run`` applies the stages to ``<folder>/documents.parquet``. Each stage's result
is written as a table before the next one reads it. All stages but the last
return the columns of their input.

Rows delivered more than once under one id count as one document from the second
stage on. Documents without an id are told apart by their text and source. Null and empty
texts pass every filter and give no tokens. Texts are read whole, of any length. An empty
table gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import contamination, ngram_join, source_mix, toxicity, training_order
from quarry.llm.stored import BATCH_LIMIT, read_documents, written
from quarry.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``, which are few; Spark picks the join by their stored size."""
    ids = written(rejected.select("doc_id").distinct(), "rejected_documents", BATCH_LIMIT)
    return docs.join(ids, "doc_id", "left_anti")


# What tells documents apart where the id is null.
KEY = "coalesce(doc_id, xxhash64(text, source))"


def _one_row_per_key(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``_key``; of different rows, the one whose text comes first."""
    repeated = written(docs.groupBy("_key").count().where("count > 1").select("_key"), "repeated_ids")
    if repeated.isEmpty():
        return docs
    order = Window.partitionBy("_key").orderBy("text", F.xxhash64(*docs.columns))
    first = (docs.join(repeated, "_key", "left_semi").distinct().withColumn("_place", F.row_number().over(order))
             .where("_place = 1").drop("_place"))
    return docs.join(repeated, "_key", "left_anti").unionByName(first)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model learnt from the labels does not find toxic."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_of(F.col("text"), model) < toxicity.TOXIC)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    once = _one_row_per_key(docs.withColumn("_key", F.expr(KEY)))
    groups = ngram_join.similar_groups(once.withColumn("doc_id", F.col("_key")))
    copies = written(groups.where("component_id != doc_id").select(F.col("doc_id").alias("_key")), "near_copies")
    return once.join(copies, "_key", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    leaks = contamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, leaks).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = source_mix.mix_sources(source_mix.sized_documents(docs.withColumn("doc_id", F.expr(KEY)))).select(
        "doc_id", (F.col("epochs") + F.col("in_last_epoch").cast("long")).alias("copies")).where("copies > 0")
    return (docs.withColumn("_key", F.expr(KEY)).join(taken.withColumnRenamed("doc_id", "_key"), "_key")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns))


def order_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences in training order, written as shard files."""
    return training_order.in_shard_files(docs, training_order.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("training order", order_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after another."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
