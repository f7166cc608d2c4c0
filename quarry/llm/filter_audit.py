"""How text filters act on each other: what each removes, alone and in every order.

Each filter has a stored table of the rows that fail it. Joins with these tables,
left-semi for the failing rows and left-anti for the rest, part all rows by one
filter after another. What remains after the last join is one count for each set of
filters that documents fail together. These counts hold the survivors of every
prefix of every order, because a prefix keeps the rows that fail none of its
filters, in whatever order it runs them.

Rows are told apart by a stored number, so null and repeated ids are counted once
each; a null id is never the later copy of a text. Null texts count as empty; a null
part is the empty string; missing and null labels are no losses; an empty table
gives no rows; other columns are ignored. Texts of any length are measured whole.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents, written
from quarry.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A short, B repetitive, C capitals, D marks."""
    words = F.array_remove(F.split(text, SPACES, -1), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows whose ``text_key`` a row with a smaller ``doc_id`` has too."""
    first = written(rows.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                    .where("first < last").select("text_key", "first"), "first_copies")
    return rows.join(first, "text_key").where("doc_id > first")


def failed_sets(rows: DataFrame, failing: Mapping[str, DataFrame], losses: tuple[str, ...]) -> DataFrame:
    """(part, failed, n, and each of ``losses`` summed): rows by the letters of all filters they fail."""
    rows = rows.withColumn("failed", F.lit(""))
    for letter, ids in failing.items():
        failed = rows.join(ids, "row", "left_semi").withColumn("failed", F.concat("failed", F.lit(letter)))
        rows = written(failed.union(rows.join(ids, "row", "left_anti")), "rows_by_failure")
    return rows.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in losses])


def audit(rows: DataFrame, failing: Mapping[str, DataFrame], losses: tuple[str, ...] = ()) -> DataFrame:
    """What each filter does at each step of every order, for each part of the rows.

    ``rows`` has ``row``, ``part`` and the 0/1 columns ``losses``; ``failing`` maps a
    filter's letter to a table of the ``row`` values that fail it. Returns (part,
    filter_order, step, filter, kept, removed, redundant, unique_fails, ``<loss>_lost``,
    shapley), with k! * k rows a part for k filters, zeros included.
    """
    sets = failed_sets(rows, failing, losses)
    cells = sets.groupBy("part").agg(F.collect_list(F.struct("failed", "n", *losses)).alias("cells"))  # 2^k at most
    orders = F.array(*[F.lit("".join(p)) for p in permutations(failing)])
    steps = (cells.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))))
             .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
             .withColumn("before", F.expr("substr(filter_order, 1, step - 1)")))

    def total(condition: str, value: str = "n") -> Column:
        return F.expr(f"aggregate(filter(cells, c -> {condition}), 0L, (sum, c) -> sum + c.{value})")

    fails, removed_before = "contains(c.failed, filter)", "translate(c.failed, before, '') != c.failed"
    removed = f"{fails} AND NOT {removed_before}"
    return steps.select(
        "part", "filter_order", "step", "filter",
        total(f"NOT {fails} AND NOT {removed_before}").alias("kept"),
        total(removed).alias("removed"),
        total(f"{fails} AND {removed_before}").alias("redundant"),
        total("c.failed = filter").alias("unique_fails"),
        *[total(removed, c).alias(f"{c}_lost") for c in losses],
    ).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents, for each source, with the good and toxic documents they cost."""
    text = F.coalesce(F.col("text"), F.lit(""))
    conditions = text_failures(text)
    docs = written(read_documents(spark, folder).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("source", F.lit("")).alias("part"),
        F.sha2(text.cast("binary"), 256).alias("text_key"),
        *[c.alias(letter) for letter, c in conditions.items()]), "measured_documents")
    failing = {letter: written(docs.where(letter).select("row"), f"failing_{letter}") for letter in conditions}
    failing["E"] = written(later_copies(docs).select("row"), "failing_E")
    labels = (read_table(spark, folder, "labels").where("quality = 1 OR toxic = 1").groupBy("doc_id")
              .agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(loss)
                     for c, loss in (("quality", "good"), ("toxic", "toxic"))]))
    rows = docs.select("row", "part", "doc_id").join(labels, "doc_id", "left").select(
        "row", "part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    return audit(rows, failing, ("good", "toxic"))
