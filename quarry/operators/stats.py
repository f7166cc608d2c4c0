"""Whole-column aggregates and approximate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import Vocabulary


def column_sum(df: DataFrame, column: str) -> DataFrame:
    """One row ``total``: the 64-bit sum of an integer column, 0 for no rows."""
    return df.agg(F.coalesce(F.sum(F.col(column).cast("bigint")), F.lit(0)).cast("bigint")
                  .alias("total"))


def column_max(df: DataFrame, column: str) -> DataFrame:
    """One row ``max_value``: the largest value, null for no rows."""
    return df.agg(F.max(F.col(column).cast("bigint")).alias("max_value"))


QUANTILES = (0.25, 0.5, 0.75, 0.99)


def approx_score_quantiles(points: DataFrame, vocab: Vocabulary, spread: int,
                           accuracy: int = 10_000) -> DataFrame:
    """(term, q25, q50, q75, q99) of y per language from a quantile sketch.

    Each estimate is one of the group's own values with rank error at most
    n / accuracy; memory per group is bounded by ``accuracy``.
    """
    qs = points.groupBy("x").agg(
        F.percentile_approx("y", list(QUANTILES), accuracy).alias("q"))
    return qs.select(
        vocab.term_at(F.expr(f"cast(x div {int(spread)} as int)")).alias("term"),
        *[F.col("q")[i].cast("bigint").alias(name)
          for i, name in enumerate(("q25", "q50", "q75", "q99"))])
