"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_lines(counts: DataFrame, key_col: str = "word", count_col: str = "n") -> DataFrame:
    """Format (key, count) rows as text lines '(key,count)'; keys are written as is."""
    return counts.select(
        F.concat(F.lit("("), F.col(key_col), F.lit(","), F.col(count_col).cast("string"), F.lit(")"))
        .alias("value"))


def write_counts_text(counts: DataFrame, folder: str, mode: str = "errorifexists",
                      key_col: str = "word", count_col: str = "n") -> str:
    """Write counts as text part files of '(word,n)' lines into ``folder``.

    The default mode fails when the folder exists; ``mode='overwrite'``
    replaces earlier output. Each task writes its own part file, so the
    write is as parallel as the counts.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError(f"unsupported mode {mode!r}")
    count_lines(counts, key_col, count_col).write.mode(mode).text(folder)
    return folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text line of a folder back as column ``line``."""
    return spark.read.text(folder).select(F.col("value").alias("line"))
