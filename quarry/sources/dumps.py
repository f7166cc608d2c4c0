"""Parsers for raw dumps: one article per line, and comma-separated postings.

Both parsers validate every line with column expressions (no Python per
row) and set malformed lines aside in a quarantine with the raw line and a
reason, instead of failing the job. ``ingest_*`` write accepted rows and the
quarantine in one pass over the input, as two partitions of one Parquet
table, so the raw input is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.numbers import strict_int, strict_long

# Layout of an article dump line: a 14-character opening wrapper, the title,
# the delimiter, the text, and a 16-character closing wrapper.
DUMP_PREFIX_LEN = 14
DUMP_SUFFIX_LEN = 16
DUMP_DELIMITER = "</title><text>"

OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Ingested:
    """Accepted rows and quarantined raw lines of one ingest run."""

    rows: DataFrame
    quarantine: DataFrame
    folder: str | None = None


def parse_article_lines(lines: DataFrame, line_col: str = "line",
                        prefix_len: int = DUMP_PREFIX_LEN,
                        suffix_len: int = DUMP_SUFFIX_LEN,
                        delimiter: str = DUMP_DELIMITER) -> DataFrame:
    """Cut dump lines into (title, text) and flag invalid ones.

    Returns columns ``line, title, text, reason``; ``reason`` is null for a
    valid line. A line is valid when the first delimiter starts at 0-based
    index i >= prefix_len and i + len(delimiter) <= length - suffix_len.
    Title is characters prefix_len .. i-1, text runs from after the
    delimiter to just before the closing wrapper. Nothing is decoded or
    trimmed; only the first delimiter cuts.
    """
    line = F.col(line_col)
    dlen = len(delimiter)
    i = F.instr(line, delimiter) - 1  # 0-based index, -1 when absent
    n = F.length(line)
    reason = (F.when(line.isNull(), F.lit("null line"))
              .when(n == 0, F.lit("empty line"))
              .when(i < 0, F.lit("delimiter missing"))
              .when(i < prefix_len, F.lit("delimiter inside opening wrapper"))
              .when(i + dlen > n - suffix_len, F.lit("line cut short")))
    title = F.substring(line, F.lit(prefix_len + 1), i - prefix_len)
    text = F.substring(line, i + dlen + 1, n - suffix_len - (i + dlen))
    valid = reason.isNull()
    return lines.select(
        line.alias("line"),
        F.when(valid, title).alias("title"),
        F.when(valid, text).alias("text"),
        reason.alias("reason"),
    )


def parse_posting_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Type comma-separated posting lines and flag invalid ones.

    Layout: ``post_type,id,[accepted_id],[parent_id],score[,tag]``. One
    trailing carriage return is removed, then the line is split at every
    comma (quotes are ordinary characters). Fields after the sixth are
    ignored; an empty or missing tag is null. Integers are an optional sign
    and ASCII digits; post_type must fit 32 bits, the others 64 bits.

    Returns the six posting columns plus ``line`` and ``reason`` (null when
    valid).
    """
    raw = F.col(line_col)
    line = F.when(raw.endswith("\r"), F.expr(f"substring(`{line_col}`, 1, length(`{line_col}`) - 1)")
                  ).otherwise(raw)
    # One step splits, one types and one judges. Spark keeps such steps apart, because
    # merging them would repeat the split and the number checks in every column.
    fields = lines.select(raw.alias("line"), F.split(line, ",", -1).alias("f"))
    f1, f2, f3, f4, f5, f6 = (F.get("f", F.lit(k)) for k in range(6))
    typed = fields.select(
        "line", F.size("f").alias("n_fields"), (f1 == "").alias("blank"), strict_int(f1).alias("post_type"),
        strict_long(f2).alias("id"), strict_long(f3).alias("accepted_id"), strict_long(f4).alias("parent_id"),
        strict_long(f5).alias("score"), (f3 == "").alias("no_accepted"), (f4 == "").alias("no_parent"),
        F.nullif(f6, F.lit("")).alias("tag"))
    reason = (F.when(F.col("line").isNull(), F.lit("null line"))
              .when((F.col("n_fields") == 1) & F.col("blank"), F.lit("empty line"))
              .when(F.col("n_fields") < 5, F.lit("fewer than 5 fields"))
              .when(F.col("post_type").isNull(), F.lit("bad post_type"))
              .when(F.col("id").isNull(), F.lit("bad id"))
              .when(F.col("accepted_id").isNull() & ~F.col("no_accepted"), F.lit("bad accepted_id"))
              .when(F.col("parent_id").isNull() & ~F.col("no_parent"), F.lit("bad parent_id"))
              .when(F.col("score").isNull(), F.lit("bad score")))
    judged = typed.withColumn("reason", reason)
    return judged.select(*[F.when(F.col("reason").isNull(), F.col(c)).alias(c) for c in POSTING_COLUMNS], "line", "reason")


POSTING_COLUMNS = ["post_type", "id", "accepted_id", "parent_id", "score", "tag"]
ARTICLE_COLUMNS = ["title", "text"]


def _write_split(parsed: DataFrame, folder: str, mode: str) -> T.StructType:
    """Write accepted rows and quarantined lines as partitions of one table; return its schema."""
    bad = F.col("reason").isNotNull()
    # Accepted rows keep only their typed columns; the raw line is stored for
    # quarantined rows alone, so the table is not twice the input's size.
    split = (parsed.withColumn("line", F.when(bad, F.col("line")))
             .withColumn(OUTCOME, F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(ACCEPTED))))
    split.write.mode(mode).partitionBy(OUTCOME).parquet(folder)
    return split.schema


def _read_split(spark: SparkSession, folder: str, schema: T.StructType,
                columns: list[str]) -> tuple[DataFrame, DataFrame]:
    # The schema is given, so an input without any lines still reads back as empty tables.
    table = spark.read.schema(schema).parquet(folder)
    rows = table.where(F.col(OUTCOME) == ACCEPTED).select(*columns)
    quarantine = table.where(F.col(OUTCOME) == QUARANTINED).select("line", "reason")
    return rows, quarantine


def ingest_articles(spark: SparkSession, dump_lines: DataFrame, folder: str,
                    mode: str = "errorifexists", line_col: str = "line") -> Ingested:
    """Parse an article dump, write articles and quarantine under ``folder``.

    Returns the written articles (title, text) and quarantine (line, reason)
    read back from storage, so later steps start from durable data. Every
    input line ends up in exactly one of the two.
    """
    parsed = parse_article_lines(dump_lines, line_col)
    schema = _write_split(parsed, folder, mode)
    rows, quarantine = _read_split(spark, folder, schema, ARTICLE_COLUMNS)
    return Ingested(rows, quarantine, folder)


def ingest_postings(spark: SparkSession, posting_lines: DataFrame, folder: str,
                    mode: str = "errorifexists", line_col: str = "line") -> Ingested:
    """Parse posting lines, write typed postings and quarantine under ``folder``."""
    parsed = parse_posting_lines(posting_lines, line_col)
    schema = _write_split(parsed, folder, mode)
    rows, quarantine = _read_split(spark, folder, schema, POSTING_COLUMNS)
    return Ingested(rows, quarantine, folder)
