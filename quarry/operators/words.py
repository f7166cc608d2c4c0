"""Word counting over lines of text.

A word is a piece of a line cut at separator characters (by default the
space only), stripped of U+0000..U+0020 at both ends and lower-cased with
Unicode full case mapping. Empty words and stop words are dropped.
Punctuation other than the separators stays part of the word.

Counting is one ``groupBy(word).count()``: Spark combines counts inside each
task before the shuffle, so even a very common word costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import (
    DEFAULT_STOP_WORDS,
    SPACE,
    normalize_word,
    normalized_stop_words,
    split_pieces,
)

LINE_KEYS = ("file_name", "line_no", "landed_at")


def tokenize(lines: DataFrame, separators: str = SPACE, value_col: str = "value",
             keys: Iterable[str] = LINE_KEYS) -> DataFrame:
    """One row per piece: the line's keys, ``piece_no`` (0-based) and ``token``."""
    keys = list(keys)
    # The outer form keeps Catalyst from inferring a size filter that would
    # split every line twice; lines without pieces give one null row, dropped here.
    return (lines.select(*keys, F.posexplode_outer(split_pieces(F.col(value_col), separators))
                         .alias("piece_no", "token"))
            .where(F.col("piece_no").isNotNull())
            .select(*keys, F.col("piece_no").cast("int"), "token"))


def _normalized_pieces(lines: DataFrame, separators: str, value_col: str, keys: list[str]) -> DataFrame:
    # Normalising inside the array means each piece is normalised once; a
    # filter on a projected word would be inlined and evaluated twice.
    pieces = F.transform(split_pieces(F.col(value_col), separators), normalize_word)
    return (lines.select(*keys, F.posexplode_outer(pieces).alias("piece_no", "word"))
            .where(F.col("piece_no").isNotNull())
            .select(*keys, F.col("piece_no").cast("int"), "word"))


def normalize_tokens(lines: DataFrame, separators: str = SPACE, value_col: str = "value",
                     keys: Iterable[str] = LINE_KEYS) -> DataFrame:
    """One row per piece with ``word``, the normalised piece ('' kept)."""
    return _normalized_pieces(lines, separators, value_col, list(keys))


def _keep_word(stop_words: Iterable[str]):
    stops = normalized_stop_words(stop_words)
    keep = F.col("word") != ""
    if stops:
        keep = keep & ~F.col("word").isin(stops)
    return keep


def filter_stop_words(lines: DataFrame, stop_words: Iterable[str] = DEFAULT_STOP_WORDS,
                      separators: str = SPACE, value_col: str = "value",
                      keys: Iterable[str] = LINE_KEYS) -> DataFrame:
    """Normalised pieces without empty words and stop words; ``piece_no`` is kept."""
    return _normalized_pieces(lines, separators, value_col, list(keys)).where(_keep_word(stop_words))


def words(lines: DataFrame, separators: str = SPACE,
          stop_words: Iterable[str] = DEFAULT_STOP_WORDS, value_col: str = "value") -> DataFrame:
    """Column ``word``: every kept word of every line (no positions)."""
    pieces = F.transform(split_pieces(F.col(value_col), separators), normalize_word)
    return lines.select(F.explode_outer(pieces).alias("word")).where(_keep_word(stop_words))


def word_count(lines: DataFrame, separators: str = SPACE,
               stop_words: Iterable[str] = DEFAULT_STOP_WORDS, value_col: str = "value") -> DataFrame:
    """(word, n): occurrences of each kept word over all lines."""
    return (words(lines, separators, stop_words, value_col)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def first_deliveries(lines: DataFrame, file_col: str = "file_name", landed_col: str = "landed_at") -> DataFrame:
    """Lines of the first delivery of each file; later re-deliveries of a name are dropped."""
    first = lines.groupBy(file_col).agg(F.min(landed_col).alias(landed_col))
    return lines.join(first, [file_col, landed_col], "left_semi")


def redelivered_files(lines: DataFrame, file_col: str = "file_name",
                      landed_col: str = "landed_at") -> DataFrame:
    """(file_name, deliveries, first_landed_at, last_landed_at) for names delivered more than once.

    Re-deliveries count their words again in the plain word count; this
    report lists them so they can be reviewed or excluded.
    """
    return (lines.groupBy(file_col)
            .agg(F.count_distinct(landed_col).alias("deliveries"),
                 F.min(landed_col).alias("first_landed_at"),
                 F.max(landed_col).alias("last_landed_at"))
            .where(F.col("deliveries") > 1)
            .select(F.col(file_col).alias("file_name"), F.col("deliveries").cast("bigint"),
                    "first_landed_at", "last_landed_at"))


def top_words(counts: DataFrame, k: int = 10, with_rank: bool = True) -> DataFrame:
    """The ``k`` most frequent words, ties by the smaller word in code point order.

    Planned as a per-task top-k followed by one small merge.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    if not with_rank:
        return top.select("word", "n")
    order = Window.orderBy(F.desc("n"), F.asc("word"))
    return top.select("word", "n", F.row_number().over(order).cast("int").alias("rank"))


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 16, value_col: str = "value") -> DataFrame:
    """One row: HyperLogLog estimate of the number of distinct kept words.

    Each task builds a sketch of 2**lg_config_k registers (relative standard
    error about 1.04 / 2**(lg_config_k / 2), 0.4% at the default) and the
    sketches merge; memory does not grow with the number of words. The
    sketch is one binary buffer, so the aggregate stays cheap to compile
    even with many registers.
    """
    return words(lines, value_col=value_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("double")
        .alias("n_distinct_estimate"))


def approx_top_words(lines: DataFrame, k: int = 10, max_items_tracked: int = 10_000,
                     value_col: str = "value") -> DataFrame:
    """(word, n_estimate) for the ``k`` most frequent words from frequent-items sketches.

    Words are dealt to 64 groups (at least ``k``) by hash, with one sketch of
    at most ``max_items_tracked`` counters each; sketches merge across tasks.
    Estimates are within about 3.5 / max_items_tracked of the group's word
    count. A sketch names no word when none stands out, so each group's
    smallest word is a candidate too, with the estimate 1.
    """
    groups = words(lines, value_col=value_col).groupBy(
        F.pmod(F.xxhash64("word"), F.lit(max(64, k)))).agg(
        F.expr(f"approx_top_k(word, {int(k)}, {int(max_items_tracked)})").alias("top"),
        F.min("word").alias("least"))
    found = F.transform("top", lambda e: F.struct(
        e["item"].alias("word"), e["count"].cast("bigint").alias("n_estimate")))
    least = F.array(F.struct(F.col("least").alias("word"), F.lit(1).cast("bigint").alias("n_estimate")))
    return (groups.select(F.explode(F.concat(found, least)).alias("e")).select("e.*")
            .groupBy("word").agg(F.max("n_estimate").alias("n_estimate"))
            .orderBy(F.desc("n_estimate"), "word").limit(k))
