"""Word-count jobs over a folder of tables (``corpus_lines``).

Each function takes a session and the folder holding the tables and returns
the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.functions.text import EXTENDED_SEPARATORS, EXTENDED_STOP_WORDS
from quarry.operators import keyness, words
from quarry.plans import jobs
from quarry.sources.sinks import read_lines, write_counts_text
from quarry.sources.storage import run_folder
from quarry.sources.tables import read_table, table_path


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines").select("file_name", "line_no", "landed_at", "value")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every corpus line cut at spaces, with their position."""
    return words.tokenize(_lines(spark, root))


def normalize_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Normalised pieces of every corpus line."""
    return words.normalize_tokens(_lines(spark, root))


def filter_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Normalised pieces without empty words and the stop word 'the'."""
    return words.filter_stop_words(_lines(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """(word, n) over all corpus lines."""
    return words.word_count(_lines(spark, root).select("value"))


def word_count_custom(spark: SparkSession, root: str) -> DataFrame:
    """(word, n) with punctuation separators and a larger stop-word set."""
    return words.word_count(_lines(spark, root).select("value"),
                            separators=EXTENDED_SEPARATORS, stop_words=EXTENDED_STOP_WORDS)


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words with their rank."""
    return words.top_words(word_count(spark, root), 10)


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct words from a HyperLogLog sketch."""
    return words.approx_distinct_words(_lines(spark, root).select("value"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent words from a bounded frequent-items sketch."""
    return words.approx_top_words(_lines(spark, root).select("value"))


def sink_counts_text(spark: SparkSession, root: str) -> DataFrame:
    """Write '(word,n)' lines to a new folder and return the lines read back."""
    folder = run_folder(spark, "sink_counts_text")
    write_counts_text(word_count(spark, root), folder)
    return read_lines(spark, folder)


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole job: count words, write all counts as text (replacing), return the top ten."""
    lines = jobs.read_lines(spark, table_path(root, "corpus_lines"), "parquet", "value")
    return jobs.word_count_job(spark, lines, run_folder(spark, "word_count_job"), mode="overwrite")


def word_count_first_delivery(spark: SparkSession, root: str) -> DataFrame:
    """(word, n) counting each file once: re-delivered copies of a file are ignored."""
    lines = read_table(spark, root, "corpus_lines").select("file_name", "landed_at", "value")
    return words.word_count(words.first_deliveries(lines).select("value"))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Corpus files delivered more than once, with their first and last landing."""
    return words.redelivered_files(read_table(spark, root, "corpus_lines").select("file_name", "landed_at"))


def word_trends_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten words of each week that rose most against the week before."""
    return keyness.word_trends(_lines(spark, root))


def find_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every two-word phrase of the corpus files with its score and return the ten best."""
    folder = run_folder(spark, "find_phrases_job")
    keyness.phrases(keyness.neighbour_counts(_lines(spark, root))).write.parquet(folder)
    return keyness.top_phrases(spark.read.parquet(folder))
