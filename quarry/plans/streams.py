"""Streaming jobs over a folder of tables, run until all available input is processed.

Each function streams a stored table (``corpus_lines``, ``article_dump``,
``postings``, ``people_lines``) through a restartable query with its checkpoint and output in
a new folder under the shared root, waits for the available input to be
processed, and returns the sink's final state as a batch DataFrame. In
production the same operators run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.sources.storage import run_folder
from quarry.sources.tables import read_vocabulary
from quarry.streaming import operators as ops
from quarry.streaming import sinks
from quarry.streaming.sources import read_table_stream


def _corpus_stream(spark: SparkSession, root: str) -> DataFrame:
    return read_table_stream(spark, root, "corpus_lines", ["value"])


def stream_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each corpus line, appended to a Parquet sink as batches complete."""
    run = run_folder(spark, "stream_tokenize")
    query = sinks.start_append(ops.stream_tokens(_corpus_stream(spark, root)),
                               f"{run}/tokens", f"{run}/checkpoint")
    sinks.await_all(query)
    return spark.read.parquet(f"{run}/tokens")


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running token counts, the complete table written after every batch."""
    run = run_folder(spark, "stream_word_count")
    counts = ops.running_token_counts(_corpus_stream(spark, root))
    query = sinks.start_snapshots(counts, f"{run}/counts", f"{run}/checkpoint")
    sinks.await_all(query)
    return sinks.latest_snapshot(spark, f"{run}/counts", counts.schema)


def stream_complete_sink(spark: SparkSession, root: str) -> DataFrame:
    """The final complete snapshot of running token counts."""
    run = run_folder(spark, "stream_complete_sink")
    counts = ops.running_token_counts(_corpus_stream(spark, root))
    query = sinks.start_snapshots(counts, f"{run}/snapshots", f"{run}/checkpoint")
    sinks.await_all(query)
    return sinks.latest_snapshot(spark, f"{run}/snapshots", counts.schema)


def stream_top_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent normalised words, kept up to date per batch."""
    run = run_folder(spark, "stream_top_words")
    counts = ops.running_word_counts(_corpus_stream(spark, root))
    query = sinks.start_top_k(counts, f"{run}/top", f"{run}/checkpoint", k=10)
    sinks.await_all(query)
    ranked = T.StructType(counts.schema.fields + [T.StructField("rank", T.IntegerType())])
    return sinks.latest_snapshot(spark, f"{run}/top", ranked)


def stream_term_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Running per-term counts of valid dump articles; invalid lines quarantined."""
    run = run_folder(spark, "stream_term_mentions")
    vocab = read_vocabulary(spark, root)
    parsed = ops.parsed_dump_lines(read_table_stream(spark, root, "article_dump", ["line"]))
    mentions = ops.running_term_mentions(parsed, vocab)
    counts = sinks.start_snapshots(mentions, f"{run}/counts", f"{run}/checkpoint-counts")
    quarantine = sinks.start_append(ops.quarantined_lines(parsed),
                                    f"{run}/quarantine", f"{run}/checkpoint-quarantine")
    sinks.await_all(counts, quarantine)
    return sinks.latest_snapshot(spark, f"{run}/counts", mentions.schema)


def stream_best_answer_score(spark: SparkSession, root: str) -> DataFrame:
    """Floored best answer score per answered question while posts stream in."""
    run = run_folder(spark, "stream_best_answer_score")
    postings = read_table_stream(spark, root, "postings",
                                 ["post_type", "id", "parent_id", "score", "tag"])
    query = sinks.start_change_log(ops.best_answer_state(postings),
                                   f"{run}/changes", f"{run}/checkpoint")
    sinks.await_all(query)
    state = sinks.latest_by_key(spark, f"{run}/changes", "question_id")
    return ops.answered_from_state(state)


def stream_daily_term_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each vocabulary term by the day on which files landed; late files correct earlier days."""
    run = run_folder(spark, "stream_daily_term_mentions")
    counts = ops.daily_term_mentions(read_table_stream(spark, root, "corpus_lines", ["value", "landed_at"]),
                                     read_vocabulary(spark, root))
    sinks.await_all(sinks.start_snapshots(counts, f"{run}/counts", f"{run}/checkpoint"))
    return sinks.latest_snapshot(spark, f"{run}/counts", counts.schema)


def _people(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_people(read_table_stream(spark, root, "people_lines", ["line"]))


def stream_csv_source(spark: SparkSession, root: str) -> DataFrame:
    """People parsed from CSV lines as they arrive, appended to a Parquet sink."""
    run = run_folder(spark, "stream_csv_source")
    people = _people(spark, root)
    sinks.await_all(sinks.start_append(people, f"{run}/people", f"{run}/checkpoint"))
    return spark.read.schema(people.schema).parquet(f"{run}/people")


def stream_people_age_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running number of people per age."""
    run = run_folder(spark, "stream_people_age_counts")
    counts = ops.people_age_counts(_people(spark, root))
    sinks.await_all(sinks.start_snapshots(counts, f"{run}/counts", f"{run}/checkpoint"))
    return sinks.latest_snapshot(spark, f"{run}/counts", counts.schema)
